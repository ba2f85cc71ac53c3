"""Line-first cleaning: bad lines go, and documents that lose too much go with them.

Every line is judged on its own by rules for punctuation, navigation and
boilerplate.  Failing lines are cut out; a document is rejected when too
little of it is left, when it is too short, or when it mostly repeats itself.
All of it is computed within the row by built-in functions, so a table of any
size is cleaned in one pass without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.frames import free_name, let

GAP = r"[\x20\x09-\x0D]+"
#: Three words in a row that are each said at least twice.
STUTTER = r"(?<!\S)(\S++)(?: \1)+ (\S++)(?: \2)+ (\S++)(?: \3)+(?!\S)"
WORD = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
#: Text in angled quotation marks, which point outwards or inwards.
QUOTED = "«[^«»]*»|»[^«»]*«|‹[^‹›]*›|›[^‹›]*‹"

#: Phrases of site furniture, matched in either case.
BOILERPLATE = (
    "all rights reserved",
    "accept cookies",
    "cookie policy",
    "privacy policy",
    "terms of use",
    "terms of service",
    "enable javascript",
    "click here",
    "read more",
    "sign up for our newsletter",
    "subscribe to our newsletter",
    "skip to content",
    "skip to main content",
    "lorem ipsum",
)


@dataclass(frozen=True)
class LineRules:
    """Limits of the line rules and of the document's verdict."""

    #: A line fails with more marks (symbols and exclamation marks) than this share of its characters...
    max_mark_share: float = 0.08
    #: ...if it has at least this many marks.
    min_marks: int = 6
    #: A line with this many bars or arrows between its words is navigation...
    navigation_separators: int = 3
    #: ...if there is at least one for so many characters.
    navigation_spacing: int = 30
    #: A line is boilerplate if phrases of site furniture hold at least this share of its characters.
    min_phrase_share: float = 0.25
    #: The same for words said twice or more in a row.
    min_stutter_share: float = 0.25
    #: A document is rejected if failing lines hold more than this share of its word characters.
    max_lost_share: float = 0.3
    min_words: int = 10
    #: In percent: words inside repeated five-word windows.
    max_repeated_percent: int = 20


def line_fails(line: Column, rules: LineRules) -> Column:
    """Whether a line is navigation, boilerplate, stutter or mostly marks; a line without a word never fails."""
    marks = F.length(line) - F.length(F.regexp_replace(line, r"[#*$%&|<>!{}~^]", ""))
    noisy = (marks >= rules.min_marks) & (marks > F.length(line) * rules.max_mark_share)
    separators = F.length(F.regexp_replace(F.regexp_replace(line, QUOTED, ""), "[^|»›→]+", ""))
    dense = (separators >= rules.navigation_separators) & (separators * rules.navigation_spacing >= F.length(line))
    navigation = line.rlike(rf"(?:[|»›→][^|»›→]*){{{rules.navigation_separators}}}") & dense
    phrases = "(?i)" + "|".join(BOILERPLATE)
    rest = F.length(F.regexp_replace(line, phrases, ""))
    boilerplate = line.rlike(phrases) & (rest <= (1 - rules.min_phrase_share) * F.length(line))
    unbroken = F.length(F.regexp_replace(line, STUTTER, ""))
    stutter = line.rlike(STUTTER) & (unbroken <= (1 - rules.min_stutter_share) * F.length(line))
    return noisy | navigation | boilerplate | stutter


def _repeated_words(words: Column) -> Column:
    """How many of ``words`` lie in a five-word window that occurs at least twice.

    Hashes tell most texts apart at once; only a text with equal hashes has
    its windows sorted and compared as text.
    """

    def window(combine):
        return lambda w: F.transform(
            F.slice(w, 1, F.greatest(F.size(w) - 4, F.lit(0))), lambda x, i: combine(x, w[i + 1], w[i + 2], w[i + 3], w[i + 4])
        )

    def covered(starts: Column) -> Column:
        until_next = F.transform(starts, lambda s, k: F.when(k + 1 < F.size(starts), F.least(F.lit(5), F.get(starts, k + 1) - s)).otherwise(5))
        return F.aggregate(until_next, F.lit(0), lambda a, x: a + x)

    def exact(w: Column) -> Column:
        spelled = F.transform(window(lambda *x: F.concat_ws(" ", *x))(w), lambda s, i: F.struct(s.alias("s"), i.alias("i")))
        same = lambda ordered, k, s: F.coalesce(F.get(ordered, k)["s"] == s, F.lit(False))
        twice = lambda ordered: F.filter(ordered, lambda e, k: same(ordered, k - 1, e["s"]) | same(ordered, k + 1, e["s"]))
        return let(F.array_sort(F.transform(let(F.array_sort(spelled), twice), lambda e: e["i"])), covered)

    def count(w: Column) -> Column:
        repeats = let(window(F.xxhash64)(w), lambda h: F.size(F.array_distinct(h)) < F.size(h))
        return F.when(repeats, exact(w)).otherwise(0)

    return let(words, count)


def clean_lines(docs: DataFrame, text: str = "text", rules: LineRules = LineRules()) -> DataFrame:
    """``docs`` with its measures, its cleaned text and the verdict ``kept``.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words`` (measures of the text as given), ``clean_text`` (the
    text without failing lines), ``base_failed`` (too short or repetitive) and
    ``kept``.  A null text has no words: its measures are 0 and it is not
    kept.  Existing columns of these names are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.split(body, "\n")
    spoken = F.filter(lines, lambda x: x.rlike(WORD))
    letters = lambda x: F.length(F.regexp_replace(x, GAP, ""))
    measured = F.struct(
        let(
            F.array_remove(F.split(body, GAP), ""),
            lambda w: F.struct(
                F.size(w).cast("long").alias("n_words"),
                F.length(F.concat_ws("", w)).cast("long").alias("word_chars"),
                _repeated_words(w).cast("long").alias("n_repeat_words"),
            ),
        ).alias("words"),
        (F.length(body) - F.length(F.regexp_replace(body, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        let(spoken, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        F.array_join(F.filter(lines, lambda x: ~line_fails(x, rules)), "\n").alias("clean_text"),
    )
    m = let(measured, lambda x: x)
    made = free_name(docs, "measured")
    out = docs.withColumn(made, m)
    measured, w = F.col(made), F.col(f"{made}.words")
    out = out.withColumns(
        {
            "n_words": w["n_words"],
            "word_chars": w["word_chars"],
            "n_symbols": measured["n_symbols"],
            "n_dup_lines": measured["n_dup_lines"],
            "n_repeat_words": w["n_repeat_words"],
            "clean_text": measured["clean_text"],
        }
    )
    failed = (F.col("n_words") < rules.min_words) | (100 * F.col("n_repeat_words") > rules.max_repeated_percent * F.col("n_words"))
    enough = letters(F.col("clean_text")) >= (1 - rules.max_lost_share) * F.col("word_chars")
    return out.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & enough).drop(made)
