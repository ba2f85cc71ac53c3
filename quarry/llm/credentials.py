"""Secrets in text: plain patterns, and weak parts that only count together.

Assignments to names such as ``password``, access key ids and long hex strings
are reported on their own.  A bare 40-character key, a user or client id and a
service address are each too common to report; they are reported only when an
identifier or address and a secret stand within one scope, a stretch of
characters.  The parts are linked by an interval semi-join, so each part is
reported once however many partners it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.frames import let, written

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED = 6

#: Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "key", "identifier", "endpoint")
BASE_KINDS = KINDS[:3]

#: Patterns by kind.  Runs are matched whole, so a minimum length in the pattern equals a later filter.
PATTERNS = {
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
    "key": r"(?<![A-Za-z0-9/+=_-])(?=[A-Za-z0-9/+]*[0-9])(?=[A-Za-z0-9/+]*[A-Z])(?=[A-Za-z0-9/+]*[a-z])[A-Za-z0-9/+]{40}(?![A-Za-z0-9/+=_-])",
    "identifier": r"""(?i)\b(?:user(?:name)?|login|account|client_?id|access_?key_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}""",
    "endpoint": r"""(?i)\b(?:https?|ftp|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s"'<>]+""",
}

#: What each kind contributes to a credential.
SECRET_PARTS = ("assign", "hex", "key")
WEAK_KINDS = ("key", "identifier", "endpoint")

SPAN = "array<struct<start:int,rank:int,kind:string,end:int>>"
#: Matches of one text whose spans are gathered together.
BLOCK = 200


def _spans(text: Column, kind: str, pattern: str) -> Column:
    """All non-overlapping matches of ``pattern``, left to right, with positions in characters.

    What lies between the matches gives their places: the text is split at
    the matches and the lengths are summed up.
    """

    def place(found: Column) -> Column:
        gaps = F.split(text, pattern, -1)
        steps = F.zip_with(F.slice(gaps, 1, F.size(found)), found, lambda gap, hit: F.struct(F.length(gap).alias("gap"), hit.alias("hit")))
        start = lambda at: F.struct(at.alias("at"), F.array().cast(SPAN).alias("spans"))
        value = lambda s: F.length(F.regexp_extract(s["hit"], pattern, 2)) >= MIN_ASSIGNED if kind == "assign" else F.lit(True)

        def add(state: Column, s: Column) -> Column:
            begin = state["at"] + s["gap"]
            end = begin + F.length(s["hit"])
            span = F.struct(begin.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"))
            return F.struct(end.alias("at"), F.when(value(s), F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

        # Appending copies a list, so spans are gathered block by block: time grows in step with their number.
        blocks = let(steps, lambda s: F.transform(F.sequence(F.lit(0), F.floor(F.size(s) / BLOCK)), lambda b: F.slice(s, (b * BLOCK + 1).cast("int"), BLOCK)))
        together = lambda state, done: F.struct(done["at"].alias("at"), F.array_append(state["parts"], done["spans"]).alias("parts"))
        first = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("parts"))
        gather = lambda state, block: let(F.aggregate(block, start(state["at"]), add), lambda done: together(state, done))
        return F.aggregate(blocks, first, gather, lambda state: F.flatten(state["parts"]))

    found = let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), place)
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(SPAN))


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of all spans by start, then kind, joined by commas."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _linked(parts: DataFrame, scope: int) -> DataFrame:
    """Weak parts with a complementary part at most ``scope`` characters away, as one list per row.

    Both sides meet in cells of ``scope`` characters of their own row, so no
    join key holds more than what fits into a few such cells.  A part stands in
    all cells that it touches and is listed once.
    """
    each = parts.select("row", F.explode("spans").alias("s")).select("row", "s", F.col("s.kind").isin(*SECRET_PARTS).alias("secret"))
    cell = lambda at: F.floor(at / scope)
    weak = each.where(F.col("s.kind").isin(*WEAK_KINDS)).withColumn("cell", F.explode(F.sequence(cell(F.col("s.start")), cell(F.col("s.end")))))
    other = each.select(
        F.col("row").alias("other_row"),
        F.col("secret").alias("other_secret"),
        F.col("s.start").alias("from"),
        F.col("s.end").alias("to"),
        F.explode(F.sequence(cell(F.col("s.start") - scope), cell(F.col("s.end") + scope))).alias("other_cell"),
    )
    near = (F.col("from") - F.col("s.end") <= scope) & (F.col("s.start") - F.col("to") <= scope)
    meet = (F.col("row") == F.col("other_row")) & (F.col("cell") == F.col("other_cell")) & (F.col("secret") != F.col("other_secret"))
    return weak.join(other, meet & near, "left_semi").groupBy("row").agg(F.collect_set("s").alias("linked"))


def find_secrets(docs: DataFrame, id: str = "doc_id", text: str = "text", scope: int = 400) -> DataFrame:
    """One row per document: its id, counts per plain kind, and spans as text.

    ``base_spans`` lists the plain kinds, ``spans`` also the linked weak
    parts; both read ``kind:start:end`` in characters, end exclusive.  A null
    text has no spans.  Rows with a repeated or null id are kept apart.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    found = docs.select(F.col(id).alias("doc"), F.concat(*[_spans(body, k, ASSIGN if k == "assign" else PATTERNS[k]) for k in KINDS]).alias("spans"))
    found = written(found.withColumn("row", F.monotonically_increasing_id()), "secret-spans")
    some = lambda *kinds: F.exists("spans", lambda s: s["kind"].isin(*kinds))
    split_up = some(*WEAK_KINDS) & some(*SECRET_PARTS) & some("access", "identifier", "endpoint")
    rows = found.join(_linked(found.where(split_up), scope), "row", "left")
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    every = F.concat(base, F.coalesce(F.col("linked"), F.array().cast(SPAN)))
    return rows.select(F.col("doc").alias(id), *[count(k) for k in BASE_KINDS], _listed(base).alias("base_spans"), _listed(every).alias("spans"))
