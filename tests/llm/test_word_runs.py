"""Periodic runs against a plain search over all periods."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from quarry.llm.word_runs import word_runs


def plain_version(words: list[str], min_words: int, min_periods: int) -> tuple[list[tuple], str]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words)):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i + period - start
            if i > start and length >= max(min_words, min_periods * period):
                found.setdefault((start, length), period)
            i += 1
    runs = sorted((s, n, p) for (s, n), p in found.items())
    repeats = {i for s, n, p in runs for i in range(s + p, s + n)}
    return runs, " ".join(w for i, w in enumerate(words) if i not in repeats)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made up for the test: periodic tails, runs side by side, other white space, copies, nulls and a long text."""
    rng = random.Random(8)
    out = [None, "", " \n ", "one", "a " * 23, "a " * 24, "x y " * 30, "　 " * 30, "ab abc " * 5000 + "end"]
    for _ in range(400):
        words = rng.choices("abcdefghi"[: rng.choice([1, 2, 3, 9])], k=rng.choice([5, 40, 90]))
        start = rng.randrange(len(words))
        period = 1 + rng.randrange(1 + (len(words) - start) // 3)
        words = [words[i if i < start else start + (i - start) % period] for i in range(len(words))]
        out.append(rng.choice([" ", "\t", "\r\n", "  "]).join(words + rng.choices("abc", k=rng.choice([0, 9]))))
    return out + out[-3:]


@pytest.mark.parametrize("limits", [(24, 3), (4, 2), (6, 4), (1, 2)])
def test_runs_equal_plain_search(spark, texts, limits):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, runs string").repartition(3)
    for row in docs.withColumn("found", word_runs(F.col("text"), *limits)).collect():
        words = [w for w in (row.text or "").translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]
        if len(words) > 1000:
            assert [tuple(r) for r in row.found.runs] == [(0, 10_000, 2)] and row.found.collapsed == "ab abc end"
        else:
            assert ([tuple(r) for r in row.found.runs], row.found.collapsed) == plain_version(words, *limits)
    assert docs.limit(0).select(word_runs(F.col("text"))).isEmpty()
    with pytest.raises(ValueError):
        word_runs(F.col("text"), min_periods=1)
