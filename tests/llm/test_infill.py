"""Infilling texts against a plain version that cuts lists of lines."""

from __future__ import annotations

import hashlib
import re

import numpy as np
from pyspark.sql import functions as F

from quarry.llm.infill import BlockTree, infill, restore

# Made up for the test: odd line ends, characters of several bytes, markers within a text, copies and a very long text.
TEXTS = [None, "", "\n", "\n\n\n", "a", "a\n", "a\nb", "ä\n漢字\n😀 end\n", "has <M> in it\n", "<P>", "\r\n\r\n", "x\n" * 5000 + "é" * 9000 + "\nlast", "same\ntext", "same\ntext"]


def plain_version(text: str | None, key: object, seed: int, rate: int, spm_rate: int) -> tuple:
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= rate:
        return len(lines), "plain", None, None, text
    low, high = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:low]), "".join(lines[low:high]), "".join(lines[high:])
    if h[3] % 100 < spm_rate:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_infill_and_restore(spark):
    rows = [(None if i % 40 == 7 else i, text, "clash") for i, text in enumerate(TEXTS * 12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string").repartition(3)
    for seed, rate, spm_rate in [(7, 100, 50), (3, 60, 0), (3, 100, 100), (1, 0, 50)]:
        out = docs.withColumn("made", infill(F.col("text"), F.col("doc_id"), seed, rate, spm_rate))
        for row in out.withColumn("back", restore(F.col("made.output"), F.col("made.form"))).collect():
            assert tuple(row.made) == plain_version(row.text, row.doc_id, seed, rate, spm_rate)
            assert row.back == (row.text or "")
    assert docs.limit(0).select(infill(F.col("text"), F.col("doc_id"))).isEmpty()


def test_block_tree_finds_every_line_end():
    for text in TEXTS[1:]:
        data = np.frombuffer(text.encode(), np.uint8)[:3000]
        text = data.tobytes().decode(errors="ignore")
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        for block in (1, 3, 64):
            tree = BlockTree(np.frombuffer(text.encode(), np.uint8), block)
            assert tree.lines == len(lines)
            for n in {0, 1, len(lines) // 2, len(lines) - 1, len(lines)} - {-1}:
                if n <= len(lines):
                    assert tree.chars_before(n) == len("".join(lines[:n]))
