"""The stages of the corpus pipeline on rows made up for the test: nulls, repeated rows, an empty table and clashing columns."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, kept string, n_words string, block string, shard string, class_id string, clean_text string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    rng = random.Random(6)
    article = lambda: " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(80))
    passage = " ".join("".join(rng.choices("klmnop", k=5)) for _ in range(12))
    texts = [article() for _ in range(12)]
    texts += [texts[0], texts[1] + " end", None, "", "too short", f"{article()} {passage} {article()}", f"{texts[2]}\nHome | News | Sport | Mail"]
    rows = [(i, t, None, "big" if i % 4 else None, 1, "a", "b", "c", "d", "e", "f") for i, t in enumerate(texts)]
    base = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows + rows[3:4], COLUMNS).write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([("q1", passage)], "item_id string, text string").write.parquet(f"{base}/benchmark.parquet")
    return base


def test_stages_keep_columns_and_clean_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = []
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        rows = docs.collect()
        ids.append({r.doc_id for r in rows})
        if name != "shards":
            assert docs.columns == [c.split()[0] for c in COLUMNS.split(", ")]
            assert all((r.kept, r.n_words, r.block, r.shard, r.class_id, r.clean_text) == tuple("abcdef") and r.n_chars == len(r.text) for r in rows)
    assert ids[0] == {*range(14), 17, 18}
    assert {*range(3, 12)} < ids[1] and all(len(ids[1] & copies) == 1 for copies in ({0, 12}, {1, 13}, {2, 18}))
    assert ids[1] - ids[2] == {17} and ids[2] == ids[3] == ids[4]
    assert sorted((r.shard, r.slot) for r in rows) == sorted({(r.shard, r.slot) for r in rows})


def test_stages_take_an_empty_table(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        assert docs.isEmpty()
