"""A training corpus from raw documents, in five stages.

Each stage takes the documents that the one before left, and its result is
written before the next one reads it:

    spark-submit corpus_pipeline.py BASE_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.decontaminate import find_leaks
from quarry.llm.frames import written
from quarry.llm.line_rules import clean_lines
from quarry.llm.mixing import mix_sources
from quarry.llm.order_minhash import find_near_copies, keep_first
from quarry.llm.sharding import assign_shards, number_slots
from quarry.tables import read_table


def _set_apart(docs: DataFrame, *needed: str) -> DataFrame:
    """``docs`` with names that no operation uses for all columns but the ``needed`` ones."""
    return docs.toDF(*[name if name in needed else f"given_{i}" for i, name in enumerate(docs.columns)])


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut bad lines out and drop documents that the quality rules reject.

    ``text`` and ``n_chars`` are made anew, and all other columns stay as
    they are, whatever their names.  A null or empty text is rejected, and
    repeated rows are judged alike.
    """
    plain = _set_apart(docs, "text")
    judged = clean_lines(plain).where("kept")
    made = {"text": F.col("clean_text"), "n_chars": F.length("clean_text").cast("long")}
    return judged.select(*[made.get(name, F.col(given)).alias(name) for name, given in zip(docs.columns, plain.columns)])


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near copies; repeated rows and equal texts are copies too."""
    plain = _set_apart(docs, "doc_id", "text")
    return keep_first(find_near_copies(plain)).select(*plain.columns).toDF(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage; a null text holds none and stays."""
    plain = _set_apart(docs, "doc_id", "text")
    return find_leaks(plain, read_table(spark, sf_dir, "benchmark")).where("n_hit = 0").select(*plain.columns).toDF(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small sources until the sources have their weights in the mixture; null is a source of its own."""
    plain = _set_apart(docs, "doc_id", "source", "text")
    return mix_sources(plain).select(*plain.columns).toDF(*docs.columns)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every row a shard and a slot in it; equal texts share a shard."""
    return number_slots(assign_shards(docs))


STAGES = [
    ("quality rules", clean),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_leaks),
    ("source mixture", mix),
    ("shards", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs


if __name__ == "__main__":
    session = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    run(session, sys.argv[1]).write.partitionBy("shard").parquet(sys.argv[2])
