"""Small DataFrame helpers shared by the corpus operations."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.scratch import fresh_path


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the session's shared folder and read it back.

    This fixes its rows and partitions for later passes and cuts the lineage,
    so a lost executor costs a re-read, not a recomputation.
    """
    spark, path = df.sparkSession, fresh_path(df.sparkSession, label)
    # What the write has shuffled isn't read again, so it needn't stay on disk.
    cleanup = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(cleanup, "false")
    spark.conf.set(cleanup, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(cleanup, before)
    return spark.read.schema(df.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def text_key(text: Column) -> list[Column]:
    """Two independent 64-bit hashes that together identify a text."""
    return [F.xxhash64(text), F.xxhash64(F.lit("second"), text)]


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
