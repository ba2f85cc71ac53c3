"""Control how a table is laid out in files.

* :func:`write_even_files` - exactly n files of near-equal size, dealt out row by row
* :func:`write_compacted`  - at most n files, merging whole partitions without a shuffle
* :func:`write_single_file` - one output file; only the final write is serial
* :func:`write_record_budget` - files of at most k records and no more files than needed
* :func:`write_by_key` - one folder per key value, so later reads can skip values
* :func:`replace_part` - one key value's folder, leaving those of other values alone

File statistics are read back through the ``_metadata.file_path`` column, so
they work on any file system Spark can read.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from quarry.functions.columns import null_safe_fingerprint
from quarry.sources.files import KEEP_SPACES
from quarry.operators.aggregates import with_row_index
from quarry.scratch import fresh_path, remove_fresh


def file_row_counts(spark: SparkSession, path: str, fmt: str = "parquet", schema: str | None = None, **options: str) -> DataFrame:
    """Rows per data file of a written folder: (file, rows)."""
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path).groupBy(F.col("_metadata.file_path").alias("file")).agg(F.count(F.lit(1)).alias("rows"))


def file_summary(spark: SparkSession, path: str, fmt: str = "parquet", schema: str | None = None, **options: str) -> DataFrame:
    """One row: number of data files, total rows and the largest file's row count."""
    counts = file_row_counts(spark, path, fmt, schema, **options)
    return counts.agg(
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows"),
        F.max("rows").alias("largest_file"),
    )


def _fingerprint_columns(df: DataFrame) -> list:
    return [
        F.count(F.lit(1)).alias("n"),
        F.sum(null_safe_fingerprint(df.columns).cast("decimal(38,0)")).alias("h"),
    ]


def fingerprint(df: DataFrame) -> tuple[int, int]:
    """Row count and an order-independent 64-bit-hash sum: a cheap multiset check.

    Unlike comparing with ``exceptAll`` it needs no shuffle of the rows: each
    task adds up its own hashes.
    """
    row = df.agg(*_fingerprint_columns(df)).first()
    return int(row["n"]), int(row["h"] or 0)


@contextmanager
def _separate_unions(spark: SparkSession) -> Iterator[None]:
    """Keep the partitions of united frames apart; Spark joins those of single-partition frames into one."""
    name = "spark.sql.unionOutputPartitioning"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "false")
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def write_even_files(df: DataFrame, path: str, files: int, fmt: str = "parquet") -> tuple[int, int]:
    """Rewrite ``df`` as exactly ``files`` files of near-equal row counts, replacing ``path``.

    Every input task first deals its rows out to ``files`` folders of
    compressed Parquet in the session's shared folder; then one task per file
    reads its own folder.  That is well under half of what it would read from
    a shuffle, which moves whole rows instead of encoded columns.

    Returns the :func:`fingerprint` of the rows written, gathered by an
    ``Observation`` during the first write rather than by another scan.
    """
    spark = df.sparkSession
    seen = Observation("written")
    dealt = fresh_path(spark, "even-parts")
    file = "_" + max(df.columns, key=len)  # longer than any name in use
    place = F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
    number = F.pmod(F.spark_partition_id() + place, F.lit(files)).cast("int")
    try:
        (
            df.observe(seen, *_fingerprint_columns(df))
            .withColumn(file, number)
            .write.partitionBy(file)
            .option("compression", "zstd")
            .parquet(dealt)
        )
        rows = spark.read.schema(df.withColumn(file, number).schema).parquet(dealt)
        parts = [rows.where(F.col(f"`{file}`") == i).select(*[F.col(f"`{c}`") for c in df.columns]).coalesce(1) for i in range(files)]
        with _separate_unions(spark):
            reduce(DataFrame.union, parts).write.mode("overwrite").format(fmt).save(path)
    finally:
        remove_fresh(spark, dealt)
    metrics = seen.get
    return int(metrics["n"]), int(metrics["h"] or 0)


def _narrow_times(df: DataFrame) -> tuple[DataFrame, list[Column]]:
    """``df`` with times that take little space in Parquet, and the columns that restore it exactly.

    Moments are nearly all different, so Parquet stores each in full.  Here the
    first time column gives a row its day and minute, and every time column
    keeps only its distance from that minute: numbers with few distinct values.
    Only times without a zone are changed; with one, such distances are not exact.
    """
    times = [f.name for f in df.schema if isinstance(f.dataType, TimestampNTZType)]
    columns = {c: F.col(f"`{c}`") for c in df.columns}
    if not times:
        return df, list(columns.values())
    longest = max(df.columns, key=len)
    day, minute = f"{longest}_day", f"{longest}_minute"  # longer than any name in use
    epoch = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    first = columns[times[0]] - epoch
    start = F.coalesce(
        F.expr("INTERVAL '1' DAY") * F.col(f"`{day}`") + F.expr("INTERVAL '1' MINUTE") * F.col(f"`{minute}`"),
        F.expr("INTERVAL '0' SECOND"),
    )
    numbered = df.withColumns({
        day: F.extract(F.lit("DAY"), first).cast("int"),
        minute: (F.extract(F.lit("HOUR"), first) * 60 + F.extract(F.lit("MINUTE"), first)).cast("int"),
    })
    narrow = numbered.withColumns({t: columns[t] - epoch - start for t in times})
    return narrow, [(epoch + (start + column)).alias(c) if c in times else column for c, column in columns.items()]


def write_compacted(df: DataFrame, path: str, files: int, fmt: str = "parquet") -> None:
    """Merge ``df`` into at most ``files`` files without a shuffle, replacing ``path``.

    A file is written by one task, which has to read all of its rows.  So the
    input tasks first store their partitions in a form that is small to read
    (:func:`_narrow_times`) in the session's shared folder, each as one file;
    then every output file merges its share of them.  Work that ``df`` still
    has to do runs in all of its tasks.
    """
    spark = df.sparkSession
    parts = fresh_path(spark, "compact-parts")
    narrow, restored = _narrow_times(df)
    try:
        narrow.write.option("compression", "zstd").parquet(parts)
        reader = spark.read.schema(narrow.schema)
        stored = sorted(f"{parts}/{file.rsplit('/', 1)[-1]}" for file in reader.parquet(parts).inputFiles())
        shares = [reader.parquet(*stored[i::files]).select(*restored).coalesce(1) for i in range(min(files, len(stored)))]
        with _separate_unions(spark):
            reduce(DataFrame.union, shares).write.mode("overwrite").format(fmt).save(path)
    finally:
        remove_fresh(spark, parts)


def write_single_file(df: DataFrame, path: str, fmt: str = "csv", **options: str) -> None:
    """Write exactly one data file, replacing ``path``.

    ``repartition(1)`` adds a shuffle boundary, so the selection before it
    still runs in parallel and only the final write is one task.
    """
    df.repartition(1).write.mode("overwrite").format(fmt).options(**({**KEEP_SPACES, **options} if fmt == "csv" else options)).save(path)


def write_record_budget(df: DataFrame, path: str, max_records: int, fmt: str = "parquet") -> None:
    """Write files of at most ``max_records`` rows, and no more files than needed.

    Each row gets a dense position (:func:`with_row_index`); rows are then
    grouped into blocks of
    ``max_records`` consecutive positions and shuffled by block, so a task
    only ever holds whole blocks; with ``maxRecordsPerFile`` the file count is
    at most ceil(rows / max_records).  No count is taken on the driver.
    """
    blocks = with_row_index(df, "_row").withColumn("_block", F.floor(F.col("_row") / F.lit(max_records)))
    (
        blocks.repartition("_block")
        .drop("_row", "_block")
        .write.mode("overwrite")
        .option("maxRecordsPerFile", max_records)
        .format(fmt)
        .save(path)
    )


def write_by_key(df: DataFrame, path: str, keys: Sequence[str], fmt: str = "parquet") -> None:
    """One sub-folder per key value, replacing ``path``.

    The ``rebalance`` hint shuffles rows by key so a key's rows are written
    together, while adaptive execution splits a key that holds a large share
    of the rows over several tasks instead of one.
    """
    df.hint("rebalance", *keys).write.mode("overwrite").partitionBy(*keys).format(fmt).save(path)


def replace_part(df: DataFrame, path: str, key: str, value: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` as the part of ``path`` that belongs to one ``value`` of ``key``, and return it as stored.

    An earlier part of that value is replaced, also by an empty one; parts of
    other values stay.  All rows of ``df`` must carry ``value``.
    """
    df.drop(key).write.mode("overwrite").format(fmt).save(f"{path}/{key}={value}")
    stored = df.sparkSession.read.schema(df.schema).format(fmt).load(path)
    return stored.where(F.col(key) == F.lit(value).cast(df.schema[key].dataType)).select(*df.columns)
