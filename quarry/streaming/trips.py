"""Incremental (Structured Streaming) forms of the trip analyses.

Two state designs, chosen by how the key space grows:

* Pickups per zone: the zones form a small, fixed key set, so Spark's own
  state store keeps the running counts.  Each micro-batch writes the full
  (complete-mode) snapshot, named, to the result folder.
* Ride-share groups: the (zone, five-minute slot) key grows with time, and
  trips may arrive more than a year late, so no watermark could ever close a
  slot without dropping trips.  Instead each micro-batch reduces its own rows
  to per-group partial sums and writes them to ``partials/batch_id=<id>``;
  a replayed batch overwrites its own folder, so restarts neither lose nor
  double-count trips.  Readers merge the partials by key; compaction folds
  them into versioned tables so readers skip the folders already folded.

Both keep their progress in a checkpoint folder, so a stopped query resumes
where it left off.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.columns import bucket_label, nearest_bucket


def table_stream(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The files of one Parquet table as a stream, whether ``path`` is a folder or a single file."""
    folder, _, name = path.rstrip("/").rpartition("/")
    files = spark.read.schema(schema).parquet(path).inputFiles()
    if len(files) == 1 and files[0].endswith(f"/{name}"):
        return trip_stream(spark, folder, schema, file_glob=name)
    return trip_stream(spark, path, schema)


def trip_stream(spark: SparkSession, folder: str, schema: str, file_glob: str = "*", files_per_batch: int = 1000) -> DataFrame:
    """Trips arriving as Parquet files in ``folder``, many files per micro-batch."""
    return (
        spark.readStream.schema(schema)
        .option("pathGlobFilter", file_glob)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def start_pickup_counts(
    trips: DataFrame, zones: DataFrame, result_path: str, checkpoint: str, available_now: bool = True, every: str = "1 minute"
) -> StreamingQuery:
    """Keep running pickup counts per zone; each batch publishes a new version under ``result_path``.

    A version counts once it is listed in ``<result_path>-finished``, so
    readers always find a whole one.  A replayed batch that was published
    before is skipped.  Earlier versions stay until the caller removes them.

    With ``available_now`` the query processes what has arrived and stops;
    otherwise it runs a micro-batch ``every`` interval.
    """
    counts = trips.groupBy("pu_location_id").agg(F.count(F.lit(1)).alias("total_trips"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= _newest_version(batch.sparkSession, result_path):
            return
        names = zones.select(F.col("location_id").alias("pu_location_id"), "borough", "zone")
        batch.join(names, "pu_location_id").write.mode("overwrite").parquet(f"{result_path}/version={batch_id}")
        done = batch.sparkSession.createDataFrame([(batch_id,)], "version bigint")
        done.coalesce(1).write.mode("append").parquet(f"{result_path}-finished")

    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    return writer.start()


def _newest_version(spark: SparkSession, result_path: str) -> int:
    """The newest published version of the counts, or -1."""
    try:
        return spark.read.schema("version bigint").parquet(f"{result_path}-finished").agg(F.max("version")).first()[0]
    except AnalysisException:
        return -1


def read_pickup_counts(spark: SparkSession, result_path: str) -> DataFrame:
    """The latest published pickup counts, busiest zone first."""
    newest = f"{result_path}/version={_newest_version(spark, result_path)}"
    return spark.read.parquet(newest).orderBy(F.desc("total_trips"), "pu_location_id")


def start_shareable_partials(
    trips: DataFrame,
    partials_path: str,
    checkpoint: str,
    max_passengers: int = 3,
    slot_seconds: int = 300,
    available_now: bool = True,
    every: str = "1 minute",
) -> StreamingQuery:
    """Reduce each micro-batch of trips to per-(slot, zone) partial sums, idempotently."""

    def store(batch: DataFrame, batch_id: int) -> None:
        partial = (
            batch.where(F.col("passenger_count") < max_passengers)
            .groupBy(nearest_bucket("tpep_pickup_datetime", slot_seconds).alias("slot"), "pu_location_id")
            .agg(F.count(F.lit(1)).alias("total_trips"), F.sum("total_amount").alias("total_amount"))
        )
        partial.write.mode("overwrite").parquet(f"{partials_path}/batch_id={batch_id}")

    writer = trips.writeStream.option("checkpointLocation", checkpoint).foreachBatch(store)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    return writer.start()


_GROUP_KEY = ("slot", "pu_location_id")


def _fold(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*_GROUP_KEY).agg(F.sum("total_trips").alias("total_trips"), F.sum("total_amount").alias("total_amount"))


def _latest_compaction(spark: SparkSession, compacted_root: str | None) -> tuple[DataFrame | None, int]:
    """The newest compacted version and the last batch it covers (-1 if none)."""
    if compacted_root is None:
        return None, -1
    try:
        through = spark.read.parquet(f"{compacted_root}-finished").agg(F.max("through")).first()[0]
    except AnalysisException:
        return None, -1
    return spark.read.parquet(f"{compacted_root}/through={through}"), int(through)


def _pending(spark: SparkSession, partials_path: str, after: int, through: int | None = None) -> DataFrame:
    parts = spark.read.parquet(partials_path).where(F.col("batch_id") > F.lit(after))
    if through is not None:
        parts = parts.where(F.col("batch_id") <= F.lit(through))
    return parts.drop("batch_id")


def compact_shareable_partials(spark: SparkSession, partials_path: str, compacted_root: str, through_batch: int) -> int:
    """Fold the partials of batches up to ``through_batch`` into a new compacted version.

    The new version (``through=<batch>``) is the previous one plus the
    partials after it, reduced by key; older versions and partial folders
    are left in place but are no longer read, since readers prune
    ``batch_id`` and ``through``.  Returns the batch the compaction covers.
    """
    previous, after = _latest_compaction(spark, compacted_root)
    if through_batch <= after:
        return after
    pending = _pending(spark, partials_path, after, through_batch)
    parts = pending if previous is None else previous.unionByName(pending)
    _fold(parts).write.mode("overwrite").parquet(f"{compacted_root}/through={through_batch}")
    # Only a version named here is read, so one that broke off half-way is ignored.
    spark.createDataFrame([(through_batch,)], "through long").write.mode("append").parquet(f"{compacted_root}-finished")
    return through_batch


def merge_shareable_partials(
    spark: SparkSession, partials_path: str, zones: DataFrame, slot_seconds: int = 300, compacted_root: str | None = None
) -> DataFrame:
    """Ride-share groups from the stored partials: one row per (zone, slot).

    With ``compacted_root`` the newest compacted version is read together
    with only the partials written after it.
    """
    previous, after = _latest_compaction(spark, compacted_root)
    pending = _pending(spark, partials_path, after)
    merged = _fold(pending if previous is None else previous.unionByName(pending))
    names = zones.select(F.col("location_id").alias("pu_location_id"), "borough", "zone")
    return merged.join(names, "pu_location_id").select(
        "pu_location_id", "total_trips", "total_amount", bucket_label("slot", slot_seconds).alias("approximate_datetime"), "borough", "zone"
    )


def publish_groups(groups: DataFrame, result_path: str) -> DataFrame:
    """Write the merged groups as the result table (replacing it) and read it back."""
    groups.write.mode("overwrite").parquet(result_path)
    return groups.sparkSession.read.parquet(result_path)

