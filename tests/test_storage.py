"""Layouts, formats, catalog tables and streams: write, read back, check the laws."""

from __future__ import annotations

import math
import os
from functools import reduce
from glob import glob

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.queries import storage as q
from quarry.queries import trips as trip_queries
from quarry.scratch import fresh_path, remove_fresh, shared_folder
from quarry.sources import layout
from quarry.streaming import trips as streams
from quarry.tables import TAXI_TRIPS_SCHEMA, read_table
from tests.oracle import assert_matches_sql, duck_rows


def _count(base, table):
    return duck_rows(f"SELECT count(*) FROM {table}", base)[1][0][0]


def test_even_files(spark, small):
    row = q.trips_even_files(spark, small).first()
    assert row.files == 8 and row.rows == _count(small, "taxi_trips") and row.largest_share <= 0.2


def test_even_files_fingerprint_matches_source(spark, odd):
    t = read_table(spark, odd, "taxi_trips")
    out = fresh_path(spark, "even")
    assert layout.write_even_files(t, out, 4) == layout.fingerprint(t) == layout.fingerprint(spark.read.parquet(out))
    assert layout.fingerprint(t.limit(10)) != layout.fingerprint(t.limit(11))


def test_even_files_need_no_shuffle(spark):
    """Rows are dealt out evenly from uneven partitions, without a shuffle of whole rows or leftovers."""
    sizes = [1, 0, 999, 40, 7]
    rows = reduce(DataFrame.union, [spark.range(n).select("id", F.lit(None).cast("string").alias("none")).coalesce(1) for n in sizes])
    before = spark.sparkContext.statusTracker()
    out = fresh_path(spark, "even-uneven")
    spark.sparkContext.setJobGroup("even files", "test")
    written = layout.write_even_files(rows, out, 8)
    stages = [len(before.getJobInfo(j).stageIds) for j in before.getJobIdsForGroup("even files")]
    spark.sparkContext.setJobGroup("", "")
    assert stages and set(stages) == {1}
    counts = [r.rows for r in layout.file_row_counts(spark, out).collect()]
    assert len(counts) == 8 and sum(counts) == sum(sizes) and max(counts) - min(counts) <= len(sizes)
    assert written == layout.fingerprint(rows) == layout.fingerprint(spark.read.parquet(out))
    assert not glob(f"{shared_folder(spark)}/quarry/even-parts-*".removeprefix("file:"))


def test_compact_files(spark, small):
    row = q.trips_compact_files(spark, small).first()
    assert 1 <= row.files <= 2 and row.rows == _count(small, "taxi_trips")


def test_compact_files_read_little(spark, small, monkeypatch):
    """What the writing tasks read is well under the table's own size, and every row comes back."""
    trips = read_table(spark, small, "taxi_trips")
    read = []

    def measured(session, folder):
        read.append(sum(map(os.path.getsize, glob(f"{folder.removeprefix('file:')}/*.parquet"))))
        remove_fresh(session, folder)

    monkeypatch.setattr(layout, "remove_fresh", measured)
    out = fresh_path(spark, "compact-little")
    layout.write_compacted(trips, out, 2)
    assert len(read) == 1 and 0 < read[0] < 0.75 * os.path.getsize(f"{small}/taxi_trips.parquet")
    assert layout.fingerprint(spark.read.parquet(out)) == layout.fingerprint(trips)


def test_compact_files_keep_times_and_partitions(spark):
    """Nulls, microseconds, early dates and hours that a time zone skips survive; partitions stay whole."""
    moments = ["2017-03-12 02:30:15.000001", None, "0001-01-01 00:00:00", "1969-12-31 23:59:59.999999", "9999-12-31 23:59:59"]
    rows = [(a, b) for a in moments for b in moments]
    times = spark.createDataFrame(rows, "a string, b string").select(
        F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b.c"), F.col("b").alias("text")
    )
    out = fresh_path(spark, "compact-times")
    layout.write_compacted(times, out, 2)
    stored = spark.read.parquet(out)
    assert stored.dtypes == times.dtypes
    assert sorted(map(str, stored.collect())) == sorted(map(str, times.collect()))
    layout.write_compacted(spark.range(0, 100, numPartitions=5).withColumn("task", F.spark_partition_id()), out, 2)
    tasks = spark.read.parquet(out).groupBy("task").agg(F.count_distinct(F.col("_metadata.file_path")).alias("files"))
    assert sorted(tuple(r) for r in tasks.collect()) == [(i, 1) for i in range(5)]
    assert layout.file_summary(spark, out).first().files == 2


def test_single_file_export(spark, odd):
    df = q.trips_single_file_export(spark, odd)
    assert df.schema == read_table(spark, odd, "taxi_trips").schema
    expected = read_table(spark, odd, "taxi_trips").where("trip_distance >= 30")
    assert df.exceptAll(expected).count() == 0 and expected.exceptAll(df).count() == 0
    assert_matches_sql(df, q.LONG_TRIPS_SQL, odd)


def test_target_size_write_law(spark, odd):
    row = q.trips_target_size_write(spark, odd).first()
    expected = duck_rows(
        "SELECT count(*) FROM taxi_trips WHERE tpep_dropoff_datetime < tpep_pickup_datetime OR trip_distance = 0", odd
    )[1][0][0]
    assert row.rows == expected and row.largest_file <= 100_000 and 1 <= row.files <= math.ceil(row.rows / 100_000) + 1


def test_record_budget_is_tight(spark):
    """Many input partitions, a small budget: files never exceed ceil(rows / budget)."""
    df = spark.range(0, 10_007, numPartitions=13).withColumn("x", F.col("id") * 2)
    out = fresh_path(spark, "budget")
    layout.write_record_budget(df, out, 1_000)
    row = layout.file_summary(spark, out).first()
    assert row.rows == 10_007 and row.largest_file <= 1_000 and row.files == 11
    assert layout.fingerprint(spark.read.parquet(out)) == layout.fingerprint(df)


def test_daily_partitioned_write(spark, odd):
    df = q.trips_daily_partitioned_write(spark, odd)
    assert_matches_sql(
        df, "SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_day, count(*) AS rows FROM taxi_trips GROUP BY 1", odd
    )


def test_compressed_roundtrip(spark, small):
    rows = {r.codec: (r.rows, r.same) for r in q.compressed_roundtrip(spark, small).collect()}
    assert rows == {c: (265, True) for c in ("bzip2", "gzip", "lz4", "snappy", "deflate")}
    assert_matches_sql(q.compressed_roundtrip(spark, small), q.CODEC_ROUNDTRIP_SQL, small)


def test_save_modes(spark, small):
    rows = {r.mode: (r.rows, r.failed) for r in q.save_modes(spark, small).collect()}
    assert rows == {"overwrite": (10, False), "append": (20, False), "ignore": (10, False), "error": (10, True)}
    assert_matches_sql(q.save_modes(spark, small), q.SAVE_MODES_SQL, small)


def test_zone_names_roundtrip(spark, odd):
    assert_matches_sql(q.zone_names_text_roundtrip(spark, odd), q.ZONE_NAMES_SQL, odd)


def test_prices_text_roundtrip(spark, odd):
    assert_matches_sql(q.prices_text_export(spark, odd), q.PRICES_TEXT_SQL, odd)


def test_table_describe(spark, small):
    got = {r.col_name: r.data_type for r in q.films_table_describe(spark, small).collect()}
    assert got["title"] == "string" and got["us_gross"] == "bigint" and got["imdb_rating"] == "double" and len(got) == 16


def test_cohort_table(spark, odd):
    assert_matches_sql(q.staff_cohort_table(spark, odd), q.COHORT_TABLE_SQL, odd)


def test_zone_stream_equals_batch(spark, odd):
    assert_matches_sql(q.trips_by_zone_stream(spark, odd), trip_queries.PICKUPS_BY_ZONE_SQL, odd, ["total_trips", "pu_location_id"])


def test_rideshare_stream_equals_batch(spark, odd):
    assert_matches_sql(q.rideshare_groups_stream(spark, odd), trip_queries.SHAREABLE_GROUPS_SQL, odd)


def test_streams_restart_without_loss(spark, small):
    """Trips arrive as three files; the query stops after the first and resumes."""
    trips = read_table(spark, small, "taxi_trips")
    landing = fresh_path(spark, "landing")
    parts = trips.randomSplit([1.0, 1.0, 1.0], seed=7)
    work = fresh_path(spark, "restart")
    zones = read_table(spark, small, "taxi_zones")
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(landing)
        source = streams.trip_stream(spark, landing, TAXI_TRIPS_SCHEMA, file_glob="*.parquet")
        streams.start_pickup_counts(source, zones, f"{work}/counts", f"{work}/ck-counts").awaitTermination()
        streams.start_shareable_partials(source, f"{work}/partials", f"{work}/ck-groups").awaitTermination()
    counts = streams.read_pickup_counts(spark, f"{work}/counts")
    assert_matches_sql(counts, trip_queries.PICKUPS_BY_ZONE_SQL, small, ["total_trips", "pu_location_id"])
    groups = streams.merge_shareable_partials(spark, f"{work}/partials", zones)
    assert_matches_sql(groups, trip_queries.SHAREABLE_GROUPS_SQL, small)
    assert len(os.listdir(f"{work}/partials".removeprefix("file:"))) >= 3


def test_compaction_keeps_groups_whole(spark, small):
    trips = read_table(spark, small, "taxi_trips")
    zones = read_table(spark, small, "taxi_zones")
    landing = fresh_path(spark, "landing-compact")
    work = fresh_path(spark, "compact")
    for part in trips.randomSplit([1.0, 1.0, 1.0, 1.0], seed=11):
        part.coalesce(1).write.mode("append").parquet(landing)
    source = streams.trip_stream(spark, landing, TAXI_TRIPS_SCHEMA, file_glob="*.parquet")
    streams.start_shareable_partials(source, f"{work}/partials", f"{work}/ck").awaitTermination()
    assert streams.compact_shareable_partials(spark, f"{work}/partials", f"{work}/compacted", 1) == 1
    assert streams.compact_shareable_partials(spark, f"{work}/partials", f"{work}/compacted", 2) == 2
    assert streams.compact_shareable_partials(spark, f"{work}/partials", f"{work}/compacted", 1) == 2
    merged = streams.merge_shareable_partials(spark, f"{work}/partials", zones, compacted_root=f"{work}/compacted")
    assert_matches_sql(merged, trip_queries.SHAREABLE_GROUPS_SQL, small)
    plain = streams.merge_shareable_partials(spark, f"{work}/partials", zones)
    assert_matches_sql(plain, trip_queries.SHAREABLE_GROUPS_SQL, small)


def test_streams_of_a_table_in_several_files(spark, small, tmp_path):
    for name in ("taxi_trips", "taxi_zones"):
        read_table(spark, small, name).repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    base = str(tmp_path)
    batch = {tuple(r) for r in trip_queries.trips_by_zone(spark, base).collect()}
    assert {tuple(r) for r in q.trips_by_zone_stream(spark, base).collect()} == batch


def test_delimited_copy_keeps_spaces(spark, tmp_path):
    from quarry.sources.layout import write_single_file

    rows = [("Comedy ",), (" a",), ("b",)]
    write_single_file(spark.createDataFrame(rows, "genre string"), str(tmp_path / "out"))
    assert sorted(tuple(r) for r in spark.read.schema("genre string").csv(str(tmp_path / "out")).collect()) == sorted(rows)
