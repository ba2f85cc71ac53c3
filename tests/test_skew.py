"""A key holding a third of the rows: hot keys are split or pre-aggregated."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.plans import trips
from quarry.scratch import fresh_path
from quarry.sources import layout


@pytest.fixture()
def small_partitions(spark):
    """Make adaptive execution treat kilobytes as it treats large partitions."""
    keys = ("spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.adaptive.coalescePartitions.minPartitionSize")
    old = {k: spark.conf.get(k, None) for k in keys}
    spark.conf.set(keys[0], "16k")
    spark.conf.set(keys[1], "1k")
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def _skewed_trips(spark, n=60_000):
    # Made-up trips: a third of them on 2018-01-05 in zone 161, the rest spread out.
    hot = F.expr("TIMESTAMP_NTZ'2018-01-05 08:00:00'")
    spread = F.expr("TIMESTAMP_NTZ'2018-01-01 00:00:00'") + F.make_dt_interval(days=(F.col("id") % 28).cast("int"))
    rows = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit(161)).otherwise((F.col("id") % 200).cast("int")).alias("pu_location_id"),
        F.when(F.col("id") % 3 == 0, hot).otherwise(spread).alias("tpep_pickup_datetime"),
        (F.col("id") % 97 / 10.0).alias("total_amount"),
    )
    return rows


def test_hot_day_is_split_over_several_files(spark, small_partitions):
    df = _skewed_trips(spark).withColumn("pickup_day", F.to_date("tpep_pickup_datetime"))
    out = fresh_path(spark, "skewed-days")
    layout.write_by_key(df, out, ["pickup_day"])
    files = layout.file_row_counts(spark, out).withColumn("day", F.regexp_extract("file", r"pickup_day=([0-9-]+)", 1))
    per_day = {r.day: r.n for r in files.groupBy("day").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert per_day["2018-01-05"] > 1
    back = spark.read.parquet(out)
    hot_rows = df.where("pickup_day = DATE '2018-01-05'").count()
    assert hot_rows > 20_000
    assert back.count() == 60_000 and back.where("pickup_day = DATE '2018-01-05'").count() == hot_rows


def test_hot_zone_is_pre_aggregated(spark):
    df = _skewed_trips(spark)
    zones = spark.createDataFrame([(161, "Manhattan", "Midtown")] + [(i, "X", f"z{i}") for i in range(200) if i != 161], "location_id int, borough string, zone string")
    result = trips.pickups_by_zone(df, zones)
    got = {r.pu_location_id: r.total_trips for r in result.collect()}
    assert got[161] == df.where("pu_location_id = 161").count() > 20_000
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan
