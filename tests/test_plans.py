"""Physical plans: pushdown, pruning, and no quadratic or row-at-a-time operators."""

from __future__ import annotations

import contextlib
import inspect
import io

import pytest

from quarry.queries import catalogue, films, staff, storage, trips
from quarry.scratch import fresh_path
from quarry.sources import layout
from quarry.tables import read_table

MODULES = (trips, staff, films, catalogue)
LAZY_QUERIES = [
    fn
    for module in MODULES
    for name, fn in inspect.getmembers(module, inspect.isfunction)
    if fn.__module__ == module.__name__ and not name.startswith("_")
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("query", LAZY_QUERIES, ids=[q.__name__ for q in LAZY_QUERIES])
def test_no_quadratic_or_row_python(spark, small, query):
    plan = plan_text(query(spark, small))
    for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert banned not in plan, banned


def test_projection_pruned_to_used_column(spark, small):
    plan = plan_text(trips.trips_by_zone(spark, small))
    assert "ReadSchema: struct<pu_location_id:int>" in plan


def test_filters_pushed_to_scan(spark, small):
    plan = plan_text(films.films_well_rated(spark, small))
    assert "EqualTo(major_genre,Comedy)" in plan and "GreaterThan(imdb_rating,6.0)" in plan
    plan = plan_text(staff.staff_hired_between(spark, small))
    assert "ReadSchema: struct<hire_date:date>" in plan


def test_partition_pruning_on_day_folders(spark, small):
    out = fresh_path(spark, "days")
    t = read_table(spark, small, "taxi_trips")
    from pyspark.sql import functions as F

    layout.write_by_key(t.withColumn("pickup_day", F.to_date("tpep_pickup_datetime")), out, ["pickup_day"])
    one_day = spark.read.parquet(out).where("pickup_day = DATE '2018-01-15'")
    assert "PartitionFilters: [isnotnull(pickup_day" in plan_text(one_day)
    assert one_day.count() == t.where(F.to_date("tpep_pickup_datetime") == F.lit("2018-01-15").cast("date")).count()


def test_aggregates_are_partial_before_shuffle(spark, small):
    plan = plan_text(trips.rideshare_groups(spark, small))
    assert "partial_count" in plan and "partial_sum" in plan


def test_single_file_export_selection_stays_parallel(spark, small):
    from pyspark.sql import functions as F

    df = read_table(spark, small, "taxi_trips").where(F.col("trip_distance") >= 30).repartition(1)
    plan = plan_text(df)
    assert "SinglePartition" in plan and "PushedFilters: [IsNotNull(trip_distance), GreaterThanOrEqual(trip_distance,30.0)]" in plan


def test_storage_queries_are_rerunnable(spark, small):
    first = storage.save_modes(spark, small).collect()
    second = storage.save_modes(spark, small).collect()
    assert sorted(first) == sorted(second)
