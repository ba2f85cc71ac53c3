"""Caller-supplied vectorised functions give the same rows as brute force."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from quarry.functions.vectorized import apply_per_group, iterator_udf, over_arrays, weighted_median
from quarry.plans import trip_functions as tf
from quarry.plans import trips
from quarry.tables import read_table
from tests.oracle import assert_matches_sql


def test_fare_per_mile(spark, odd):
    df = tf.fare_per_mile(read_table(spark, odd, "taxi_trips"))
    assert_matches_sql(
        df,
        """SELECT pu_location_id, fare_amount, trip_distance,
                  CASE WHEN trip_distance <> 0 THEN fare_amount / trip_distance END AS fare_per_mile
           FROM taxi_trips""",
        odd,
    )


def test_batch_clean_equals_filter(spark, odd):
    t = read_table(spark, odd, "taxi_trips")
    got = tf.clean_batches(t)
    assert got.schema == t.schema
    expected = t.where(trips.plausible_trip())
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_zone_median_matches_sql(spark, odd, medium):
    for base in (odd, medium):
        df = tf.zone_fare_median(read_table(spark, base, "taxi_trips"))
        assert_matches_sql(
            df,
            "SELECT pu_location_id, count(*) AS trips, median(total_amount) AS median_total FROM taxi_trips GROUP BY 1",
            base,
        )


@pytest.mark.parametrize(
    "values,counts,expected",
    [([3.0], [1], 3.0), ([1.0, 2.0], [1, 1], 1.5), ([5.0, 1.0, 2.0], [1, 3, 1], 1.0), ([1.0, 9.0], [2, 2], 5.0), ([], [], None)],
)
def testweighted_median(values, counts, expected):
    import numpy as np

    assert weighted_median(np.array(values), np.array(counts, dtype="int64")) == expected


def test_struct_udf_equals_columns(spark, odd):
    t = read_table(spark, odd, "taxi_trips")
    a = tf.trip_metrics_pandas(t)
    b = trips.trip_metrics(t)
    assert a.schema.simpleString() == b.schema.simpleString()
    diff = a.exceptAll(b)
    assert diff.count() == 0


def test_slot_summaries_brute_force(spark, small):
    t = read_table(spark, small, "taxi_trips")
    got = {(r.pu_location_id, r.slot): (r.trips, r.pairs, r.median_fare) for r in tf.slot_summaries(t).collect()}
    pdf = t.select(
        "pu_location_id", "tpep_pickup_datetime", "total_amount", (F.unix_timestamp("tpep_pickup_datetime")).alias("s")
    ).toPandas()
    pdf["slot"] = (pdf["s"] / 300.0 + 0.5).apply(lambda x: int(x // 1))
    expected = {
        k: (len(g), len(g) // 2, float(g["total_amount"].median())) for k, g in pdf.groupby(["pu_location_id", "slot"])
    }
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert got[k][:2] == v[:2] and got[k][2] == pytest.approx(v[2])


def test_one_very_large_group(spark):
    # Made up for the test: all trips start in one zone within one slot.
    start = F.expr("timestamp_ntz'2018-01-05 08:00:10'")
    trips = spark.range(300_000).select(F.lit(1).alias("pu_location_id"), start.alias("tpep_pickup_datetime"), (F.col("id") % 5).cast("double").alias("total_amount"))
    (row,) = tf.slot_summaries(trips).collect()
    assert (row.trips, row.pairs, row.median_fare) == (300_000, 150_000, 2.0)


def test_groups_as_arrays(spark):
    """A function over arrays gets every group whole, also one without a key and those that span batches."""
    # Made up for the test: 40,000 groups of one row, one group of 30,000 and one of 25,000 without a key.
    rows = spark.range(95_000).select(
        F.when(F.col("id") < 40_000, F.col("id")).when(F.col("id") < 70_000, F.lit(-1)).alias("k"), F.lit(2).alias("n")
    )

    @over_arrays
    def tally(group):
        yield None if pd.isna(group["k"][0]) else int(group["k"][0]), int(group["n"].sum())

    got = apply_per_group(rows, ["k"], tally, "k long, total long").collect()
    totals = dict(map(tuple, got))
    assert len(got) == len(totals) == 40_002
    assert totals.pop(-1) == 60_000 and totals.pop(None) == 50_000 and set(totals.values()) == {2}


def test_slots_reach_python_in_batches(spark, small, capsys):
    """One exchange with Python per slot would take minutes for a few hundred thousand slots."""
    tf.slot_summaries(read_table(spark, small, "taxi_trips")).explain()
    plan = capsys.readouterr().out
    assert "MapInPandas" in plan and "FlatMapGroupsInPandas" not in plan


def test_slot_summaries_take_a_dataframe_function(spark, small):
    def count(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"trips": [int(pdf["trips"].sum())]})

    trips = read_table(spark, small, "taxi_trips")
    assert tf.slot_summaries(trips, count, "trips long").agg(F.sum("trips")).first()[0] == trips.count()


def test_series_and_setup_forms(spark):
    df = spark.createDataFrame([(1.0, 2.0), (3.0, 0.0), (None, 1.0)], "a double, b double")
    def twice(s: pd.Series) -> pd.Series:
        return s * 2

    double = F.pandas_udf(twice, "double")
    def with_offset(batch, state):
        a, b = batch
        return a + b + state

    shifted = iterator_udf(with_offset, "double", setup=lambda: 100.0)
    rows = df.select(double("a").alias("d"), shifted("a", "b").alias("s")).collect()
    assert [(r.d, r.s) for r in rows] == [(2.0, 103.0), (6.0, 103.0), (None, None)]


def test_map_batches_handles_nullable_ints(spark):
    df = spark.createDataFrame([(1, dt.datetime(2018, 1, 1)), (None, dt.datetime(2018, 1, 2))], "n int, ts timestamp_ntz")
    from quarry.functions.vectorized import map_batches

    out = map_batches(df, lambda pdf: pdf).collect()
    assert [(r.n, r.ts) for r in out] == [(1, dt.datetime(2018, 1, 1)), (None, dt.datetime(2018, 1, 2))]
