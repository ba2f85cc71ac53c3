"""Operators on small invented frames, including odd rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from quarry.functions.vectorized import series_aggregate
from quarry.operators.aggregates import latest_per_key, pearson, ranked_top_k
from quarry.operators.joins import array_member_join, nested_pair_join, parent_join, shares_element
from quarry.plans import staff
from quarry.tables import read_table


def test_parts_joined_to_their_assembly(spark):
    # Made up for the test: parts of a bicycle, each named with the assembly it belongs to.
    parts = spark.createDataFrame(
        [("bike", None), ("wheel", "bike"), ("spoke", "wheel"), ("rim", "wheel"), ("bell", "bike"), ("odd screw", "gone")],
        "part string, belongs_to string",
    )
    pairs = parent_join(parts, "part", "belongs_to", ["part"])
    assert {(r.part, r.parent_part) for r in pairs.collect()} == {("wheel", "bike"), ("spoke", "wheel"), ("rim", "wheel"), ("bell", "bike")}


def test_nested_pairs_keep_unmatched_records_null(spark):
    # Made up for the test: buses with the stop they wait at; one stop is empty, one bus is on a road without a stop.
    buses = spark.createDataFrame([("B7", 3), ("B8", 3), ("B9", 40), ("B1", None)], "plate string, at int")
    stops = spark.createDataFrame([(3, None), (5, "Harbour")], "number int, label string")

    def pairs(how: str) -> set:
        joined = nested_pair_join(buses, stops, "at", "number", how, "bus", "stop")
        return {(r.bus and r.bus.plate, r.stop and r.stop.number) for r in joined.collect()}

    waiting = {("B7", 3), ("B8", 3)}
    assert pairs("inner") == waiting
    assert pairs("left") == waiting | {("B9", None), ("B1", None)}
    assert pairs("right") == waiting | {(None, 5)}
    assert pairs("full") == pairs("left") | pairs("right")


def test_array_member_join_equals_theta_join(spark):
    # Repeated elements, an empty array, a NULL array and a dangling element.
    left = spark.createDataFrame([(1, [1, 1, 2]), (2, []), (3, None), (4, [9]), (5, [2])], "id int, arr array<int>")
    right = spark.createDataFrame([(1, "x"), (2, "y"), (2, "y2"), (3, "z")], "k int, v string")
    fast = sorted(tuple(r) for r in array_member_join(left, "arr", right, "k").select("id", "k", "v").collect())
    slow = sorted(
        tuple(r) for r in left.join(right, F.array_contains("arr", F.col("k"))).select("id", "k", "v").collect()
    )
    assert fast == slow
    pairs = left.alias("l").join(left.alias("r"), shares_element("l.arr", "r.arr")).count()
    assert pairs == 5


def test_array_member_full_join_with_and_without_key(spark):
    # Two rows share an array value; one array partly matches.
    left = spark.createDataFrame(
        [(1, [1, 9]), (2, [9]), (3, [9]), (4, None), (5, [])], "id int, arr array<int>"
    )
    right = spark.createDataFrame([(1, "x"), (2, "y")], "k int, v string")
    expected = sorted([(1, 1, "x"), (2, None, None), (3, None, None), (4, None, None), (5, None, None), (None, 2, "y")], key=str)
    from quarry.operators.joins import array_member_full_join

    for key in (None, "id"):
        got = array_member_full_join(left, "arr", right, "k", left_key=key).select("id", "k", "v").collect()
        assert sorted((tuple(r) for r in got), key=str) == expected


def test_row_index_is_dense_and_ordered(spark):
    from quarry.operators.aggregates import with_row_index

    df = spark.range(0, 1000, numPartitions=7).withColumn("v", F.col("id") * 3)
    got = [(r.id, r.row_index) for r in with_row_index(df).collect()]
    assert sorted(got) == [(i, i) for i in range(1000)]


def test_row_index_after_a_shuffle(spark):
    from quarry.operators.aggregates import with_row_index

    df = spark.range(0, 500, numPartitions=5).groupBy((F.col("id") % 97).alias("k")).agg(F.count(F.lit(1)).alias("n"))
    got = sorted(r.row_index for r in with_row_index(df, checkpoint_input=True).collect())
    assert got == list(range(97))


def test_nested_pairs_null_side(spark):
    left = spark.createDataFrame([(1, "a"), (2, "b")], "k int, x string")
    right = spark.createDataFrame([(1, "r")], "k int, y string")
    rows = {r.left.k: r.right for r in nested_pair_join(left, right, "k", "k").collect()}
    assert rows[2] is None and rows[1].y == "r"


def test_latest_per_key_drops_null_keys(spark):
    df = spark.createDataFrame([(None, 5), (1, None), (1, 3), (1, 3), (2, 1)], "k int, d int")
    assert sorted(tuple(r) for r in latest_per_key(df, ["k"], "d").collect()) == [(1, 3), (1, 3), (2, 1)]


def test_pearson_policies(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, None), (4.0, 8.1)], "x double, y double")
    row = df.agg(pearson("x", "y", "skip").alias("s"), pearson("x", "y", "zero").alias("z"), F.corr("x", "y").alias("c")).first()
    assert abs(row.s - row.c) < 1e-12 and row.z < row.s


def test_ranked_top_k_is_total(spark):
    df = spark.createDataFrame([(i % 3, i) for i in range(10)], "a int, b int")
    got = [(r["rank"], r.a, r.b) for r in ranked_top_k(df, 4, [F.desc("a"), F.asc("b")]).orderBy("rank").collect()]
    assert got == [(1, 2, 2), (2, 2, 5), (3, 2, 8), (4, 1, 1)]


def test_series_aggregate(spark):
    spread = series_aggregate(lambda s: float(s.max() - s.min()), "double")
    df = spark.createDataFrame([(1, 1.0), (1, 4.0), (2, 2.0)], "k int, v double")
    got = {r.k: r.spread for r in df.groupBy("k").agg(spread("v").alias("spread")).collect()}
    assert got == {1: 3.0, 2: 0.0}
