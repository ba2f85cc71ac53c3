"""Forecasts, the balance of trip ends and fare outliers, also over trips made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators.aggregates import group_quantiles
from quarry.plans import demand
from quarry.queries import trips as q
from quarry.tables import read_table
from tests.oracle import assert_matches_sql, duck_rows

FIRST = dt.date(2018, 1, 25)
TRIP = "pu_location_id int, tpep_pickup_datetime timestamp_ntz"


@pytest.mark.parametrize("query,sql", [(q.trips_zone_balance, q.ZONE_BALANCE_SQL), (q.trips_fare_outliers_by_zone, q.FARE_OUTLIERS_SQL)])
@pytest.mark.parametrize("which", ["medium", "odd"])
def test_matches_sql(spark, request, which, query, sql):
    base = request.getfixturevalue(which)
    assert_matches_sql(query(spark, base), sql, base)


@pytest.mark.parametrize("which", ["small", "medium", "odd"])
def test_forecast_beats_the_hourly_mean(spark, request, which):
    base = request.getfixturevalue(which)
    sql = "SELECT pu_location_id, {} AS at, count(*) FROM taxi_trips WHERE tpep_pickup_datetime >= '{}' AND tpep_pickup_datetime < '{}' GROUP BY 1, 2"
    before = duck_rows(sql.format("hour(tpep_pickup_datetime)", "2018-01-01", "2018-01-25"), base)[1]
    after = duck_rows(sql.format("date_trunc('hour', tpep_pickup_datetime)", "2018-01-25", "2018-02-01"), base)[1]
    mean, actual = {r[:2]: r[2] / 24 for r in before}, {r[:2]: r[2] for r in after}
    rows = q.trips_demand_forecast(spark, base).collect()
    assert len({(r.location_id, r.pickup_hour) for r in rows}) == len(rows) == 265 * 7 * 24
    assert all(r.forecast >= 0 and r.pickups == actual.get((r.location_id, r.pickup_hour), 0) for r in rows)
    plain = sum((mean.get((r.location_id, r.pickup_hour.hour), 0) - r.pickups) ** 2 for r in rows)
    assert sum((r.forecast - r.pickups) ** 2 for r in rows) <= plain


def test_later_trips_never_change_the_forecast(spark, odd):
    trips, zones = read_table(spark, odd, "taxi_trips"), read_table(spark, odd, "taxi_zones")
    past = trips.where(F.col("tpep_pickup_datetime") < F.lit(FIRST))
    later = trips.withColumn("tpep_pickup_datetime", F.lit(dt.datetime(2018, 1, 26, 5)).cast("timestamp_ntz"))
    want = {tuple(r)[:3] for r in demand.forecast_pickups(trips, zones, FIRST).collect()}
    for changed in (past, past.unionByName(later)):
        assert {tuple(r)[:3] for r in demand.forecast_pickups(changed, zones, FIRST).collect()} == want


def test_forecast_learns_what_chance_does_not_explain(spark):
    """Made up for the test: one zone busy only at 8, one only at 20, both twice as busy on Saturdays; one zone idle."""
    rows = []
    for day in (FIRST - dt.timedelta(d) for d in range(1, 29)):
        for zone, hour in ((1, 8), (2, 20)):
            rows += [(zone, dt.datetime(day.year, day.month, day.day, hour, 30))] * (200 if day.weekday() == 5 else 100)
    zones = spark.createDataFrame([(1,), (2,), (3,)], "location_id int")
    got = {(r.location_id, r.pickup_hour): r.forecast for r in demand.forecast_pickups(spark.createDataFrame(rows, TRIP), zones, FIRST, 28).collect()}
    assert got[1, dt.datetime(2018, 1, 25, 8)] == pytest.approx(100, rel=0.05)
    assert got[1, dt.datetime(2018, 1, 27, 8)] == pytest.approx(200, rel=0.05)
    assert got[1, dt.datetime(2018, 1, 25, 20)] < 5 and got[3, dt.datetime(2018, 1, 25, 8)] == 0
    nothing = demand.forecast_pickups(spark.createDataFrame([], TRIP), zones, FIRST).agg(F.count("forecast"), F.max("forecast")).first()
    assert tuple(nothing) == (3 * 168, 0)


def test_balance_keeps_idle_zones_and_loose_ends(spark):
    at = dt.datetime(2018, 1, 1, 9, 59), dt.datetime(2018, 1, 1, 10, 1)
    # Made up for the test: zone 9 isn't in the lookup, and zone 3 is idle.
    trips = spark.createDataFrame([(1, *at, 2), (1, *at, 9), (9, *at, 1)], "pu_location_id int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, do_location_id int")
    zones = spark.createDataFrame([(1, "B", "x"), (2, "B", "x"), (3, "B", None)], "location_id int, borough string, zone string")
    got = sorted((tuple(r) for r in demand.zone_balance(trips, zones).collect()), key=str)
    assert got == [(1, "B", "x", 10, 0, 1, 1), (1, "B", "x", 9, 2, 0, -2), (2, "B", "x", 10, 0, 1, 1), (3, "B", None, None, 0, 0, 0)]


def test_quantiles_of_keys_of_all_sizes(spark):
    """Made up for the test: one key with most rows and many ties, small keys, nulls."""
    rng = random.Random(4)
    values = {"hot": [round(rng.gauss(0, 3), 1) for _ in range(20_000)], "one": [5.0], "two": [1.0, 2.0], "same": [7.0] * 50, "few": [3.0, 1.0, 2.0, 9.0]}
    rows = [(k, v) for k, vs in values.items() for v in vs] + [("hot", None), ("empty", None), (None, 1.0), (None, 2.0)]
    wanted = {"low": 0.25, "mid": 0.5, "top": 1.0}
    got = {r.k: tuple(r)[1:] for r in group_quantiles(spark.createDataFrame(rows, "k string, v double").repartition(5), "k", "v", wanted).collect()}
    assert got.keys() - {None} == values.keys()
    for key, vs in values.items():
        assert got[key] == pytest.approx(tuple(np.quantile(vs, list(wanted.values()))))
