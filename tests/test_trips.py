"""Trip analyses against DuckDB statements over the same Parquet files."""

from __future__ import annotations

import pytest

from quarry.queries import trips as q
from tests.oracle import assert_matches_sql, duck_rows

CASES = [
    (q.trips_by_zone, q.PICKUPS_BY_ZONE_SQL, ["total_trips", "pu_location_id"]),
    (q.trips_by_borough, q.PICKUPS_BY_BOROUGH_SQL, ["total_trips", "borough"]),
    (q.trips_peak_hours, q.PICKUPS_BY_HOUR_SQL, ["total_trips", "hour_of_day"]),
    (q.trips_distance_stats, q.DISTANCE_PROFILE_SQL, None),
    (q.trips_by_length, q.TRIPS_BY_LENGTH_SQL, None),
    (q.trips_peak_hours_by_length, q.PICKUPS_BY_HOUR_AND_LENGTH_SQL, ["total_trips"]),
    (q.trips_popular_routes_long, q.LONG_ROUTES_SQL, ["total_trips"]),
    (q.trips_popular_routes_short, q.SHORT_ROUTES_SQL, ["total_trips"]),
    (q.trips_rate_codes, q.RATE_CODES_SQL, ["total_trips"]),
    (q.trips_rate_codes_daily, q.RATE_CODES_BY_DAY_SQL, ["pickup_day"]),
    (q.trips_shareable, q.SHAREABLE_COUNTS_SQL, None),
    (q.payment_type_labels, q.PAYMENT_TYPES_SQL, None),
    (q.history_trips_by_year, q.HISTORY_BY_YEAR_SQL, None),
    (q.trips_distinct_rows, q.DISTINCT_TRIPS_SQL, None),
    (q.trips_speed_struct, q.TRIP_METRICS_SQL, None),
    (q.rideshare_groups, q.SHAREABLE_GROUPS_SQL, None),
    (q.rideshare_group_impact, q.GROUP_IMPACT_SQL, None),
    (q.rideshare_total_impact, q.TOTAL_IMPACT_SQL, None),
    (q.trips_zone_fare_median, q.ZONE_FARE_MEDIAN_SQL, None),
    (q.trips_fare_per_mile, q.FARE_PER_MILE_SQL, None),
    (q.trips_batch_clean, q.BATCH_CLEAN_SQL, None),
    (q.trips_payment_by_length, q.PAYMENT_BY_LENGTH_SQL, None),
    (q.trips_payment_daily, q.PAYMENT_BY_DAY_SQL, ["pickup_day", "payment_type"]),
    (q.trips_top_dropoff_zones, q.TOP_DROPOFF_ZONES_SQL, None),
    (q.history_trips_by_payment, q.HISTORY_BY_PAYMENT_SQL, None),
    (q.trips_tip_share_by_payment, q.TIP_SHARE_SQL, None),
]


@pytest.mark.parametrize("query,sql,order", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["medium", "odd"])
def test_matches_sql(spark, request, which, query, sql, order):
    base = request.getfixturevalue(which)
    assert_matches_sql(query(spark, base), sql, base, order)


def test_total_impact_closed_form(spark, medium):
    """The model is linear: total = n * (0.009 * mean_fare - 0.005)."""
    total = q.rideshare_total_impact(spark, medium).first()["total"]
    _, rows = duck_rows(
        """SELECT count(*) FILTER (WHERE t.passenger_count < 3 AND z.location_id IS NOT NULL),
                  (SELECT avg(total_amount) FROM taxi_trips)
           FROM taxi_trips t LEFT JOIN taxi_zones z ON t.pu_location_id = z.location_id""",
        medium,
    )
    n, fare = rows[0]
    assert total == pytest.approx(n * (0.009 * fare - 0.005), rel=1e-9)


@pytest.mark.parametrize("which", ["small", "medium", "odd"])
def test_approx_routes_within_error(spark, request, which):
    base = request.getfixturevalue(which)
    got = {r[0]: r[1] for r in q.trips_approx_distinct_routes(spark, base).collect()}
    _, exact = duck_rows(
        "SELECT pu_location_id, count(DISTINCT do_location_id) FROM taxi_trips GROUP BY 1", base
    )
    assert set(got) == {r[0] for r in exact}
    for zone, n in exact:
        tolerance = 2 if n < 40 else 0.15 * n
        assert abs(got[zone] - n) <= tolerance


def test_speed_struct(spark, odd):
    df = q.trips_speed_struct(spark, odd)
    assert df.schema.simpleString() == (
        "struct<tpep_pickup_datetime:timestamp_ntz,pu_location_id:int,"
        "metrics:struct<duration_min:double,speed_mph:double>>"
    )
    _, rows = duck_rows(
        """SELECT count(*) FILTER (WHERE tpep_dropoff_datetime <= tpep_pickup_datetime) FROM taxi_trips""", odd
    )
    assert df.where("metrics.speed_mph IS NULL AND metrics.duration_min <= 0").count() == rows[0][0]
