"""Named trip and ride-sharing queries over a folder of Parquet tables.

Each query takes ``(spark, base)``, where ``base`` is the folder holding
``taxi_trips.parquet`` and ``taxi_zones.parquet``.  Where a query's result can
be stated in SQL, the statement sits beside it as ``*_SQL``; the test suite
runs it on DuckDB over the same files and compares.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans import demand, rideshare, trip_functions, trips
from quarry.tables import read_table


def _trips(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "taxi_trips")


def _zones(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "taxi_zones")


def trips_by_zone(spark: SparkSession, base: str) -> DataFrame:
    """Pickups per pickup zone with the zone's name and borough."""
    return trips.pickups_by_zone(_trips(spark, base), _zones(spark, base))


PICKUPS_BY_ZONE_SQL = """
SELECT t.pu_location_id, count(*) AS total_trips, z.borough, z.zone
FROM taxi_trips t JOIN taxi_zones z ON t.pu_location_id = z.location_id
GROUP BY t.pu_location_id, z.borough, z.zone
ORDER BY total_trips DESC, t.pu_location_id
"""


def trips_by_borough(spark: SparkSession, base: str) -> DataFrame:
    """Total pickups per borough."""
    return trips.pickups_by_borough(_trips(spark, base), _zones(spark, base))


PICKUPS_BY_BOROUGH_SQL = """
SELECT z.borough, count(*) AS total_trips
FROM taxi_trips t JOIN taxi_zones z ON t.pu_location_id = z.location_id
GROUP BY z.borough ORDER BY total_trips DESC, z.borough
"""


def trips_peak_hours(spark: SparkSession, base: str) -> DataFrame:
    """Trips per hour of day."""
    return trips.pickups_by_hour(_trips(spark, base))


PICKUPS_BY_HOUR_SQL = """
SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour_of_day, count(*) AS total_trips
FROM taxi_trips GROUP BY 1 ORDER BY total_trips DESC, hour_of_day
"""


def trips_distance_stats(spark: SparkSession, base: str) -> DataFrame:
    """Count, mean, sample spread and extremes of trip distance."""
    return trips.distance_profile(_trips(spark, base))


DISTANCE_PROFILE_SQL = """
SELECT count(*) AS count, CAST(30 AS INTEGER) AS threshold, avg(trip_distance) AS mean,
       stddev_samp(trip_distance) AS stddev, min(trip_distance) AS min, max(trip_distance) AS max
FROM taxi_trips
"""


def trips_by_length(spark: SparkSession, base: str) -> DataFrame:
    """Long against short trips."""
    return trips.trips_by_length(_trips(spark, base))


TRIPS_BY_LENGTH_SQL = """
SELECT trip_distance >= 30 AS is_long, count(*) AS count FROM taxi_trips GROUP BY 1
"""


def trips_peak_hours_by_length(spark: SparkSession, base: str) -> DataFrame:
    """Hourly trips per length class."""
    return trips.pickups_by_hour_and_length(_trips(spark, base))


PICKUPS_BY_HOUR_AND_LENGTH_SQL = """
SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour_of_day, trip_distance >= 30 AS is_long,
       count(*) AS total_trips
FROM taxi_trips GROUP BY 1, 2 ORDER BY total_trips DESC, hour_of_day, is_long
"""


def trips_popular_routes_long(spark: SparkSession, base: str) -> DataFrame:
    """Most travelled zone pairs among long trips."""
    return trips.popular_routes(_trips(spark, base), _zones(spark, base), trips.is_long())


def trips_popular_routes_short(spark: SparkSession, base: str) -> DataFrame:
    """Most travelled zone pairs among short trips."""
    return trips.popular_routes(_trips(spark, base), _zones(spark, base), ~trips.is_long())


_ROUTES_SQL = """
SELECT t.pu_location_id, t.do_location_id, count(*) AS total_trips,
       p.zone AS pickup_zone, d.zone AS dropoff_zone
FROM taxi_trips t
JOIN taxi_zones p ON t.pu_location_id = p.location_id
JOIN taxi_zones d ON t.do_location_id = d.location_id
WHERE {predicate}
GROUP BY t.pu_location_id, t.do_location_id, p.zone, d.zone
ORDER BY total_trips DESC, t.pu_location_id, t.do_location_id
"""
LONG_ROUTES_SQL = _ROUTES_SQL.format(predicate="t.trip_distance >= 30")
SHORT_ROUTES_SQL = _ROUTES_SQL.format(predicate="t.trip_distance < 30")


def trips_rate_codes(spark: SparkSession, base: str) -> DataFrame:
    """Trips per rate code."""
    return trips.trips_by_rate_code(_trips(spark, base))


RATE_CODES_SQL = """
SELECT ratecode_id, count(*) AS total_trips FROM taxi_trips GROUP BY 1 ORDER BY total_trips DESC, ratecode_id
"""


def trips_rate_codes_daily(spark: SparkSession, base: str) -> DataFrame:
    """Trips per rate code and pickup day."""
    return trips.rate_codes_by_day(_trips(spark, base))


RATE_CODES_BY_DAY_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_day, ratecode_id, count(*) AS total_trips
FROM taxi_trips GROUP BY 1, 2 ORDER BY pickup_day, ratecode_id
"""


def trips_shareable(spark: SparkSession, base: str) -> DataFrame:
    """Shareable trips against all trips."""
    return trips.shareable_counts(_trips(spark, base))


SHAREABLE_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE passenger_count < 3) AS shareable_trips, count(*) AS total_trips FROM taxi_trips
"""


def payment_type_labels(spark: SparkSession, base: str) -> DataFrame:
    """Trips per payment type with its label."""
    return trips.trips_by_payment_type(_trips(spark, base), trips.payment_labels(spark))


PAYMENT_TYPES_SQL = """
WITH labels(payment_type, label) AS (
  VALUES (1, 'Credit card'), (2, 'Cash'), (3, 'No charge'), (4, 'Dispute'), (5, 'Unknown'), (6, 'Voided trip'))
SELECT t.payment_type, l.label, count(*) AS total_trips
FROM taxi_trips t LEFT JOIN labels l ON t.payment_type = l.payment_type
GROUP BY t.payment_type, l.label
"""


def history_trips_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Historical trips and revenue per pickup year and borough."""
    return trips.history_by_year_and_borough(read_table(spark, base, "taxi_history"), _zones(spark, base))


HISTORY_BY_YEAR_SQL = """
SELECT CAST(year(h.pickup_datetime) AS INTEGER) AS pickup_year, z.borough, count(*) AS total_trips,
       sum(h.total_amount) AS total_amount
FROM taxi_history h JOIN taxi_zones z ON h.pickup_taxizone_id = z.location_id
GROUP BY 1, 2
"""


def trips_speed_struct(spark: SparkSession, base: str) -> DataFrame:
    """Duration and speed record per trip."""
    return trips.trip_metrics(_trips(spark, base))


TRIP_METRICS_SQL = """
WITH m AS (
  SELECT tpep_pickup_datetime, pu_location_id, trip_distance,
         (epoch(tpep_dropoff_datetime) - epoch(tpep_pickup_datetime)) / 60.0 AS minutes
  FROM taxi_trips)
SELECT tpep_pickup_datetime, pu_location_id,
       {'duration_min': minutes, 'speed_mph': CASE WHEN minutes > 0 THEN trip_distance / (minutes / 60.0) END} AS metrics
FROM m
"""


def trips_approx_distinct_routes(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct dropoff zones per pickup zone, by HyperLogLog++.

    rsd 0.01 (2^14 registers, about 12 KB of sketch per zone) keeps small
    counts within a couple of the exact value; the sketches merge map-side,
    so the hot zone costs no more than any other.
    """
    return _trips(spark, base).groupBy("pu_location_id").agg(
        F.approx_count_distinct("do_location_id", rsd=0.01).alias("approx_routes")
    )


def trips_distinct_rows(spark: SparkSession, base: str) -> DataFrame:
    """Trip records with exact copies removed."""
    return _trips(spark, base).distinct()


DISTINCT_TRIPS_SQL = "SELECT DISTINCT * FROM taxi_trips"


def rideshare_groups(spark: SparkSession, base: str) -> DataFrame:
    """Shareable trips per pickup zone and nearest five-minute mark."""
    return rideshare.shareable_groups(_trips(spark, base), _zones(spark, base))


_GROUPS_CTE = """
WITH g AS (
  SELECT CAST(round(epoch(tpep_pickup_datetime) / 300.0) AS BIGINT) AS slot, pu_location_id,
         count(*) AS total_trips, sum(total_amount) AS total_amount
  FROM taxi_trips WHERE passenger_count < 3 GROUP BY 1, 2),
groups AS (
  SELECT g.pu_location_id, g.total_trips, g.total_amount,
         strftime(TIMESTAMP '1970-01-01 00:00:00' + to_seconds(g.slot * 300), '%Y-%m-%d %H:%M:%S')
           AS approximate_datetime,
         z.borough, z.zone
  FROM g JOIN taxi_zones z ON g.pu_location_id = z.location_id),
fare AS (SELECT avg(total_amount) AS mean_fare FROM taxi_trips),
impact AS (
  SELECT groups.*, CAST(total_trips AS DOUBLE) * 0.05 AS grouped_rides,
         CAST(total_trips AS DOUBLE) * 0.05 * 0.3 * (0.6 * mean_fare - 5) AS accepted_impact,
         CAST(total_trips AS DOUBLE) * 0.05 * 0.7 * 2 AS rejected_impact
  FROM groups, fare)
"""
SHAREABLE_GROUPS_SQL = _GROUPS_CTE + "SELECT * FROM groups"
GROUP_IMPACT_SQL = _GROUPS_CTE + "SELECT *, accepted_impact + rejected_impact AS total_impact FROM impact"
TOTAL_IMPACT_SQL = _GROUPS_CTE + "SELECT sum(accepted_impact + rejected_impact) AS total FROM impact"


def rideshare_group_impact(spark: SparkSession, base: str) -> DataFrame:
    """Expected gain per shareable-trip group."""
    return rideshare.group_impact(_trips(spark, base), _zones(spark, base))


def rideshare_total_impact(spark: SparkSession, base: str) -> DataFrame:
    """Total expected ride-sharing gain."""
    return rideshare.total_impact(_trips(spark, base), _zones(spark, base))


def trips_zone_fare_median(spark: SparkSession, base: str) -> DataFrame:
    """Exact median trip total per pickup zone, by a per-zone function over a histogram."""
    return trip_functions.zone_fare_median(_trips(spark, base))


ZONE_FARE_MEDIAN_SQL = """
SELECT pu_location_id, count(*) AS trips, median(total_amount) AS median_total FROM taxi_trips GROUP BY 1
"""


def trips_fare_per_mile(spark: SparkSession, base: str) -> DataFrame:
    """Fare per mile of every trip, by a vectorised Python function."""
    return trip_functions.fare_per_mile(_trips(spark, base))


FARE_PER_MILE_SQL = """
SELECT pu_location_id, fare_amount, trip_distance,
       CASE WHEN trip_distance <> 0 THEN fare_amount / trip_distance END AS fare_per_mile
FROM taxi_trips
"""


def trips_batch_clean(spark: SparkSession, base: str) -> DataFrame:
    """Trips passed through a batch function that drops implausible records."""
    return trip_functions.clean_batches(_trips(spark, base))


BATCH_CLEAN_SQL = """
SELECT * FROM taxi_trips
WHERE trip_distance > 0 AND trip_distance < 1000 AND tpep_dropoff_datetime >= tpep_pickup_datetime
  AND total_amount >= 0
"""


def custom_group_function(spark: SparkSession, base: str) -> DataFrame:
    """A caller's function run over each (pickup zone, five-minute slot) group of trips."""
    return trip_functions.slot_summaries(_trips(spark, base))


def trips_payment_by_length(spark: SparkSession, base: str) -> DataFrame:
    """How riders pay on long and short trips."""
    return trips.payment_by_length(_trips(spark, base), trips.payment_labels(spark))


PAYMENT_BY_LENGTH_SQL = """
WITH labels(payment_type, label) AS (
  VALUES (1, 'Credit card'), (2, 'Cash'), (3, 'No charge'), (4, 'Dispute'), (5, 'Unknown'), (6, 'Voided trip'))
SELECT t.trip_distance >= 30 AS is_long, t.payment_type, l.label, count(*) AS total_trips
FROM taxi_trips t LEFT JOIN labels l ON t.payment_type = l.payment_type
GROUP BY 1, 2, 3
"""


def trips_payment_daily(spark: SparkSession, base: str) -> DataFrame:
    """Trips per payment type for each pickup day."""
    return trips.payment_by_day(_trips(spark, base))


PAYMENT_BY_DAY_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_day, payment_type, count(*) AS total_trips
FROM taxi_trips GROUP BY 1, 2 ORDER BY pickup_day, payment_type
"""


def trips_top_dropoff_zones(spark: SparkSession, base: str) -> DataFrame:
    """The three busiest dropoff zones for long and for short trips."""
    return trips.top_dropoff_zones(_trips(spark, base), _zones(spark, base))


TOP_DROPOFF_ZONES_SQL = """
WITH c AS (
  SELECT t.trip_distance >= 30 AS is_long, t.do_location_id, z.zone, z.borough, count(*) AS total_trips
  FROM taxi_trips t JOIN taxi_zones z ON t.do_location_id = z.location_id
  WHERE t.trip_distance IS NOT NULL GROUP BY 1, 2, 3, 4),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY is_long ORDER BY total_trips DESC, do_location_id) AS INTEGER) AS rank FROM c)
SELECT is_long, rank, do_location_id, zone, borough, total_trips FROM r WHERE rank <= 3
"""


def history_trips_by_payment(spark: SparkSession, base: str) -> DataFrame:
    """Historical trips and revenue per year and canonical payment label."""
    return trips.history_by_payment(read_table(spark, base, "taxi_history"))


HISTORY_BY_PAYMENT_SQL = """
WITH spellings(spelling, label) AS (VALUES
  ('CREDIT', 'Credit card'), ('CRD', 'Credit card'), ('CASH', 'Cash'), ('CSH', 'Cash'),
  ('NO CHARGE', 'No charge'), ('NOC', 'No charge'), ('DISPUTE', 'Dispute'), ('DIS', 'Dispute'),
  ('UNKNOWN', 'Unknown'), ('UNK', 'Unknown'))
SELECT CAST(year(h.pickup_datetime) AS INTEGER) AS pickup_year, coalesce(s.label, h.payment_type) AS payment,
       count(*) AS total_trips, sum(h.total_amount) AS total_amount
FROM taxi_history h LEFT JOIN spellings s ON upper(trim(h.payment_type)) = s.spelling
GROUP BY 1, 2
"""


def trips_tip_share_by_payment(spark: SparkSession, base: str) -> DataFrame:
    """Tips as a share of fares per trip length class and payment type."""
    return trips.tip_share(_trips(spark, base), trips.payment_labels(spark))


TIP_SHARE_SQL = """
WITH labels(payment_type, label) AS (
  VALUES (1, 'Credit card'), (2, 'Cash'), (3, 'No charge'), (4, 'Dispute'), (5, 'Unknown'), (6, 'Voided trip')),
s AS (
  SELECT trip_distance >= 30 AS is_long, payment_type, count(*) AS total_trips,
         sum(tip_amount) AS tips, sum(fare_amount) AS fares
  FROM taxi_trips GROUP BY 1, 2)
SELECT s.is_long, s.payment_type, l.label, s.total_trips,
       CASE WHEN s.fares <> 0 THEN s.tips / s.fares END AS tip_share
FROM s LEFT JOIN labels l ON s.payment_type = l.payment_type
"""


def trips_demand_forecast(spark: SparkSession, base: str, first_day: dt.date = dt.date(2018, 1, 25)) -> DataFrame:
    """Expected pickups per zone and hour of the week from ``first_day``, beside the actual ones."""
    return demand.forecast_pickups(_trips(spark, base), _zones(spark, base), first_day)


def trips_zone_balance(spark: SparkSession, base: str) -> DataFrame:
    """Dropoffs against pickups per zone and hour of day: where cabs pile up or run short."""
    return demand.zone_balance(_trips(spark, base), _zones(spark, base))


ZONE_BALANCE_SQL = """
WITH ends AS (
  SELECT pu_location_id AS location_id, hour(tpep_pickup_datetime) AS hour_of_day, 1 AS pickup, 0 AS dropoff FROM taxi_trips
  UNION ALL SELECT do_location_id, hour(tpep_dropoff_datetime), 0, 1 FROM taxi_trips
)
SELECT z.location_id, any_value(borough) AS borough, any_value(zone) AS zone, CAST(hour_of_day AS INTEGER) AS hour_of_day,
       CAST(coalesce(sum(pickup), 0) AS BIGINT) AS pickups, CAST(coalesce(sum(dropoff), 0) AS BIGINT) AS dropoffs,
       CAST(coalesce(sum(dropoff) - sum(pickup), 0) AS BIGINT) AS surplus
FROM taxi_zones z LEFT JOIN ends USING (location_id) GROUP BY z.location_id, hour_of_day
"""


def trips_fare_outliers_by_zone(spark: SparkSession, base: str) -> DataFrame:
    """Trips whose fare per mile lies far outside their pickup zone's usual range, for meter checks."""
    return demand.fare_outliers(_trips(spark, base))


FARE_OUTLIERS_SQL = """
WITH rated AS (SELECT *, fare_amount / trip_distance AS fare_per_mile FROM taxi_trips WHERE trip_distance > 0),
quartiles AS (
  SELECT pu_location_id, quantile_cont(fare_per_mile, 0.25) AS lower_quartile, quantile_cont(fare_per_mile, 0.75) AS upper_quartile
  FROM rated GROUP BY pu_location_id
)
SELECT vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, pu_location_id, trip_distance, fare_amount, fare_per_mile,
       lower_quartile, upper_quartile
FROM rated JOIN quartiles USING (pu_location_id)
WHERE fare_per_mile < lower_quartile - 3 * (upper_quartile - lower_quartile) - 0.000001
   OR fare_per_mile > upper_quartile + 3 * (upper_quartile - lower_quartile) + 0.000001
"""
