"""Trip-demand analyses over meter records and the zone lookup.

Every count is aggregated *before* the zone lookup is joined, so the join
sees one row per group instead of one per trip.  The zone lookup is a small
fixed dimension; Spark's own size check (``autoBroadcastJoinThreshold`` and
adaptive execution) broadcasts it and falls back to a sort-merge join if a
lookup ever outgrows the threshold, so no broadcast is forced here.

The hot pickup zone (about a tenth of all pickups) is harmless: the counts
use built-in aggregates, which Spark pre-aggregates per task before the
shuffle, so the hot key sends one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PICKUP_TS = "tpep_pickup_datetime"
DROPOFF_TS = "tpep_dropoff_datetime"
LONG_TRIP_MILES = 30

# Payment codes of the trip records and their labels.
PAYMENT_LABELS = [
    (1, "Credit card"),
    (2, "Cash"),
    (3, "No charge"),
    (4, "Dispute"),
    (5, "Unknown"),
    (6, "Voided trip"),
]


def _count(name: str = "total_trips") -> Column:
    return F.count(F.lit(1)).alias(name)


def _zone_names(zones: DataFrame, id_name: str, **renames: str) -> DataFrame:
    cols = [F.col("location_id").alias(id_name)] + [F.col(src).alias(dst) for dst, src in renames.items()]
    return zones.select(*cols)


def is_long(distance: str = "trip_distance", threshold: float = LONG_TRIP_MILES) -> Column:
    """Long-trip flag; NULL distance gives NULL, its own group."""
    return F.col(distance) >= F.lit(threshold)


def pickups_by_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Pickups per pickup zone with the zone's borough and name, busiest first."""
    counts = trips.groupBy("pu_location_id").agg(_count())
    names = _zone_names(zones, "pu_location_id", borough="borough", zone="zone")
    return counts.join(names, "pu_location_id").orderBy(F.desc("total_trips"), "pu_location_id")


def pickups_by_borough(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Zone pickup counts summed per borough, busiest first."""
    counts = trips.groupBy("pu_location_id").agg(_count())
    names = _zone_names(zones, "pu_location_id", borough="borough")
    return (
        counts.join(names, "pu_location_id")
        .groupBy("borough")
        .agg(F.sum("total_trips").alias("total_trips"))
        .orderBy(F.desc("total_trips"), "borough")
    )


def pickups_by_hour(trips: DataFrame) -> DataFrame:
    """Trips per wall-clock hour of pickup, busiest first."""
    return (
        trips.groupBy(F.hour(PICKUP_TS).alias("hour_of_day"))
        .agg(_count())
        .orderBy(F.desc("total_trips"), "hour_of_day")
    )


def distance_profile(trips: DataFrame, threshold: int = LONG_TRIP_MILES) -> DataFrame:
    """One-row distance profile; the count includes NULL distances."""
    d = F.col("trip_distance")
    return trips.agg(
        F.count(F.lit(1)).alias("count"),
        F.lit(threshold).alias("threshold"),
        F.avg(d).alias("mean"),
        F.stddev_samp(d).alias("stddev"),
        F.min(d).alias("min"),
        F.max(d).alias("max"),
    )


def trips_by_length(trips: DataFrame, threshold: float = LONG_TRIP_MILES) -> DataFrame:
    """Count of long, short and unknown-length trips."""
    return trips.groupBy(is_long(threshold=threshold).alias("is_long")).agg(_count("count"))


def pickups_by_hour_and_length(trips: DataFrame, threshold: float = LONG_TRIP_MILES) -> DataFrame:
    """Hourly pickups for each length class, busiest first."""
    return (
        trips.groupBy(F.hour(PICKUP_TS).alias("hour_of_day"), is_long(threshold=threshold).alias("is_long"))
        .agg(_count())
        .orderBy(F.desc("total_trips"), "hour_of_day", "is_long")
    )


def popular_routes(trips: DataFrame, zones: DataFrame, predicate: Column) -> DataFrame:
    """Pickup-to-dropoff pairs among trips matching ``predicate``, named by zone.

    Pairs are grouped by zone id (names repeat across ids); pairs with an id
    missing from the lookup drop out.
    """
    counts = trips.where(predicate).groupBy("pu_location_id", "do_location_id").agg(_count())
    pick = _zone_names(zones, "pu_location_id", pickup_zone="zone")
    drop = _zone_names(zones, "do_location_id", dropoff_zone="zone")
    return (
        counts.join(pick, "pu_location_id")
        .join(drop, "do_location_id")
        .select("pu_location_id", "do_location_id", "total_trips", "pickup_zone", "dropoff_zone")
        .orderBy(F.desc("total_trips"), "pu_location_id", "do_location_id")
    )


def trips_by_rate_code(trips: DataFrame) -> DataFrame:
    """Trips per rate code, NULL being its own code."""
    return trips.groupBy("ratecode_id").agg(_count()).orderBy(F.desc("total_trips"), "ratecode_id")


def rate_codes_by_day(trips: DataFrame) -> DataFrame:
    """Trips per (pickup day, rate code), in day order."""
    return (
        trips.groupBy(F.to_date(PICKUP_TS).alias("pickup_day"), "ratecode_id")
        .agg(_count())
        .orderBy("pickup_day", "ratecode_id")
    )


def shareable_counts(trips: DataFrame, max_passengers: int = 3) -> DataFrame:
    """Trips with fewer than ``max_passengers`` against all trips, in one scan."""
    return trips.agg(
        F.count_if(F.col("passenger_count") < max_passengers).alias("shareable_trips"),
        F.count(F.lit(1)).alias("total_trips"),
    )


def payment_labels(spark: SparkSession) -> DataFrame:
    """The payment-code lookup as a six-row DataFrame, marked for broadcast.

    A DataFrame built from local rows carries no size estimate, so the hint
    states what its construction proves: six rows.
    """
    return F.broadcast(spark.createDataFrame(PAYMENT_LABELS, "payment_type INT, label STRING"))


def trips_by_payment_type(trips: DataFrame, labels: DataFrame) -> DataFrame:
    """Trips per payment code, labelled from a lookup (left join)."""
    counts = trips.groupBy("payment_type").agg(_count())
    return counts.join(labels, "payment_type", "left").select("payment_type", "label", "total_trips")


def history_by_year_and_borough(history: DataFrame, zones: DataFrame) -> DataFrame:
    """Historical trips and revenue per (pickup year, borough)."""
    names = _zone_names(zones, "pickup_taxizone_id", borough="borough")
    per_zone = history.groupBy(
        F.year("pickup_datetime").alias("pickup_year"), "pickup_taxizone_id"
    ).agg(_count(), F.sum("total_amount").alias("total_amount"))
    return (
        per_zone.join(names, "pickup_taxizone_id")
        .groupBy("pickup_year", "borough")
        .agg(F.sum("total_trips").alias("total_trips"), F.sum("total_amount").alias("total_amount"))
    )


def plausible_trip(max_miles: float = 1000) -> Column:
    """Predicate of a plausible trip record: positive, sane distance; ordered times; no refund."""
    distance = F.col("trip_distance")
    return (
        (distance > 0)
        & (distance < F.lit(max_miles))
        & (F.col(DROPOFF_TS) >= F.col(PICKUP_TS))
        & (F.col("total_amount") >= 0)
    )


def trip_metrics(trips: DataFrame) -> DataFrame:
    """Pickup time, zone and a (duration_min, speed_mph) record per trip.

    Duration is negative when dropoff precedes pickup; speed is NULL for
    a duration of zero or less.
    """
    seconds = F.unix_timestamp(DROPOFF_TS) - F.unix_timestamp(PICKUP_TS)
    minutes = seconds / F.lit(60.0)
    speed = F.when(minutes > 0, F.col("trip_distance") / (minutes / F.lit(60.0)))
    return trips.select(
        PICKUP_TS,
        "pu_location_id",
        F.struct(minutes.alias("duration_min"), speed.alias("speed_mph")).alias("metrics"),
    )


def payment_by_length(trips: DataFrame, labels: DataFrame, threshold: float = LONG_TRIP_MILES) -> DataFrame:
    """How riders pay on long and short trips: trips per (length class, payment code), labelled."""
    counts = trips.groupBy(is_long(threshold=threshold).alias("is_long"), "payment_type").agg(_count())
    return counts.join(labels, "payment_type", "left").select("is_long", "payment_type", "label", "total_trips")


def payment_by_day(trips: DataFrame) -> DataFrame:
    """Trips per (pickup day, payment code), in day order, to follow payment habits over time."""
    return (
        trips.groupBy(F.to_date(PICKUP_TS).alias("pickup_day"), "payment_type")
        .agg(_count())
        .orderBy("pickup_day", "payment_type")
    )


def top_dropoff_zones(trips: DataFrame, zones: DataFrame, k: int = 3, threshold: float = LONG_TRIP_MILES) -> DataFrame:
    """The k busiest dropoff zones for long trips and for short trips, ties broken by zone id.

    Counts are reduced per (length class, zone) first, so the ranking window
    sees at most one row per zone in each class.
    """
    counts = (
        trips.where(F.col("trip_distance").isNotNull())
        .groupBy(is_long(threshold=threshold).alias("is_long"), "do_location_id")
        .agg(_count())
        .join(_zone_names(zones, "do_location_id", zone="zone", borough="borough"), "do_location_id")
    )
    w = Window.partitionBy("is_long").orderBy(F.desc("total_trips"), F.asc("do_location_id"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("is_long", "rank", "do_location_id", "zone", "borough", "total_trips")
    )


# Spellings of the free-text payment type in historical records, upper-cased and
# trimmed, and the label each one means.
HISTORY_PAYMENT_SPELLINGS = {
    "CREDIT": "Credit card",
    "CRD": "Credit card",
    "CASH": "Cash",
    "CSH": "Cash",
    "NO CHARGE": "No charge",
    "NOC": "No charge",
    "DISPUTE": "Dispute",
    "DIS": "Dispute",
    "UNKNOWN": "Unknown",
    "UNK": "Unknown",
}


def payment_label(text: str = "payment_type") -> Column:
    """Canonical payment label of a free-text spelling; unrecognised text is kept as written."""
    lookup = F.create_map(*[F.lit(x) for pair in HISTORY_PAYMENT_SPELLINGS.items() for x in pair])
    return F.coalesce(F.try_element_at(lookup, F.upper(F.trim(F.col(text)))), F.col(text))


def history_by_payment(history: DataFrame) -> DataFrame:
    """Historical trips and revenue per pickup year and canonical payment label."""
    return history.groupBy(F.year("pickup_datetime").alias("pickup_year"), payment_label().alias("payment")).agg(
        _count(), F.sum("total_amount").alias("total_amount")
    )


def tip_share(trips: DataFrame, labels: DataFrame, threshold: float = LONG_TRIP_MILES) -> DataFrame:
    """Tips as a share of fares per (length class, payment code): who tips, on which rides.

    The share is summed tips over summed fares of the group (NULL when the
    fares sum to zero), so single zero or refunded fares cannot dominate it.
    """
    sums = trips.groupBy(is_long(threshold=threshold).alias("is_long"), "payment_type").agg(
        _count(), F.sum("tip_amount").alias("total_tips"), F.sum("fare_amount").alias("total_fares")
    )
    return sums.join(labels, "payment_type", "left").select(
        "is_long",
        "payment_type",
        "label",
        "total_trips",
        F.try_divide(F.col("total_tips"), F.nullif(F.col("total_fares"), F.lit(0.0))).alias("tip_share"),
    )
