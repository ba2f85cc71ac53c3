"""Ride-sharing economics: group close shareable trips and price the offer.

Model, with every constant a parameter:

    mean_fare = avg(total_amount) over all trips (before any filter or join)
    n         = shareable trips in a (five-minute slot, pickup zone) group
    grouped   = n * attempt_rate
    accepted  = grouped * accept_rate * (cost_saving * mean_fare - discount)
    rejected  = grouped * (1 - accept_rate) * surcharge
    impact    = accepted + rejected

The mean fare stays in the plan as a scalar subquery: Spark runs it once and
inlines the value, so no action is taken on the driver and no cross join is
planned.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.columns import bucket_label, nearest_bucket

# The yearly estimate scales every trip by the share of trips found shareable
# (fewer than three passengers) in a one-day sample: 289,623 of 331,893.
SHAREABLE_RATIO = (289623, 331893)


@dataclass(frozen=True)
class OfferModel:
    attempt_rate: float = 0.05
    accept_rate: float = 0.3
    cost_saving: float = 0.6
    discount: float = 5.0
    surcharge: float = 2.0


def shareable_groups(
    trips: DataFrame,
    zones: DataFrame,
    max_passengers: int = 3,
    slot_seconds: int = 300,
) -> DataFrame:
    """Shareable trips per (pickup zone, nearest five-minute mark), with zone names."""
    kept = trips.where(F.col("passenger_count") < max_passengers)
    return _slot_groups(kept, zones, "tpep_pickup_datetime", "pu_location_id", slot_seconds)


def _slot_groups(trips: DataFrame, zones: DataFrame, ts: str, zone_col: str, slot_seconds: int) -> DataFrame:
    groups = trips.groupBy(nearest_bucket(ts, slot_seconds).alias("_slot"), F.col(zone_col).alias("pu_location_id")).agg(
        F.count(F.lit(1)).alias("total_trips"), F.sum("total_amount").alias("total_amount")
    )
    names = zones.select(F.col("location_id").alias("pu_location_id"), "borough", "zone")
    return groups.join(names, "pu_location_id").select(
        "pu_location_id",
        "total_trips",
        "total_amount",
        bucket_label("_slot", slot_seconds).alias("approximate_datetime"),
        "borough",
        "zone",
    )


def mean_fare(trips: DataFrame, amount: str = "total_amount") -> Column:
    """Average fare of all trips as a scalar-subquery Column."""
    return trips.agg(F.avg(amount)).scalar()


def with_impact(groups: DataFrame, fare: Column, model: OfferModel = OfferModel(), trips_col: str = "total_trips") -> DataFrame:
    """Extend groups with grouped rides and the accepted, rejected and total impact."""
    grouped = F.col(trips_col) * F.lit(model.attempt_rate)
    accepted = F.col("grouped_rides") * F.lit(model.accept_rate) * (F.lit(model.cost_saving) * fare - F.lit(model.discount))
    rejected = F.col("grouped_rides") * F.lit(1 - model.accept_rate) * F.lit(model.surcharge)
    return (
        groups.withColumn("grouped_rides", grouped)
        .withColumn("accepted_impact", accepted)
        .withColumn("rejected_impact", rejected)
        .withColumn("total_impact", F.col("accepted_impact") + F.col("rejected_impact"))
    )


def group_impact(trips: DataFrame, zones: DataFrame, model: OfferModel = OfferModel()) -> DataFrame:
    """Expected gain per shareable-trip group."""
    return with_impact(shareable_groups(trips, zones), mean_fare(trips), model)


def _zone_counts(trips: DataFrame, zones: DataFrame, zone_col: str) -> DataFrame:
    """Trips per known pickup zone."""
    counts = trips.groupBy(F.col(zone_col).alias("pu_location_id")).agg(F.count(F.lit(1)).alias("total_trips"))
    return counts.join(zones.select(F.col("location_id").alias("pu_location_id")), "pu_location_id")


def total_impact(trips: DataFrame, zones: DataFrame, model: OfferModel = OfferModel()) -> DataFrame:
    """Sum of all group impacts; NULL when there are no groups.

    Impact is linear in the number of trips, so zones are enough as groups.
    """
    counts = _zone_counts(trips.where(F.col("passenger_count") < 3), zones, "pu_location_id")
    return with_impact(counts, mean_fare(trips), model).agg(F.sum("total_impact").alias("total"))


def scaled_total_impact(
    history: DataFrame,
    zones: DataFrame,
    ratio: tuple[int, int] = SHAREABLE_RATIO,
    model: OfferModel = OfferModel(),
) -> DataFrame:
    """Yearly estimate over historical trips: every trip counts, scaled by ``ratio``.

    ``ratio`` is (shareable, all) trips of a sample; each zone's count is
    multiplied by the first and divided by the second.
    """
    scaled = _zone_counts(history, zones, "pickup_taxizone_id").withColumn("scaled_trips", F.col("total_trips") * F.lit(float(ratio[0])) / F.lit(float(ratio[1])))
    impact = with_impact(scaled, mean_fare(history), model, trips_col="scaled_trips")
    return impact.agg(F.sum("total_impact").alias("total"))
