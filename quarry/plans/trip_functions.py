"""Trip analyses that run caller-supplied vectorised Python functions.

The functions here are examples of what a caller passes in; the operators
that run them live in :mod:`quarry.functions.vectorized`.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.columns import nearest_bucket
from quarry.functions.vectorized import apply_per_group, exact_median, iterator_udf, map_batches, over_arrays, weighted_median


def per_mile(batch: tuple[pd.Series, pd.Series]) -> pd.Series:
    """Fare divided by distance; missing (NULL) for a zero or missing distance."""
    fare, miles = batch
    return fare / miles.where(miles != 0)


def fare_per_mile(trips: DataFrame) -> DataFrame:
    """Every trip with its fare per mile, computed batch by batch in Python."""
    ratio = iterator_udf(per_mile, "double")
    return trips.select(
        "pu_location_id", "fare_amount", "trip_distance", ratio("fare_amount", "trip_distance").alias("fare_per_mile")
    )


def drop_implausible(pdf: pd.DataFrame) -> pd.DataFrame:
    """Keep trips with a sane positive distance, ordered times and no refund."""
    keep = (
        (pdf["trip_distance"] > 0)
        & (pdf["trip_distance"] < 1000)
        & (pdf["tpep_dropoff_datetime"] >= pdf["tpep_pickup_datetime"])
        & (pdf["total_amount"] >= 0)
    )
    return pdf[keep.fillna(False)]


def clean_batches(trips: DataFrame) -> DataFrame:
    """Trips passed through :func:`drop_implausible` batch by batch."""
    return map_batches(trips, drop_implausible)


def zone_fare_median(trips: DataFrame) -> DataFrame:
    """Exact median trip total and trip count per pickup zone."""
    return exact_median(trips, "pu_location_id", "total_amount", "int", "trips", "median_total")


def _metrics_frame(pickup: pd.Series, dropoff: pd.Series, miles: pd.Series) -> pd.DataFrame:
    minutes = (dropoff - pickup).dt.total_seconds() / 60.0
    speed = (miles / (minutes / 60.0)).where(minutes > 0)
    return pd.DataFrame({"duration_min": minutes, "speed_mph": speed})


def trip_metrics_pandas(trips: DataFrame) -> DataFrame:
    """The (duration, speed) record of each trip, computed by a struct-returning pandas function."""
    metrics = F.pandas_udf(_metrics_frame, "duration_min double, speed_mph double")
    return trips.select(
        "tpep_pickup_datetime",
        "pu_location_id",
        metrics("tpep_pickup_datetime", "tpep_dropoff_datetime", "trip_distance").alias("metrics"),
    )


SLOT_SUMMARY_SCHEMA = (
    "pu_location_id int, slot bigint, trips bigint, pairs bigint, first_pickup timestamp_ntz, "
    "last_pickup timestamp_ntz, median_fare double"
)


@over_arrays
def summarize_slot(group: dict[str, np.ndarray]) -> Iterator[tuple]:
    """One summary row for a (zone, five-minute slot) group, given its distinct fares with their counts.

    ``pairs`` is how many two-trip shares the group could form.
    """
    fares, counts = group["total_amount"], group["trips"]
    known = ~np.isnan(fares)
    trips = int(counts.sum())
    yield (
        group["pu_location_id"][0],
        group["slot"][0],
        trips,
        trips // 2,
        pd.Timestamp(group["first_pickup"].min()),
        pd.Timestamp(group["last_pickup"].max()),
        weighted_median(fares[known], counts[known]),
    )


def slot_summaries(trips: DataFrame, fn=summarize_slot, schema: str = SLOT_SUMMARY_SCHEMA) -> DataFrame:
    """Run a caller's function over each (pickup zone, five-minute slot) group of trips.

    Trips are first reduced to one row per distinct fare, with its count and
    its first and last pickup, so the function's input stays small in the
    busiest group.
    """
    slots = trips.groupBy("pu_location_id", nearest_bucket("tpep_pickup_datetime").alias("slot"), "total_amount").agg(
        F.count(F.lit(1)).alias("trips"),
        F.min("tpep_pickup_datetime").alias("first_pickup"),
        F.max("tpep_pickup_datetime").alias("last_pickup"),
    )
    return apply_per_group(slots, ["pu_location_id", "slot"], fn, schema)
