"""Where and when riders look for cabs: forecasts, the balance of trip ends, and fares out of line.

Forecast and balance reduce trips to counts per zone and hour before anything
else, so their further steps see as many rows as there are zones and hours,
however many trips there are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.columns import bucket_start, epoch_seconds
from quarry.operators.aggregates import group_quantiles
from quarry.plans.trips import DROPOFF_TS, PICKUP_TS

_HOUR = 3600


def forecast_pickups(trips: DataFrame, zones: DataFrame, first_day: dt.date, history_days: int = 24, days: int = 7) -> DataFrame:
    """Expected and actual pickups per zone and hour for ``days`` days from ``first_day``.

    A zone's expected pickups are its mean per day, dealt over the hours by
    its profile of the day, times a factor for the weekday.  Only the
    ``history_days`` before ``first_day`` count.

    A profile mixes the zone's own shares of each hour with those of the
    whole city.  The own shares weigh more the more trips the zone has, and
    the more the profiles of zones differ beyond chance, so quiet zones
    don't take noise for a pattern.  Weekday factors shrink to 1 in the same way.
    """
    start = (first_day - dt.date(1970, 1, 1)).days * 24
    hourly = (
        trips.select(F.col("pu_location_id").alias("location_id"), F.floor(epoch_seconds(PICKUP_TS) / _HOUR).alias("hour"))
        .where(F.col("hour").between(start - 24 * history_days, start + 24 * days - 1))
        .groupBy("location_id", "hour")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    past = hourly.where(F.col("hour") < start)
    grid = zones.select("location_id", F.explode(F.sequence(*(F.lit(h).cast("long") for h in (start, start + 24 * days - 1)))).alias("hour"))
    return (
        grid.withColumns({"hour_of_day": F.col("hour") % 24, "weekday": F.floor(F.col("hour") / 24) % 7})
        .join(_day_profiles(past, zones, history_days), ["location_id", "hour_of_day"])
        .join(_weekday_factors(past, start, history_days), "weekday", "left")
        .join(hourly.where(F.col("hour") >= start), ["location_id", "hour"], "left")
        .select(
            "location_id",
            bucket_start("hour", _HOUR).alias("pickup_hour"),
            (F.col("per_day") * F.coalesce("factor", F.lit(1.0))).alias("forecast"),
            F.coalesce("trips", F.lit(0)).alias("pickups"),
        )
    )


def _day_profiles(past: DataFrame, zones: DataFrame, history_days: int) -> DataFrame:
    """Expected trips per zone and hour of an average day."""
    counts = past.groupBy("location_id", (F.col("hour") % 24).alias("hour_of_day")).agg(F.sum("trips").alias("trips"))
    cells = (
        zones.select("location_id", F.explode(F.sequence(*(F.lit(h).cast("long") for h in (0, 23)))).alias("hour_of_day"))
        .join(counts, ["location_id", "hour_of_day"], "left")
        .fillna(0, "trips")
        .withColumn("in_zone", F.sum("trips").over(Window.partitionBy("location_id")))
        .withColumn("in_hour", F.sum("trips").over(Window.partitionBy("hour_of_day")))
    )
    total = cells.agg(F.sum("trips")).scalar()
    by_chance = F.col("in_zone") * F.try_divide("in_hour", total)
    # Over all busy zones, the squared deviations per degree of freedom come to one for each zone if only chance is at work.
    excess = cells.agg(
        F.sum(F.try_divide((F.col("trips") - by_chance) ** 2, by_chance)) / 23 - F.count_if(F.col("in_zone") > 0) / 24
    ).scalar()
    signal = F.greatest(F.coalesce(excess, F.lit(0.0)), F.lit(0.0)) * F.col("in_zone")
    own = F.coalesce(F.least(F.try_divide(signal, signal + F.greatest(total - excess, F.lit(0.0))), F.lit(1.0)), F.lit(0.0))
    return cells.select(
        "location_id",
        "hour_of_day",
        ((own * F.col("trips") + (1 - own) * F.coalesce(by_chance, F.lit(0.0))) / history_days).alias("per_day"),
    )


def _weekday_factors(past: DataFrame, start: int, history_days: int) -> DataFrame:
    """How much busier than an average day each weekday is, as far as chance doesn't explain it."""
    first = start // 24 - history_days
    days = past.sparkSession.range(first, first + history_days).groupBy((F.col("id") % 7).alias("weekday"))
    busy = past.groupBy((F.floor(F.col("hour") / 24) % 7).alias("weekday")).agg(F.sum("trips").alias("trips"))
    weekdays = days.agg(F.count(F.lit(1)).alias("days")).join(busy, "weekday", "left").fillna(0, "trips")
    usual = F.col("days") * (weekdays.agg(F.sum("trips")).scalar() / history_days)
    chance = weekdays.agg(F.try_divide(F.count(F.lit(1)) - 1, F.sum(F.try_divide((F.col("trips") - usual) ** 2, usual)))).scalar()
    trust = F.greatest(1 - F.coalesce(chance, F.lit(1.0)), F.lit(0.0))
    return weekdays.select("weekday", (1 + trust * (F.coalesce(F.try_divide("trips", usual), F.lit(1.0)) - 1)).alias("factor"))


def zone_balance(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Pickups and dropoffs per zone and hour of day, from one scan; idle zones keep one row without an hour."""
    ends = F.array(
        F.struct(F.col("pu_location_id").alias("location_id"), F.hour(PICKUP_TS).alias("hour_of_day"), F.lit(True).alias("pickup")),
        F.struct(F.col("do_location_id").alias("location_id"), F.hour(DROPOFF_TS).alias("hour_of_day"), F.lit(False).alias("pickup")),
    )
    counts = (
        trips.select(F.inline(ends))
        .groupBy("location_id", "hour_of_day")
        .agg(F.count_if("pickup").alias("pickups"), F.count_if(~F.col("pickup")).alias("dropoffs"))
    )
    return (
        counts.join(zones, "location_id", "right")
        .fillna(0, ["pickups", "dropoffs"])
        .select("location_id", "borough", "zone", "hour_of_day", "pickups", "dropoffs", (F.col("dropoffs") - F.col("pickups")).alias("surplus"))
    )


def fare_outliers(trips: DataFrame, spreads: float = 3.0, tolerance: float = 1e-6) -> DataFrame:
    """Trips whose fare per mile lies more than ``spreads`` quartile distances outside their pickup zone's quartiles.

    Trips without a positive distance have no fare per mile and take no part.
    """
    rated = trips.where(F.col("trip_distance") > 0).withColumn("fare_per_mile", F.col("fare_amount") / F.col("trip_distance"))
    quartiles = group_quantiles(rated, "pu_location_id", "fare_per_mile", {"lower_quartile": 0.25, "upper_quartile": 0.75})
    far = spreads * (F.col("upper_quartile") - F.col("lower_quartile")) + tolerance
    outside = (F.col("fare_per_mile") < F.col("lower_quartile") - far) | (F.col("fare_per_mile") > F.col("upper_quartile") + far)
    return rated.join(quartiles, "pu_location_id").where(outside).select(
        "vendor_id",
        PICKUP_TS,
        DROPOFF_TS,
        "pu_location_id",
        "trip_distance",
        "fare_amount",
        "fare_per_mile",
        "lower_quartile",
        "upper_quartile",
    )
