"""Job: take in a trip delivery, with copies dropped and implausible trips set aside.

    spark-submit --py-files quarry.zip quarry/jobs/trips_intake.py <trips-parquet> <output-folder>

The output folder holds ``trips``, by pickup day, and ``quarantine``, where
each trip carries every reason against it.  A rerun replaces both.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.trips import DROPOFF_TS, PICKUP_TS
from quarry.sources.layout import write_by_key

USAGE = "usage: trips_intake <trips-parquet-path> <output-folder>"


def objections(max_miles: float = 1000) -> Column:
    """Every reason to doubt a trip record, as a list that is empty for a plausible one."""
    distance = F.col("trip_distance")
    found = {
        "no distance": distance <= 0,
        "distance too long": distance >= max_miles,
        "ends before it starts": F.col(DROPOFF_TS) < F.col(PICKUP_TS),
        "negative total": F.col("total_amount") < 0,
    }
    return F.array_compact(F.array(*[F.when(doubt, F.lit(reason)) for reason, doubt in found.items()]))


def _per_day(rows: DataFrame, day: Column, name: str) -> DataFrame:
    return rows.groupBy(day.alias("pickup_day")).agg(F.count(F.lit(1)).alias(name))


def run(spark: SparkSession, trips_path: str, output_path: str) -> DataFrame:
    """Store the delivery and return how many rows of each pickup day went where.

    Copies are equal in all columns, so they share their objections: kept
    and doubtful trips are told apart first, and each row is shuffled once
    to find its copies.  The counts are read back from what was written.
    """
    trips = spark.read.parquet(trips_path)
    day = F.to_date(PICKUP_TS)
    judged = trips.withColumn("reasons", objections())
    kept, doubtful = judged.where(F.size("reasons") == 0).drop("reasons"), judged.where(F.size("reasons") > 0)
    write_by_key(kept.distinct().withColumn("pickup_day", day), f"{output_path}/trips", ["pickup_day"])
    doubtful.distinct().write.mode("overwrite").parquet(f"{output_path}/quarantine")
    stored = spark.read.schema(trips.withColumn("pickup_day", day).schema).parquet(f"{output_path}/trips")
    quarantine = spark.read.schema(judged.schema).parquet(f"{output_path}/quarantine")
    return (
        _per_day(trips, day, "received")
        .join(_per_day(quarantine, day, "quarantined"), "pickup_day", "left")
        .join(_per_day(stored, F.col("pickup_day"), "stored"), "pickup_day", "left")
        .fillna(0)
        .select("pickup_day", "received", (F.col("received") - F.col("quarantined") - F.col("stored")).alias("copies"), "quarantined", "stored")
    )


def main(argv: list[str] | None = None) -> int:
    args = sys.argv[1:] if argv is None else argv
    if len(args) != 2:
        print(USAGE, file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName("trips-intake").getOrCreate()
    run(spark, *args).orderBy("pickup_day").show(1000)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
