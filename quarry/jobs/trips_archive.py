"""Job: merge historical and current trips into one archive by pickup month.

    spark-submit --py-files quarry.zip quarry/jobs/trips_archive.py <history-parquet> <trips-parquet> <output-folder>

The two sources name their columns differently and word payment types in
their own ways.  A rerun replaces the archive.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.trips import DROPOFF_TS, PAYMENT_LABELS, PICKUP_TS, payment_label
from quarry.sources.layout import write_by_key

USAGE = "usage: trips_archive <history-parquet-path> <trips-parquet-path> <output-folder>"


def one_layout(history: DataFrame, trips: DataFrame) -> DataFrame:
    """All trips of both sources, copies included, with the same columns and payment wording; NULLs stay NULL.

    A payment code without a label is kept as its number.
    """
    labels = F.create_map(*[F.lit(x) for pair in PAYMENT_LABELS for x in pair])
    code = F.col("payment_type")
    old = history.select(
        "pickup_datetime",
        "dropoff_datetime",
        F.col("pickup_taxizone_id").alias("pickup_zone_id"),
        F.col("dropoff_taxizone_id").alias("dropoff_zone_id"),
        "passenger_count",
        "trip_distance",
        payment_label().alias("payment"),
        "total_amount",
    )
    new = trips.select(
        F.col(PICKUP_TS).alias("pickup_datetime"),
        F.col(DROPOFF_TS).alias("dropoff_datetime"),
        F.col("pu_location_id").alias("pickup_zone_id"),
        F.col("do_location_id").alias("dropoff_zone_id"),
        "passenger_count",
        "trip_distance",
        F.coalesce(F.try_element_at(labels, code), code.cast("string")).alias("payment"),
        "total_amount",
    )
    return old.unionByName(new)


def monthly_demand(archive: DataFrame) -> DataFrame:
    """Trips and money of each month with a pickup, beside the trips of the same month a year before."""
    months = archive.groupBy("pickup_month").agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("total_amount"))
    before = months.select(F.add_months("pickup_month", 12).alias("pickup_month"), F.col("trips").alias("trips_year_before"))
    return months.join(before, "pickup_month", "left")


def run(spark: SparkSession, history_path: str, trips_path: str, output_path: str) -> DataFrame:
    """Write the archive and return its :func:`monthly_demand`."""
    merged = one_layout(spark.read.parquet(history_path), spark.read.parquet(trips_path))
    merged = merged.withColumn("pickup_month", F.trunc("pickup_datetime", "month"))
    write_by_key(merged, output_path, ["pickup_month"])
    return monthly_demand(spark.read.schema(merged.schema).parquet(output_path))


def main(argv: list[str] | None = None) -> int:
    args = sys.argv[1:] if argv is None else argv
    if len(args) != 3:
        print(USAGE, file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName("trips-archive").getOrCreate()
    run(spark, *args).orderBy("pickup_month").show(1000)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
