"""Job: yearly ride-sharing gain over all historical trips, written as one-row CSV.

    spark-submit --py-files quarry.zip quarry/jobs/rideshare_scaled.py <trips-parquet> <zones-csv> <output-folder>

Every historical trip is counted and scaled by the shareable share of a
sample day, rather than filtered by passenger count.  The mean fare stays in
the plan, so the trips are read by one job.
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from quarry.plans.rideshare import scaled_total_impact

USAGE = "usage: rideshare_scaled <trips-parquet-path> <zones-csv-path> <output-folder>"


def run(spark: SparkSession, trips_path: str, zones_path: str, output_path: str) -> None:
    """Read trips (Parquet) and zones (headed CSV, inferred types); write the total as CSV."""
    history = spark.read.parquet(trips_path)
    zones = spark.read.option("header", True).option("inferSchema", True).csv(zones_path)
    scaled_total_impact(history, zones).coalesce(1).write.mode("overwrite").option("header", True).csv(output_path)


def main(argv: list[str] | None = None) -> int:
    args = sys.argv[1:] if argv is None else argv
    if len(args) != 3:
        print(USAGE, file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName("rideshare-scaled").getOrCreate()
    run(spark, *args)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
