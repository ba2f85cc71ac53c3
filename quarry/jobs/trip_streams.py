"""Job: follow a landing folder of trip files and keep zone counts and ride-share groups current.

    spark-submit --py-files quarry.zip quarry/jobs/trip_streams.py <landing-folder> <zones-parquet> \\
        <output-folder> [--once] [--every "1 minute"] [--files-per-batch N]

Progress lives in ``<output-folder>/checkpoints``, so a stopped job resumes
without losing or double-counting trips.  ``--once`` processes what has
landed and stops; otherwise the job runs until it is stopped.  Outputs:
``counts`` (pickups per zone, named) and ``partials`` (per-batch group sums).
A ``--once`` run then folds the partials into ``compacted`` (so later reads
skip the folders already folded) and publishes the merged ``groups``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from quarry.streaming import trips as streams
from quarry.tables import TAXI_TRIPS_SCHEMA


def run(
    spark: SparkSession,
    landing: str,
    zones_path: str,
    out: str,
    once: bool = True,
    every: str = "1 minute",
    files_per_batch: int = 1,
):
    """Start both streams; with ``once`` wait for them and publish the merged groups."""
    zones = spark.read.parquet(zones_path)
    source = streams.trip_stream(spark, landing, TAXI_TRIPS_SCHEMA, "*.parquet", files_per_batch)
    counts = streams.start_pickup_counts(
        source, zones, f"{out}/counts", f"{out}/checkpoints/counts", available_now=once, every=every
    )
    groups = streams.start_shareable_partials(
        source, f"{out}/partials", f"{out}/checkpoints/groups", available_now=once, every=every
    )
    if not once:
        spark.streams.awaitAnyTermination()
        return None
    counts.awaitTermination()
    groups.awaitTermination()
    last = spark.read.parquet(f"{out}/partials").agg(F.max("batch_id")).first()[0]
    streams.compact_shareable_partials(spark, f"{out}/partials", f"{out}/compacted", int(last))
    merged = streams.merge_shareable_partials(spark, f"{out}/partials", zones, compacted_root=f"{out}/compacted")
    return streams.publish_groups(merged, f"{out}/groups")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="trip_streams")
    parser.add_argument("landing")
    parser.add_argument("zones")
    parser.add_argument("out")
    parser.add_argument("--once", action="store_true")
    parser.add_argument("--every", default="1 minute")
    parser.add_argument("--files-per-batch", type=int, default=1)
    args = parser.parse_args(sys.argv[1:] if argv is None else argv)
    spark = SparkSession.builder.appName("trip-streams").getOrCreate()
    run(spark, args.landing, args.zones, args.out, args.once, args.every, args.files_per_batch)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
