"""Job: export well-rated comedies from a JSON-lines catalogue as JSON, best first.

    spark-submit --py-files quarry.zip quarry/jobs/films_export.py <catalogue.json> <output-folder>
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from quarry.plans.films import comedies_for_export

USAGE = "usage: films_export <input-json-path> <output-folder>"


def run(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Read JSON lines (types inferred), keep comedies rated above 6.5, write JSON lines."""
    movies = spark.read.json(input_path)
    comedies_for_export(movies).write.mode("overwrite").json(output_path)


def main(argv: list[str] | None = None) -> int:
    args = sys.argv[1:] if argv is None else argv
    if len(args) != 2:
        print(USAGE, file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName("films-export").getOrCreate()
    run(spark, args[0], args[1])
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
