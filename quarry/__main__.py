"""Run one named query from the command line.

    python -m quarry --list
    python -m quarry trips_by_zone /data/taxi                  # print the first rows
    python -m quarry trips_by_zone /data/taxi --out /data/out/zones --format parquet

``/data/taxi`` is the folder holding the Parquet tables.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from quarry.queries import catalogue, films, staff, storage, trips

MODULES = (trips, staff, films, catalogue, storage)


def available() -> dict[str, object]:
    """Public query functions of the query modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m quarry")
    parser.add_argument("query", nargs="?")
    parser.add_argument("base", nargs="?", help="folder holding the Parquet tables")
    parser.add_argument("--out", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--rows", type=int, default=20, help="rows to print")
    parser.add_argument("--list", action="store_true", help="list the query names")
    args = parser.parse_args(sys.argv[1:] if argv is None else argv)
    queries = available()
    if args.list:
        print("\n".join(sorted(queries)))
        return 0
    if args.query not in queries or not args.base:
        parser.print_usage(sys.stderr)
        print(f"unknown query {args.query!r}; see --list", file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName(f"quarry-{args.query}").getOrCreate()
    result = queries[args.query](spark, args.base)
    if args.out:
        result.write.mode("overwrite").format(args.format).save(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
