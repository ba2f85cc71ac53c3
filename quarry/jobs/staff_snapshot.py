"""Job: store the workforce as it stood on a date.

    spark-submit --py-files quarry.zip quarry/jobs/staff_snapshot.py <tables-folder> <output-folder> <date>

Each date has its own part of the output folder; a rerun replaces that part
and leaves other dates alone.
"""

from __future__ import annotations

import datetime as dt
import sys

from pyspark.sql import DataFrame, SparkSession

from quarry.plans.staff import staff_on
from quarry.sources.layout import replace_part
from quarry.tables import read_table

USAGE = "usage: staff_snapshot <tables-folder> <output-folder> <yyyy-mm-dd>"
TABLES = ("employees", "dept_emp", "departments", "titles", "salaries")


def run(spark: SparkSession, tables: str, output_path: str, as_of: dt.date) -> DataFrame:
    """Write the snapshot of ``as_of`` and return it as stored."""
    snapshot = staff_on(*(read_table(spark, tables, name) for name in TABLES), as_of=as_of)
    return replace_part(snapshot, output_path, "snapshot_date", as_of.isoformat())


def main(argv: list[str] | None = None) -> int:
    args = sys.argv[1:] if argv is None else argv
    if len(args) != 3:
        print(USAGE, file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName("staff-snapshot").getOrCreate()
    run(spark, args[0], args[1], dt.date.fromisoformat(args[2]))
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
