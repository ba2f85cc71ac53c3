"""Named queries that write data and read it back: layouts, formats, tables, streams.

Every query returns what it reads back from storage.  Those with an ``out``
argument replace what that folder held; without one, and in all others, the
output goes to a fresh path in the session's shared folder (see
:mod:`quarry.scratch`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.jobs import staff_snapshot, trips_archive, trips_intake
from quarry.plans import staff
from quarry.plans.trips import PICKUP_TS, is_long
from quarry.scratch import fresh_name, fresh_path
from quarry.sources import files, layout, lines, warehouse
from quarry.streaming import trips as streams
from quarry.tables import TAXI_TRIPS_SCHEMA, TAXI_ZONES_SCHEMA, read_table, table_path


def _trips(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "taxi_trips")


def _verified(expected: tuple[int, int], written: DataFrame) -> None:
    if layout.fingerprint(written) != expected:
        raise RuntimeError("rows read back differ from the rows written")


def trips_even_files(spark: SparkSession, base: str, files_wanted: int = 8, out: str | None = None) -> DataFrame:
    """Rewrite trips as a fixed number of even Parquet files; report files, rows, largest share."""
    out = out or fresh_path(spark, "trips-even")
    written = layout.write_even_files(_trips(spark, base), out, files_wanted)
    _verified(written, spark.read.parquet(out))
    return layout.file_summary(spark, out).select(
        "files", "rows", F.try_divide(F.col("largest_file"), F.col("rows")).alias("largest_share")
    )


def trips_compact_files(spark: SparkSession, base: str, files_wanted: int = 2) -> DataFrame:
    """Merge trips into at most two files without a full shuffle; report files and rows."""
    out = fresh_path(spark, "trips-compact")
    layout.write_compacted(_trips(spark, base), out, files_wanted)
    return layout.file_summary(spark, out).select("files", "rows")


def trips_single_file_export(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Long trips exported as exactly one headed CSV file, read back typed."""
    out = out or fresh_path(spark, "long-trips-csv")
    layout.write_single_file(_trips(spark, base).where(is_long()), out, "csv", header="true")
    exported = files.read_csv(spark, out, TAXI_TRIPS_SCHEMA)
    written = exported.inputFiles()
    if len(written) != 1:
        raise RuntimeError(f"expected one data file, found {len(written)}")
    return exported


LONG_TRIPS_SQL = "SELECT * FROM taxi_trips WHERE trip_distance >= 30"


def trips_target_size_write(spark: SparkSession, base: str, max_records: int = 100_000) -> DataFrame:
    """Odd trips (dropoff before pickup, or zero distance) written in files of at most max_records."""
    t = _trips(spark, base)
    odd = t.where((F.col("tpep_dropoff_datetime") < F.col(PICKUP_TS)) | (F.col("trip_distance") == 0))
    out = fresh_path(spark, "odd-trips")
    layout.write_record_budget(odd, out, max_records)
    return layout.file_summary(spark, out).select("rows", "files", F.coalesce("largest_file", F.lit(0)).alias("largest_file"))


def trips_daily_partitioned_write(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """All trips written as Parquet partitioned by pickup day; rows per day read back."""
    out = out or fresh_path(spark, "trips-by-day")
    layout.write_by_key(_trips(spark, base).withColumn("pickup_day", F.to_date(PICKUP_TS)), out, ["pickup_day"])
    return spark.read.parquet(out).groupBy("pickup_day").agg(F.count(F.lit(1)).alias("rows"))


DAILY_PARTITIONED_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_day, count(*) AS rows FROM taxi_trips GROUP BY 1
"""


def compressed_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Zone lookup written as JSON lines with each codec and read back."""
    return files.codec_roundtrip(read_table(spark, base, "taxi_zones"), fresh_path(spark, "codecs"), TAXI_ZONES_SCHEMA)


CODEC_ROUNDTRIP_SQL = """
SELECT codec, (SELECT count(*) FROM taxi_zones) AS rows, true AS same
FROM (VALUES ('bzip2'), ('gzip'), ('lz4'), ('snappy'), ('deflate')) c(codec)
"""


def save_modes(spark: SparkSession, base: str) -> DataFrame:
    """Departments written twice to one target under each save mode."""
    return files.save_mode_outcomes(read_table(spark, base, "departments"), fresh_path(spark, "save-modes"))


SAVE_MODES_SQL = """
WITH n AS (SELECT count(*) AS rows FROM departments)
SELECT 'overwrite' AS mode, rows, false AS failed FROM n UNION ALL
SELECT 'append', 2 * rows, false FROM n UNION ALL
SELECT 'ignore', rows, false FROM n UNION ALL
SELECT 'error', rows, true FROM n
"""


def zone_names_text_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Zone names written one per line as text and read back as lines."""
    out = fresh_path(spark, "zone-names")
    zones = read_table(spark, base, "taxi_zones").where(F.col("zone").isNotNull())
    files.write_lines(zones, "zone", out)
    return files.read_lines(spark, out)


ZONE_NAMES_SQL = "SELECT zone AS value FROM taxi_zones WHERE zone IS NOT NULL"

QUOTE_FIELDS = [("symbol", "string"), ("date", "string"), ("price", "double")]


def prices_text_export(spark: SparkSession, base: str) -> DataFrame:
    """Quotes written as comma-separated text lines under a header, parsed back."""
    out = fresh_path(spark, "quotes-text")
    header = ",".join(name for name, _ in QUOTE_FIELDS)
    stocks = read_table(spark, base, "stocks").select(lines.format_delimited([n for n, _ in QUOTE_FIELDS]).alias("line"))
    files.write_lines(stocks, "line", out, header=header)
    return lines.parse_delimited(files.read_lines(spark, out), QUOTE_FIELDS, header=header)


PRICES_TEXT_SQL = "SELECT symbol, date, price FROM stocks"


def films_table_describe(spark: SparkSession, base: str) -> DataFrame:
    """Catalogue stored as a managed table in a fresh database, then described."""
    database = fresh_name("films")
    warehouse.create_database(spark, database, fresh_path(spark, database))
    warehouse.save_managed(read_table(spark, base, "movies"), database, "movies")
    return warehouse.describe_columns(spark, database, "movies")


def staff_cohort_table(spark: SparkSession, base: str, start: dt.date = staff.COHORT[0], end: dt.date = staff.COHORT[1]) -> DataFrame:
    """A declared table loaded with the hiring cohort by INSERT ... SELECT, read back."""
    database = fresh_name("staff")
    warehouse.create_database(spark, database, fresh_path(spark, database))
    cohort = read_table(spark, base, "employees").where(staff.in_range("hire_date", start, end)).select(
        "emp_no", "first_name", "last_name", "hire_date"
    )
    schema = "emp_no BIGINT, first_name STRING, last_name STRING, hire_date DATE"
    return warehouse.create_and_insert(spark, database, "cohort", schema, cohort)


COHORT_TABLE_SQL = """
SELECT emp_no, first_name, last_name, hire_date FROM employees
WHERE hire_date BETWEEN DATE '1999-01-01' AND DATE '2000-01-01'
"""


def trips_by_zone_stream(spark: SparkSession, base: str) -> DataFrame:
    """Running pickup counts per zone, maintained as the trip files arrive as a stream."""
    out = fresh_path(spark, "zone-counts-stream")
    source = streams.table_stream(spark, table_path(base, "taxi_trips"), TAXI_TRIPS_SCHEMA)
    query = streams.start_pickup_counts(source, read_table(spark, base, "taxi_zones"), f"{out}/result", f"{out}/checkpoint")
    query.awaitTermination()
    return streams.read_pickup_counts(spark, f"{out}/result")


def rideshare_groups_stream(spark: SparkSession, base: str) -> DataFrame:
    """Ride-share groups maintained from a trip stream, late arrivals included."""
    out = fresh_path(spark, "rideshare-stream")
    source = streams.table_stream(spark, table_path(base, "taxi_trips"), TAXI_TRIPS_SCHEMA)
    query = streams.start_shareable_partials(source, f"{out}/partials", f"{out}/checkpoint")
    query.awaitTermination()
    groups = streams.merge_shareable_partials(spark, f"{out}/partials", read_table(spark, base, "taxi_zones"))
    return streams.publish_groups(groups, f"{out}/result")


def trips_intake_job(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """A trip delivery stored by day, without copies and implausible trips; what became of each day's rows."""
    return trips_intake.run(spark, table_path(base, "taxi_trips"), out or fresh_path(spark, "trips-intake"))


INTAKE_SQL = """
WITH rows AS (
  SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_day, n,
         trip_distance <= 0 OR trip_distance >= 1000 OR tpep_dropoff_datetime < tpep_pickup_datetime OR total_amount < 0 AS doubtful
  FROM (SELECT *, count(*) AS n FROM taxi_trips GROUP BY ALL)
)
SELECT pickup_day, CAST(sum(n) AS BIGINT) AS received, CAST(sum(n - 1) AS BIGINT) AS copies,
       count(*) FILTER (WHERE doubtful) AS quarantined, count(*) FILTER (WHERE NOT doubtful) AS stored
FROM rows GROUP BY pickup_day
"""


def trips_archive_job(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Historical and current trips in one archive by month; each month's demand beside that of a year before."""
    return trips_archive.run(spark, table_path(base, "taxi_history"), table_path(base, "taxi_trips"), out or fresh_path(spark, "trips-archive"))


ARCHIVE_SQL = """
WITH months AS (
  SELECT CAST(date_trunc('month', pickup) AS DATE) AS pickup_month, count(*) AS trips, sum(total_amount) AS total_amount
  FROM (SELECT pickup_datetime AS pickup, total_amount FROM taxi_history
        UNION ALL SELECT tpep_pickup_datetime, total_amount FROM taxi_trips)
  GROUP BY 1
)
SELECT m.*, b.trips AS trips_year_before FROM months m LEFT JOIN months b ON m.pickup_month = b.pickup_month + INTERVAL 1 YEAR
"""


def staff_snapshot_job(spark: SparkSession, base: str, out: str | None = None, as_of: dt.date = dt.date(2000, 1, 1)) -> DataFrame:
    """The workforce as it stood on a date, stored under that date."""
    return staff_snapshot.run(spark, base, out or fresh_path(spark, "staff-snapshots"), as_of)


SNAPSHOT_SQL = """
WITH member AS (
  SELECT emp_no, coalesce(list_sort(list(DISTINCT dept_name) FILTER (WHERE dept_name IS NOT NULL)), []) AS departments
  FROM dept_emp LEFT JOIN departments USING (dept_no)
  WHERE from_date <= DATE '2000-01-01' AND to_date > DATE '2000-01-01' GROUP BY emp_no
),
held AS (
  SELECT emp_no, list_sort(list(DISTINCT title)) AS titles FROM titles
  WHERE from_date <= DATE '2000-01-01' AND to_date > DATE '2000-01-01' GROUP BY emp_no
),
pay AS (
  SELECT emp_no, arg_max(salary, from_date) AS salary FROM salaries
  WHERE from_date <= DATE '2000-01-01' AND to_date > DATE '2000-01-01' GROUP BY emp_no
)
SELECT DATE '2000-01-01' AS snapshot_date, emp_no, first_name, last_name, departments, coalesce(titles, []) AS titles, salary
FROM employees JOIN member USING (emp_no) LEFT JOIN held USING (emp_no) LEFT JOIN pay USING (emp_no)
"""
