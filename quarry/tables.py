"""Table names and declared schemas of the datasets the analyses read.

Declared schemas let text readers (JSON, CSV) skip the inference pass and
give the same column types as the Parquet copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Declared schemas, as Spark DDL, of the tables read from text formats.
TAXI_TRIPS_SCHEMA = (
    "vendor_id INT, tpep_pickup_datetime TIMESTAMP_NTZ, tpep_dropoff_datetime TIMESTAMP_NTZ, "
    "passenger_count INT, trip_distance DOUBLE, ratecode_id INT, store_and_fwd_flag STRING, "
    "pu_location_id INT, do_location_id INT, payment_type INT, fare_amount DOUBLE, extra DOUBLE, "
    "mta_tax DOUBLE, tip_amount DOUBLE, tolls_amount DOUBLE, improvement_surcharge DOUBLE, "
    "total_amount DOUBLE"
)
TAXI_ZONES_SCHEMA = "location_id INT, borough STRING, zone STRING, service_zone STRING"
MOVIES_SCHEMA = (
    "title STRING, us_gross BIGINT, worldwide_gross BIGINT, us_dvd_sales BIGINT, "
    "production_budget BIGINT, release_date STRING, mpaa_rating STRING, running_time_min BIGINT, "
    "distributor STRING, source STRING, major_genre STRING, creative_type STRING, director STRING, "
    "rotten_tomatoes_rating BIGINT, imdb_rating DOUBLE, imdb_votes BIGINT"
)
CARS_SCHEMA = (
    "name STRING, miles_per_gallon DOUBLE, cylinders BIGINT, displacement DOUBLE, horsepower BIGINT, "
    "weight_in_lbs BIGINT, acceleration DOUBLE, year STRING, origin STRING"
)
STOCKS_SCHEMA = "symbol STRING, date STRING, price DOUBLE"

WORKFORCE_TABLES = ("employees", "salaries", "titles", "departments", "dept_emp", "dept_manager")


def table_path(base: str, name: str) -> str:
    """Location of the Parquet copy of table ``name`` under ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one Parquet table; the footer carries its schema."""
    return spark.read.parquet(table_path(base, name))
