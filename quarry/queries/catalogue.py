"""Named vehicle and stock-price queries over a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans import prices, vehicles
from quarry.sources.files import write_rejects
from quarry.tables import read_table


def _cars(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "cars")


def _stocks(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "stocks")


def vehicles_weight_kg(spark: SparkSession, base: str) -> DataFrame:
    """Car weights in kilograms."""
    return vehicles.weight_kg(_cars(spark, base))


WEIGHT_KG_SQL = "SELECT name, weight_in_lbs, weight_in_lbs / 2.2 AS weight_in_kg FROM cars"


def vehicles_powerful(spark: SparkSession, base: str) -> DataFrame:
    """Cars above 140 horsepower."""
    return vehicles.powerful_count(_cars(spark, base))


POWERFUL_SQL = "SELECT count(*) FILTER (WHERE horsepower > 140) AS powerful FROM cars"


def vehicles_mean_power(spark: SparkSession, base: str) -> DataFrame:
    """Mean horsepower two ways."""
    return vehicles.mean_power(_cars(spark, base))


MEAN_POWER_SQL = """
SELECT CAST(sum(coalesce(horsepower, 0)) // count(*) AS BIGINT) AS mean_hp_floor, avg(horsepower) AS mean_hp FROM cars
"""


def vehicles_conform(spark: SparkSession, base: str) -> DataFrame:
    """Car records bound to the typed contract; the others are written aside with a reason."""
    good, rejects = vehicles.conform(_cars(spark, base))
    write_rejects(rejects, "vehicles-rejects")
    return good


CONFORM_SQL = """
SELECT name, miles_per_gallon, cylinders, displacement, horsepower, weight_in_lbs, acceleration,
       CAST(try_strptime(year, '%Y-%m-%d') AS DATE) AS year, origin
FROM cars
WHERE name IS NOT NULL AND cylinders IS NOT NULL AND displacement IS NOT NULL AND weight_in_lbs IS NOT NULL
  AND acceleration IS NOT NULL AND origin IS NOT NULL
  AND regexp_full_match(year, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(year, '%Y-%m-%d') IS NOT NULL
"""


def vehicles_brand_normalize(spark: SparkSession, base: str) -> DataFrame:
    """Car names with one make's spellings unified."""
    return vehicles.normalize_brand(_cars(spark, base))


BRAND_NORMALIZE_SQL = r"""
SELECT name, regexp_replace(name, '\b(?:norvak motors|norvak|nvk)\b', 'norvak', 'g') AS clean_name FROM cars
"""

# Makes searched for by the keyword filter query.
KEYWORD_MAKES = ("zeltra", "amsel-werke", "vantor")


def vehicles_keyword_filter(spark: SparkSession, base: str) -> DataFrame:
    """Cars whose name mentions any of a list of makes."""
    return vehicles.keyword_filter(_cars(spark, base), KEYWORD_MAKES, ignore_case=True)


KEYWORD_FILTER_SQL = """
SELECT * FROM cars WHERE contains(lower(name), 'zeltra') OR contains(lower(name), 'amsel-werke')
   OR contains(lower(name), 'vantor')
"""


def vehicles_name_parts(spark: SparkSession, base: str) -> DataFrame:
    """Name words, make, word count and the position of a trim word."""
    return vehicles.name_parts(_cars(spark, base))


NAME_PARTS_SQL = """
WITH w AS (SELECT name, string_split(name, ' ') AS words FROM cars)
SELECT name, words, words[1] AS make, CASE WHEN len(words) >= 2 THEN words[2] END AS second,
       CAST(len(words) AS INTEGER) AS n_words, CAST(coalesce(list_position(words, 'sw'), 0) AS BIGINT) AS sw_pos,
       list_contains(words, 'custom') AS has_custom
FROM w
"""


def vehicles_origin_stats(spark: SparkSession, base: str) -> DataFrame:
    """Fuel economy and power profile per origin."""
    return vehicles.origin_stats(_cars(spark, base))


ORIGIN_STATS_SQL = """
SELECT origin, count(*) AS cars, avg(miles_per_gallon) AS avg_mpg, stddev_samp(miles_per_gallon) AS stddev_mpg,
       max(horsepower) AS max_hp, count(DISTINCT split_part(name, ' ', 1)) AS makes
FROM cars GROUP BY origin
"""


def vehicles_sql_view(spark: SparkSession, base: str) -> DataFrame:
    """Powerful US cars per cylinder count, answered in SQL text over a session view."""
    return vehicles.powerful_us_by_cylinders(_cars(spark, base))


SQL_VIEW_SQL = """
SELECT cylinders, count(*) AS cars, avg(weight_in_lbs) AS avg_weight FROM cars
WHERE origin = 'USA' AND horsepower > 140 GROUP BY cylinders
"""


def prices_load(spark: SparkSession, base: str) -> DataFrame:
    """Typed quotes from raw records; rows whose date doesn't parse are written aside with a reason."""
    good, rejects = prices.load_quotes(_stocks(spark, base))
    write_rejects(rejects.withColumn("reason", F.lit("date doesn't parse")), "prices-rejects")
    return good


_QUOTE_DAY = "CAST(try_strptime(date, '%b %d %Y') AS DATE)"
PRICES_LOAD_SQL = f"SELECT symbol, {_QUOTE_DAY} AS quote_date, price FROM stocks WHERE {_QUOTE_DAY} IS NOT NULL"


def prices_peak_per_symbol(spark: SparkSession, base: str) -> DataFrame:
    """Each symbol's highest-priced quote."""
    return prices.peak_per_symbol(_stocks(spark, base))


PEAK_PER_SYMBOL_SQL = f"""
SELECT symbol, date AS peak_date, price AS peak_price FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY price DESC, {_QUOTE_DAY} ASC NULLS LAST, date ASC) AS rn
  FROM stocks WHERE price IS NOT NULL)
WHERE rn = 1
"""


def prices_symbol_low(spark: SparkSession, base: str) -> DataFrame:
    """Quote count and lowest quote of the first symbol."""
    return prices.symbol_low(_stocks(spark, base))


SYMBOL_LOW_SQL = f"""
WITH s AS (SELECT * FROM stocks WHERE symbol = (SELECT min(symbol) FROM stocks)),
low AS (SELECT date, price FROM s WHERE price IS NOT NULL
        ORDER BY price ASC, {_QUOTE_DAY} ASC NULLS LAST, date ASC LIMIT 1)
SELECT (SELECT min(symbol) FROM s) AS symbol, (SELECT count(*) FROM s) AS quotes,
       (SELECT date FROM low) AS low_date, (SELECT price FROM low) AS low_price
"""


def prices_symbols(spark: SparkSession, base: str) -> DataFrame:
    """Distinct symbols with quote counts."""
    return prices.symbol_counts(_stocks(spark, base))


SYMBOLS_SQL = "SELECT symbol, count(*) AS quotes FROM stocks GROUP BY symbol"


def prices_risk_report(spark: SparkSession, base: str) -> DataFrame:
    """Growth, volatility and worst fall of each symbol's price."""
    return prices.risk_report(_stocks(spark, base))


RISK_REPORT_SQL = f"""
WITH daily AS (SELECT symbol, {_QUOTE_DAY} AS day, max(price) AS price FROM stocks WHERE price > 0 AND {_QUOTE_DAY} IS NOT NULL GROUP BY 1, 2),
steps AS (
  SELECT *, price / lag(price) OVER (PARTITION BY symbol ORDER BY day) - 1 AS change,
         1 - price / max(price) OVER (PARTITION BY symbol ORDER BY day) AS fall
  FROM daily
)
SELECT symbol, count(*) AS quotes, arg_max(price, day) / arg_min(price, day) AS growth, stddev_samp(change) AS volatility,
       max(fall) AS max_drawdown
FROM steps GROUP BY symbol
"""
