"""Vehicle catalogue analyses: unit conversion, power, makes and contracts."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.columns import contains_any, replace_whole_words
from quarry.scratch import fresh_name

POUNDS_PER_KG = 2.2
# Spellings of one make seen in the catalogue, all meaning "norvak".
NORVAK_SPELLINGS = ("norvak motors", "nvk", "norvak")


def weight_kg(cars: DataFrame) -> DataFrame:
    """Weight in kilograms as pounds / 2.2, a double (not rounded)."""
    return cars.select("name", "weight_in_lbs", (F.col("weight_in_lbs") / F.lit(POUNDS_PER_KG)).alias("weight_in_kg"))


def powerful_count(cars: DataFrame, min_hp: int = 140) -> DataFrame:
    """Number of cars above ``min_hp``; a missing horsepower is not powerful."""
    return cars.agg(F.count_if(F.col("horsepower") > F.lit(min_hp)).alias("powerful"))


def mean_power(cars: DataFrame) -> DataFrame:
    """Mean horsepower two ways: NULL as 0 with whole-number division, and NULL skipped."""
    return cars.agg(
        F.sum(F.coalesce(F.col("horsepower"), F.lit(0))).alias("_total"),
        F.count(F.lit(1)).alias("_rows"),
        F.avg("horsepower").alias("mean_hp"),
    ).select(F.when(F.col("_rows") > 0, F.expr("_total div _rows")).alias("mean_hp_floor"), "mean_hp")


def conform(
    cars: DataFrame,
    required: Sequence[str] = ("name", "cylinders", "displacement", "weight_in_lbs", "acceleration", "year", "origin"),
    date_col: str = "year",
    date_pattern: str = "yyyy-MM-dd",
) -> tuple[DataFrame, DataFrame]:
    """Bind records to a typed contract: (conforming rows, rejected rows with a reason).

    Required fields must be present and ``date_col`` must parse; it becomes a
    date.  Both outputs come from one plan, so a caller that writes both reads
    the input once per output.
    """
    parsed = F.try_to_date(F.col(date_col), date_pattern)
    reasons = [F.when(F.col(c).isNull(), F.lit(f"missing {c}")) for c in required]
    reasons.append(F.when(F.col(date_col).isNotNull() & parsed.isNull(), F.lit(f"unparsed {date_col}")))
    checked = cars.withColumn("_reason", F.concat_ws("; ", *reasons)).withColumn("_parsed", parsed)
    good = checked.where(F.col("_reason") == "").withColumn(date_col, F.col("_parsed")).drop("_reason", "_parsed")
    bad = checked.where(F.col("_reason") != "").drop("_parsed").withColumnRenamed("_reason", "reason")
    return good, bad


def append_extra(cars: DataFrame, extra: DataFrame) -> DataFrame:
    """All cars followed by extra records, matched by column name; types are widened."""
    return cars.unionByName(extra)


def normalize_brand(cars: DataFrame, spellings: Iterable[str] = NORVAK_SPELLINGS, canonical: str = "norvak") -> DataFrame:
    """Name, and the name with every whole-word spelling of a make unified."""
    return cars.select("name", replace_whole_words("name", spellings, canonical).alias("clean_name"))


def keyword_filter(cars: DataFrame, keywords: Iterable[str], ignore_case: bool = True) -> DataFrame:
    """Cars whose name contains any keyword as a literal substring."""
    return cars.where(contains_any("name", keywords, ignore_case))


def name_parts(cars: DataFrame, trim_word: str = "sw", flag_word: str = "custom") -> DataFrame:
    """Words of each name split on single spaces, with make, count and word positions."""
    words = F.split(F.col("name"), " ")
    return cars.select("name", words.alias("words")).select(
        "name",
        "words",
        F.get("words", 0).alias("make"),
        F.get("words", 1).alias("second"),
        F.size("words").alias("n_words"),
        F.array_position("words", trim_word).alias("sw_pos"),
        F.array_contains("words", flag_word).alias("has_custom"),
    )


def origin_stats(cars: DataFrame) -> DataFrame:
    """Counts, fuel economy, power and distinct makes per origin."""
    return cars.groupBy("origin").agg(
        F.count(F.lit(1)).alias("cars"),
        F.avg("miles_per_gallon").alias("avg_mpg"),
        F.stddev_samp("miles_per_gallon").alias("stddev_mpg"),
        F.max("horsepower").alias("max_hp"),
        F.count_distinct(F.substring_index("name", " ", 1)).alias("makes"),
    )


POWERFUL_BY_CYLINDERS_SQL_TEXT = """
SELECT Cylinders AS cylinders, count(*) AS cars, avg(Weight_in_lbs) AS avg_weight
FROM {view}
WHERE Origin = 'USA' AND Horsepower > 140
GROUP BY CYLINDERS
"""


def powerful_us_by_cylinders(cars: DataFrame) -> DataFrame:
    """Register the table under a session view name and answer in SQL text.

    Identifiers in the statement are deliberately mixed-case: Spark resolves
    them case-insensitively.
    """
    view = fresh_name("cars")
    cars.createOrReplaceTempView(view)
    return cars.sparkSession.sql(POWERFUL_BY_CYLINDERS_SQL_TEXT.format(view=view))

