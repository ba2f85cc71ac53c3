"""Film catalogue analyses: revenue, ratings, genres, dates and profiles.

The catalogue is full of gaps, so every operator states its NULL policy:
``propagate`` (a missing part makes the total missing) or ``zero`` (a missing
part counts as 0).  Genre and director text is compared exactly: "Comedy",
"comedy" and "Comedy " are three values.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.columns import contains_words, first_date, trim_spaces
from quarry.operators.aggregates import pearson, ranked_top_k

GROSS_PARTS = ("us_gross", "worldwide_gross", "us_dvd_sales")
# Release-date layouts in the catalogue, tried in this order.
RELEASE_DATE_PATTERNS = ("MMMM, yyyy", "dd-MMM-yy", "yyyy-MM-dd", "d-MMM-yy")


def _sum_parts(parts, nulls: str) -> Column:
    if nulls == "zero":
        cols = [F.coalesce(F.col(p), F.lit(0)) for p in parts]
    elif nulls == "propagate":
        cols = [F.col(p) for p in parts]
    else:
        raise ValueError("nulls must be 'zero' or 'propagate'")
    return functools.reduce(lambda a, b: a + b, cols)


def row_revenue(movies: DataFrame, parts=GROSS_PARTS) -> DataFrame:
    """Per film: the gross parts, their total with NULL as 0, and the strict total."""
    return movies.select(
        "title",
        *parts,
        _sum_parts(parts, "zero").alias("total_gross"),
        _sum_parts(parts, "propagate").alias("total_gross_strict"),
    )


def total_revenue(movies: DataFrame, parts=GROSS_PARTS) -> DataFrame:
    """Catalogue totals: every present value, and only complete rows.

    Each total is NULL only when no value qualifies.
    """
    any_present = functools.reduce(lambda a, b: a | b, [F.col(p).isNotNull() for p in parts])
    return movies.agg(
        F.sum(F.when(any_present, _sum_parts(parts, "zero"))).alias("total_all"),
        F.sum(_sum_parts(parts, "propagate")).alias("total_complete"),
    )


def by_director(movies: DataFrame) -> DataFrame:
    """Mean rating and summed home gross per director, best-rated first, NULL last."""
    return (
        movies.groupBy("director")
        .agg(F.avg("imdb_rating").alias("avg_rating"), F.sum("us_gross").alias("total_us_gross"))
        .orderBy(F.desc_nulls_last("avg_rating"), F.asc_nulls_last("director"))
    )


def blended_rating(movies: DataFrame) -> DataFrame:
    """(critic / 10 + audience) / 2 per film; NULL if either rating is missing."""
    score = (F.col("rotten_tomatoes_rating") / F.lit(10) + F.col("imdb_rating")) / F.lit(2)
    return movies.select("title", score.alias("blended_rating"))


def well_rated(movies: DataFrame, genre: str = "Comedy", threshold: float = 6, inclusive: bool = False) -> DataFrame:
    """Titles of one genre rated above (or at, if ``inclusive``) a threshold."""
    rating = F.col("imdb_rating")
    passes = rating >= F.lit(threshold) if inclusive else rating > F.lit(threshold)
    return movies.where((F.col("major_genre") == F.lit(genre)) & passes).select("title", "imdb_rating")


def genre_rating(movies: DataFrame, required=("major_genre", "imdb_rating")) -> DataFrame:
    """Mean rating per genre over records with every ``required`` field present."""
    return (
        movies.dropna(how="any", subset=list(required))
        .groupBy(F.col("major_genre").alias("genre"))
        .agg(F.avg("imdb_rating").alias("avg_rating"))
    )


def release_dates(movies: DataFrame, patterns=RELEASE_DATE_PATTERNS, latest_year: int | None = None) -> DataFrame:
    """Films with a release text, and the date from the first pattern that parses it.

    Two-digit years mean 2000-2099 unless ``latest_year`` moves later ones back a century.
    """
    return movies.where(F.col("release_date").isNotNull()).select(
        "title", "release_date", first_date("release_date", patterns, latest_year).alias("release")
    )


def release_date_rejects(movies: DataFrame, patterns=RELEASE_DATE_PATTERNS) -> DataFrame:
    """Films whose release text is present but matches none of the patterns."""
    return release_dates(movies, patterns).where(F.col("release").isNull()).select("title", "release_date")


def profile(movies: DataFrame) -> DataFrame:
    """One-row catalogue profile; every aggregate but the row count skips NULL."""
    r = F.col("imdb_rating")
    return movies.agg(
        F.count(F.lit(1)).alias("films"),
        F.count(r).alias("rated"),
        F.count_distinct("director").alias("directors"),
        F.min(r).alias("min_rating"),
        F.max(r).alias("max_rating"),
        F.sum("us_gross").alias("total_us_gross"),
        F.avg(r).alias("avg_rating"),
        F.stddev_samp(r).alias("stddev_rating"),
    )


def rating_correlation(movies: DataFrame) -> DataFrame:
    """Critic-audience correlation with NULL as zero, and over complete pairs only."""
    return movies.agg(
        pearson("rotten_tomatoes_rating", "imdb_rating", nulls="zero").alias("corr_zero"),
        pearson("rotten_tomatoes_rating", "imdb_rating", nulls="skip").alias("corr_skip"),
    )


def per_genre_count(movies: DataFrame) -> DataFrame:
    """Films per genre, a missing genre being its own group."""
    return movies.groupBy(F.col("major_genre").alias("genre")).agg(F.count(F.lit(1)).alias("films"))


def null_defaults(movies: DataFrame) -> DataFrame:
    """Fill a missing rating from the critic score, blank a budget equal to gross, flag disc sales."""
    return movies.select(
        "title",
        F.coalesce(F.col("imdb_rating"), F.col("rotten_tomatoes_rating") / F.lit(10)).alias("rating_any"),
        F.nullif(F.col("production_budget"), F.col("us_gross")).alias("budget_or_null"),
        F.nvl2(F.col("us_dvd_sales"), F.lit("yes"), F.lit("no")).alias("has_dvd"),
    )


def complete_rows(movies: DataFrame) -> DataFrame:
    """Records with no missing value in any column."""
    return movies.dropna(how="any")


def fill_defaults(movies: DataFrame) -> DataFrame:
    """Ratings default to 0 and director to "Unknown"."""
    return movies.select("title", "imdb_rating", "rotten_tomatoes_rating", "director").fillna(
        {"imdb_rating": 0.0, "rotten_tomatoes_rating": 0, "director": "Unknown"}
    )


def distinct_genres(movies: DataFrame) -> DataFrame:
    """Distinct genre values; one NULL row if any genre is missing."""
    return movies.select(F.col("major_genre").alias("genre")).distinct()


def top_grossing(movies: DataFrame, k: int = 10) -> DataFrame:
    """The k highest worldwide grosses, ranked 1..k with a total order."""
    order = [F.desc_nulls_last("worldwide_gross"), F.asc_nulls_last("title"), F.desc_nulls_last("us_gross")]
    picked = movies.select("title", "worldwide_gross", "us_gross")
    return ranked_top_k(picked, k, order).select("rank", "title", "worldwide_gross", "us_gross")


def title_words(movies: DataFrame) -> DataFrame:
    """One row per word of each title, with its 1-based position."""
    trimmed = trim_spaces("title")
    kept = movies.select(F.col("title"), trimmed.alias("_t")).where(F.col("_t") != "")
    return kept.select(
        "title", F.posexplode(F.split("_t", r"\s+")).alias("_pos", "word")
    ).select("title", (F.col("_pos") + 1).cast("int").alias("position"), "word")


def good_flag_split(movies: DataFrame, genre: str = "Drama", threshold: float = 7.0) -> DataFrame:
    """Count films on each side of a stored three-valued "good" flag."""
    flagged = movies.withColumn("good", (F.col("major_genre") == F.lit(genre)) & (F.col("imdb_rating") > F.lit(threshold)))
    return flagged.groupBy("good").agg(F.count(F.lit(1)).alias("films"))


def good_films(movies: DataFrame, genre: str = "Drama", threshold: float = 7.0, good: bool = True) -> DataFrame:
    """Films on one side of the good flag; an undecided (NULL) flag is on neither side."""
    flag = (F.col("major_genre") == F.lit(genre)) & (F.col("imdb_rating") > F.lit(threshold))
    return movies.where(flag if good else ~flag)


def attribute_map(movies: DataFrame) -> DataFrame:
    """A gross/budget record and a genre/rating/source map per film, with fields read back."""
    profit = F.struct("us_gross", "production_budget")
    attrs = F.create_map(
        F.lit("genre"), F.col("major_genre"), F.lit("rating"), F.col("mpaa_rating"), F.lit("source"), F.col("source")
    )
    return movies.select("title", profit.alias("profit"), attrs.alias("attrs")).select(
        "title", "profit", "attrs", F.col("profit.production_budget").alias("budget"), F.col("attrs")["genre"].alias("genre")
    )


def comedies_for_export(movies: DataFrame, genre: str = "Comedy", threshold: float = 6.5) -> DataFrame:
    """Films of one genre rated above a threshold, renamed for export, best first."""
    return (
        movies.where((F.col("major_genre") == F.lit(genre)) & (F.col("imdb_rating") > F.lit(threshold)))
        .select("title", F.col("imdb_rating").alias("rating"), F.col("release_date").alias("release"))
        .orderBy(F.desc("rating"))
    )



def search(movies: DataFrame, words: Iterable[str], condition: str) -> DataFrame:
    """Films whose title holds any of ``words`` as a whole word and for which ``condition``, SQL text over their columns, is true."""
    found = movies.where(contains_words("title", words)).where(condition)
    return found.select("title", "major_genre", "release_date", "imdb_rating")


def returns_by_source(movies: DataFrame, sources: Iterable[str]) -> DataFrame:
    """How well films of the listed sources earn back their budget; sources are compared exactly.

    Only films with a known gross and a budget above 0 count toward the return.
    """
    gross, budget = F.col("worldwide_gross"), F.col("production_budget")
    known = gross.isNotNull() & (budget > 0)
    return movies.where(F.col("source").isin(list(sources))).groupBy("source").agg(
        F.count(F.lit(1)).alias("films"),
        F.count_if(known).alias("known"),
        F.count_if(known & (gross >= budget)).alias("earned_back"),
        F.try_divide(F.sum(F.when(known, gross)), F.sum(F.when(known, budget))).alias("gross_per_budget"),
    )
