"""Named film-catalogue queries over a folder of Parquet tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from quarry.plans import films
from quarry.tables import read_table


def _movies(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "movies")


def films_row_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Total gross per film under two NULL policies."""
    return films.row_revenue(_movies(spark, base))


ROW_REVENUE_SQL = """
SELECT title, us_gross, worldwide_gross, us_dvd_sales,
       coalesce(us_gross, 0) + coalesce(worldwide_gross, 0) + coalesce(us_dvd_sales, 0) AS total_gross,
       us_gross + worldwide_gross + us_dvd_sales AS total_gross_strict
FROM movies
"""


def films_total_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Grand total gross, over all values and over complete rows."""
    return films.total_revenue(_movies(spark, base))


TOTAL_REVENUE_SQL = """
SELECT CAST(sum(coalesce(us_gross, 0) + coalesce(worldwide_gross, 0) + coalesce(us_dvd_sales, 0))
              FILTER (WHERE us_gross IS NOT NULL OR worldwide_gross IS NOT NULL OR us_dvd_sales IS NOT NULL)
            AS BIGINT) AS total_all,
       CAST(sum(us_gross + worldwide_gross + us_dvd_sales) AS BIGINT) AS total_complete
FROM movies
"""


def films_by_director(spark: SparkSession, base: str) -> DataFrame:
    """Mean rating and summed home gross per director."""
    return films.by_director(_movies(spark, base))


BY_DIRECTOR_SQL = """
SELECT director, avg(imdb_rating) AS avg_rating, CAST(sum(us_gross) AS BIGINT) AS total_us_gross
FROM movies GROUP BY director ORDER BY avg_rating DESC NULLS LAST, director ASC NULLS LAST
"""


def films_blended_rating(spark: SparkSession, base: str) -> DataFrame:
    """Blended critic and audience score per film."""
    return films.blended_rating(_movies(spark, base))


BLENDED_RATING_SQL = "SELECT title, (rotten_tomatoes_rating / 10 + imdb_rating) / 2 AS blended_rating FROM movies"


def films_well_rated(spark: SparkSession, base: str) -> DataFrame:
    """Comedies rated above 6."""
    return films.well_rated(_movies(spark, base))


WELL_RATED_SQL = "SELECT title, imdb_rating FROM movies WHERE major_genre = 'Comedy' AND imdb_rating > 6"


def films_genre_rating(spark: SparkSession, base: str) -> DataFrame:
    """Mean rating per genre over complete records."""
    return films.genre_rating(_movies(spark, base))


GENRE_RATING_SQL = """
SELECT major_genre AS genre, avg(imdb_rating) AS avg_rating FROM movies
WHERE major_genre IS NOT NULL AND imdb_rating IS NOT NULL GROUP BY major_genre
"""


def films_release_dates(spark: SparkSession, base: str) -> DataFrame:
    """Release dates parsed with four patterns tried in order."""
    return films.release_dates(_movies(spark, base))


_RELEASE_CTE = r"""
WITH parsed AS (
  SELECT title, release_date, coalesce(
    CASE WHEN regexp_full_match(release_date, '[A-Za-z]+, [0-9]{4}')
         THEN CAST(try_strptime(release_date, '%B, %Y') AS DATE) END,
    CASE WHEN regexp_full_match(release_date, '[0-9]{2}-[A-Za-z]{3}-[0-9]{2}')
         THEN CAST(try_strptime(substr(release_date, 1, 7) || '20' || substr(release_date, 8, 2), '%d-%b-%Y') AS DATE) END,
    CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(release_date, '%Y-%m-%d') AS DATE) END,
    CASE WHEN regexp_full_match(release_date, '[0-9]-[A-Za-z]{3}-[0-9]{2}')
         THEN CAST(try_strptime(substr(release_date, 1, 6) || '20' || substr(release_date, 7, 2), '%d-%b-%Y') AS DATE) END
  ) AS release
  FROM movies WHERE release_date IS NOT NULL)
"""
RELEASE_DATES_SQL = _RELEASE_CTE + "SELECT title, release_date, release FROM parsed"


def films_release_date_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Films whose release text could not be parsed."""
    return films.release_date_rejects(_movies(spark, base))


RELEASE_REJECTS_SQL = _RELEASE_CTE + "SELECT title, release_date FROM parsed WHERE release IS NULL"


def films_profile(spark: SparkSession, base: str) -> DataFrame:
    """One-row catalogue profile."""
    return films.profile(_movies(spark, base))


PROFILE_SQL = """
SELECT count(*) AS films, count(imdb_rating) AS rated, count(DISTINCT director) AS directors,
       min(imdb_rating) AS min_rating, max(imdb_rating) AS max_rating,
       CAST(sum(us_gross) AS BIGINT) AS total_us_gross, avg(imdb_rating) AS avg_rating,
       stddev_samp(imdb_rating) AS stddev_rating
FROM movies
"""


def films_rating_correlation(spark: SparkSession, base: str) -> DataFrame:
    """Critic-audience rating correlation under two NULL policies."""
    return films.rating_correlation(_movies(spark, base))


RATING_CORRELATION_SQL = """
WITH z AS (SELECT CAST(coalesce(rotten_tomatoes_rating, 0) AS DOUBLE) AS x, coalesce(imdb_rating, 0) AS y FROM movies),
s AS (SELECT CAST(rotten_tomatoes_rating AS DOUBLE) AS x, imdb_rating AS y FROM movies
      WHERE rotten_tomatoes_rating IS NOT NULL AND imdb_rating IS NOT NULL)
SELECT (SELECT CASE WHEN stddev_samp(x) * stddev_samp(y) <> 0
                    THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END FROM z) AS corr_zero,
       (SELECT CASE WHEN stddev_samp(x) * stddev_samp(y) <> 0
                    THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END FROM s) AS corr_skip
"""


def films_per_genre_count(spark: SparkSession, base: str) -> DataFrame:
    """Films per genre, missing genre included."""
    return films.per_genre_count(_movies(spark, base))


PER_GENRE_SQL = "SELECT major_genre AS genre, count(*) AS films FROM movies GROUP BY major_genre"


def films_null_defaults(spark: SparkSession, base: str) -> DataFrame:
    """Rating gaps filled from alternatives; suspicious budgets blanked."""
    return films.null_defaults(_movies(spark, base))


NULL_DEFAULTS_SQL = """
SELECT title, coalesce(imdb_rating, rotten_tomatoes_rating / 10) AS rating_any,
       nullif(production_budget, us_gross) AS budget_or_null,
       CASE WHEN us_dvd_sales IS NOT NULL THEN 'yes' ELSE 'no' END AS has_dvd
FROM movies
"""


def films_complete_rows(spark: SparkSession, base: str) -> DataFrame:
    """Film records with no missing value."""
    return films.complete_rows(_movies(spark, base))


COMPLETE_ROWS_SQL = """
SELECT * FROM movies WHERE title IS NOT NULL AND us_gross IS NOT NULL AND worldwide_gross IS NOT NULL
  AND us_dvd_sales IS NOT NULL AND production_budget IS NOT NULL AND release_date IS NOT NULL
  AND mpaa_rating IS NOT NULL AND running_time_min IS NOT NULL AND distributor IS NOT NULL
  AND source IS NOT NULL AND major_genre IS NOT NULL AND creative_type IS NOT NULL AND director IS NOT NULL
  AND rotten_tomatoes_rating IS NOT NULL AND imdb_rating IS NOT NULL AND imdb_votes IS NOT NULL
"""


def films_fill_defaults(spark: SparkSession, base: str) -> DataFrame:
    """Missing ratings and director replaced with defaults."""
    return films.fill_defaults(_movies(spark, base))


FILL_DEFAULTS_SQL = """
SELECT title, coalesce(imdb_rating, 0) AS imdb_rating, coalesce(rotten_tomatoes_rating, 0) AS rotten_tomatoes_rating,
       coalesce(director, 'Unknown') AS director
FROM movies
"""


def films_genres_distinct(spark: SparkSession, base: str) -> DataFrame:
    """The distinct genres."""
    return films.distinct_genres(_movies(spark, base))


GENRES_DISTINCT_SQL = "SELECT DISTINCT major_genre AS genre FROM movies"


def films_top_grossing(spark: SparkSession, base: str) -> DataFrame:
    """The ten highest worldwide grosses, ranked."""
    return films.top_grossing(_movies(spark, base))


TOP_GROSSING_SQL = """
SELECT CAST(row_number() OVER (ORDER BY worldwide_gross DESC NULLS LAST, title ASC NULLS LAST, us_gross DESC NULLS LAST)
            AS INTEGER) AS rank,
       title, worldwide_gross, us_gross
FROM movies ORDER BY rank LIMIT 10
"""


def films_title_words(spark: SparkSession, base: str) -> DataFrame:
    """One row per word of each title."""
    return films.title_words(_movies(spark, base))


TITLE_WORDS_SQL = r"""
WITH t AS (SELECT title, regexp_replace(title, '^\s+|\s+$', '', 'g') AS trimmed FROM movies),
w AS (SELECT title, string_split_regex(trimmed, '\s+') AS words FROM t WHERE trimmed <> '')
SELECT title, CAST(i AS INTEGER) AS position, words[i] AS word
FROM w, range(1, len(words) + 1) r(i)
"""


def films_good_flag_split(spark: SparkSession, base: str) -> DataFrame:
    """Films on each side of a stored good-drama flag."""
    return films.good_flag_split(_movies(spark, base))


GOOD_FLAG_SQL = "SELECT major_genre = 'Drama' AND imdb_rating > 7.0 AS good, count(*) AS films FROM movies GROUP BY 1"


def films_attribute_map(spark: SparkSession, base: str) -> DataFrame:
    """Film attributes as a record and a map, with single fields read back."""
    return films.attribute_map(_movies(spark, base))


ATTRIBUTE_MAP_SQL = """
SELECT title, {'us_gross': us_gross, 'production_budget': production_budget} AS profit,
       MAP {'genre': major_genre, 'rating': mpaa_rating, 'source': source} AS attrs,
       production_budget AS budget, major_genre AS genre
FROM movies
"""


# Words and condition of the search query.
SEARCH_WORDS = ("the", "mar", "sen")
SEARCH_CONDITION = "imdb_rating > 6 AND major_genre <> 'Drama'"


def films_search(spark: SparkSession, base: str, words: Iterable[str] = SEARCH_WORDS, condition: str = SEARCH_CONDITION) -> DataFrame:
    """Films with one of some words in their title, narrowed by a condition typed as text."""
    return films.search(_movies(spark, base), words, condition)


SEARCH_SQL = r"""
SELECT title, major_genre, release_date, imdb_rating FROM movies
WHERE regexp_matches(title, '(?i)(^|[^\p{L}\p{Nd}])(the|mar|sen)($|[^\p{L}\p{Nd}])') AND imdb_rating > 6 AND major_genre <> 'Drama'
"""

# Sources that mean an earlier work.
ADAPTED_FROM = ("Based on Book/Short Story", "Based on Comic/Graphic Novel", "Based on TV", "Based on Game")


def films_adaptation_returns(spark: SparkSession, base: str, sources: Iterable[str] = ADAPTED_FROM) -> DataFrame:
    """How well films based on earlier works earn back their budget, per kind of source."""
    return films.returns_by_source(_movies(spark, base), sources)


ADAPTATION_RETURNS_SQL = """
SELECT source, count(*) AS films, count(*) FILTER (WHERE known) AS known,
       count(*) FILTER (WHERE known AND worldwide_gross >= production_budget) AS earned_back,
       sum(worldwide_gross) FILTER (WHERE known) / sum(production_budget) FILTER (WHERE known) AS gross_per_budget
FROM (SELECT *, worldwide_gross IS NOT NULL AND production_budget > 0 AS known FROM movies)
WHERE source IN ('Based on Book/Short Story', 'Based on Comic/Graphic Novel', 'Based on TV', 'Based on Game')
GROUP BY source
"""
