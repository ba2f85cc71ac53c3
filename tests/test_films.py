"""Film analyses against DuckDB statements, plus NULL-policy checks."""

from __future__ import annotations

import pytest

from quarry.plans import films
from quarry.queries import films as q
from tests.oracle import assert_matches_sql

CASES = [
    (q.films_row_revenue, q.ROW_REVENUE_SQL, None),
    (q.films_total_revenue, q.TOTAL_REVENUE_SQL, None),
    (q.films_by_director, q.BY_DIRECTOR_SQL, ["avg_rating", "director"]),
    (q.films_blended_rating, q.BLENDED_RATING_SQL, None),
    (q.films_well_rated, q.WELL_RATED_SQL, None),
    (q.films_genre_rating, q.GENRE_RATING_SQL, None),
    (q.films_release_dates, q.RELEASE_DATES_SQL, None),
    (q.films_release_date_rejects, q.RELEASE_REJECTS_SQL, None),
    (q.films_profile, q.PROFILE_SQL, None),
    (q.films_rating_correlation, q.RATING_CORRELATION_SQL, None),
    (q.films_per_genre_count, q.PER_GENRE_SQL, None),
    (q.films_null_defaults, q.NULL_DEFAULTS_SQL, None),
    (q.films_complete_rows, q.COMPLETE_ROWS_SQL, None),
    (q.films_fill_defaults, q.FILL_DEFAULTS_SQL, None),
    (q.films_genres_distinct, q.GENRES_DISTINCT_SQL, None),
    (q.films_top_grossing, q.TOP_GROSSING_SQL, ["rank", "title", "worldwide_gross", "us_gross"]),
    (q.films_title_words, q.TITLE_WORDS_SQL, None),
    (q.films_good_flag_split, q.GOOD_FLAG_SQL, None),
    (q.films_attribute_map, q.ATTRIBUTE_MAP_SQL, None),
]


@pytest.mark.parametrize("query,sql,order", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["medium", "odd"])
def test_matches_sql(spark, request, which, query, sql, order):
    base = request.getfixturevalue(which)
    assert_matches_sql(query(spark, base), sql, base, order)


def _movies(spark, rows):
    schema = "title string, us_gross bigint, worldwide_gross bigint, us_dvd_sales bigint, major_genre string, imdb_rating double, rotten_tomatoes_rating bigint"
    return spark.createDataFrame(rows, schema)


def test_revenue_null_policies(spark):
    df = _movies(spark, [("a", 1, 2, None, None, None, None), ("b", 1, 2, 3, None, None, None), ("c", None, None, None, None, None, None)])
    rows = {r.title: (r.total_gross, r.total_gross_strict) for r in films.row_revenue(df).collect()}
    assert rows == {"a": (3, None), "b": (6, 6), "c": (0, None)}
    totals = films.total_revenue(df).first()
    assert (totals.total_all, totals.total_complete) == (9, 6)
    empty = films.total_revenue(df.where("title = 'c'")).first()
    assert (empty.total_all, empty.total_complete) == (None, None)


def test_good_flag_three_valued(spark):
    df = _movies(
        spark,
        [("a", 0, 0, 0, "Drama", 8.0, 0), ("b", 0, 0, 0, "Drama", 6.0, 0), ("c", 0, 0, 0, None, 8.0, 0),
         ("d", 0, 0, 0, "Comedy", None, 0), ("e", 0, 0, 0, "Drama", None, 0)],
    )
    counts = {r.good: r.films for r in films.good_flag_split(df).collect()}
    assert counts == {True: 1, False: 2, None: 2}
    assert films.good_films(df).count() == 1 and films.good_films(df, good=False).count() == 2


def test_correlation_degenerate(spark):
    one = _movies(spark, [("a", 0, 0, 0, "x", 5.0, 50)])
    row = films.rating_correlation(one).first()
    assert row.corr_zero is None and row.corr_skip is None
    flat = _movies(spark, [("a", 0, 0, 0, "x", 5.0, 50), ("b", 0, 0, 0, "x", 5.0, 70), ("c", 0, 0, 0, "x", None, 90)])
    row = films.rating_correlation(flat).first()
    assert row.corr_skip is None and row.corr_zero is not None


def test_release_patterns(spark):
    df = spark.createDataFrame(
        [("a", "April, 1995"), ("b", "07-Apr-95"), ("c", "1995-04-07"), ("d", "7-Apr-95"), ("e", "1995-02-30"), ("f", ""), ("g", None), ("h", "TBD")],
        "title string, release_date string",
    )
    got = {r.title: r.release for r in films.release_dates(df).collect()}
    import datetime as dt

    assert got == {"a": dt.date(1995, 4, 1), "b": dt.date(2095, 4, 7), "c": dt.date(1995, 4, 7), "d": dt.date(2095, 4, 7), "e": None, "f": None, "h": None}
    assert sorted(r.title for r in films.release_date_rejects(df).collect()) == ["e", "f", "h"]
    century = {r.title: r.release for r in films.release_dates(df, latest_year=2020).collect()}
    assert century["b"] == dt.date(1995, 4, 7) and century["d"] == dt.date(1995, 4, 7) and century["c"] == dt.date(1995, 4, 7)
