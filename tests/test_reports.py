"""Price risk, film searches and returns, pay against managers, and personnel feeds."""

from __future__ import annotations

import datetime as dt
from statistics import stdev

import pytest
from quarry.plans import films, prices, staff
from quarry.queries import catalogue, staff as staff_queries
from quarry.queries import films as film_queries
from tests.oracle import assert_matches_sql

CASES = [
    (catalogue.prices_risk_report, catalogue.RISK_REPORT_SQL),
    (film_queries.films_search, film_queries.SEARCH_SQL),
    (film_queries.films_adaptation_returns, film_queries.ADAPTATION_RETURNS_SQL),
    (staff_queries.staff_paid_above_manager, staff_queries.PAID_ABOVE_HEAD_SQL),
    (staff_queries.staff_managers_from_within, staff_queries.MANAGERS_FROM_WITHIN_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["medium", "odd"])
def test_matches_sql(spark, request, which, query, sql):
    base = request.getfixturevalue(which)
    assert_matches_sql(query(spark, base), sql, base)


def test_risk_report_takes_further_measures(spark):
    # Made up for the test: out of order, with a second price for one date, a junk date and prices that don't count.
    rows = [("A", "Mar 1 2000", 6.0), ("A", "Jan 1 2000", 8.0), ("A", "Feb 1 2000", 10.0), ("A", "Feb 01 2000", 4.0), ("A", "soon", 1.0)]
    rows += [("A", "Apr 1 2000", 9.0), ("A", "May 1 2000", None), ("A", "Jun 1 2000", 0.0), ("B", "Jan 1 2000", 5.0), ("C", "Jan 1 2000", None)]
    stocks = spark.createDataFrame(rows, "symbol string, date string, price double")
    extra = {"longest_rise": (lambda p: int((p.diff() > 0).groupby((p.diff() <= 0).cumsum()).sum().max()), "int")}
    got = {r.symbol: r for r in prices.risk_report(stocks, extra).collect()}
    assert got.keys() == {"A", "B"}
    assert got["A"].asDict() == pytest.approx({"symbol": "A", "quotes": 4, "growth": 9 / 8, "volatility": stdev([0.25, -0.4, 0.5]), "max_drawdown": 0.4, "longest_rise": 1})
    assert tuple(got["B"]) == ("B", 1, 1.0, None, 0.0, 0)


def test_returns_count_repeated_sources_once(spark):
    # Made up for the test.
    rows = [("TV", 10, 5), ("TV", 4, 5), ("TV", None, 5), ("TV", 4, 0), ("tv", 1, 1), (None, 1, 1), ("Game", None, None)]
    movies = spark.createDataFrame(rows, "source string, worldwide_gross long, production_budget long")
    got = {tuple(r) for r in films.returns_by_source(movies, ["TV", "TV", "Game", "Book"]).collect()}
    assert got == {("TV", 4, 2, 1, 1.4), ("Game", 1, 0, 0, None)}
    assert films.returns_by_source(movies, []).isEmpty()


def test_nobody_takes_the_place_of_a_head_without_pay(spark):
    """Made up for the test: d1 has two heads from one day on, the head of d2 has no pay, and d3 has none now."""
    day, end, now = dt.date(2000, 1, 1), dt.date(2001, 1, 1), staff.CURRENT
    people = spark.createDataFrame([(i, f"f{i}", f"l{i}") for i in range(1, 7)], "emp_no long, first_name string, last_name string")
    member = spark.createDataFrame([(i, d, day, now) for i, d in [(1, "d1"), (2, "d1"), (3, "d1"), (4, "d2"), (5, "d2"), (6, "d3")]], "emp_no long, dept_no string, from_date date, to_date date")
    heads = spark.createDataFrame([(2, "d1", day, now), (1, "d1", day, now), (5, "d2", day, now), (4, "d2", end, now), (6, "d3", day, end)], member.schema)
    pay = spark.createDataFrame([(1, 50, day, now), (2, 50, day, now), (3, 60, end, now), (3, 10, day, now), (4, 90, day, now), (6, 9, day, now)] * 2, "emp_no long, salary long, from_date date, to_date date")
    assert [tuple(r) for r in staff.paid_above_head(people, member, heads, pay).collect()] == [("d1", 3, "f3", "l3", 60, 1, "f1", "l1", 50)]
