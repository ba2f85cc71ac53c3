"""Vehicle and price analyses against DuckDB statements, plus edge cases."""

from __future__ import annotations

import pytest

from quarry.plans import prices, vehicles
from quarry.queries import catalogue as q
from tests.oracle import assert_matches_sql

CASES = [
    (q.vehicles_weight_kg, q.WEIGHT_KG_SQL),
    (q.vehicles_powerful, q.POWERFUL_SQL),
    (q.vehicles_mean_power, q.MEAN_POWER_SQL),
    (q.vehicles_conform, q.CONFORM_SQL),
    (q.vehicles_brand_normalize, q.BRAND_NORMALIZE_SQL),
    (q.vehicles_keyword_filter, q.KEYWORD_FILTER_SQL),
    (q.vehicles_name_parts, q.NAME_PARTS_SQL),
    (q.vehicles_origin_stats, q.ORIGIN_STATS_SQL),
    (q.vehicles_sql_view, q.SQL_VIEW_SQL),
    (q.prices_load, q.PRICES_LOAD_SQL),
    (q.prices_peak_per_symbol, q.PEAK_PER_SYMBOL_SQL),
    (q.prices_symbol_low, q.SYMBOL_LOW_SQL),
    (q.prices_symbols, q.SYMBOLS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["medium", "odd"])
def test_matches_sql(spark, request, which, query, sql):
    base = request.getfixturevalue(which)
    assert_matches_sql(query(spark, base), sql, base)


CARS = "name string, miles_per_gallon double, cylinders bigint, displacement double, horsepower bigint, weight_in_lbs bigint, acceleration double, year string, origin string"


def test_conform_quarantines_with_reason(spark):
    cars = spark.createDataFrame(
        [("a b", 1.0, 4, 1.0, None, 1, 1.0, "1970-01-01", "USA"),
         ("c", 1.0, None, 1.0, 1, 1, 1.0, "1970-01-01", "USA"),
         ("d", 1.0, 4, 1.0, 1, 1, 1.0, "1970-13-01", "USA")],
        CARS,
    )
    good, bad = vehicles.conform(cars)
    assert [r.name for r in good.collect()] == ["a b"]
    assert dict((r.name, r.reason) for r in bad.collect()) == {"c": "missing cylinders", "d": "unparsed year"}


def test_keywords_are_literal(spark):
    cars = spark.createDataFrame([("Amsel-Werke x",), ("amselxwerke",), ("a.b",), ("ab",)], "name string")
    assert [r.name for r in vehicles.keyword_filter(cars, ["amsel-werke"]).collect()] == ["Amsel-Werke x"]
    assert [r.name for r in vehicles.keyword_filter(cars, ["a.b"]).collect()] == ["a.b"]
    assert vehicles.keyword_filter(cars, []).count() == 0


def test_brand_whole_words_longest_first(spark):
    cars = spark.createDataFrame([("norvak motors gt",), ("nvk x",), ("nvkx",), ("Norvak y",)], "name string")
    got = [r.clean_name for r in vehicles.normalize_brand(cars).collect()]
    assert got == ["norvak gt", "norvak x", "nvkx", "Norvak y"]


def test_price_ties(spark):
    stocks = spark.createDataFrame(
        [("AAAA", "Feb 1 2000", 5.0), ("AAAA", "Jan 1 2000", 5.0), ("AAAA", "junk", 5.0), ("AAAA", "Mar 1 2000", None),
         ("BBBB", "x", 1.0), ("BBBB", "a", 1.0), ("CCCC", "Jan 1 2000", None)],
        "symbol string, date string, price double",
    )
    peaks = {r.symbol: (r.peak_date, r.peak_price) for r in prices.peak_per_symbol(stocks).collect()}
    assert peaks == {"AAAA": ("Jan 1 2000", 5.0), "BBBB": ("a", 1.0)}
    low = prices.symbol_low(stocks).first()
    assert (low.symbol, low.quotes, low.low_date, low.low_price) == ("AAAA", 4, "Jan 1 2000", 5.0)


def test_mean_power_on_empty_and_null_rows(spark):
    cars = spark.createDataFrame([("a", 100), ("b", None), ("c", 51)], "name string, horsepower bigint")
    row = vehicles.mean_power(cars).first()
    assert (row.mean_hp_floor, row.mean_hp) == (50, 75.5)
    empty = vehicles.mean_power(cars.where("false")).first()
    assert (empty.mean_hp_floor, empty.mean_hp) == (None, None)
