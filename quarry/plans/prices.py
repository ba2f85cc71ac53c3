"""Stock-price analyses over raw quotes with month-name dates.

Quotes stay in their raw form (date as text) until an analysis needs the
date; parsing goes through ``try_to_date`` so junk dates become NULL instead
of failing the job.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.vectorized import ordered_aggregate

QUOTE_DATE_PATTERN = "MMM d yyyy"
_LAST_DAY = 2**31 - 1


def quote_date(col: str = "date") -> Column:
    """Parsed quote date; NULL for text in any other form."""
    return F.try_to_date(F.col(col), QUOTE_DATE_PATTERN)


def load_quotes(stocks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed quotes and the rows whose date does not parse (with the raw text)."""
    parsed = stocks.withColumn("quote_date", quote_date())
    good = parsed.where(F.col("quote_date").isNotNull()).select("symbol", "quote_date", "price")
    rejects = parsed.where(F.col("quote_date").isNull()).select("symbol", "date", "price")
    return good, rejects


def _tie_order(price: Column) -> Column:
    """Order key: the given price key, then earliest parsed date (unparsed last), then date text."""
    day = F.coalesce(F.datediff(quote_date(), F.lit("1970-01-01").cast("date")), F.lit(_LAST_DAY))
    return F.struct(price.alias("p"), day.alias("d"), F.col("date").alias("t"))


def peak_per_symbol(stocks: DataFrame) -> DataFrame:
    """Each symbol's highest-priced quote as one record.

    ``min_by`` on (-price, day, text) keeps one whole record per symbol and
    is pre-aggregated per task, so no symbol's quotes are gathered in one place.
    """
    priced = stocks.where(F.col("price").isNotNull())
    rec = F.min_by(F.struct("date", "price"), _tie_order(-F.col("price")))
    return priced.groupBy("symbol").agg(rec.alias("_r")).select(
        "symbol", F.col("_r.date").alias("peak_date"), F.col("_r.price").alias("peak_price")
    )


def symbol_low(stocks: DataFrame, symbol: Column | str | None = None) -> DataFrame:
    """Quote count and lowest-priced quote of one symbol (default: the first in order)."""
    chosen = stocks.agg(F.min("symbol")).scalar() if symbol is None else F.lit(symbol) if isinstance(symbol, str) else symbol
    picked = stocks.where(F.col("symbol") == chosen)
    priced_rec = F.when(F.col("price").isNotNull(), F.struct("date", "price"))
    low = F.min_by(priced_rec, F.when(F.col("price").isNotNull(), _tie_order(F.col("price"))))
    return picked.groupBy("symbol").agg(F.count(F.lit(1)).alias("quotes"), low.alias("_r")).select(
        "symbol", "quotes", F.col("_r.date").alias("low_date"), F.col("_r.price").alias("low_price")
    )


def symbol_counts(stocks: DataFrame) -> DataFrame:
    """Distinct symbols with their quote counts."""
    return stocks.groupBy("symbol").agg(F.count(F.lit(1)).alias("quotes"))


def growth(prices: pd.Series) -> float:
    """Last price over first price."""
    return prices.iloc[-1] / prices.iloc[0]


def volatility(prices: pd.Series) -> float | None:
    """Sample standard deviation of the returns from quote to quote; none for fewer than two returns."""
    returns = prices / prices.shift() - 1
    return returns.std() if len(prices) > 2 else None


def max_drawdown(prices: pd.Series) -> float:
    """The greatest loss from any price to a later one, as a share of the former."""
    return (1 - prices / prices.cummax()).max()


#: Measures of a symbol's prices in order of their dates, with the type of each.
RISK_MEASURES: dict[str, tuple[Callable[[pd.Series], object], str]] = {
    "quotes": (len, "bigint"),
    "growth": (growth, "double"),
    "volatility": (volatility, "double"),
    "max_drawdown": (max_drawdown, "double"),
}


def risk_report(stocks: DataFrame, measures: Mapping[str, tuple[Callable[[pd.Series], object], str]] | None = None) -> DataFrame:
    """Growth, volatility and worst fall of each symbol, and any further ``measures`` of its prices.

    A measure is a function from a symbol's prices, in order of their dates,
    to one value, and the type of that value.  Quotes without a date or a
    positive price take no part.  Of several quotes for one date the highest
    counts, so the calendar bounds how many prices a measure sees.
    """
    quotes = stocks.select("symbol", quote_date().alias("day"), "price").where(F.col("day").isNotNull() & (F.col("price") > 0))
    daily = quotes.groupBy("symbol", F.unix_date("day").alias("day")).agg(F.max("price").alias("price"))
    wanted = RISK_MEASURES | dict(measures or {})
    return daily.groupBy("symbol").agg(*[ordered_aggregate(fn, kind)("day", "price").alias(name) for name, (fn, kind) in wanted.items()])
