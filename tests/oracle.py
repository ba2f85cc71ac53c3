"""Compare a Spark result with a SQL statement run by DuckDB on the same files."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame, Row


def duck_rows(sql: str, base: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for f in sorted(glob.glob(os.path.join(base, "*.parquet"))):
        name = os.path.basename(f)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple, Row)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    return v


def spark_rows(df: DataFrame) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_matches_sql(df: DataFrame, sql: str, base: str, ordered_by: list[str] | None = None) -> None:
    """Same columns, same multiset of rows (floats to 9 significant digits).

    With ``ordered_by`` the Spark rows must also be sorted on those columns
    in the order the SQL gives.
    """
    cols, expected = duck_rows(sql, base)
    assert df.columns == cols, (df.columns, cols)
    got = spark_rows(df)
    assert len(got) == len(expected), (len(got), len(expected))
    left = Counter(tuple(_norm(v) for v in r) for r in got)
    right = Counter(tuple(_norm(v) for v in r) for r in expected)
    diff = (left - right) + (right - left)
    assert not diff, list(diff.items())[:5]
    if ordered_by:
        idx = [cols.index(c) for c in ordered_by]
        assert [tuple(_norm(r[i]) for i in idx) for r in got] == [tuple(_norm(r[i]) for i in idx) for r in expected]
