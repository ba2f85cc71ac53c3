"""Running callers' Python functions on Spark, vectorised with Arrow.

Python only runs where the caller supplies the logic.  Every form here moves
whole Arrow batches between the JVM and the Python worker, never single rows
(plain ``Series -> Series`` and struct-returning functions are
``F.pandas_udf`` as it is):

* :func:`iterator_udf` - a scalar function on column batches with once-per-task set-up
* :func:`series_aggregate` - a Series -> scalar aggregate for bounded groups
* :func:`ordered_aggregate` - the same over values in the order of another column
* :func:`map_batches` - a batch function that may change the row count
* :func:`apply_per_group` - a function over each group of rows, given as a DataFrame or (:func:`over_arrays`) as arrays
* :func:`exact_median` - a per-group function over a pre-aggregated histogram

A group handed to a per-group function is held in one Python worker, so the
grouping keys must bound the group's size; :func:`exact_median` shows the
pattern for a key that may hold a third of the rows: aggregate to
(key, value, count) first, then run the function on the much smaller histogram.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Tuple

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Functions of this package are serialised with the task rather than
# imported by name on the executors, so Python workers need not have the
# package installed (or on their path) to run them.
cloudpickle.register_pickle_by_value(sys.modules[__name__.split(".")[0]])


def iterator_udf(
    fn: Callable[..., pd.Series],
    return_type: str,
    setup: Callable[[], object] | None = None,
) -> Callable[..., Column]:
    """Wrap a batch function over several columns whose ``setup`` runs once per task.

    ``fn`` receives each batch as a tuple of Series and, if ``setup`` is
    given, the object it built as the keyword ``state``.
    """

    def run(batches: Iterator[Tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        state = setup() if setup is not None else None
        for batch in batches:
            yield fn(batch, state=state) if setup is not None else fn(batch)

    return F.pandas_udf(run, return_type)


def series_aggregate(fn: Callable[[pd.Series], object], return_type: str) -> Callable[..., Column]:
    """Wrap ``fn(Series) -> scalar`` as an aggregate for ``groupBy().agg``.

    Unlike built-in aggregates it has no partial (map-side) step: each
    group's values travel to one Python worker, so use it only on groups
    with a size bound.
    """

    def run(values: pd.Series) -> float:
        return fn(values)

    return F.pandas_udf(run, return_type)


def ordered_aggregate(fn: Callable[[pd.Series], object], return_type: str) -> Callable[..., Column]:
    """Wrap ``fn(Series) -> scalar`` as an aggregate of ``(order, value)`` that sees the values in ascending order.

    The bound on groups is that of :func:`series_aggregate`.
    """

    def run(order: pd.Series, values: pd.Series) -> float:
        return fn(values.iloc[np.argsort(order.to_numpy(), kind="stable")].reset_index(drop=True))

    return F.pandas_udf(run, return_type)


def map_batches(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: StructType | str | None = None) -> DataFrame:
    """Pass every Arrow batch of ``df`` through ``fn``; the row count may change."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield fn(pdf)

    return df.mapInPandas(run, schema or df.schema)


def over_arrays(fn: Callable[[dict[str, np.ndarray]], Iterable[tuple]]) -> Callable[[dict[str, np.ndarray]], Iterable[tuple]]:
    """Mark a function for :func:`apply_per_group` that takes a group as arrays by column name and yields rows as tuples.

    Building a DataFrame for every group takes most of the time where groups
    are small; such a function gets slices of whole batches instead.  As in
    :func:`map_batches`, whole numbers arrive as floats in a batch that holds
    a NULL among them.
    """
    fn.over_arrays = True
    return fn


def apply_per_group(
    df: DataFrame,
    keys: list[str],
    fn: Callable[[pd.DataFrame], pd.DataFrame] | Callable[[dict[str, np.ndarray]], Iterable[tuple]],
    schema: StructType | str,
) -> DataFrame:
    """Run ``fn`` over each group of rows and union whatever rows it returns.

    ``fn`` maps a DataFrame to a DataFrame, or is marked :func:`over_arrays`,
    which suits very many small groups.  A whole group is handed to one Python
    worker, so reduce large groups with built-in aggregates first.
    """
    if not getattr(fn, "over_arrays", False):
        return df.groupBy(*keys).applyInPandas(fn, schema)
    names = df.columns
    starts_group = F.row_number().over(Window.partitionBy(*keys).orderBy(F.lit(1))) == 1

    def results(columns: list[np.ndarray], bounds: list[int]) -> Iterator[pd.DataFrame]:
        found = [row for start, end in pairwise(bounds) for row in fn({name: c[start:end] for name, c in zip(names, columns)})]
        if found:
            yield pd.DataFrame(found, dtype=object)

    def joined(parts: list[list[np.ndarray]]) -> Iterator[pd.DataFrame]:
        columns = [np.concatenate(c) for c in zip(*parts)]
        return results(columns, [0, len(columns[0])])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pending: list[list[np.ndarray]] = []  # parts of the last group so far, which the next batch may continue
        for batch in batches:
            *columns, first = (batch.iloc[:, i].to_numpy() for i in range(len(names) + 1))
            starts = np.flatnonzero(first).tolist()
            ends = starts[0] if starts else len(batch)
            if ends:
                pending.append([c[:ends] for c in columns])
            if starts:
                if pending:
                    yield from joined(pending)
                yield from results(columns, starts)
                pending = [[c[starts[-1] :] for c in columns]]
        if pending:
            yield from joined(pending)

    # The window leaves the rows of each group together, in one partition.
    return df.select("*", starts_group.alias("_" + max(names, key=len))).mapInPandas(run, schema)


def weighted_median(values: np.ndarray, counts: np.ndarray) -> float | None:
    total = int(counts.sum())
    if total == 0:
        return None
    order = np.argsort(values, kind="stable")
    v, c = values[order], np.cumsum(counts[order])
    lo = v[np.searchsorted(c, (total - 1) // 2 + 1)]
    hi = v[np.searchsorted(c, total // 2 + 1)]
    return float(lo) if total % 2 else float((lo + hi) / 2)


def exact_median(
    df: DataFrame,
    key: str,
    value: str,
    key_type: str,
    count_name: str = "rows",
    median_name: str = "median",
) -> DataFrame:
    """Exact median of ``value`` per ``key``, plus the row count.

    Rows are first reduced to a (key, value, count) histogram with a built-in
    aggregate, which Spark pre-aggregates before the shuffle; the per-key
    function then only sees distinct values, however many rows a key has.
    NULL values count as rows but not toward the median.
    """
    hist = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))

    def median_of(pdf: pd.DataFrame) -> pd.DataFrame:
        present = pdf[pdf[value].notna()]
        med = weighted_median(present[value].to_numpy(dtype="float64"), present["_n"].to_numpy(dtype="int64"))
        return pd.DataFrame({key: [pdf[key].iloc[0]], count_name: [int(pdf["_n"].sum())], median_name: [med]})

    schema = f"{key} {key_type}, {count_name} bigint, {median_name} double"
    return hist.groupBy(key).applyInPandas(median_of, schema)
