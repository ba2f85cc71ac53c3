"""Aggregation building blocks that Spark has no single call for.

All of them use built-in aggregates, which Spark splits into a partial
(map-side) and a final step, so a hot key is pre-aggregated before the
shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Rows carrying their key's greatest ``order_col``; every tie is kept.

    Rows whose key or ordering value is NULL never count as latest.  ``rank``
    rather than ``row_number`` keeps ties; Spark plans the ``rank = 1`` filter
    as a per-partition group limit, so only candidate rows reach the sort.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc())
    cleaned = df
    for k in keys:
        cleaned = cleaned.where(F.col(k).isNotNull())
    cleaned = cleaned.where(F.col(order_col).isNotNull())
    return cleaned.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") == 1).drop("_rank")


def pearson(x: str | Column, y: str | Column, nulls: str = "skip") -> Column:
    """Pearson correlation that returns NULL instead of raising.

    ``nulls="skip"`` uses only rows where both values are present;
    ``nulls="zero"`` counts a missing value as 0.  The result is NULL for
    fewer than two rows or a column without variation.
    """
    xc = F.col(x) if isinstance(x, str) else x
    yc = F.col(y) if isinstance(y, str) else y
    if nulls == "zero":
        xc, yc = F.coalesce(xc, F.lit(0)).cast("double"), F.coalesce(yc, F.lit(0)).cast("double")
    elif nulls == "skip":
        both = xc.isNotNull() & yc.isNotNull()
        xc, yc = F.when(both, xc).cast("double"), F.when(both, yc).cast("double")
    else:
        raise ValueError("nulls must be 'skip' or 'zero'")
    return F.try_divide(F.covar_samp(xc, yc), F.stddev_samp(xc) * F.stddev_samp(yc))


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows under ``order``; give a total order to make it exact.

    Planned as ``TakeOrderedAndProject``: each task keeps only its own top k.
    """
    return df.orderBy(*order).limit(k)


def ranked_top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """:func:`top_k` numbered 1..k; the numbering window sees only the k rows."""
    head = top_k(df, k, order)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def with_row_index(df: DataFrame, name: str = "row_index", checkpoint_input: bool = False) -> DataFrame:
    """Number rows 0, 1, 2, ... in their current partition order, without a global sort.

    Each row's index is its partition's offset (a running sum over one count
    per partition) plus its place within the partition, read from
    ``monotonically_increasing_id``.  Only the per-partition counts, one row
    per partition, meet in one task.  For a file scan the order is the stored order.

    The input is read twice (counts, then numbering), so both reads must
    give the same partitions, as a file scan does.  For an input that ends
    in a shuffle, ``checkpoint_input`` first writes it to the session's
    checkpoint folder, which fixes its partitions and cuts its lineage.
    """
    if checkpoint_input:
        df = df.checkpoint()
    tagged = df.withColumn("_part", F.spark_partition_id()).withColumn("_id", F.monotonically_increasing_id())
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    position = F.col("_offset") + (F.col("_id") - F.shiftleft(F.col("_part").cast("long"), 33))
    return tagged.join(offsets, "_part").withColumn(name, position).drop("_part", "_id", "_offset")


def sorted_records(fields: Sequence[str]) -> Column:
    """All of a group's rows as an ascending list of ``struct(fields)``.

    Only for groups with a natural size bound, such as one person's history.
    """
    return F.sort_array(F.collect_list(F.struct(*[F.col(f) for f in fields])))


def group_quantiles(df: DataFrame, key: str, value: str, wanted: Mapping[str, float]) -> DataFrame:
    """Exact quantiles of ``value`` per ``key``, interpolated between neighbours; one column for each entry of ``wanted``.

    A key of any size is spread over many tasks.  Equal values are counted
    first and sorted by range, so each partition holds a stretch of a key's
    values.  Sums per key and partition tell where the wanted positions lie,
    and only those stretches are numbered value by value.  The sorted counts
    go to the checkpoint folder, which fixes their partitions.  NULL values
    are left out; a key without others gives no row.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(F.col(key).alias("k"), F.col(value).alias("v")).agg(F.count(F.lit(1)).alias("n"))
    stretches = counts.repartitionByRange("k", "v").checkpoint().withColumn("part", F.spark_partition_id())
    in_key = Window.partitionBy("k")
    sizes = (
        stretches.groupBy("k", "part")
        .agg(F.sum("n").alias("rows"))
        .withColumn("total", F.sum("rows").over(in_key))
        .withColumn("before", F.sum("rows").over(in_key.orderBy("part")) - F.col("rows"))
    )
    places = F.array(*[
        F.struct(F.lit(i).alias("i"), pick(F.lit(float(q)) * (F.col("total") - 1)).cast("long").alias("place"))
        for i, q in enumerate(wanted.values())
        for pick in (F.floor, F.ceil)
    ])
    here = F.filter(places, lambda p: (p["place"] >= F.col("before")) & (p["place"] < F.col("before") + F.col("rows")))
    holding = sizes.withColumn("places", here).where(F.size("places") > 0).drop("rows")
    up_to = F.col("before") + F.sum("n").over(Window.partitionBy("k", "part").orderBy("v"))
    found = (
        stretches.join(holding, ["k", "part"])
        .withColumn("up_to", up_to)
        .withColumn("at", F.explode("places"))
        .where((F.col("at.place") < F.col("up_to")) & (F.col("at.place") >= F.col("up_to") - F.col("n")))
    )
    out = []
    for i, (name, q) in enumerate(wanted.items()):
        mine = F.when(F.col("at.i") == i, F.col("v"))
        exact = F.lit(float(q)) * (F.max("total") - 1)
        out.append((F.min(mine) + (F.max(mine) - F.min(mine)) * (exact - F.floor(exact))).alias(name))
    return found.groupBy(F.col("k").alias(key)).agg(*out)
