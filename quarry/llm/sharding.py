"""Even shards of whole text groups: the smallest possible largest shard.

Documents with equal text form one atomic group.  Groups are laid out in the
order of their text hash, and the layout is cut into contiguous shards so that
the fullest shard is as small as any such cut allows.  The capacity is found
by search over a table of running sizes: each pass over that table checks many
capacities at once by filling shards greedily.  Documents then find their
shard by comparing their own hash with the cuts, without a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.frames import free_name, text_key, written

#: Capacities that one pass over the running sizes checks.
CAPACITIES_PER_PASS = 48


def text_size(text: Column) -> Column:
    """UTF-8 bytes of a text plus one for its end; a null text counts 1."""
    return F.octet_length(F.coalesce(text, F.lit(""))).cast("long") + 1


def _running_sizes(docs: DataFrame, text: str) -> DataFrame:
    """One row per distinct text: its hash pair, size of all copies, and running total in hash order.

    The hash space is cut into 4096 cells; only the cells' sums meet in one task.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    first, second = text_key(body)
    groups = written(
        docs.select(first.alias("k1"), second.alias("k2"), text_size(F.col(text)).alias("size"))
        .groupBy("k1", "k2")
        .agg(F.sum("size").alias("size")),
        "shard-groups",
    ).withColumn("cell", F.shiftright("k1", 52))
    before = Window.orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = groups.groupBy("cell").agg(F.sum("size").alias("total"))
    cells = cells.select("cell", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("cell").orderBy("k1", "k2").rowsBetween(Window.unboundedPreceding, 0)
    running = groups.join(cells, "cell").withColumn("end", F.col("offset") + F.sum("size").over(within))
    return written(running.select("k1", "k2", "size", "end"), "shard-running")


def _greedy_ends(running: DataFrame, capacities: list[int], shards: int) -> list[list[int]]:
    """For each capacity, where each shard ends when filled as far as it goes."""
    ends = [[0] for _ in capacities]
    for _ in range(shards):
        limits = [e[-1] + c for e, c in zip(ends, capacities)]
        reached = running.agg(*[F.max(F.when(F.col("end") <= F.lit(x), F.col("end"))) for x in limits]).first()
        for e, r in zip(ends, reached):
            e.append(max(e[-1], r or 0))
    return [e[1:] for e in ends]


def minimax_cuts(running: DataFrame, shards: int) -> list[tuple[int, int]]:
    """Hash pairs of the last group of every shard but the last, for the smallest feasible capacity."""
    total, largest = running.agg(F.max("end"), F.max("size")).first()
    if not total:
        return []
    low = max(-(-total // shards), largest)
    high = -(-total // shards) + largest
    while True:
        step = max(1, -(-(high - low) // CAPACITIES_PER_PASS))
        capacities = sorted({*range(low, high, step), high})
        ends = _greedy_ends(running, capacities, shards)
        fits = next(i for i, e in enumerate(ends) if e[-1] == total)
        if step == 1 or fits == 0:
            cuts = sorted({e for e in ends[fits] if e < total})
            break
        low, high = capacities[fits - 1] + 1, capacities[fits]
    rows = running.where(F.col("end").isin(cuts)).select("end", "k1", "k2").collect() if cuts else []
    return [(r["k1"], r["k2"]) for r in sorted(rows)]


def assign_shards(docs: DataFrame, shards: int = 8, text: str = "text") -> DataFrame:
    """``docs`` with a column ``shard`` from 0 to ``shards - 1``; byte sizes are as even as whole groups allow.

    Equal texts share a shard, also when one text holds more than its share
    of all bytes.  A null text counts as empty.  Fewer groups than shards
    leave the last shards empty; an empty table stays empty.  An existing
    column named ``shard`` is replaced.
    """
    cuts = minimax_cuts(_running_sizes(docs, text), shards)
    first, second = text_key(F.coalesce(F.col(text), F.lit("")))
    shard = F.lit(0)
    for k1, k2 in cuts:
        shard = shard + F.when((first > k1) | ((first == k1) & (second > k2)), 1).otherwise(0)
    return docs.withColumn("shard", shard.cast("int"))


def number_slots(sharded: DataFrame) -> DataFrame:
    """``sharded`` with ``slot``: 0, 1, 2, ... within each shard, without gaps.

    Rows are written once with their input partition; each partition numbers
    its own rows of a shard and adds what the partitions before it hold, so
    neither a full shard nor a repeated key meets in one task.  An existing
    column named ``slot`` is replaced.
    """
    sharded = sharded.drop("slot")
    part, place, offset = (free_name(sharded, n) for n in ("part", "place", "offset"))
    fixed = written(
        sharded.withColumn(part, F.spark_partition_id()).withColumn(place, F.monotonically_increasing_id()), "shard-slots"
    )
    before = Window.partitionBy("shard").orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    counts = fixed.groupBy("shard", part).agg(F.count(F.lit(1)).alias(offset))
    counts = counts.withColumn(offset, F.coalesce(F.sum(offset).over(before), F.lit(0)))
    within = Window.partitionBy("shard", part).orderBy(place)
    slot = (F.col(offset) + F.row_number().over(within) - 1).cast("long")
    return fixed.join(counts, ["shard", part]).withColumn("slot", slot).select(*sharded.columns, "slot")
