"""Mix sources by temperature: small sources gain weight, large ones lose it.

Each source's share of all tokens is raised to one exponent between 0 and 1
and the results are normalised.  The exponent is found by repeated bisection:
the smallest one whose mixture stays within a target entropy and a limit on
repetition.  The weights are then realised in blocks: each source gives as many
whole permutations of its documents as its budget covers, and a part of one
more up to the remaining tokens.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.frames import free_name, written

#: Exponents that one pass over the sources checks.
EXPONENTS_PER_PASS = 32
#: The order of a source's documents is cut into so many cells to find where its budget ends.
CELLS = 1024


@dataclass(frozen=True)
class Mixture:
    """Targets of a mixture."""

    #: How far the entropy of the weights may move from that of the token shares (0) to even weights (1).
    evenness: float = 0.5
    #: No document is used more often than this, relative to the least repeated source.
    max_repeats: float = 4.0
    #: Tokens to realise; None takes the least that uses every document at least once.
    budget: int | None = None


def count_words(text: Column) -> Column:
    """Words between white space; none for a null text."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")).cast("long")


def find_exponent(sources: DataFrame, mixture: Mixture, precision: float = 1e-6) -> float:
    """The smallest exponent in [0, 1] within the targets; ``sources`` has a positive ``tokens`` per row."""
    total, most, least, n = sources.agg(F.sum("tokens"), F.max("tokens"), F.min("tokens"), F.count(F.lit(1))).first()
    if n < 2 or most == least:
        return 1.0
    share = F.col("tokens") / total

    def entropies(exponents: list[float]) -> list[float]:
        sums = [f for a in exponents for f in (F.sum(F.pow(share, F.lit(a))), F.sum(F.pow(share, F.lit(a)) * F.log(share)))]
        row = sources.agg(*sums).first()
        return [math.log(z) - a * s / z for a, z, s in zip(exponents, row[::2], row[1::2])]

    natural = entropies([1.0])[0]
    target = natural + mixture.evenness * (math.log(n) - natural)
    low, high = max(0.0, 1 - math.log(mixture.max_repeats) / math.log(most / least)), 1.0
    while high - low > precision:
        tried = [low + (high - low) * i / EXPONENTS_PER_PASS for i in range(EXPONENTS_PER_PASS + 1)]
        within = next((i for i, h in enumerate(entropies(tried)) if h <= target + 1e-12), EXPONENTS_PER_PASS)
        if within == 0:
            return low
        low, high = tried[within - 1], tried[within]
    return high


def _plan(docs: DataFrame, source: str, tokens: Column, order: Column, mixture: Mixture) -> DataFrame:
    """Per source: its weight, its number of whole blocks, and the place where its partial block ends."""
    sized = docs.select(F.col(source).alias("source"), order.alias("place"), tokens.alias("tokens"))
    sized = sized.withColumn("cell", F.shiftright("place", 64 - int(math.log2(CELLS))))
    cells = written(sized.groupBy("source", "cell").agg(F.sum("tokens").alias("tokens")), "mix-cells")
    sources = written(cells.groupBy("source").agg(F.sum("tokens").alias("tokens")), "mix-sources")
    weighed = sources.where("tokens > 0")
    exponent = find_exponent(weighed, mixture)
    power, most = weighed.agg(F.sum(F.pow("tokens", F.lit(exponent))), F.max("tokens")).first()
    if power is None:
        return sources.select("source", F.lit(0.0).alias("weight"), F.lit(1).alias("blocks"), F.lit(None).cast("long").alias("end"))
    weight = F.pow("tokens", F.lit(exponent)) / power
    budget = mixture.budget if mixture.budget is not None else most ** (1 - exponent) * power
    uses = F.when(F.col("tokens") > 0, weight * budget / F.col("tokens")).otherwise(1.0)
    plan = sources.withColumn("weight", F.when(F.col("tokens") > 0, weight).otherwise(0.0)).withColumn("uses", uses)
    plan = plan.withColumn("blocks", F.floor(F.col("uses") + 1e-9).cast("int"))
    plan = plan.withColumn("rest", F.round((F.col("uses") - F.col("blocks")) * F.col("tokens")).cast("long"))

    # Find the cell in which the partial block ends, then the first document there that is too much.
    before = Window.partitionBy("source").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    running = cells.withColumn("offset", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    last_cell = running.join(plan, same(running, plan)).where((F.col("rest") > 0) & (F.col("offset") <= F.col("rest")) & (F.col("rest") < F.col("offset") + running["tokens"]))
    last_cell = last_cell.select(running["source"], "cell", "offset", "rest")
    inside = sized.join(last_cell, sized["source"].eqNullSafe(last_cell["source"]) & (sized["cell"] == last_cell["cell"]))
    so_far = Window.partitionBy(sized["source"]).orderBy("place").rangeBetween(Window.unboundedPreceding, 0)
    over = inside.select(sized["source"], "place", (F.col("offset") + F.sum("tokens").over(so_far) > F.col("rest")).alias("over"))
    ends = over.where("over").groupBy("source").agg(F.min("place").alias("end"))
    return plan.join(ends, same(plan, ends), "left").select(plan["source"], "weight", "blocks", "end")


def mix_sources(
    docs: DataFrame, id: str = "doc_id", source: str = "source", text: str = "text", mixture: Mixture = Mixture(), seed: int = 17
) -> DataFrame:
    """``docs`` with a row for each use of a document: ``weight``, ``block`` and ``place``.

    ``weight`` is its source's share of the mixture.  Blocks count from 0;
    each holds a source's documents once, in the order of ``place``.  With the
    default budget every document is in block 0.  Null is a source of its own.
    A source without any words has weight 0 and is used once.  Existing
    columns of these names are replaced.
    """
    docs = docs.drop("weight", "block", "place")
    order = lambda *block: F.xxhash64(F.lit(seed), *block, F.col(id), F.col(text))
    plan = written(_plan(docs, source, count_words(F.col(text)), order(), mixture), "mix-plan")
    names = {c: free_name(docs, f"mix_{c}") for c in plan.columns}
    plan = plan.withColumnsRenamed(names)
    used = docs.join(plan, docs[source].eqNullSafe(plan[names["source"]]))
    part = F.when(order() < F.col(names["end"]), 1).otherwise(0)
    times = F.col(names["blocks"]) + part
    used = used.where(times > 0).withColumn("block", F.explode(F.sequence(F.lit(0), times - 1)))
    return used.select(*docs.columns, F.col(names["weight"]).alias("weight"), "block", order(F.col("block")).alias("place"))
