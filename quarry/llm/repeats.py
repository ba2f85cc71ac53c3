"""Remove long passages that repeat anywhere in a corpus, byte for byte.

The suffixes of all texts are sorted into buckets only as far as is needed to
tell which 200-byte strings repeat.  Bucket identifiers are refined by doubling:
the identifier of a string is derived from those of its first part and of the
part at a later offset, so each round reuses the one before.

Positions are sampled for the first round.  Among the 32-byte strings inside
each 200-byte string, the one with the least identifier is its anchor.  Equal
strings have equal anchors, so a string whose anchor's bucket has one member is
unique and drops out.  Neighbouring strings with one anchor form a run, and
runs are refined and compared as a whole.  Where whole runs differ, at the edges
of a repeat, the strings that start and end with the anchor show how far a run
agrees with any other on either side; only single strings within that reach are
compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.frames import free_name, text_key, written
from quarry.llm.textbytes import chunks, mix, text_buffers

LENGTH, ANCHOR = 200, 32
#: How far beyond the anchor runs are compared on either side, in steps up to a whole string.
REACHES = (42, 84, 126, 168)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _refine(ids: np.ndarray, offset: int) -> np.ndarray:
    """Identifiers of longer strings, from those at each position and at ``offset`` after it."""
    return mix(ids[:-offset] * _STEP + ids[offset:])


def bucket_ids(data: np.ndarray, length: int, seed: int) -> Iterator[tuple[int, np.ndarray]]:
    """Sizes 1, 2, 4, ... up to ``length``, with the identifier of the string of that size at each position."""
    ids, size = mix(data.astype(np.uint64) + np.uint64(1000 * seed + 1)), 1
    yield size, ids
    while size < length and len(ids) > (step := min(size, length - size)):
        ids, size = _refine(ids, step), size + step
        yield size, ids


class Runs:
    """Runs of neighbouring 200-byte strings with one anchor, in a buffer of consecutive texts."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        by_size = dict(bucket_ids(data, LENGTH, 1))
        long = np.flatnonzero(np.diff(offsets) >= LENGTH)
        counts = np.diff(offsets)[long] - LENGTH + 1
        self.owner = self.first = self.last = self.anchor = np.zeros(0, np.int64)
        if not len(long):
            return
        starts = np.repeat(offsets[long], counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        # Smallest identifier first, then the leftmost.
        least = (by_size[ANCHOR] & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(by_size[ANCHOR]), dtype=np.uint64)
        width, wanted = 1, LENGTH - ANCHOR + 1
        while width < wanted:
            step = min(width, wanted - width)
            least, width = np.minimum(least[:-step], least[step:]), width + step
        anchor = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        owner = np.repeat(long, counts)
        begins = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])))
        ends = np.append(begins[1:], len(starts)) - 1
        self.owner, self.anchor = owner[begins], anchor[begins]
        self.first, self.last = starts[begins], starts[ends]
        self.bucket = by_size[ANCHOR][self.anchor]
        shape = (self.anchor - self.first).astype(np.uint64) * np.uint64(LENGTH) + (self.last - self.first).astype(np.uint64)
        self.whole = mix(mix(by_size[LENGTH][self.first] * _STEP + by_size[LENGTH][self.last]) + shape)


def _runs(texts: DataFrame) -> DataFrame:
    """One row per run: its text's key, first and last start, its anchor's bucket, and its own identifier."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["k1", "k2", "first", "last", "anchor", "bucket", "whole"]
        for batch in batches:
            data, offsets = text_buffers(batch.column("text"))
            for a, b in chunks(offsets):
                local = offsets[a : b + 1] - offsets[a]
                runs = Runs(data[offsets[a] : offsets[b]], local)
                if len(runs.owner):
                    keys = [batch.column(k)[a:b].take(pa.array(runs.owner)) for k in ("k1", "k2")]
                    places = [pa.array((x - local[runs.owner]).astype(np.int32)) for x in (runs.first, runs.last, runs.anchor)]
                    ids = [pa.array(x.astype(np.int64)) for x in (runs.bucket, runs.whole)]
                    yield pa.RecordBatch.from_arrays([*keys, *places, *ids], names)

    return texts.mapInArrow(find, "k1 long, k2 long, first int, last int, anchor int, bucket long, whole long")


def _with_texts(runs: DataFrame, texts: DataFrame) -> DataFrame:
    """One row for each text that has some of ``runs``: its key, its text, and these runs."""
    grouped = runs.groupBy("k1", "k2").agg(F.collect_list(F.struct(*[c for c in runs.columns if c not in ("k1", "k2")])).alias("runs"))
    one_each = texts.join(grouped.select("k1", "k2"), ["k1", "k2"], "left_semi").dropDuplicates(["k1", "k2"])
    return one_each.join(grouped, ["k1", "k2"]).select("k1", "k2", "text", "runs")


def _each_run(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, dict[str, np.ndarray]]]:
    """Of each chunk of texts: the bytes, and for each run its text's row, that text's offset, and the run's places."""
    data, offsets = text_buffers(batch.column("text"))
    lists = batch.column("runs")
    ends = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    runs = lists.flatten()
    places = {f.name: runs.field(f.name).to_numpy().astype(np.int64) for f in runs.type}
    for a, b in chunks(offsets):
        row = np.repeat(np.arange(a, b), np.diff(ends[a : b + 1]))
        yield data[offsets[a] : offsets[b]], row, offsets[row] - offsets[a], {c: v[ends[a] : ends[b]] for c, v in places.items()}


def _reach(runs: DataFrame, texts: DataFrame) -> DataFrame:
    """``runs``, shortened to the starts that can repeat.

    ``side`` is negative before the anchor and positive after it; its size is the step of :data:`REACHES`.
    """

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch.column("size").to_numpy()
            for data, row, offset, run in _each_run(batch):
                by_size = dict(bucket_ids(data, LENGTH, 1))
                for step, reach in enumerate(REACHES, 1):
                    length = ANCHOR + reach
                    part = max(s for s in by_size if s <= length)
                    for side, begin in ((-step, run["anchor"] - reach), (step, run["anchor"])):
                        inside = (begin >= 0) & (begin + length <= size[row])
                        at = (offset + begin)[inside]
                        ids = mix(by_size[part][at] * _STEP + by_size[part][at + length - part] + np.uint64(side % 16))
                        keys = [batch.column(k).take(pa.array(row[inside])) for k in ("k1", "k2")]
                        more = [pa.array(run["first"][inside].astype(np.int32)), pa.array(np.full(len(at), side, np.int32)), pa.array(ids.astype(np.int64))]
                        yield pa.RecordBatch.from_arrays([*keys, *more], ["k1", "k2", "first", "side", "id"])

    sized = _with_texts(runs, texts).withColumn("size", F.octet_length("text"))
    extended = written(sized.mapInArrow(extend, "k1 long, k2 long, first int, side int, id long"), "repeat-reach")
    shared = extended.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("id")
    steps = extended.join(shared, "id").groupBy("k1", "k2", "first").agg(F.min("side").alias("before"), F.max("side").alias("after"))
    # A run agrees with another up to somewhere before the next step.
    limit = lambda step: F.element_at(F.array(*map(F.lit, (*REACHES, REACHES[-1] + 1))), F.greatest(step, F.lit(0)) + 1) - 1
    reached = runs.join(steps, ["k1", "k2", "first"])
    low = F.greatest("first", F.col("anchor") - limit(-F.col("before")))
    high = F.least("last", F.col("anchor") - REACHES[-1] + limit(F.col("after")))
    return reached.select("k1", "k2", low.alias("first"), high.alias("last"), "anchor").where("first <= last")


def _strings(runs: DataFrame, texts: DataFrame) -> DataFrame:
    """Every single string of the given runs: the number of its run, its start, and its identifier."""

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, row, offset, run in _each_run(batch):
                counts = run["last"] - run["first"] + 1
                within = np.repeat(run["first"] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
                at = within + np.repeat(offset, counts)
                ids = [dict(bucket_ids(data, LENGTH, seed))[LENGTH][at] for seed in (1, 2)]
                names = [pa.array(np.repeat(run["run"], counts)), pa.array(within.astype(np.int32))]
                yield pa.RecordBatch.from_arrays([*names, *(pa.array(x.astype(np.int64)) for x in ids)], ["run", "first", "s1", "s2"])

    return _with_texts(runs, texts).mapInArrow(spell, "run long, first int, s1 long, s2 long")


def repeated_starts(texts: DataFrame) -> DataFrame:
    """Where 200-byte strings start that occur more than once: ``k1``, ``k2``, ``first`` and ``last`` start."""
    runs = _runs(texts)
    shared = runs.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("bucket")
    runs = written(runs.join(shared, "bucket"), "repeat-runs")

    example = F.min(F.struct("k1", "k2", "first", "last", "anchor")).alias("one")
    wholes = written(runs.groupBy("bucket", "whole").agg(F.count(F.lit(1)).alias("n"), example), "repeat-wholes")
    again = runs.join(wholes.where("n > 1").select("bucket", "whole"), ["bucket", "whole"]).select("k1", "k2", "first", "last").distinct()

    # Strings at the edge of a repeat may also lie inside a run that repeats as a whole: one example of it will do.
    edges = wholes.where("n = 1").select("bucket", "one.*")
    inside = wholes.where("n > 1").select("bucket", "one.*").join(edges.select("bucket").distinct(), "bucket", "left_semi")
    near = _reach(edges.unionByName(inside).drop("bucket"), texts).withColumn("run", F.monotonically_increasing_id())
    near = written(near, "repeat-edges")
    strings = written(_strings(near, texts), "repeat-strings")
    twice = strings.groupBy("s1", "s2").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("s1").distinct()
    found = strings.select("run", "first", "s1").join(twice, "s1").groupBy("run").agg(F.collect_list("first").alias("starts"))
    found = written(found, "repeat-found").join(near.select("run", "k1", "k2"), "run").select("k1", "k2", F.explode("starts").alias("first"))
    single = found.withColumn("last", F.col("first"))
    return again.union(single)


def remove_repeats(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the bytes that are left once repeated 200-byte strings are gone.

    Adds ``n_bytes``, ``n_removed``, ``n_spans`` (unbroken removed stretches)
    and ``kept`` (binary; a cut may fall inside a character).  Every occurrence
    of a repeated string goes, the first one too, and overlaps count.  A null
    text is empty; texts under 200 bytes stay whole.  Existing columns of these
    names are replaced.
    """
    docs = docs.drop("n_bytes", "n_removed", "n_spans", "kept")
    body = F.coalesce(F.col(text), F.lit(""))
    k1, k2 = text_key(body)
    texts = docs.select(k1.alias("k1"), k2.alias("k2"), body.alias("text")).where(F.octet_length("text") >= LENGTH)
    starts = written(repeated_starts(texts).groupBy("k1", "k2").agg(F.collect_list(F.struct("first", "last")).alias("starts")), "repeat-starts")
    names = {c: free_name(docs, f"repeat_{c}") for c in ("k1", "k2", "starts")}
    marked = docs.withColumns({names["k1"]: k1, names["k2"]: k2}).join(starts.withColumnsRenamed(names), [names["k1"], names["k2"]], "left")

    given = docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffers(batch.column(text))
            out = []
            for i, runs in enumerate(batch.column(names["starts"])):
                own = data[offsets[i] : offsets[i + 1]]
                edges = np.zeros(len(own) + 1, np.int32)
                if runs.is_valid:
                    first, last = (runs.values.field(c).to_numpy() for c in ("first", "last"))
                    np.add.at(edges, first, 1)
                    np.add.at(edges, last + LENGTH, -1)
                gone = np.cumsum(edges[:-1]) > 0
                spans = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[:1].sum())
                out.append((len(own), int(gone.sum()), spans, own[~gone].tobytes()))
            added = [pa.array(x, t) for x, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))] if out else []
            if out:
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in given), *added], [*given, "n_bytes", "n_removed", "n_spans", "kept"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema), "n_bytes long, n_removed long, n_spans long, kept binary"])
    return marked.select(*given, names["starts"]).mapInArrow(cut, schema)
