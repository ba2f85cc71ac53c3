"""Near-duplicate documents by Order MinHash and alignment.

A text is its sequence of five-word shingles, each labelled with how often it
has occurred so far.  A sketch takes the two shingles that are smallest under a
hash function and keeps them in text order, so it is sensitive to moved text as
well as to changed text.  Texts that share a sketch are candidates; two of them
are near copies if a banded alignment of their shingles matches at least 0.8 of
all distinct places.  Classes are the connected groups of near copies.

Only small buckets of candidates are compared pair by pair.  In every larger
one the texts are first compared with a few of its own, the pivots, which joins
up most of a group with work that grows with its size, not with its square.
Texts of large buckets that are still in different classes are then paired by
their rarest shingles.  Near copies differ in so few shingles that they must
share one of these, so no link between such texts is lost.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.frames import free_name, written
from quarry.llm.textbytes import Words, chunks, mix, text_buffers

SHINGLE, SIMILARITY = 5, 0.8
#: Sketches per text.  Two texts of similarity 0.8 share each with a chance of about 0.64.
SKETCHES = 12
#: Buckets with up to this many texts are compared pair by pair.
SMALL_BUCKET = 12
#: Pivots of each larger bucket.
PIVOTS = 2
#: A text is compared with a pivot if they share this many sketches; near copies share about 8.
PIVOT_SKETCHES = 3
#: Counters for how common shingles are; a shingle's hash chooses its counter.
COUNTERS = 1 << 20
#: Up to this many links are joined up in one task.
FEW_LINKS = 1_000_000

#: Everything but white space makes words.
WORD_BYTES = np.array([0 if b == 0x20 or 9 <= b <= 13 else b for b in range(256)], np.uint8)
_LAST = np.uint64(2**64 - 1)


def _labelled_shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shingles of consecutive texts, labelled by occurrence, and where each text's begin.

    A text of fewer than five words is one shingle; without words it has none.
    """
    words = Words(data, offsets, np.where(np.arange(256) == 0, 1, WORD_BYTES).astype(np.uint8))
    n = np.diff(words.first)
    counts = np.where(n >= SHINGLE, n - SHINGLE + 1, np.minimum(n, 1))
    begin = np.append(0, np.cumsum(counts))
    owner = np.repeat(np.arange(len(n)), counts)
    out = np.zeros(begin[-1], np.uint64)
    full = n[owner] >= SHINGLE
    at = words.first[owner] + np.arange(len(owner)) - begin[owner]
    out[full] = words.shingles(SHINGLE)[at[full]]
    for doc in np.flatnonzero((n > 0) & (n < SHINGLE)):
        h = np.uint64(n[doc])
        for w in words.hashes[words.first[doc] : words.first[doc + 1]]:
            h = mix(np.array([h ^ w]))[0]
        out[begin[doc]] = h
    order = np.lexsort((out, owner))
    same = np.zeros(len(out), bool)
    same[1:] = (out[order][1:] == out[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    if same.any():
        place = np.arange(len(out))
        occurrence = place - np.maximum.accumulate(np.where(same, 0, place))
        out[order] = np.where(occurrence > 0, mix(out[order] + occurrence.astype(np.uint64)), out[order])
    return out, begin


def _sketches(shingles: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """For each text with shingles, a row of :data:`SKETCHES` values."""
    some = np.flatnonzero(np.diff(begin))
    starts, counts = begin[:-1][some], np.diff(begin)[some]
    out = np.zeros((len(some), SKETCHES), np.int64)
    for i in range(SKETCHES):
        ranked = mix(shingles ^ mix(np.array([i + 1], np.uint64)))
        places = []
        for _ in range(2):
            least = np.minimum.reduceat(ranked, starts)
            hits = np.flatnonzero(ranked == np.repeat(least, counts))
            first = hits[np.searchsorted(hits, starts)]
            places.append(first)
            ranked[first] = _LAST
        a, b = np.minimum(*places), np.maximum(*places)
        out[:, i] = mix(mix(shingles[a]) * np.uint64(3) + shingles[b] + np.uint64(i)).astype(np.int64)
    return out


def _sketch_texts(texts: DataFrame) -> DataFrame:
    """``key`` and ``bucket`` for every sketch of every text, and the text's number of shingles as ``size``."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffers(batch.column("text"))
            for a, b in chunks(offsets):
                shingles, begin = _labelled_shingles(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                some = np.flatnonzero(np.diff(begin))
                if len(some):
                    keys = batch.column("key")[a:b].take(pa.array(np.repeat(some, SKETCHES)))
                    sizes = np.repeat(np.diff(begin)[some], SKETCHES).astype(np.int32)
                    yield pa.RecordBatch.from_arrays([keys, pa.array(_sketches(shingles, begin).ravel()), pa.array(sizes)], ["key", "bucket", "size"])

    return texts.select("key", "text").mapInArrow(sketch, "key binary, bucket long, size int").distinct()


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Matched share of the labelled shingles of two texts, aligned in order within a band.

    The band is as wide as an alignment that reaches :data:`SIMILARITY` can
    drift, so it loses no such alignment.  For less similar texts the value is
    rough, but below :data:`SIMILARITY`.
    """
    least = SIMILARITY / (1 + SIMILARITY) * (len(a) + len(b))
    if min(len(a), len(b)) < least:
        return 0.0
    order = np.argsort(b)
    at = order[np.minimum(np.searchsorted(b, a, sorter=order), len(b) - 1)]
    here = np.flatnonzero(b[at] == a)
    there = at[here]
    there = there[np.abs(here - there) <= len(a) + len(b) - 2 * least + 1]
    matched = len(there)
    if matched < least - 1e-9:
        return matched / (len(a) + len(b) - matched)
    if (there[1:] < there[:-1]).any():
        tails: list[int] = []
        for j in there.tolist():
            place = bisect_left(tails, j)
            tails[place : place + 1] = [j]
        matched = len(tails)
    return matched / (len(a) + len(b) - matched)


def _compare(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with ``alike``, the similarity of their texts."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [text_buffers(batch.column(c)) for c in ("text_a", "text_b")]
            alike = []
            for first, last in chunks(sides[0][1] + sides[1][1]):
                parts = [_labelled_shingles(d[o[first] : o[last]], o[first : last + 1] - o[first]) for d, o in sides]
                (x, i), (y, j) = parts
                alike += [similarity(x[i[k] : i[k + 1]], y[j[k] : j[k + 1]]) for k in range(last - first)]
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(alike, pa.float64())], ["a", "b", "alike"])

    side = lambda c: texts.select(F.col("key").alias(c), F.col("text").alias(f"text_{c}"))
    joined = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b")
    return written(joined.mapInArrow(compare, "a binary, b binary, alike double"), "near-compared")


def _connect_few(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """:func:`connect` for links that fit into one task."""
    above: dict[bytes, bytes] = {}

    def root(key: bytes) -> bytes:
        while (up := above.setdefault(key, key)) != key:
            above[key] = key = above[up]
        return key

    for batch in batches:
        for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist()):
            low, high = sorted((root(a), root(b)))
            above[high] = low
    roots = [root(key) for key in list(above)]
    yield pa.RecordBatch.from_arrays([pa.array(list(above), pa.binary()), pa.array(roots, pa.binary())], ["key", "root"])


def connect(links: DataFrame, few: int = FEW_LINKS) -> DataFrame:
    """``key`` and ``root``, the least key of its connected group, for every end of a link (a, b)."""
    if links.count() <= few:
        return written(links.select("a", "b").coalesce(1).mapInArrow(_connect_few, "key binary, root binary"), "near-roots")
    both = links.select("a", "b").union(links.select("b", "a")).distinct()
    edges = written(both, "near-edges")
    roots = written(edges.groupBy(F.col("a").alias("key")).agg(F.least(F.col("key"), F.min("b")).alias("root")), "near-roots")
    while True:
        seen = edges.join(roots.select(F.col("key").alias("b"), "root"), "b").groupBy(F.col("a").alias("key")).agg(F.min("root").alias("seen"))
        nearer = roots.join(seen, "key").select("key", F.col("root").alias("old"), F.least("root", "seen").alias("root"))
        # A root has a root of its own by now: take that.
        jump = roots.select(F.col("key").alias("root"), F.col("root").alias("next"))
        moved = written(nearer.join(jump, "root").select("key", "old", F.least("root", "next").alias("root")), "near-roots")
        roots = moved.select("key", "root")
        if moved.where("old <> root").isEmpty():
            return roots


def _may_match(size: Column, other: Column) -> Column:
    """Whether texts of these numbers of shingles can reach :data:`SIMILARITY`."""
    return F.least(size, other) >= SIMILARITY * F.greatest(size, other) - 1e-6


def _within_small(buckets: DataFrame) -> DataFrame:
    """Pairs of texts of one small bucket."""
    small = buckets.where(F.col("n") <= SMALL_BUCKET)
    other = small.select("bucket", F.col("key").alias("other"), F.col("size").alias("other_size"))
    pairs = small.join(other, "bucket").where(F.col("key") < F.col("other"))
    return pairs.where(_may_match(F.col("size"), F.col("other_size"))).select(F.col("key").alias("a"), F.col("other").alias("b"))


def _with_pivots(buckets: DataFrame) -> DataFrame:
    """Pairs of texts and pivots of their large buckets.

    Every text of a bucket can be its pivot.  Those with the most common
    sketches have the fewest edits of their own, so most links meet in them.
    """
    common = buckets.groupBy("key").agg(F.sum("n").alias("common"))
    large = buckets.where(F.col("n") > SMALL_BUCKET)
    part = F.pmod(F.xxhash64("key"), F.lit(PIVOTS))
    # The best of each of a few random parts, so that no bucket has to be sorted.
    best = [F.max(F.when(part == i, F.struct("common", "key", "size"))) for i in range(PIVOTS)]
    pivots = large.join(common, "key").groupBy("bucket").agg(F.array(*best).alias("pivots"))
    pivots = pivots.select("bucket", F.explode("pivots").alias("pivot")).where("pivot is not null")
    pairs = large.join(pivots, "bucket").where((F.col("key") != F.col("pivot.key")) & _may_match(F.col("size"), F.col("pivot.size")))
    met = pairs.groupBy("key", F.col("pivot.key").alias("other")).agg(F.count(F.lit(1)).alias("shared")).where(F.col("shared") >= PIVOT_SKETCHES)
    return met.select(F.least("key", "other").alias("a"), F.greatest("key", "other").alias("b"))


def _still_apart(buckets: DataFrame, roots: DataFrame) -> DataFrame:
    """``key`` and ``root`` of the texts in large buckets that hold several classes."""
    rooted = buckets.where(F.col("n") > SMALL_BUCKET).join(roots, "key", "left").withColumn("root", F.coalesce("root", "key"))
    several = rooted.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    return rooted.join(several, "bucket", "left_semi").select("key", "root").distinct()


def _commonness(texts: DataFrame) -> np.ndarray:
    """For each counter a number that grows with how many shingles of ``texts`` it met; 0 for up to one."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            data, offsets = text_buffers(batch.column("text"))
            for a, b in chunks(offsets):
                shingles, _ = _labelled_shingles(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                np.add.at(met, (shingles % np.uint64(COUNTERS)).astype(np.int64), 1)
        used = np.flatnonzero(met)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(met[used])], ["counter", "n"])

    total = texts.select("text").mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(COUNTERS, np.uint8)
    out[total["counter"].to_numpy()] = 4 * np.log2(total["n"].to_numpy())
    return out


def _rarest_shingles(texts: DataFrame) -> DataFrame:
    """The rarest shingles of each text, with their rank ``at`` in it.

    All texts rank shingles in one order.  A near copy lacks at most a fifth
    of them, so the first one that both have is among those given here.
    """
    common = _commonness(texts)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffers(batch.column("text"))
            for a, b in chunks(offsets):
                shingles, begin = _labelled_shingles(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                sizes = np.diff(begin)
                owner = np.repeat(np.arange(b - a), sizes)
                level = common[(shingles % np.uint64(COUNTERS)).astype(np.int64)]
                order = np.lexsort((shingles, level, owner))
                at = np.arange(len(order)) - begin[owner]
                # A shingle that no other text has cannot pair its text.
                some = np.flatnonzero((at <= (1 - SIMILARITY) * sizes[owner] + 1e-6) & (level[order] > 0))
                who = pa.array(owner[some] + a)
                columns = [batch.column("key").take(who), batch.column("root").take(who), pa.array(sizes[owner[some]].astype(np.int32))]
                columns += [pa.array(shingles[order[some]].astype(np.int64)), pa.array(at[some].astype(np.int32))]
                yield pa.RecordBatch.from_arrays(columns, ["key", "root", "size", "shingle", "at"])

    return written(texts.select("key", "root", "text").mapInArrow(pick, "key binary, root binary, size int, shingle long, at int"), "near-rare")


def _across_classes(texts: DataFrame) -> DataFrame:
    """Pairs of texts with different roots that can be near copies by their rarest shingles."""
    rare = _rarest_shingles(texts)
    share = SIMILARITY / (1 + SIMILARITY)
    # The smaller text of a pair has to share even more of its own shingles.
    small = rare.where(F.col("at") <= (1 - 2 * share) * F.col("size") + 1e-6)
    large = rare.select("shingle", *[F.col(c).alias(f"other_{c}") for c in ("key", "root", "size", "at")])
    ordered = F.struct("size", "key") < F.struct("other_size", "other_key")
    # From the first common shingle on, each text has only so many left to share.
    left = F.least(F.col("size") - F.col("at"), F.col("other_size") - F.col("other_at"))
    enough = left >= share * (F.col("size") + F.col("other_size")) - 1e-6
    pairs = small.join(large, "shingle").where((F.col("root") != F.col("other_root")) & ordered & enough)
    return pairs.select(F.col("key").alias("a"), F.col("other_key").alias("b")).distinct()


def _find_links(buckets: DataFrame, texts: DataFrame) -> DataFrame:
    """``key`` and ``root`` of every text that has a near copy.

    ``buckets`` has ``key``, ``size`` and ``bucket`` for each shared sketch,
    and ``n``, how many texts share it.
    """
    pairs = written(_within_small(buckets).union(_with_pivots(buckets)).distinct(), "near-pairs")
    links = _compare(pairs, texts).where(F.col("alike") >= SIMILARITY)
    roots = connect(links)
    apart = written(texts.join(_still_apart(buckets, roots), "key"), "near-apart")
    if apart.isEmpty():
        return roots
    more = _compare(written(_across_classes(apart), "near-pairs"), apart).where(F.col("alike") >= SIMILARITY)
    return roots if more.isEmpty() else connect(links.union(more))


def find_near_copies(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``class_id``, the least id of its class of near copies.

    Equal texts are always in one class.  Rows without words are in a class
    with only those of the same id.  An existing column ``class_id`` is replaced.
    """
    docs = docs.drop("class_id")
    spoken = F.col(text).rlike(r"[^\x20\x09-\x0D]")
    # Every row without words gets a key of its own from its id.
    own = F.concat(F.lit("-"), F.coalesce(F.col(id).cast("string"), F.lit("")))
    key = F.when(spoken, F.unhex(F.md5(text))).otherwise(F.encode(own, "UTF-8"))
    keyed = docs.select(F.col(id).alias("id"), F.col(text).alias("text"), key.alias("key"))
    sketched = written(_sketch_texts(keyed.where(spoken_text := F.col("text").rlike(r"[^\x20\x09-\x0D]"))), "near-sketches")
    shared = sketched.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    buckets = written(sketched.join(shared, "bucket"), "near-buckets")
    wanted = buckets.select("key").distinct()
    texts = written(keyed.where(spoken_text).join(wanted, "key", "left_semi").select("key", "text").dropDuplicates(["key"]), "near-texts")
    roots = _find_links(buckets, texts)

    ids = keyed.select("id", "key").join(roots, "key", "left").select("id", "key", F.coalesce("root", "key").alias("root"))
    classes = ids.groupBy("root").agg(F.min("id").alias("class_id"))
    members = written(ids.select("key", "root").distinct().join(classes, "root").select("key", "class_id"), "near-classes")
    name = free_name(docs, "near_key")
    return docs.withColumn(name, key).join(members.withColumnRenamed("key", name), name).drop(name)


def keep_first(classed: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each class of :func:`find_near_copies`: one with the least id."""
    name = free_name(classed, "near_text")
    first = classed.where(F.col(id).eqNullSafe(F.col("class_id"))).withColumn(name, F.md5(text))
    return first.dropDuplicates([id, name]).drop(name)
