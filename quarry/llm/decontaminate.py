"""Find benchmark passages in a corpus.

A benchmark item counts as leaked where ten of its words in a row occur in a
document.  Each such window is a set of five-word shingles that a document has
to contain whole, so the rarest shingle is the only prefix that must be
joined: the corpus is first counted for the benchmark's shingles, then searched
for each window's rarest one.  A match is placed by the shingle's position in
the window, must fit between the document's ends, and is compared word by word.

The windows travel to the tasks, so their number is bounded: a benchmark of
more than ``BLOCK_WORDS`` words is searched in blocks, one after the other.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructField, StructType

from quarry.llm.frames import free_name, written
from quarry.llm.textbytes import Words, chunks, text_buffers

WINDOW, SHINGLE = 10, 5
#: The most benchmark words that are searched at once.
BLOCK_WORDS = 500_000

#: Digits, letters in lower case and everything beyond ASCII make words.
WORD_BYTES = np.array([b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 0 for b in range(256)], np.uint8)


class Windows:
    """The distinct windows of some benchmark items, with the ids of the items that have them."""

    def __init__(self, items: list[tuple[str | None, str | None]]):
        data, offsets = text_buffers(pa.array([t for _, t in items], pa.string()))
        words = Words(data, offsets, WORD_BYTES)
        hashes = {k: words.shingles(k) for k in range(1, SHINGLE + 1)}
        owners: dict[bytes, set[str]] = defaultdict(set)
        self.shingles: dict[bytes, tuple[int, int, np.ndarray]] = {}
        for (item, _), first, last in zip(items, words.first, words.first[1:]):
            size = min(WINDOW, last - first)
            for start in range(first, last - size + 1) if size else ():
                spelled = words.spell(start, size)
                k = min(SHINGLE, size)
                self.shingles.setdefault(spelled, (int(size), int(k), hashes[k][start : start + size - k + 1]))
                if item is not None:
                    owners[spelled].add(item)
        self.owners = dict(owners)

    def keys(self) -> dict[int, np.ndarray]:
        """All shingles by their number of words, sorted."""
        by_size = defaultdict(list)
        for _, k, hashes in self.shingles.values():
            by_size[k].append(hashes)
        return {k: np.unique(np.concatenate(v)) for k, v in by_size.items()}

    def prefixes(self, counts: dict[tuple[int, int], int]) -> dict[int, dict[int, list[tuple[int, int, bytes]]]]:
        """Per shingle size and rarest shingle: offset, size and words of the windows it stands for.

        A window with a shingle that the corpus lacks can't occur and is left out.
        """
        out: dict = defaultdict(lambda: defaultdict(list))
        for spelled, (size, k, hashes) in self.shingles.items():
            rarity = [counts.get((k, int(h)), 0) for h in hashes.astype(np.int64)]
            offset = int(np.argmin(rarity))
            if rarity[offset]:
                out[k][int(hashes[offset])].append((offset, size, spelled))
        return {k: dict(v) for k, v in out.items()}


def _found(hashes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Where ``hashes`` has one of the sorted ``keys``."""
    if not len(keys):
        return np.zeros(0, np.int64)
    return np.flatnonzero(keys[np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)] == hashes)


def _shingle_counts(docs: DataFrame, text: str, keys: dict[int, np.ndarray]) -> dict[tuple[int, int], int]:
    """How often each of ``keys`` occurs in the corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {k: np.zeros(len(v), np.int64) for k, v in keys.items()}
        for batch in batches:
            data, offsets = text_buffers(batch.column(0))
            for a, b in chunks(offsets):
                words = Words(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], WORD_BYTES)
                for k, wanted in keys.items():
                    hashes = words.shingles(k)
                    totals[k] += np.bincount(np.searchsorted(wanted, hashes[_found(hashes, wanted)]), minlength=len(wanted))
        for k, total in totals.items():
            some = total > 0
            rows = [np.full(some.sum(), k), keys[k][some].astype(np.int64), total[some]]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in rows], ["k", "shingle", "n"])

    counted = docs.select(text).mapInArrow(count, "k long, shingle long, n long")
    return {(r["k"], r["shingle"]): r["n"] for r in counted.groupBy("k", "shingle").agg(F.sum("n").alias("n")).collect()}


def _search(docs: DataFrame, text: str, prefixes: dict, owners: dict[bytes, set[str]], hits: str, items: str) -> DataFrame:
    """Add this block's matches to the columns ``hits`` (one byte a word) and ``items``."""
    keys = {k: np.array(sorted(v), np.uint64) for k, v in prefixes.items()}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffers(batch.column(batch.schema.get_field_index(text)))
            masks, found = [], []
            for a, b in chunks(offsets):
                words = Words(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], WORD_BYTES)
                mask = np.zeros(len(words.starts), np.uint8)
                leaked: dict[int, set[str]] = defaultdict(set)
                for k, wanted in keys.items():
                    hashes = words.shingles(k)
                    for at in _found(hashes, wanted):
                        doc = int(np.searchsorted(words.first, at, "right")) - 1
                        for offset, size, spelled in prefixes[k][int(hashes[at])]:
                            start = at - offset
                            if start >= words.first[doc] and start + size <= words.first[doc + 1] and words.spell(start, size) == spelled:
                                mask[start : start + size] = 1
                                leaked[doc] |= owners.get(spelled, set())
                masks += [mask[i:j].tobytes() for i, j in zip(words.first, words.first[1:])]
                found += [leaked.get(d, set()) for d in range(b - a)]
            if hits in batch.schema.names:
                earlier = zip(batch.column(hits).to_pylist(), batch.column(items).to_pylist())
                merged = [((np.frombuffer(m, np.uint8) | np.frombuffer(h, np.uint8)).tobytes(), s | set(i)) for m, s, (h, i) in zip(masks, found, earlier)]
                masks, found = [m for m, _ in merged], [s for _, s in merged]
            columns = {n: c for n, c in zip(batch.schema.names, batch.columns) if n not in (hits, items)}
            columns |= {hits: pa.array(masks, pa.binary()), items: pa.array([sorted(s) for s in found], pa.list_(pa.string()))}
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    kept = [f for f in docs.schema if f.name not in (hits, items)]
    return docs.mapInArrow(search, StructType([*kept, StructField(hits, BinaryType()), StructField(items, ArrayType(StringType()))]))


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` (words inside a leaked window) and ``leaked_items``.

    ``leaked_items`` lists the ids of the items found, as sorted strings
    without repeats.  An item of fewer than ten words is one window; an item
    without words finds nothing; windows of an item without an id are hits
    but name no item.  A null text has no words.  Existing columns of these
    names are replaced.
    """
    docs = docs.drop("n_words", "n_hit", "leaked_items")
    hits, items = free_name(docs, "hits"), free_name(docs, "items")
    entries = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).alias("text"))
    # Words are at least one byte and a gap, so half the bytes bound their number.
    size = entries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // (2 * block_words)))
    for block in range(blocks):
        part = entries.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block) if blocks > 1 else entries
        windows = Windows([(r["item"], r["text"]) for r in part.collect()])
        prefixes = windows.prefixes(_shingle_counts(docs, text, windows.keys()))
        docs = _search(docs, text, prefixes, windows.owners, hits, items)
        if block < blocks - 1:
            docs = written(docs, "leaks")
    hit_words = F.octet_length(F.translate(F.col(hits).cast("string"), "\x00", ""))
    out = docs.withColumn("n_words", F.octet_length(hits).cast(LongType())).withColumn("n_hit", hit_words.cast(LongType()))
    return out.withColumn("leaked_items", F.col(items)).drop(*{hits, items} - {"leaked_items"})

