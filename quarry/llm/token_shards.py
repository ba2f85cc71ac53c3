"""Token ids in binary shards, with constant-time access by document key.

A store is a folder-like set of files with two tables that name them:

* A payload file holds the ids of consecutive documents as little-endian
  unsigned integers, of 16 bits if all ids of the vocabulary fit and of 32
  otherwise, then the number of ids of each document as
  unsigned 32-bit integers.  Documents are in ascending key order over all
  shards.
* An index file holds a minimal perfect hash over its part of the keys: levels
  of bits in which each key owns one set bit, whose rank is the key's slot.  A
  slot holds a fingerprint, which tells unknown keys apart, and where the
  key's first document starts.

Tasks write files under names of their own; only names that reach the tables
belong to the store, so a task that runs twice does no harm.
"""

from __future__ import annotations

import io
import os
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm.frames import written
from quarry.llm.textbytes import chunks, mix, text_buffers
from quarry.scratch import fresh_path

#: Where a text can be cut without changing its tokens: at a space between two other characters.
_CUT = re.compile(r"(?<=\S) (?=\S)")
_WHITE = r"[\t-\r\x1c-\x1f\x{85}\pZ]"
#: A text with a space where it can't be cut: at its start, its end or beside other white space.
_UNCUT_SPACE = f"^ | $| {_WHITE}|{_WHITE} "
#: A piece whose tokens depend on what stands beside it, or with a space inside.
_LONE = f"^{_WHITE}|{_WHITE}$| "
#: Bytes of short texts, or characters of a long one, that are encoded at a time.
PART = 8_000_000
#: Pieces between cuts that are handed to the tokenizer at a time.
PIECES = 10_000
#: Documents that start within this many ids of a shard are read together.
IDS_PER_READ = 4_000_000


class Encoder:
    """Encodes texts with a byte-level tokenizer.

    Such a tokenizer never joins a token across a space that follows another
    character, so a text's ids are those of its pieces in a row, and each
    distinct piece is encoded once.
    """

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        vocabulary = self.tokenizer.get_vocab()
        #: Whether a token begins with a space, which byte-level vocabularies write as this letter.
        self.spaced = np.zeros(max(vocabulary.values()) + 1, bool)
        self.spaced[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True

    def _encode_alone(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(found), np.uint32), np.fromiter(map(len, found), np.int64)

    def _encode_joined(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of pieces after a space; as none has a space inside, each space begins a piece."""
        text = " " + pc.binary_join(pa.ListArray.from_arrays([0, len(pieces)], pieces), " ")[0].as_py()
        ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
        return ids, np.diff(np.flatnonzero(self.spaced[ids]), append=len(ids))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts`` in a row, and how many belong to each text."""
        split, uncut = pc.split_pattern(texts, " "), pc.match_substring_regex(texts, _UNCUT_SPACE)
        if pc.any(uncut).as_py():
            other = pa.array(map(_CUT.split, texts.filter(uncut).to_pylist()), split.type)
            order = np.argsort(uncut.to_numpy(zero_copy_only=False), kind="stable")
            split = pa.concat_arrays([split.filter(pc.invert(uncut)), other]).take(pa.array(np.argsort(order)))
        pieces = split.flatten().dictionary_encode()
        starts = split.offsets.to_numpy()[:-1] - split.offsets[0].as_py()
        numbers = pieces.indices.to_numpy().astype(np.int64)
        first = pieces.dictionary.take(pa.array(numbers[starts]))
        lone = pc.match_substring_regex(pieces.dictionary, _LONE)
        joined, alone = pieces.dictionary.filter(pc.invert(lone)), pieces.dictionary.filter(lone)
        # Pieces are encoded in this order; the first piece of a text has no space before it.
        coded = [self._encode_joined(joined[i : i + PIECES]) for i in range(0, len(joined), PIECES)]
        coded += [self._encode_alone([" " + piece for piece in alone.to_pylist()]), self._encode_alone(first.to_pylist())]
        numbers = np.argsort(np.argsort(lone.to_numpy(zero_copy_only=False), kind="stable"))[numbers]
        numbers[starts] = len(lone) + np.arange(len(texts))
        ids, sizes = (np.concatenate(x) for x in zip(*coded))
        counts = sizes[numbers]
        shift = (np.cumsum(sizes) - sizes)[numbers] - (np.cumsum(counts) - counts)
        return ids[np.arange(counts.sum()) + np.repeat(shift, counts)], np.add.reduceat(counts, starts)


def sections(text: str, size: int = PART) -> Iterator[str]:
    """``text`` in sections of about ``size`` characters that are encoded like the whole."""
    start = 0
    while cut := _CUT.search(text, start + size):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


class PerfectHash:
    """A minimal perfect hash of distinct pairs of 64-bit hashes: each pair gets its own slot from 0 on."""

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.ranks = [np.cumsum(x, dtype=np.int64) for x in levels]

    @staticmethod
    def _place(k1: np.ndarray, k2: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(k1 ^ mix(k2 + np.uint64(level))) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, k1: np.ndarray, k2: np.ndarray) -> PerfectHash:
        """Keys that share a place at one level compete again at the next."""
        levels = []
        while len(k1):
            place = cls._place(k1, k2, len(levels), 2 * len(k1))
            alone = np.bincount(place, minlength=2 * len(k1)) == 1
            levels.append(alone)
            k1, k2 = k1[~alone[place]], k2[~alone[place]]
        return cls(levels)

    def slots(self, k1: np.ndarray, k2: np.ndarray) -> np.ndarray:
        """The slot of each key; a key that was not built in gets any slot, or -1."""
        out, left, before = np.full(len(k1), -1, np.int64), np.arange(len(k1)), 0
        for level, (bits, rank) in enumerate(zip(self.levels, self.ranks)):
            place = self._place(k1[left], k2[left], level, len(bits))
            here = bits[place]
            out[left[here]] = before + rank[place[here]] - 1
            left, before = left[~here], before + int(rank[-1])
        return out


def _place(folder: str) -> tuple[fs.FileSystem, str]:
    # Spark's names for S3 folders differ from those of the file library.
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))


def _create(folder: str, name: str) -> pa.NativeFile:
    where, path = _place(folder)
    where.create_dir(path)
    return where.open_output_stream(f"{path}/{name}")


def _open(folder: str, name: str) -> pa.NativeFile:
    where, path = _place(folder)
    return where.open_input_file(f"{path}/{name}")


def key_hashes(key: Column) -> list[Column]:
    """The two hashes that stand for a key of any type; null is a key as well."""
    return [F.xxhash64(key, key.isNull()), F.xxhash64(F.lit("second"), key, key.isNull())]


@dataclass(frozen=True)
class TokenStore:
    """The tables that describe a store written by :func:`write_store`."""

    folder: str
    #: shard, file, rows, tokens and start (ids in all shards before) of each payload file.
    shards: DataFrame
    #: part and file of each index file.
    index: DataFrame
    parts: int
    #: How payload files hold an id.
    id_type: str


def write_store(
    docs: DataFrame,
    tokenizer: str,
    key: str = "doc_id",
    text: str = "text",
    end_id: int = 0,
    shard_bytes: int = 64_000_000,
    keys_per_part: int = 100_000,
) -> TokenStore:
    """Encode ``docs`` and write payload and index files into the session's shared folder.

    ``tokenizer`` is the JSON text of a byte-level tokenizer; ``end_id`` closes
    each document.  A null text is empty.  Rows are ordered by key, nulls
    first, then by text; rows with one key stay side by side, also where
    they fill several shards.
    """
    folder = fresh_path(docs.sparkSession, "tokens")
    ids_in_use = Tokenizer.from_str(tokenizer).get_vocab().values()
    id_type = "<u2" if max(*ids_in_use, end_id) < 1 << 16 else "<u4"
    body = F.coalesce(F.col(text), F.lit(""))
    size, rows = docs.agg(F.sum(F.octet_length(text)), F.count(F.lit(1))).first()
    k1, k2 = key_hashes(F.col(key))
    order = [F.col("key"), F.xxhash64("text"), F.col("text")]
    sorted_docs = (
        docs.select(F.col(key).alias("key"), body.alias("text"), k1.alias("k1"), k2.alias("k2"))
        .repartitionByRange(max(1, -(-(size or 0) // shard_bytes)), *order[:2])
        .sortWithinPartitions(*order)
    )

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task has one core, so the tokenizer starts no threads of its own.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, keys, sizes = Encoder(tokenizer), [], []
        name, payload = f"ids-{uuid.uuid4().hex}", None
        for batch in batches:
            payload = payload or _create(folder, name)
            texts = batch.column("text")
            for a, b in chunks(text_buffers(texts)[1], PART):
                if b - a > 1:
                    ids, counts = encoder.encode(texts[a:b])
                    payload.write(np.insert(ids, np.cumsum(counts), end_id).astype(id_type).tobytes())
                    sizes.append(counts + 1)
                    continue
                # A long text comes alone and is written a section at a time.
                count = 1
                for section in sections(texts[a].as_py()):
                    ids, _ = encoder.encode(pa.array([section]))
                    payload.write(ids.astype(id_type).tobytes())
                    count += len(ids)
                payload.write(np.array([end_id], id_type).tobytes())
                sizes.append([count])
            # Copies, as the columns of a batch would keep its texts in memory.
            keys.append([batch.column(c).to_numpy().copy() for c in ("k1", "k2")])
        if payload is None:
            return
        counts = np.concatenate(sizes).astype(np.int64)
        payload.write(counts.astype("<u4").tobytes())
        payload.close()
        offsets = np.cumsum(counts) - counts
        done = 0
        for hashes in keys:
            n = len(hashes[0])
            added = [np.full(n, TaskContext.get().partitionId()), np.arange(done, done + n), offsets[done : done + n], counts[done : done + n]]
            columns = [*(pa.array(x, pa.int64()) for x in [*hashes, *added]), pa.array([name] * n, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["k1", "k2", "shard", "row", "offset", "tokens", "file"])
            done += n

    placed = written(sorted_docs.mapInArrow(store, "k1 long, k2 long, shard long, row long, offset long, tokens long, file string"), "token-rows")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = placed.groupBy("shard", "file").agg(F.count(F.lit(1)).alias("rows"), F.sum("tokens").alias("tokens"))
    shards = shards.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))

    parts = max(1, -(-rows // keys_per_part))
    entries = placed.groupBy("k1", "k2").agg(F.min(F.struct("shard", "row", "offset")).alias("first"), F.count(F.lit(1)).alias("rows"))
    entries = entries.select(F.pmod("k1", F.lit(parts)).alias("part"), "k1", "k2", "first.*", "rows")

    def build(keys: pd.DataFrame) -> pd.DataFrame:
        k1, k2 = (keys[c].to_numpy().astype(np.uint64) for c in ("k1", "k2"))
        perfect = PerfectHash.build(k1, k2)
        slot = np.argsort(perfect.slots(k1, k2))
        out = io.BytesIO()
        fields = {c: keys[c].to_numpy()[slot] for c in ("shard", "row", "offset", "rows")}
        fields["fingerprint"] = (k2[slot] >> np.uint64(32)).astype(np.uint32)
        levels = {f"level{i}": np.packbits(x) for i, x in enumerate(perfect.levels)}
        np.savez(out, sizes=np.array([len(x) for x in perfect.levels]), **levels, **fields)
        name = f"index-{uuid.uuid4().hex}"
        with _create(folder, name) as file:
            file.write(out.getbuffer())
        return pd.DataFrame({"part": keys["part"].iloc[:1], "file": [name]})

    index = written(entries.groupBy("part").applyInPandas(build, "part long, file string"), "token-index")
    return TokenStore(folder, written(shards, "token-shards"), index, parts, id_type)


def read_documents(store: TokenStore, keys: DataFrame, key: str = "doc_id") -> DataFrame:
    """The stored documents of each key: the key, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts all ids stored before the document and ``ids`` holds
    its ids, end id included, as little-endian unsigned 32-bit integers.
    A key with several documents gives a row for each; an unknown key gives
    none.  Repeated keys are looked up once.
    """
    folder, id_type, kind = store.folder, store.id_type, dict(keys.dtypes)[key]
    width = np.dtype(id_type).itemsize
    # One short line per payload file.
    shards = store.shards.orderBy("shard").toPandas()
    k1, k2 = key_hashes(F.col("key"))
    asked = keys.select(F.col(key).alias("key")).distinct().select(F.col("key").cast("string"), k1.alias("k1"), k2.alias("k2"))
    asked = asked.withColumn("part", F.pmod("k1", F.lit(store.parts))).join(store.index, "part")

    def look_up(rows: pd.DataFrame) -> pd.DataFrame:
        with _open(folder, rows["file"].iloc[0]) as f:
            saved = np.load(io.BytesIO(f.read()))
            levels = [np.unpackbits(saved[f"level{i}"], count=n).astype(bool) for i, n in enumerate(saved["sizes"])]
            table = {c: saved[c] for c in ("shard", "row", "offset", "rows", "fingerprint")}
        a, b = (rows[c].to_numpy().astype(np.uint64) for c in ("k1", "k2"))
        slots = PerfectHash(levels).slots(a, b)
        known = (slots >= 0) & (table["fingerprint"][slots] == (b >> np.uint64(32)).astype(np.uint32))
        found = pd.DataFrame({"key": rows["key"][known]} | {c: table[c][slots[known]] for c in ("shard", "row", "offset", "rows")})
        # Documents of one key may go on in the next shards.
        pieces = []
        while len(found):
            here = np.minimum(found["rows"], shards["rows"].to_numpy()[np.searchsorted(shards["shard"], found["shard"])] - found["row"])
            pieces.append(found.assign(rows=here))
            found = found.assign(rows=found["rows"] - here, row=0, offset=0)
            found = found[found["rows"] > 0]
            following = np.searchsorted(shards["shard"], found["shard"], "right")
            found = found.assign(shard=shards["shard"].to_numpy()[following])
        return pd.concat(pieces) if pieces else found

    places = asked.groupBy("part").applyInPandas(look_up, "key string, shard long, row long, offset long, rows long")
    by_shard = shards.set_index("shard")

    def read(rows: pd.DataFrame) -> pd.DataFrame:
        shard = by_shard.loc[rows["shard"].iloc[0]]
        out = []
        with _open(folder, shard["file"]) as f:
            for key, row, offset, count in rows.sort_values("offset")[["key", "row", "offset", "rows"]].itertuples(index=False):
                f.seek(width * int(shard["tokens"]) + 4 * int(row))
                for n in np.frombuffer(f.read(4 * int(count)), "<u4").tolist():
                    f.seek(width * int(offset))
                    ids = np.frombuffer(f.read(width * n), id_type).astype("<u4").tobytes()
                    out.append((key, int(shard["start"] + offset), n, ids))
                    offset += n
        return pd.DataFrame(out, columns=["key", "start", "n_tokens", "ids"])

    # Keys travel as text, as pandas would turn integers beside a null into floats.
    stretch = F.floor(F.col("offset") / IDS_PER_READ).alias("stretch")
    documents = places.groupBy("shard", stretch).applyInPandas(read, "key string, start long, n_tokens long, ids binary")
    return documents.withColumn("key", F.col("key").cast(kind)).withColumnRenamed("key", key)
