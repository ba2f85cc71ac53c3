"""Vectorised work on the UTF-8 bytes of a batch of texts, for functions that run on Arrow batches.

Texts of a batch lie one after the other in one buffer, so words and hashes of
all of them are found by a few array operations.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are taken together up to this size; a longer text is taken alone.
CHUNK_BYTES = 200_000

_STEP = np.uint64(0x9E3779B97F4A7C15)
_TABLE = np.random.default_rng(20_240_229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and the offsets of each; a null text is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def chunks(offsets: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold up to ``size`` bytes together, or one text."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, last
        first = last


def pack(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers in a row."""
    return struct.pack(f"<{len(ids)}I", *ids)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


class Words:
    """Words of consecutive texts: their places in the buffer, their hashes, and each text's first word.

    ``kinds`` maps a byte to the byte it counts as within a word, or to 0
    between words.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, kinds: np.ndarray):
        self.data = kinds[data]
        inside = self.data > 0
        before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        before[offsets[:-1][offsets[:-1] < len(data)]] = False
        after[offsets[1:][offsets[1:] > 0] - 1] = False
        self.starts = np.flatnonzero(inside & ~before)
        self.ends = np.flatnonzero(inside & ~after) + 1
        self.first = np.searchsorted(self.starts, offsets)
        self.hashes = np.zeros(0, np.uint64)
        if len(self.starts):
            place = np.arange(len(data))
            place[self.starts[0] :] -= np.repeat(self.starts, np.diff(np.append(self.starts, len(data))))
            powers = np.cumprod(np.full(int(place.max()) + 1, _STEP))
            values = np.where(inside, _TABLE[self.data] * powers[place], np.uint64(0))
            self.hashes = mix(np.add.reduceat(values, self.starts))

    def shingles(self, k: int) -> np.ndarray:
        """A hash for each run of ``k`` consecutive words, also where it crosses into the next text."""
        n = len(self.hashes) - k + 1
        if n <= 0:
            return np.zeros(0, np.uint64)
        out = self.hashes[:n].copy()
        for j in range(1, k):
            out = out * _STEP + self.hashes[j : j + n]
        return mix(out)

    def spell(self, first: int, count: int) -> bytes:
        """``count`` words from word ``first`` on, joined by spaces."""
        return b" ".join(self.data[s:e].tobytes() for s, e in zip(self.starts[first : first + count], self.ends[first : first + count]))
