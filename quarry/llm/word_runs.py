"""Runs of words that repeat with a period, found in an enhanced suffix array.

A run is a stretch of words that equals itself ``period`` words on and that no
neighbour extends.  At its end stands a square, two equal halves, whose next
word differs from the first word of its second half.  Such a square of period
``d`` starts at two suffixes ``i`` and ``i + d`` that share exactly ``d`` words,
so both lie in one interval of the suffix array with that common length, in
different children.  It is therefore enough to take each suffix outside the
largest child and look up in the inverse array whether the suffix ``d`` words
before or after it lies in the interval too.  Each square found is moved to
the left as far as its words allow, which gives the run.

All texts of a batch share one array; suffixes of different texts share no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.llm.textbytes import chunks, text_buffers

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _ranks(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Dense ranks of pairs of small non-negative integers."""
    keys = first.astype(np.int64) * (int(second.max(initial=0)) + 1) + second
    order = np.argsort(keys)
    ranks = np.empty(len(keys), np.int32)
    ranks[order] = np.cumsum(np.diff(keys[order], prepend=keys[order[:1]]) != 0)
    return ranks


def _shifted(ranks: np.ndarray, by: int) -> np.ndarray:
    """What stands ``by`` places on, plus one; zero past the end."""
    out = np.zeros(len(ranks), np.int32)
    out[: max(0, len(ranks) - by)] = ranks[by:] + 1
    return out


class SuffixArray:
    """Suffixes of several texts in a row, by words.

    ``levels[k]`` ranks the ``2**k`` words from each place on; equal ranks
    mean equal words within one text.  Texts without ``least`` words that
    occur twice in them are left out.
    """

    def __init__(self, words: np.ndarray, text: np.ndarray, least: int):
        self.place = np.arange(len(words))
        self.levels = [_ranks(text, words)]
        while len(self.place) and self.levels[-1].max() < len(self.place) - 1:
            step = 1 << (len(self.levels) - 1)
            if step <= least < 2 * step:
                self._keep_texts_with_repeats(text)
                if not len(self.place):
                    return
            self.levels.append(_ranks(self.levels[-1], _shifted(self.levels[-1], step)))
        self.rank = self.levels[-1]
        self.order = np.argsort(self.rank)
        self.levels = [np.append(x, np.int32(-1)) for x in self.levels]

    def _keep_texts_with_repeats(self, text: np.ndarray) -> None:
        repeated = np.bincount(self.levels[-1])[self.levels[-1]] > 1
        wanted = np.zeros(int(text.max()) + 1, bool)
        wanted[text[repeated]] = True
        self.place = np.flatnonzero(wanted[text])
        self.levels = [x[self.place] for x in self.levels]
        self.levels[-1] = _ranks(self.levels[-1], np.zeros(len(self.place), np.int32))

    def common(self, a: np.ndarray, b: np.ndarray, step: int = 1) -> np.ndarray:
        """How many words are equal from ``a`` and ``b`` on, or before them with ``step`` -1."""
        length = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.levels))):
            size = 1 << k
            x, y = (a + length, b + length) if step > 0 else (a - length - size, b - length - size)
            inside = np.minimum(x, y) >= 0
            level = self.levels[k]
            length += np.where(inside & (level[np.maximum(x, 0)] == level[np.maximum(y, 0)]), size, 0)
        return length


def _nearest_smaller(values: np.ndarray) -> np.ndarray:
    """For each place the nearest one before it with a smaller value, or 0; no value is smaller than the first."""
    out = np.maximum(np.arange(len(values)) - 1, 0)
    open_ = np.flatnonzero(values > values[0])
    while len(open_ := open_[values[out[open_]] >= values[open_]]):
        out[open_] = out[out[open_]]
    return out


def _smaller_children(shared: np.ndarray) -> tuple[np.ndarray, ...]:
    """All children but the largest of each interval: first and last suffix, then those of the interval, and its common length.

    ``shared`` holds the words that each suffix in order shares with the one
    before; it has a -1 at either end.
    """
    left = _nearest_smaller(shared)
    right = len(shared) - 1 - _nearest_smaller(shared[::-1])[::-1]
    cuts = np.flatnonzero(shared > 0)
    cuts = cuts[np.lexsort((cuts, shared[cuts], left[cuts]))]
    new = np.ones(len(cuts), bool)
    new[1:] = (left[cuts[1:]] != left[cuts[:-1]]) | (shared[cuts[1:]] != shared[cuts[:-1]])
    # A child starts at each cut, and one more at the start of the interval.
    interval = np.cumsum(new) - 1
    heads = cuts[new]
    first = np.concatenate([left[heads], cuts])
    owner = np.concatenate([np.arange(len(heads)), interval])
    order = np.lexsort((first, owner))
    first, owner = first[order], owner[order]
    last = np.append(first[1:], 0) - 1
    final = np.append(owner[1:] != owner[:-1], True)[: len(owner)]
    last[final] = right[heads] - 1
    by_size = np.lexsort((last - first, owner))
    smaller = np.sort(by_size[~final])
    mine = heads[owner[smaller]]
    return first[smaller], last[smaller], left[mine], right[mine] - 1, shared[mine]


def find_runs(words: np.ndarray, text: np.ndarray, min_words: int, min_periods: int) -> np.ndarray:
    """Start, length and period of each run, in order; ``text`` numbers the text of each word, in ascending order."""
    # A run shares all but one period of its words with itself.
    least = -(-min_words * (min_periods - 1) // min_periods)
    array = SuffixArray(words, text, least)
    n = len(array.place)
    if not n:
        return np.zeros((0, 3), np.int64)
    order = array.order
    shared = np.concatenate([[-1], array.common(order[:-1], order[1:]), [-1]])
    first, last, left, right, period = _smaller_children(shared)
    size = last - first + 1
    child = np.repeat(np.arange(len(size)), size)
    suffix = order[np.arange(len(child)) - np.repeat(np.cumsum(size) - size, size) + first[child]]
    squares = []
    for start in (suffix, suffix - period[child]):
        other = start + period[child] if start is suffix else start
        known = (other >= 0) & (other < n)
        rank = array.rank[np.where(known, other, 0)]
        known &= (rank >= left[child]) & (rank <= right[child])
        squares.append(np.stack([start[known], period[child][known]], 1))
    start, period = np.unique(np.concatenate(squares), axis=0).T
    word = array.levels[0]
    ends = word[start + period] != word[np.minimum(start + 2 * period, n)]
    start, period = start[ends], period[ends]
    moved = array.common(start, start + period, -1)
    length = moved + 2 * period
    long = length >= np.maximum(min_words, min_periods * period)
    runs = np.stack([start - moved, length, period], 1)[long]
    # A run's multiples of its period give the same stretch again.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    again = np.zeros(len(runs), bool)
    again[1:] = (runs[1:, :2] == runs[:-1, :2]).all(1)
    runs = runs[~again]
    runs[:, 0] = array.place[runs[:, 0]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def word_runs(text: Column, min_words: int = 24, min_periods: int = 3) -> Column:
    """Runs of words in ``text``, and the text without their repeats, as a struct.

    ``runs`` lists start (a word's number, from 0), length and smallest period
    of each run of at least ``min_words`` words and ``min_periods`` (two or
    more) periods, by start and period.  ``collapsed`` holds the words that
    no run repeats, joined by single spaces: of each run the first period
    stays, unless another run repeats it.

    Words are what stands between ASCII white space.  A null or empty text has
    no runs and collapses to an empty one.  A very long text is handled whole
    and takes memory for some hundred bytes a word.
    """
    if min_periods < 2:
        raise ValueError("a run has at least two periods")

    @F.arrow_udf("runs array<struct<start long, length long, period long>>, collapsed string")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            offsets = text_buffers(texts)[1]
            yield pa.concat_arrays([_collapse(texts[a:b], min_words, min_periods) for a, b in chunks(offsets)])

    return find(text)


def _collapse(texts: pa.Array, min_words: int, min_periods: int) -> pa.Array:
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    filled = pc.not_equal(split.values, "").to_numpy(zero_copy_only=False)
    ends = np.append(0, np.cumsum(filled))[split.offsets.to_numpy()]
    words = split.values.filter(pa.array(filled))
    text = np.repeat(np.arange(len(texts)), np.diff(ends))
    codes = words.dictionary_encode().indices.to_numpy()
    runs = find_runs(codes, text, min_words, min_periods)
    repeats = np.zeros(len(words) + 1, np.int64)
    np.add.at(repeats, runs[:, 0] + runs[:, 2], 1)
    np.add.at(repeats, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(repeats)[:-1] == 0
    kept_ends = np.append(0, np.cumsum(kept))[ends]
    lists = pa.ListArray.from_arrays(pa.array(kept_ends, pa.int32()), words.filter(pa.array(kept)))
    run_ends = np.searchsorted(runs[:, 0], ends)
    runs[:, 0] -= ends[text[runs[:, 0]]]
    records = pa.StructArray.from_arrays([pa.array(x) for x in runs.T], fields=list(_RUN))
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(pa.array(run_ends, pa.int32()), records), pc.binary_join(lists, " ")], ["runs", "collapsed"]
    )
