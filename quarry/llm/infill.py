"""Fill-in-the-middle training texts: a text's middle moves to its end, behind markers.

A text is cut at line ends.  Its bytes lie in blocks of a fixed size, and a
Fenwick tree over the blocks holds how many lines end and how many code points
start in each.  A descent of the tree finds the block that holds a cut; only
that block is searched for the line end itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Tuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.llm.textbytes import text_buffers

#: Markers of the prefix, the suffix and the middle.
MARKERS = ("<P>", "<S>", "<M>")
BLOCK_BYTES = 4096

_CUTS = pa.struct([("n", pa.int64()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64())])


class BlockTree:
    """Counts of line ends and code points over the blocks of one text, given as UTF-8 bytes."""

    def __init__(self, data: np.ndarray, block: int = BLOCK_BYTES):
        self.data, self.block = data, block
        starts = np.arange(0, len(data), block)
        counts = np.zeros((len(starts) + 1, 2), np.int64)
        if len(starts):
            counts[1:, 0] = np.add.reduceat(data == 10, starts, dtype=np.int64)
            counts[1:, 1] = np.add.reduceat((data & 0xC0) != 0x80, starts, dtype=np.int64)
        before = np.cumsum(counts, axis=0)
        self.ends, self.chars = before[-1].tolist()
        #: The last line counts even where no line end closes it.
        self.lines = self.ends + int(len(data) > 0 and data[-1] != 10)
        node = np.arange(len(before))
        self.tree = (before - before[node & (node - 1)]).tolist() if len(starts) else [[0, 0]]

    def chars_before(self, lines: int) -> int:
        """How many code points the first ``lines`` lines hold."""
        if lines == 0 or lines > self.ends:
            return self.chars if lines else 0
        place, chars, step = 0, 0, 1 << (len(self.tree).bit_length() - 1)
        while step:
            if place + step < len(self.tree) and self.tree[place + step][0] < lines:
                place += step
                lines -= self.tree[place][0]
                chars += self.tree[place][1]
            step >>= 1
        here = self.data[place * self.block : (place + 1) * self.block]
        end = int(np.flatnonzero(here == 10)[lines - 1]) + 1
        return chars + int(np.count_nonzero((here[:end] & 0xC0) != 0x80))


def _cuts(batches: Iterator[Tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
    for texts, first, second in batches:
        data, offsets = text_buffers(texts)
        rows = []
        for i, (a, b) in enumerate(zip(first.to_pylist(), second.to_pylist())):
            tree = BlockTree(data[offsets[i] : offsets[i + 1]])
            low, high = sorted((a % (tree.lines + 1), b % (tree.lines + 1)))
            prefix = tree.chars_before(low)
            rows.append((tree.lines, prefix, tree.chars_before(high) - prefix))
        yield pa.array(rows, _CUTS)


def infill(text: Column, key: Column, seed: int = 7, rate: int = 100, spm_rate: int = 50) -> Column:
    """``text`` rearranged for infilling, as a struct.

    Its fields are ``n`` (lines), ``form``, ``prefix_chars``, ``middle_chars``
    (code points) and ``output``.  ``form`` is ``psm`` (prefix, suffix, middle),
    ``spm`` (suffix, prefix, middle; ``spm_rate`` percent of the rearranged
    texts) or ``plain``, which leaves the text as it is and has null counts.

    Cuts and form follow from ``seed`` and ``key`` alone, so equal keys with
    equal texts get equal outputs; a null key counts as an empty one.  A null
    text is empty.  Empty texts, texts that hold a marker, and all but
    ``rate`` percent of the others stay plain.  Very long texts take memory
    for a few copies of themselves.
    """
    text = F.coalesce(text, F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    h1, h2, h3, h4 = (F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4))
    cuts = F.arrow_udf(_cuts, "n long, prefix_chars long, middle_chars long")(text, h1, h2)
    marked = F.lit(False)
    for marker in MARKERS:
        marked |= text.contains(marker)
    form = F.when((text == "") | marked | (h3 % 100 >= rate), "plain").when(h4 % 100 < spm_rate, "spm").otherwise("psm")
    start, length = cuts["prefix_chars"].cast("int"), cuts["middle_chars"].cast("int")
    prefix = F.concat(F.lit(MARKERS[0]), F.substring(text, F.lit(1), start))
    suffix = F.concat(F.lit(MARKERS[1]), F.substring(text, start + length + 1, F.length(text)))
    middle = F.concat(F.lit(MARKERS[2]), F.substring(text, start + 1, length))
    output = F.when(form == "plain", text).when(form == "spm", F.concat(suffix, prefix, middle)).otherwise(F.concat(prefix, suffix, middle))
    return F.struct(
        cuts["n"].alias("n"),
        form.alias("form"),
        F.when(form != "plain", cuts["prefix_chars"]).alias("prefix_chars"),
        F.when(form != "plain", cuts["middle_chars"]).alias("middle_chars"),
        output.alias("output"),
    )


def restore(output: Column, form: Column) -> Column:
    """The text that :func:`infill` was given, from its output and form."""
    parts = F.split(output, "|".join(MARKERS))
    first, second, middle = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    return F.when(form == "plain", output).when(form == "spm", F.concat(second, middle, first)).otherwise(F.concat(first, middle, second))
