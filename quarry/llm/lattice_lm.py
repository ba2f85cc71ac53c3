"""Score texts by the likelihood of all their subword segmentations.

The pieces of an existing subword vocabulary form a unigram model.  Their
probabilities start from the vocabulary's own ranks and are fitted to the
training documents.  A text's probability is the sum over every way to cut it
into pieces, computed by a forward recursion over the lattice of cuts in log
space.  Pieces never cross a space, so the sum is a product over words, and
each distinct word is computed once.  Words of the training documents also get
an edge of their own across the whole word, weighted by their count; how much
these edges count is chosen by leaving one occurrence out.

Word counts and scores form a table that grows with the corpus.  The most
frequent words, a bounded number, travel to the tasks; all others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.frames import free_name, written
from quarry.llm.textbytes import chunks, mix, text_buffers

#: Words whose scores travel to every task, and the longest of them.
COMMON_WORDS, COMMON_LENGTH = 100_000, 40
SMOOTHING = 0.1
LN10 = np.log(10)


@dataclass
class Lattice:
    """Piece probabilities (natural logarithms) and the recursion over a word's cuts."""

    #: For each piece length in characters: sorted hashes of the pieces, and their numbers.
    pieces: dict[int, tuple[np.ndarray, np.ndarray]]
    logp: np.ndarray

    @classmethod
    def load(cls, model: str) -> Lattice:
        """Pieces of a sentencepiece model, weighted by rank; the last number stands for any other character."""
        vocabulary = sentencepiece.SentencePieceProcessor(model_file=model)
        usable = lambda i: not (vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_byte(i) or vocabulary.is_unused(i))
        ranked = sorted((i for i in range(len(vocabulary)) if usable(i)), key=vocabulary.get_score, reverse=True)
        texts = [p for i in ranked if "▁" not in (p := vocabulary.id_to_piece(i))[1:]]
        by_length: dict[int, list[tuple[int, int]]] = {}
        for number, piece in enumerate(texts):
            by_length.setdefault(len(piece), []).append((int(cls._hashes(cls._codes([piece], len(piece)), len(piece))[0, 0]), number))
        pieces = {n: tuple(np.array(x, np.uint64) for x in zip(*sorted(v))) for n, v in by_length.items()}
        weights = 1 / (np.arange(len(texts) + 1) + 10.0)
        return cls({n: (h, i.astype(np.int64)) for n, (h, i) in pieces.items()}, np.log(weights / weights.sum()))

    @staticmethod
    def _codes(words: list[str], length: int) -> np.ndarray:
        return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(-1, length).astype(np.uint64)

    @staticmethod
    def _hashes(codes: np.ndarray, size: int) -> np.ndarray:
        out = np.zeros((codes.shape[0], codes.shape[1] - size + 1), np.uint64)
        for j in range(size):
            out = mix(out * np.uint64(0x9E3779B97F4A7C15) + codes[:, j : j + out.shape[1]])
        return out

    def _edges(self, codes: np.ndarray) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        """Per piece length: number and log probability of the piece at each place, -inf where there is none."""
        out, other = {}, len(self.logp) - 1
        for n, (hashes, numbers) in self.pieces.items():
            if n <= codes.shape[1]:
                wanted = self._hashes(codes, n)
                at = np.minimum(np.searchsorted(hashes, wanted), len(hashes) - 1)
                known = hashes[at] == wanted
                number = np.where(known, numbers[at], other)
                out[n] = number, np.where(known, self.logp[number], -np.inf)
        number, logp = out.get(1, (np.full(codes.shape, other), np.full(codes.shape, -np.inf)))
        # A character without a piece costs its bytes.
        size = 1 + (codes > 0x7F).astype(int) + (codes > 0x7FF) + (codes > 0xFFFF)
        out[1] = number, np.where(number == other, self.logp[other] - size * np.log(256), logp)
        return out

    def _forward(self, edges: dict, count: int, length: int) -> np.ndarray:
        reach = np.full((length + 1, count), -np.inf)
        reach[0] = 0
        for end in range(1, length + 1):
            for n, (_, logp) in edges.items():
                if n <= end:
                    reach[end] = np.logaddexp(reach[end], reach[end - n] + logp[:, end - n])
        return reach

    def _by_length(self, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        marked = ["▁" + w for w in words]
        lengths = np.fromiter(map(len, marked), np.int64, len(marked))
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            step = max(1, 2_000_000 // int(length))
            for some in np.split(rows, range(step, len(rows), step)):
                yield some, self._codes([marked[i] for i in some], int(length))

    def score(self, words: list[str]) -> np.ndarray:
        """log10 of each word's probability over all its segmentations."""
        out = np.zeros(len(words))
        for rows, codes in self._by_length(words):
            out[rows] = self._forward(self._edges(codes), *codes.shape)[-1] / LN10
        return out

    def expect(self, words: list[str], counts: np.ndarray) -> np.ndarray:
        """How often each piece is expected in ``counts`` copies of the words."""
        totals = np.zeros(len(self.logp))
        for rows, codes in self._by_length(words):
            edges, (count, length) = self._edges(codes), codes.shape
            ahead = self._forward(edges, count, length)
            behind = np.full((length + 1, count), -np.inf)
            behind[length] = 0
            for start in range(length - 1, -1, -1):
                for n, (number, logp) in edges.items():
                    if start + n <= length:
                        through = logp[:, start] + behind[start + n]
                        behind[start] = np.logaddexp(behind[start], through)
                        share = np.exp(ahead[start] + through - ahead[length]) * counts[rows]
                        totals += np.bincount(number[:, start], share, len(totals))
        return totals


def _split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts, A-Z in lower case, and the text that each belongs to."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    owner = np.repeat(np.arange(len(texts)), np.diff(split.offsets.to_numpy()))
    some = pc.not_equal(split.values, "")
    return split.values.filter(some), owner[some.to_numpy(zero_copy_only=False)]


def _count_words(docs: DataFrame) -> DataFrame:
    """Every distinct word and its count ``c`` in training documents, which is 0 for some."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, held = batch.column("text"), batch.column("held_out").to_numpy(zero_copy_only=False)
            for a, b in chunks(text_buffers(texts)[1], 16_000_000):
                words, owner = _split(texts[a:b])
                words = words.dictionary_encode()
                n = np.bincount(words.indices.to_numpy(), ~held[a:b][owner], len(words.dictionary)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([words.dictionary, pa.array(n)], ["word", "c"])

    return docs.select("text", "held_out").mapInArrow(count, "word string, c long").groupBy("word").agg(F.sum("c").alias("c"))


def fit_lattice(words: DataFrame, lattice: Lattice, rounds: int = 2) -> Lattice:
    """Fit the piece probabilities to the counted words by expectation maximisation."""
    for _ in range(rounds):

        def expect(batches: Iterator[pa.RecordBatch], lattice: Lattice = lattice) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(len(lattice.logp))
            for batch in batches:
                totals += lattice.expect(batch.column("word").to_pylist(), batch.column("c").to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(totals)), pa.array(totals[totals > 0])], ["piece", "n"])

        # One number for each piece of the vocabulary.
        found = words.where("c > 0").mapInArrow(expect, "piece long, n double").groupBy("piece").agg(F.sum("n").alias("n")).toPandas()
        totals = np.full(len(lattice.logp), SMOOTHING)
        totals[found["piece"].to_numpy(dtype=np.int64)] += found["n"].to_numpy(dtype=float)
        lattice = Lattice(lattice.pieces, np.log(totals / totals.sum()))
    return lattice


def _score_words(words: DataFrame, lattice: Lattice) -> DataFrame:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(lattice.score(batch.column("word").to_pylist()))
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], ["word", "c", "lattice"])

    return words.mapInArrow(score, "word string, c long, lattice double")


def _add_word_edges(words: DataFrame, tokens: int) -> DataFrame:
    """Add each word's own edge to its lattice; a word can't use the occurrence that is being predicted."""
    pieces = F.pow(F.lit(10.0), "lattice")
    shares = [i / 20 for i in range(20)]
    left_out = [F.sum(F.col("c") * F.log10((1 - x) * pieces + x * (F.col("c") - 1) / max(1, tokens - 1) + 1e-300)) for x in shares]
    likelihoods = words.where("c > 0").agg(*left_out).first()
    share = max(zip(likelihoods, shares))[1] if tokens > 1 else 0.0
    whole = F.greatest((1 - share) * pieces + share * F.col("c") / max(1, tokens), F.lit(1e-300))
    # A word too long for a floating-point probability keeps its logarithm.
    return words.withColumn("lattice", F.when((F.col("c") == 0) | (F.col("lattice") < -290), F.col("lattice") + float(np.log10(1 - share))).otherwise(F.log10(whole)))


def score_texts(docs: DataFrame, held_out: Column, model: str, text: str = "text") -> DataFrame:
    """``docs`` with its log10 likelihoods, learnt from the rows where ``held_out`` is false.

    Adds ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (tokens
    seen in training), ``train_tokens``, ``base_score`` (smoothed counts of
    whole words) and ``score`` (the subword lattice).  ``model`` is the path of
    a sentencepiece vocabulary on the driver.  A null text has only its end; a
    null ``held_out`` counts as false.  Without training rows the lattice
    keeps the vocabulary's own weights.  Existing columns of these names are
    replaced.
    """
    names = ["held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    kept = [c for c in docs.columns if c.lower() not in names]
    held = F.coalesce(held_out, F.lit(False))
    texts = docs.select(F.col(text).alias("text"), held.alias("held_out"))
    counted = written(_count_words(texts), "lm-words")
    ends = texts.where(~F.col("held_out")).count()
    tokens, distinct = counted.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count_if(F.col("c") > 0)).first()
    lattice = Lattice.load(model)
    pieces = written(_score_words(counted, fit_lattice(counted, lattice) if tokens else lattice), "lm-pieces")
    words = written(_add_word_edges(pieces, tokens), "lm-scores")

    total = tokens + ends
    base = np.log10(total + SMOOTHING * (distinct + (ends > 0) + 1))
    stop = (ends + SMOOTHING) / (total + 2 * SMOOTHING)
    common = words.where(F.length("word") <= COMMON_LENGTH).orderBy(F.desc("c"), "word").limit(COMMON_WORDS).toPandas()
    common_words = pa.array(common["word"], pa.string())
    columns = [np.append(common[c].to_numpy(dtype=float), 0) for c in ("c", "lattice")]
    values = [np.where(np.arange(len(common) + 1) < len(common), x, 0.0) for x in (columns[0] > 0, np.log10(columns[0] + SMOOTHING), columns[1])]
    part = ["known", "plain", "lattice", "words", "rare"]
    inner = {c: free_name(docs, f"lm_{c}") for c in [*part, "row"]}

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text)
            for a, b in chunks(text_buffers(texts)[1], 16_000_000):
                words, owner = _split(texts[a:b])
                words = words.dictionary_encode()
                place = pc.fill_null(pc.index_in(words.dictionary, common_words), len(common)).to_numpy()[words.indices.to_numpy()]
                rare = place == len(common)
                offsets = np.searchsorted(owner[rare], np.arange(b - a + 1)).astype(np.int32)
                sums = [pa.array(np.bincount(owner, v[place], b - a)) for v in values]
                lists = pa.ListArray.from_arrays(offsets, words.filter(pa.array(rare)).dictionary_decode())
                counts = pa.array(np.bincount(owner, minlength=b - a).astype(np.int64))
                yield pa.RecordBatch.from_arrays([*(c[a:b] for c in batch.columns), *sums, counts, lists], [*batch.schema.names, *(inner[c] for c in part)])

    given = docs.select(*{*kept, text}, held.alias("held_out")) if "held_out" != text else docs.withColumn("held_out", held)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in given.schema)
    sums = f"{schema}, " + ", ".join(f"{inner[c]} {t}" for c, t in zip(part, ("double", "double", "double", "long", "array<string>")))
    rows = written(given.mapInArrow(add_up, sums).withColumn(inner["row"], F.monotonically_increasing_id()), "lm-rows")
    rare = rows.select(F.col(inner["row"]).alias("row"), F.explode(inner["rare"]).alias("word")).join(words, "word").groupBy("row")
    rare = rare.agg(F.count_if(F.col("c") > 0).alias("k"), F.sum(F.log10(F.col("c") + SMOOTHING)).alias("p"), F.sum("lattice").alias("l"))
    both = rows.join(rare.withColumnsRenamed({c: free_name(rows, f"rare_{c}") for c in ("row", "k", "p", "l")}), F.col(inner["row"]) == F.col(free_name(rows, "rare_row")), "left")
    add = lambda c, more: F.col(inner[c]) + F.coalesce(F.col(free_name(rows, f"rare_{more}")), F.lit(0))
    n = F.col(inner["words"])
    return both.select(
        *kept,
        "held_out",
        (n + 1).alias("n_tokens"),
        (add("known", "k") + int(ends > 0)).cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (add("plain", "p") + float(np.log10(ends + SMOOTHING)) - (n + 1) * float(base)).alias("base_score"),
        (add("lattice", "l") + n * float(np.log10(1 - stop)) + float(np.log10(stop))).alias("score"),
    )
