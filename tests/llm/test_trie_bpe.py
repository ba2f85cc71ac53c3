"""Word encoding by a trie against the tokenizers library."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm import trie_bpe


@pytest.fixture(scope="module")
def spec() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


# Made up for the test: pieces that lower-casing, composing, splitting and merging treat in their own ways.
PIECES = "a b A é É e ́ 1 ٣ <|endoftext|> <|startoftext|> <|end 's 'LL 漢 字 😀 Σ İ ß ﬁ -- ... the ing tion ss aaaa haha ​ ’".split(" ") + [" ", "\n", "\t", "\x85", "\x1c", "　", "  "]


def expected(library: Tokenizer, texts: list[str | None]) -> list[tuple[bytes, str]]:
    ids = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    return [(np.array(i, "<u4").tobytes(), library.decode(i, skip_special_tokens=False)) for i in ids]


def test_ids_and_text_equal_the_library(spark, spec, monkeypatch):
    rng = random.Random(11)
    texts = ["".join(rng.choices(PIECES, k=rng.randint(0, 25))) for _ in range(3000)]
    texts += [None, "", " ", "same text", "same text", "x" * 30_000, "Long text, in parts. " * 100_000]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(3)
    coded = docs.withColumn("coded", trie_bpe.encode_words(F.col("text"), spec))
    got = coded.withColumn("back", trie_bpe.decode_ids(F.col("coded"), spec)).orderBy("doc_id").collect()
    assert [(bytes(r.coded), r.back) for r in got] == expected(Tokenizer.from_str(spec), texts)
    both = docs.select("doc_id", trie_bpe.round_trip(F.col("text"), spec).alias("both")).orderBy("doc_id").select("both.*").collect()
    assert [(r.ids, r.decoded) for r in both] == [(r.coded, r.back) for r in got]
    assert coded.limit(0).isEmpty()
    assert spark.createDataFrame([(None,)], "ids binary").select(trie_bpe.decode_ids(F.col("ids"), spec)).first()[0] == ""


def test_every_token_and_repetitive_words(spec, monkeypatch):
    """Small memories, so that what was learnt is forgotten in between."""
    monkeypatch.setattr(trie_bpe, "REMEMBERED", 500)
    library, rng = Tokenizer.from_str(spec), random.Random(2)
    words = [t.removesuffix("</w>") for t in list(library.get_vocab())[::7]]
    words += [unit * n for unit in ("a", "ab", "haha", "sses") for n in range(1, 60)]
    words += ["".join(rng.choices("aeinorstlh", k=rng.randint(1, 30))) for _ in range(5000)]
    encoder = trie_bpe.WordEncoder(spec)
    got = [x for i in range(0, len(words), 700) for x in encoder.encode(words[i : i + 700])]
    assert got == [ids for ids, _ in expected(library, words)]


def test_other_tokenizers_are_refused():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f, pytest.raises(ValueError):
        trie_bpe.WordEncoder(f.read())
