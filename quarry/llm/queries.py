"""The corpus operations over the ``documents`` table of a folder, one function for each question."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.credentials import find_secrets
from quarry.llm.decontaminate import find_leaks
from quarry.llm.infill import infill, restore
from quarry.llm.lattice_lm import score_texts
from quarry.llm.licenses import find_licenses
from quarry.llm.line_rules import clean_lines
from quarry.llm.mixing import mix_sources
from quarry.llm.order_minhash import find_near_copies
from quarry.llm.repeats import remove_repeats
from quarry.llm.sharding import assign_shards, number_slots, text_size
from quarry.llm.token_shards import read_documents, write_store
from quarry.llm.trie_bpe import round_trip
from quarry.llm.word_runs import word_runs
from quarry.tables import read_table


def _vocabulary(name: str) -> str:
    """Path of a public tokenizer's file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def stored_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Encode every document, write the token shards, and read each document back by its key."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    with open(_vocabulary("byte_bpe_50k.json"), encoding="utf-8") as f:
        store = write_store(docs, f.read())
    return read_documents(store, docs).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document belong to benchmark passages, and which items they come from."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    found = find_leaks(docs, read_table(spark, base, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("leaked_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("leaked_items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def leaked_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in each document: counts of plain kinds, and the places of all, linked weak parts included."""
    found = find_secrets(read_table(spark, base, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def license_notices(spark: SparkSession, base: str) -> DataFrame:
    """Every sentence that states a licence, with its family."""
    return find_licenses(read_table(spark, base, "documents"))


def without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """What is left of each document once 200-byte strings that occur more than once are gone."""
    cut = remove_repeats(read_table(spark, base, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def mixed_sources(spark: SparkSession, base: str) -> DataFrame:
    """Each use of a document in the temperature mixture of its sources."""
    return mix_sources(read_table(spark, base, "documents")).select("doc_id", "source", "weight", "block", "place")


def text_likelihoods(spark: SparkSession, base: str) -> DataFrame:
    """Likelihood of each document under models of the nine tenths that are not held out."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 10 == 0
    return score_texts(docs, held_out, _vocabulary("piece_bpe_32k.model"))


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Measures of each document, and whether the line rules keep it."""
    judged = clean_lines(read_table(spark, base, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def near_copies(spark: SparkSession, base: str) -> DataFrame:
    """The class of near copies of each document."""
    return find_near_copies(read_table(spark, base, "documents").select("doc_id", "text")).select("doc_id", "class_id")


def even_shards(spark: SparkSession, base: str) -> DataFrame:
    """Every document's place in eight shards of nearly equal bytes that keep equal texts together."""
    sharded = assign_shards(read_table(spark, base, "documents").select("doc_id", "text"))
    slim = sharded.select("doc_id", text_size(F.col("text")).alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), "shard")
    return number_slots(slim).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def infilling_texts(spark: SparkSession, base: str) -> DataFrame:
    """Each document rearranged for infilling, and what its text is rebuilt to."""
    docs = read_table(spark, base, "documents").select("doc_id", infill(F.col("text"), F.col("doc_id")).alias("made"))
    digests = F.sha2("made.output", 256).alias("output_sha256"), F.sha2(restore(F.col("made.output"), F.col("made.form")), 256).alias("restored_sha256")
    return docs.select("doc_id", "made.n", "made.form", "made.prefix_chars", "made.middle_chars", *digests)


def encoded_words(spark: SparkSession, base: str) -> DataFrame:
    """Each document's tokens in a vocabulary of words, and the text they are decoded to."""
    with open(_vocabulary("word_bpe_49k.json"), encoding="utf-8") as f:
        tokenizer = f.read()
    docs = read_table(spark, base, "documents").select("doc_id", round_trip(F.col("text"), tokenizer).alias("coded"))
    digests = F.sha2("coded.ids", 256).alias("ids_sha256"), F.sha2("coded.decoded", 256).alias("decoded_sha256")
    return docs.select("doc_id", (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"), *digests)


def repeated_words(docs: DataFrame) -> DataFrame:
    """How often each text repeats itself word by word: its runs, the one with most periods, and the text without repeats.

    Of runs with equally many periods the first counts, then the one with
    the smaller period.
    """
    docs = docs.select("doc_id", word_runs(F.col("text")).alias("found"))

    def order(a: Column, b: Column) -> Column:
        more = b["length"] * a["period"] - a["length"] * b["period"]
        return F.coalesce(*(F.nullif(F.signum(x), F.lit(0.0)) for x in (more, a["start"] - b["start"], a["period"] - b["period"])), F.lit(0)).cast("int")

    lines = F.transform("found.runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = F.get(F.array_sort("found.runs", order), F.lit(0))
    return docs.select("doc_id", "found", best.alias("best"), F.array_join(lines, "").alias("listed")).select(
        "doc_id",
        F.size("found.runs").cast("long").alias("n_runs"),
        "best.*",
        F.floor(F.col("best.length") * 1000 / F.col("best.period")).alias("exponent_milli"),
        F.sha2("listed", 256).alias("runs_sha256"),
        F.sha2("found.collapsed", 256).alias("collapsed_sha256"),
    )
