"""Each corpus operation against a plain version of itself on small rows, odd rows included."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm import credentials, decontaminate, lattice_lm, licenses, line_rules, mixing, order_minhash, repeats, sharding, token_shards

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, shard string, `K1` string"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("abcdeéfgh") for _ in range(rng.randint(1, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made up for the test: texts with copies, near copies, shared passages, nulls, empty texts and repeated ids."""
    rng = random.Random(3)
    base, passage = sentence(rng, 120), sentence(rng, 60)
    texts = [sentence(rng, rng.randint(1, 150)) for _ in range(40)] + [base] * 5 + [None, "", "  ", "\n", "a  b   c ", "x" * 700]
    texts += [base.replace(w, "changed", 1) for w in base.split()[10:20:3]]
    texts += [sentence(rng, 30) + "\n" + passage + " end" for _ in range(6)]
    return [(i if i % 11 else None, t, "big" if i % 3 else None, "clash", "clash") for i, t in enumerate(texts)] + [(7, texts[7], "small", "x", "y")] * 2


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_token_store_round_trip(monkeypatch, spark, docs, rows, empty):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        spec = f.read()
    tokenizer = Tokenizer.from_str(spec)
    monkeypatch.setattr(token_shards, "PART", 300)
    store = token_shards.write_store(docs, spec, shard_bytes=3000, keys_per_part=9)
    got = sorted(token_shards.read_documents(store, docs).collect(), key=lambda r: r["start"])
    ids = lambda t: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4").tobytes()
    assert Counter((r["doc_id"], bytes(r["ids"])) for r in got) == Counter((r[0], ids(r[1])) for r in rows)
    assert [r["start"] for r in got] == [0, *np.cumsum([r["n_tokens"] for r in got])[:-1]]
    assert token_shards.read_documents(store, spark.createDataFrame([(10**9,)], "doc_id long")).isEmpty()
    assert token_shards.read_documents(token_shards.write_store(empty, spec), empty).isEmpty()


def test_token_pieces_equal_whole_texts(monkeypatch):
    """Made up for the test: white space of all kinds beside spaces, special tokens, and parts of a long text."""
    monkeypatch.setattr(token_shards, "PIECES", 500)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        spec = f.read()
    rng, tokenizer, encoder = random.Random(1), Tokenizer.from_str(spec), token_shards.Encoder(spec)
    units = [*"ab é漢.😀 \n\t\x85\x1c\xa0\u3000", "  ", "'s", "<|endoftext|>", " the", " word"]
    texts = ["".join(rng.choices(units, k=rng.randint(0, 30))) for _ in range(5000)]
    texts += [" ".join(rng.choices(units[:6], k=9)) for _ in range(500)]
    whole = [x.ids for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    got = []
    for i in range(0, len(texts), 99):
        ids, counts = encoder.encode(pa.array(texts)[i : i + 99])
        got += [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])]
    assert got == whole
    parts = lambda text: [i for part in token_shards.sections(text, 4) for i in encoder.encode(pa.array([part]))[0].tolist()]
    assert [parts(text) for text in texts[:500]] == whole[:500]


@pytest.mark.parametrize("block_words", [500_000, 60])
def test_leaks(spark, docs, rows, empty, block_words):
    items = [(i, " ".join((rows[i][1] or "").split()[3:40]).upper()) for i in range(12)] + [(99, "A b"), (98, None), (None, "c d e"), (3, "...")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    windows: dict[tuple, set] = {}
    for item, text in items:
        w = word.findall(lower(text))
        for i in range(max(0, len(w) - 10) + 1 if w else 0):
            windows.setdefault(tuple(w[i : i + 10]), set()).add(item)
    expected = Counter()
    for row in rows:
        w, hit, found = word.findall(lower(row[1])), set(), set()
        for window, owners in windows.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    found |= owners
        expected[row[0], len(w), len(hit), tuple(sorted(str(i) for i in found if i is not None))] += 1
    got = decontaminate.find_leaks(docs, bench, block_words=block_words).collect()
    assert Counter((r["doc_id"], r["n_words"], r["n_hit"], tuple(r["leaked_items"])) for r in got) == expected
    assert decontaminate.find_leaks(empty, bench).isEmpty() and decontaminate.find_leaks(docs, bench.limit(0)).where("n_hit > 0").isEmpty()


def test_secrets_link_only_complements(spark, empty):
    # Credentials here are made up for the test.
    key = "wJalrXUtnFEMI/K7MDENG/bPxRfiCYzzEXAMPLEK"
    texts = [f"user = bob\nkey {key}", f"key {key}", f"https://x.example/ {'z ' * 900}{key}", "token: token: abcdefgh é PASSWORD='q1w2e3r4'", None, "AKIA" + "A1" * 10]
    got = {r["doc_id"]: r["spans"] for r in credentials.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert got == {0: "identifier:0:10,key:15:55", 1: "", 2: "", 3: "assign:25:43", 4: "", 5: "access:0:24"}
    assert credentials.find_secrets(empty).isEmpty()


def test_plain_secrets_equal_single_matches(spark):
    """Made up for the test: random pieces of credentials, and one text with very many of them."""
    rng = random.Random(14)
    units = ["token", "Api_Key", "password", '"', "'", " ", ": ", "=", "é", "😀", "AKIA", "A1B2C3D4", "0123456789abcdef", "q1w2e3", "\n", "secret=", "-"]
    texts = ["".join(rng.choices(units, k=rng.randint(0, 60))) for _ in range(400)] + [None, ""]
    texts.append(" ".join(f"{i:032x} token=abc{i:05d}" for i in range(20_000)))
    patterns = {
        "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        "access": r"AKIA[A-Z0-9]+",
        "hex": r"[0-9a-f]+",
    }
    enough = {"assign": lambda m: len(m[2]) >= 6, "access": lambda m: len(m[0]) >= 20, "hex": lambda m: len(m[0]) >= 24}

    def spans(text: str) -> str:
        found = [(m.start(), i, kind, m.end()) for i, (kind, p) in enumerate(patterns.items()) for m in re.finditer(p, text) if enough[kind](m)]
        return ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found))

    got = credentials.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["base_spans"] for r in got} == {i: spans(t or "") for i, t in enumerate(texts)}


def test_secrets_link_long_parts_wherever_they_stand(spark):
    # Addresses and keys here are made up for the test.
    key = "wJalrXUtnFEMI/K7MDENG/bPxRfiCYzzEXAMPLEK"
    made = [(shift, gap, size) for shift in range(0, 400, 45) for gap in (10, 390, 400, 401) for size in (100, 800)]
    texts = ["z " * (s // 2) + "https://x.example/" + "p" * (size - 18) + " " * gap + key for s, gap, size in made]
    got = {r["doc_id"]: r["spans"] for r in credentials.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i, (shift, gap, size) in enumerate(made):
        start = shift // 2 * 2
        end = start + size
        assert got[i] == (f"endpoint:{start}:{end},key:{end + gap}:{end + gap + 40}" if gap <= 400 else ""), made[i]


def test_licenses(spark, rows):
    rng = random.Random(8)
    notices = {1: "Released under the MIT License.", 2: "Licensed under CC BY-NC 4.0.", 3: "This work is licensed under the GNU General Public License, version 3."}
    made = [(i, sentence(rng, 30) + "." + ("\n" + notices[i] if i in notices else "")) for i in range(30)] + [(77, None), (78, "")]
    got = licenses.find_licenses(spark.createDataFrame(made, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["family"]) for r in got} == {(1, "mit"), (2, "cc-by-nc"), (3, "gpl")}


def test_licenses_in_source_headers(spark):
    """Files made up for the test, most of which begin with the wording of a licence."""
    rng = random.Random(12)
    headers = {"mit": licenses.NOTICES["mit"][2], "bsd": licenses.NOTICES["bsd"][1]}
    family = lambda i: ("mit", "bsd", "cc-by-nc" if i % 30 == 2 else None)[i % 3]
    notice = lambda f: headers.get(f, "Licensed under CC BY-NC 4.0." if f else "")
    made = [(i, f"{notice(family(i))}\n{sentence(rng, 30)}.") for i in range(240)]
    got = licenses.find_licenses(spark.createDataFrame(made, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["family"]) for r in got} == {(i, family(i)) for i in range(240) if family(i)}


def test_licenses_wrapped_and_unknown(spark):
    """Files made up for the test: a header wrapped in a comment, and licences that have no family here."""
    rng = random.Random(13)
    lesser = """/*
 * This library is free software; you can redistribute it and/or
 * modify it under the terms of the GNU Lesser General Public
 * License as published by the Free Software Foundation; either
 * version 2.1 of the License, or (at your option) any later version.
 */
"""
    apache = """# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
"""
    heads = [lesser, "// SPDX-License-Identifier: ISC\n", "Released under the ISC License.\n", apache, "// SPDX-License-Identifier: MIT\n"]
    made = [(i, f"{heads[i] if i < len(heads) else ''}{sentence(rng, 30)}.") for i in range(60)]
    got = licenses.find_licenses(spark.createDataFrame(made, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["family"]) for r in got) == [(0, "lgpl"), (3, "apache"), (4, "mit")]


def test_repeats(docs, rows, empty):
    blobs = [(r[0], (r[1] or "").encode()) for r in rows]
    seen = Counter(b[i : i + 200] for _, b in blobs for i in range(len(b) - 199))
    expected = Counter()
    for doc, b in blobs:
        gone = np.zeros(len(b) + 1, bool)
        for i in range(len(b) - 199):
            if seen[b[i : i + 200]] > 1:
                gone[i : i + 200] = True
        spans = int((gone[:-1] & ~np.append(False, gone[:-1])[:-1]).sum())
        expected[doc, len(b), int(gone.sum()), spans, np.frombuffer(b, np.uint8)[~gone[:-1]].tobytes()] += 1
    got = repeats.remove_repeats(docs).collect()
    assert Counter((r["doc_id"], r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in got) == expected
    assert repeats.remove_repeats(empty).isEmpty()


def test_mixture_meets_its_weights(spark, docs, empty):
    rng = random.Random(4)
    made = [(i, sentence(rng, 20), "large" if i % 10 else "tiny") for i in range(3000)]
    mixed = mixing.mix_sources(spark.createDataFrame(made, "doc_id long, text string, source string"))
    per = mixed.groupBy("source").agg(F.first("weight").alias("w"), F.sum(F.size(F.split("text", " "))).alias("n"), F.countDistinct("doc_id").alias("docs"))
    got = {r["source"]: r for r in per.collect()}
    total = sum(r["n"] for r in got.values())
    assert all(abs(r["n"] / total - r["w"]) < 0.005 for r in got.values())
    assert got["tiny"]["w"] > 0.15 and got["tiny"]["docs"] == 300 and got["large"]["docs"] == 2700
    assert mixing.mix_sources(docs).where("block = 0").count() == docs.count()
    assert mixing.mix_sources(empty).isEmpty()


def test_lattice_likelihood(docs, rows, empty):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    lattice = lattice_lm.Lattice.load(model)
    pieces = {h: lattice.logp[i] for hashes, numbers in lattice.pieces.values() for h, i in zip(hashes.tolist(), numbers)}

    def total(word: str) -> float:
        piece = lambda s: np.exp(pieces.get(int(lattice._hashes(lattice._codes([s], len(s)), len(s))[0, 0]), -np.inf))
        return piece(word) + sum(piece(word[:i]) * total(word[i:]) for i in range(1, len(word)))

    assert np.allclose(lattice.score(["the", "hated"]), np.log10([total("▁the"), total("▁hated")]))
    held = F.coalesce(F.col("doc_id"), F.lit(0)) % 5 == 0
    scored = lattice_lm.score_texts(docs, held, model).collect()
    known = Counter()
    for row in rows:
        if (row[0] or 0) % 5:
            known.update([*WORD.findall((row[1] or "").lower()), None])
    n, v = sum(known.values()), len(known)
    words = lambda t: [*WORD.findall((t or "").lower()), None]
    expected = [(r[0] or -1, len(words(r[1])), round(sum(np.log10((known[w] + 0.1) / (n + 0.1 * (v + 1))) for w in words(r[1])), 6)) for r in rows]
    assert sorted((r["doc_id"] or -1, r["n_tokens"], round(r["base_score"], 6)) for r in scored) == sorted(expected)
    assert lattice_lm.score_texts(empty, held, model).isEmpty()


def test_line_rules(spark, docs, rows, empty):
    expected = Counter()
    for row in rows:
        w = WORD.findall(row[1] or "")
        grams = [tuple(w[i : i + 5]) for i in range(len(w) - 4)]
        twice, covered = Counter(grams), set()
        for i, g in enumerate(grams):
            covered |= set(range(i, i + 5)) if twice[g] > 1 else set()
        lines = [x for x in (row[1] or "").split("\n") if WORD.search(x)]
        expected[row[0], len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(covered)] += 1
    got = line_rules.clean_lines(docs).collect()
    assert Counter((r["doc_id"], r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) for r in got) == expected
    plain = "This is an ordinary line of twelve words that nobody could object to."
    made = [(1, f"{plain}\nHome | News | Sport | Mail\nAll rights reserved."), (2, "Home | News | Sport | Mail | About | Help | Jobs | Terms | Shop | More | Less")]
    kept = {r["doc_id"]: (r["kept"], r["clean_text"]) for r in line_rules.clean_lines(spark.createDataFrame(made, "doc_id long, text string")).collect()}
    assert kept[2] == (False, "") and kept[1][1] == plain
    assert line_rules.clean_lines(empty).isEmpty()


def test_line_rules_keep_long_lines_of_prose(spark):
    # Articles made up for the test.
    rng = random.Random(10)
    quotes = " ".join(f"{sentence(rng, 3)} « {sentence(rng, 2)} »" for _ in range(4))
    inward = " ".join(f"{sentence(rng, 3)} »{sentence(rng, 2)}«" for _ in range(4))
    texts = [f"{sentence(rng, 200)} {phrase} {sentence(rng, 200)}" for phrase in ("read more", "privacy policy", "a | b | c | d")] + [quotes, inward]
    got = line_rules.clean_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["kept"], r["clean_text"]) for r in got} == {i: (True, t) for i, t in enumerate(texts)}
    # One stutter doesn't spoil an article; a line of little else goes.
    laugh = f"{sentence(rng, 300)} ha ha ho ho hi hi {sentence(rng, 300)}"
    got = line_rules.clean_lines(spark.createDataFrame([(laugh, "clash"), ("buy buy now now cheap cheap " * 3, "clash")], "text string, _measured string"))
    assert [(r["kept"], r["clean_text"], r["_measured"]) for r in got.collect()] == [(True, laugh, "clash"), (False, "", "clash")]
    short = ["Click here to read more", "Home » News » Sport » Mail", "© Example. All rights reserved. Privacy policy"]
    assert {r["clean_text"] for r in line_rules.clean_lines(spark.createDataFrame([(t,) for t in short], "text string")).collect()} == {""}


def test_near_copies(docs, rows, empty):
    got = order_minhash.find_near_copies(docs)
    classes: dict = {}
    for r in got.where("class_id is not null").collect():
        classes.setdefault(r["class_id"], set()).add(r["text"])
    assert got.count() == len(rows)
    largest = max(classes.values(), key=len)
    assert len(largest) == 5 and sum("changed" in t for t in largest) == 4
    assert order_minhash.find_near_copies(empty).isEmpty()


def test_near_copies_in_a_large_group(spark):
    """More edits of one text than are compared pair by pair, made up for the test."""
    rng = random.Random(5)
    base, texts = sentence(rng, 150).split(), []
    for i in range(60):
        words = list(base)
        for at in rng.sample(range(150), i % 6):
            words[at] = f"edit{rng.randrange(1000)}"
        texts.append(" ".join(words))
    texts = sorted(set(texts))
    shingles = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    classes = list(range(len(texts)))
    for i, a in enumerate(shingles):
        for j, b in enumerate(shingles[:i]):
            if len(a & b) >= 0.8 * len(a | b) and classes[i] != classes[j]:
                low, high = sorted((classes[i], classes[j]))
                classes = [low if c == high else c for c in classes]
    got = order_minhash.find_near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r["doc_id"]: r["class_id"] for r in got.collect()} == dict(enumerate(classes))
    assert 1 < len(set(classes)) < len(texts) - order_minhash.SMALL_BUCKET


def test_near_copies_beside_a_common_passage(spark):
    """Copies of an article that holds a passage of many other texts, all made up for the test."""
    rng = random.Random(6)
    passage = sentence(rng, 260)
    article = sentence(rng, 340).split()
    copies = [" ".join([*article[:i], f"edit{i}", *article[i + 1 :], passage]) for i in range(0, 336, 24)]
    others = [f"{passage} {sentence(rng, 12)}" for _ in range(100)]
    assert len(copies) > order_minhash.SMALL_BUCKET
    got = order_minhash.find_near_copies(spark.createDataFrame(list(enumerate(copies + others)), "doc_id long, text string"))
    classes = {r["doc_id"]: r["class_id"] for r in got.collect()}
    assert {classes[i] for i in range(len(copies))} == {0}
    assert all(classes[i] >= len(copies) for i in range(len(copies), len(classes)))


def test_near_copies_among_pages_of_one_template(spark):
    """Pairs of pages that are mostly a common template, made up for the test."""
    rng = random.Random(7)
    template, texts = sentence(rng, 170), []
    for _ in range(150):
        own = sentence(rng, 20)
        texts += [f"{template} {own} {sentence(rng, 12)}" for _ in range(2)]
    got = order_minhash.find_near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r["doc_id"]: r["class_id"] for r in got.collect()} == {i: i - i % 2 for i in range(len(texts))}


def test_links_connect_alike_in_one_task_and_in_many(spark):
    rng = random.Random(9)
    links = spark.createDataFrame([(bytes([rng.randrange(200)]), bytes([rng.randrange(200)])) for _ in range(90)], "a binary, b binary")
    one, many = (Counter((bytes(r["key"]), bytes(r["root"])) for r in order_minhash.connect(links, few).collect()) for few in (100, 0))
    assert one == many


def test_shards_are_minimax(docs, rows, empty):
    sharded = sharding.number_slots(sharding.assign_shards(docs, 4)).collect()
    sizes, shard_of = Counter(), {}
    for r in sharded:
        sizes[r["shard"]] += len((r["text"] or "").encode()) + 1
        assert shard_of.setdefault(r["text"] or "", r["shard"]) == r["shard"]
    for shard in sizes:
        assert sorted(r["slot"] for r in sharded if r["shard"] == shard) == list(range(sum(r["shard"] == shard for r in sharded)))
    groups = {}
    for r in docs.select(*[c.alias(n) for c, n in zip(sharding.text_key(F.coalesce("text", F.lit(""))), "ab")], sharding.text_size(F.col("text")).alias("s")).collect():
        groups[r["a"], r["b"]] = groups.get((r["a"], r["b"]), 0) + r["s"]
    ordered = [groups[k] for k in sorted(groups)]

    def shards_needed(capacity: int) -> int:
        n, room = 1, capacity
        for g in ordered:
            n, room = (n, room - g) if g <= room else (n + 1, capacity - g)
        return n

    assert max(sizes.values()) == next(c for c in range(max(ordered), sum(ordered) + 1) if shards_needed(c) <= 4)
    assert sharding.number_slots(sharding.assign_shards(empty)).isEmpty()
