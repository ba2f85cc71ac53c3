"""Byte-pair encoding of whole words by a trie that shares their prefixes, and decoding.

The encoding of every prefix of a word ends in one certain token, and what
stands before that token is the encoding of a shorter prefix.  So the last
tokens of all prefixes hold the encoding of each.  Distinct words go into a
trie; a depth-first walk finds the last token at each place once, for all
words that start alike.

This serves tokenizers that drop white space between words and encode each
word alone, over an alphabet that has all bytes.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm.textbytes import chunks, pack, text_buffers

#: Pieces between spaces, words and pairs of tokens that a task remembers, each.
REMEMBERED = 400_000
#: Bytes of short texts, or characters of a long one, that are split into pieces at a time.
SLICE = 1_000_000

_NEVER = 1 << 62
_WORD = ""


class WordTrie:
    """Words by shared prefixes; an edge holds all characters up to the next fork."""

    def __init__(self, words: Iterable[str]):
        self.root: dict = {}
        for word in words:
            self.insert(word)

    def insert(self, word: str) -> None:
        node = self.root
        while word:
            edge = node.get(word[0])
            if edge is None:
                edge = node[word[0]] = [word, {}]
            label = edge[0]
            shared = len(label)
            if not word.startswith(label):
                shared = next((i for i, (a, b) in enumerate(zip(label, word)) if a != b), len(word))
                edge[:] = [label[:shared], {label[shared]: [label[shared:], edge[1]]}]
            node, word = edge[1], word[shared:]
        node[_WORD] = None


class MergeRules:
    """A trained vocabulary and its merge rules."""

    def __init__(self, model: dict):
        suffix = model["end_of_word_suffix"] or ""
        ids: dict[str, int] = model["vocab"]
        #: Tokens inside a word, and those that end it, both without the end mark.
        self.inner = {t: i for t, i in ids.items() if not suffix or not t.endswith(suffix)}
        self.final = {t.removesuffix(suffix): i for t, i in ids.items() if t.endswith(suffix)}
        self.size = {i: len(t) for part in (self.inner, self.final) for t, i in part.items()}
        self.longest = max(self.size.values())
        #: The rule that makes a token from two others, by rank.
        self.rank: dict[tuple[int, int], int] = {}
        self.made: dict[int, tuple[int, int, int]] = {}
        for rank, (a, b) in enumerate(model["merges"]):
            pair = ids[a], ids[b]
            if any(x in self.made and self.made[x][0] > rank for x in pair):
                raise ValueError(f"the rule for {a!r} and {b!r} comes before those that make them")
            self.rank[pair] = rank
            self.made[ids[a + b]] = rank, *pair
        #: What :meth:`stay_apart` has found so far.
        self.apart: dict[tuple[int, int], bool] = {}

    def stay_apart(self, a: int, b: int) -> bool:
        """Whether ``a`` and ``b`` side by side are what their characters are encoded to.

        Going back in time, from the two tokens to the characters at their
        border, no rule may have joined the two pieces that met there.  Of
        equal pairs the left one is joined first.
        """
        until_a = until_b = _NEVER
        while True:
            rank = self.rank.get((a, b), _NEVER)
            if rank < until_a and rank <= until_b:
                return False
            from_a, from_b = self.made.get(a), self.made.get(b)
            if from_a and (not from_b or from_a[0] > from_b[0]):
                until_a, a = from_a[0], from_a[2]
            elif from_b:
                until_b, b = from_b[0], from_b[1]
            else:
                return True

    def last_token(self, tokens: dict[str, int], path: str, end: int, last: list[int]) -> int:
        """The token that ends the encoding of ``path[:end]``; ``last`` holds those of all shorter prefixes."""
        for start in range(end - 1, max(-1, end - 1 - self.longest), -1):
            token = tokens.get(path[start:end])
            if token is None:
                continue
            if not start:
                return token
            pair = last[start], token
            apart = self.apart.get(pair)
            if apart is None:
                apart = self.apart[pair] = self.stay_apart(*pair)
            if apart:
                return token
        raise ValueError(f"the vocabulary lacks {path[end - 1]!r}")

    def encode(self, words: Iterable[str]) -> dict[str, bytes]:
        """The packed ids of each distinct word."""
        if len(self.apart) > REMEMBERED:
            self.apart.clear()
        out, path, last = {}, "", [0]
        stack = [(0, "", WordTrie(words).root)]
        while stack:
            depth, label, node = stack.pop()
            path = path[:depth] + label
            del last[depth + 1 :]
            # Nothing follows the last character of a leaf, so only its final form counts.
            for end in range(depth + 1, len(path) + (len(node) > (_WORD in node))):
                last.append(self.last_token(self.inner, path, end, last))
            if _WORD in node:
                ids, end = [self.last_token(self.final, path, len(path), last)], len(path)
                while (end := end - self.size[ids[-1]]) > 0:
                    ids.append(last[end])
                out[path] = pack(ids[::-1])
            stack.extend((len(path), *edge) for first, edge in node.items() if first != _WORD)
        return out


def ascii_splitter(spec: dict) -> Callable[[str], list[str]] | None:
    """What splits lower-case printable ASCII text as the tokenizer does, where its steps are known to do no more."""
    normal, split = spec["normalizer"] or {}, spec["pre_tokenizer"] or {}
    steps = [x["type"] for x in normal.get("normalizers", []) + split.get("pretokenizers", [])]
    if steps != ["NFC", "Replace", "Lowercase", "Split", "ByteLevel"]:
        return None
    white, words = normal["normalizers"][1], split["pretokenizers"][0]
    plain = white["pattern"] == {"Regex": r"\s+"} and words["behavior"] == "Removed" and words["invert"]
    return regex.compile(words["pattern"]["Regex"]).findall if plain else None


class WordEncoder:
    """Encodes batches of texts; pieces between spaces that were met before are looked up."""

    def __init__(self, tokenizer: str):
        spec = json.loads(tokenizer)
        self.rules = MergeRules(spec["model"])
        # The library only splits texts here, which takes no vocabulary.
        library = Tokenizer.from_str(json.dumps(spec | {"model": spec["model"] | {"vocab": {}, "merges": []}, "added_tokens": []}))
        self.normal: Callable[[str], str] = library.normalizer.normalize_str if library.normalizer else str
        self.split = library.pre_tokenizer.pre_tokenize_str
        #: Special tokens stand for themselves wherever a text holds them.
        self.special = {t["content"]: pack([t["id"]]) for t in spec["added_tokens"]}
        names = sorted(self.special, key=len, reverse=True)
        self.cut = re.compile(f"({'|'.join(map(re.escape, names))})" if names else r"(?!)")
        self.words: dict[str, bytes] = {}
        self.known: dict[str, bytes] = {}
        self.ascii_words = ascii_splitter(spec)
        if self._words("a b") != ["a", "b"]:
            raise ValueError("this tokenizer keeps white space, so words can't be encoded one by one")

    def _words(self, piece: str) -> list[str]:
        return [word for word, _ in self.split(self.normal(piece))]

    def _parts(self, piece: str) -> list[str]:
        """The words and special tokens of a piece."""
        if not self.cut.search(piece):
            if self.ascii_words and piece.isascii() and piece.isprintable():
                return self.ascii_words(piece.lower())
            return self._words(piece)
        return [word for x in self.cut.split(piece) for word in ([x] if x in self.special else self._words(x))]

    def _learn(self, pieces: set[str]) -> None:
        if len(self.known) + len(pieces) > REMEMBERED:
            self.known.clear()
        if len(self.words) > REMEMBERED:
            self.words.clear()
        parts = {p: self._parts(p) for p in pieces.difference(self.known)}
        words = set(chain.from_iterable(parts.values()))
        self.words |= self.rules.encode(words.difference(self.words, self.special)) | self.special
        for piece, words in parts.items():
            self.known[piece] = self.words[words[0]] if len(words) == 1 else b"".join([self.words[w] for w in words])

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        split = [text.replace("\n", " ").split(" ") for text in texts]
        self._learn(set(chain.from_iterable(split)))
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in split]

    def encode_array(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text; a null one is empty, and a long one is encoded in parts."""
        ids: list[bytes] = []
        for a, b in chunks(text_buffers(texts)[1], SLICE):
            some = [text or "" for text in texts[a:b].to_pylist()]
            ids += self.encode(some) if len(some) > 1 else [b"".join(x for part in slices(some[0]) for x in self.encode([part]))]
        return ids


def slices(text: str) -> Iterator[str]:
    """``text`` in parts of some length, cut at spaces."""
    start = 0
    while start < len(text):
        end = text.find(" ", start + SLICE)
        end = len(text) if end < 0 else end
        yield text[start:end]
        start = end + 1


def encode_words(text: Column, tokenizer: str) -> Column:
    """The token ids of ``text`` as little-endian unsigned 32-bit integers in a row.

    ``tokenizer`` is the JSON text of the tokenizer.  They are the ids that
    the tokenizers library gives without adding special tokens; a special
    token written in the text counts as such.  A null text is empty and has
    no ids.  Long texts are split a part at a time; one word of any length
    takes time in step with its length.
    """

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = WordEncoder(tokenizer)
        for texts in batches:
            yield pa.array(encoder.encode_array(texts), pa.binary())

    return encode(text)


def round_trip(text: Column, tokenizer: str) -> Column:
    """``ids`` as from :func:`encode_words` and ``decoded`` as :func:`decode_ids` gives it for them, in one pass."""

    @F.arrow_udf("ids binary, decoded string")
    def recode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, decode = WordEncoder(tokenizer), decoder(tokenizer)
        for texts in batches:
            ids = encoder.encode_array(texts)
            yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(map(decode, ids), pa.string())], ["ids", "decoded"])

    return recode(text)


def decoder(tokenizer: str) -> Callable[[bytes], str]:
    """What turns packed ids into the text that the tokenizers library decodes them to."""
    library = Tokenizer.from_str(tokenizer)
    tokens = [library.id_to_token(i) for i in range(library.get_vocab_size())]
    join = library.decoder.decode if library.decoder else " ".join
    return lambda ids: join([tokens[i] for i in np.frombuffer(ids, "<u4")])


def decode_ids(ids: Column, tokenizer: str) -> Column:
    """The text that the tokenizers library decodes ``ids`` to, special tokens included; null ids give an empty text."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        spell = decoder(tokenizer)
        for batch in batches:
            yield pa.array([spell(ids or b"") for ids in batch.to_pylist()], pa.string())

    return decode(ids)
