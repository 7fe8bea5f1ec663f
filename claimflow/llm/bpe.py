"""Byte-pair encoding and decoding with the ids of a given vocabulary.

A word's encoding is found from left to right without replaying the merges.
Every prefix of a word has exactly one encoding, so exactly one last token, and
that token is the one which (a) ends there and (b) may follow the last token of
the prefix before it. An automaton over the vocabulary lists the tokens of (a).
Two tokens may stand side by side when merging their joined text gives both of
them back, which the merge ranks along their touching edges tell. The last
tokens, followed back from the end of the word, are its ids. Time grows with the
length of the word, whatever it repeats.

The vocabulary file is the JSON form of a byte-level model with word ends: texts
are brought to NFC and lower case, split into words by the file's own pattern,
and white space is dropped. Special tokens written out in a text count as such.
NULL and empty texts have no ids and decode to an empty text. The vocabulary is
read once by the session and travels with the tasks.
"""

from __future__ import annotations

import json
import os
import unicodedata
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import Split

WORD_BPE = "word_bpe_49k.json"
# Words whose ids a worker remembers, of a few hundred bytes each at most.
REMEMBERED_WORDS = 400_000
REMEMBERED_LENGTH = 64
END = "\n"  # ends a word; no byte is written as this character


def byte_characters() -> dict[int, str]:
    """How byte-level vocabularies write each byte: printable Latin-1 characters
    as they are, the others in order from code point 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


def recent_characters() -> frozenset[str]:
    """The characters that are newer than Python's own Unicode tables."""
    every = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
    return frozenset(c for c in regex.findall(r"\P{Cn}", every) if unicodedata.category(c) == "Cn")


class RememberedWords(dict):
    """The ids of words as 32-bit numbers, found when first asked for."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = np.array(self.encode(word), np.int32).tobytes()
        if len(word) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = ids
        return ids


class BytePairCoder:
    """Encoder and decoder of one vocabulary."""

    def __init__(self, content: bytes):
        spec = json.loads(content)
        model, ending = spec["model"], spec["model"]["end_of_word_suffix"]
        ids = model["vocab"]
        tokens = {i: t for t, i in ids.items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        self.tokens = pa.array([tokens.get(i) for i in range(max(tokens) + 1)], pa.string())
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile(
            "(" + "|".join(map(regex.escape, self.special)) + ")" if self.special else "(?!)")
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"]
                       if p["type"] == "Split")
        self.word_pattern = regex.compile(pattern)
        # Texts with characters newer than Python's tables are split by the library
        # that the vocabulary is made for, which is slower.
        self.recent = recent_characters()
        self.normalizer = Tokenizer.from_buffer(content).normalizer
        self.splitter = Split(Regex(pattern), "removed", invert=True)
        self.byte_text = byte_characters()
        # merged[a, b]: the rank of that merge; parts and rank by the token it makes.
        self.merged, self.parts, self.rank = {}, {}, {}
        for rank, (a, b) in enumerate(model["merges"]):
            made = ids[a + b]
            self.merged[ids[a], ids[b]] = self.rank[made] = rank
            self.parts[made] = ids[a], ids[b]
        self.fits = lru_cache(1 << 18)(self._fits)
        self.endings = ahocorasick.Automaton()
        for token, i in ids.items():
            # A token that merging its own text does not give back never occurs.
            if i not in self.parts or self._fits(*self.parts[i], self.rank[i]):
                text = token.removesuffix(ending) + END if token.endswith(ending) else token
                self.endings.add_word(text, (i, len(text)))
        self.endings.make_automaton()
        self.ids = RememberedWords(self.encode_word)

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens at one edge of ``token`` while it is merged, smallest first,
        each with the rank of the merge that uses it up."""
        steps, until = [], float("inf")
        while True:
            steps.append((token, until))
            if token not in self.parts:
                return steps[::-1]
            until, token = self.rank[token], self.parts[token][side]

    def _fits(self, left: int, right: int, before: float = float("inf")) -> bool:
        """Whether merging the joined text up to rank ``before`` keeps a border
        between the two tokens.

        Merges run by rank, equal ones from the left. The border falls when the
        two tokens that touch it merge before either is used up on its own side.
        """
        a, b = self._edge(left, 1), self._edge(right, 0)
        i = j = 0
        while True:
            (x, x_until), (y, y_until) = a[i], b[j]
            across = self.merged.get((x, y), before)
            if across < min(x_until, before) and across <= y_until:
                return False
            if min(x_until, y_until) >= before:
                return True
            if x_until <= y_until:
                i += 1
            else:
                j += 1

    def encode_word(self, word: str) -> list[int]:
        text = "".join(map(self.byte_text.__getitem__, word.encode())) + END
        fits = self.fits
        last, starts = [-1] * len(text), [0] * len(text)
        for end, (token, length) in self.endings.iter(text):
            if last[end] < 0:
                start = end - length
                if start < 0 or (last[start] >= 0 and fits(last[start], token)):
                    last[end], starts[end] = token, start
        found, at = [], len(text) - 1
        while at >= 0:
            found.append(last[at])
            at = starts[at]
        return found[::-1]

    def split_words(self, text: str) -> list[str]:
        if not self.recent.isdisjoint(text):
            return [w for w, _ in self.splitter.pre_tokenize_str(self.normalizer.normalize_str(text))]
        # Letter by letter a capital sigma has one lower case, also at a word's end.
        plain = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return self.word_pattern.findall(plain)

    def encode(self, text: str | None) -> bytes:
        """The ids of a text as 32-bit numbers."""
        out = []
        for piece in self.special_pattern.split(text or ""):
            if piece in self.special:
                out.append(np.int32(self.special[piece]).tobytes())
            else:
                out += map(self.ids.__getitem__, self.split_words(piece))
        return b"".join(out)

    def decode(self, lists: pa.ListArray) -> pa.Array:
        """The tokens of each list of ids as the vocabulary writes them, joined by spaces."""
        tokens = pa.ListArray.from_arrays(lists.offsets, self.tokens.take(lists.values))
        return pc.fill_null(pc.binary_join(tokens, " "), "")


@lru_cache(2)
def coder(content: bytes) -> BytePairCoder:
    return BytePairCoder(content)


def read_vocabulary(path: str | None = None) -> bytes:
    """The vocabulary file at ``path``, by default the one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_BPE), "rb") as f:
        return f.read()


def token_ids(text: Column, vocabulary: bytes) -> Column:
    """The ids of a text as an array."""
    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        found = [coder(vocabulary).encode(t.as_py()) for t in texts]
        ends = np.cumsum([0, *map(len, found)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                        pa.array(np.frombuffer(b"".join(found), np.int32)))
    return encode(text)


def decoded_text(ids: Column, vocabulary: bytes) -> Column:
    """The text of an array of ids; NULL is read as no ids."""
    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        return coder(vocabulary).decode(lists)
    return decode(ids)
