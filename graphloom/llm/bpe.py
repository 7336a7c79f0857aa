"""Byte-level BPE encoding and decoding in batched numpy merge rounds.

The symbols of all new words of a batch lie in one flat array.  In every round
each word merges its lowest-ranked pair, and ranks are found by binary search
over the sorted keys of all pairs.  Words that have nothing left to merge leave
the array.  Merged words are kept for later texts, since most words recur.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: How byte-level BPE splits a text into words.
WORD = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: Rank of a pair that doesn't merge.
NONE = np.iinfo(np.int64).max
#: Words that a task remembers, and characters that it encodes at once.
REMEMBERED, AT_ONCE = 400_000, 4_000_000


def printable_bytes() -> dict[str, int]:
    """The characters by which vocabulary files write the 256 bytes: printable
    Latin-1 stands for itself, the others follow from U+0100."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(0x100 + i): b for i, b in enumerate(others)}


class BytePairs:
    """A byte-level BPE vocabulary, from a tokenizer's JSON definition."""

    def __init__(self, definition: str) -> None:
        parsed = json.loads(definition)
        vocabulary, merges = parsed["model"]["vocab"], parsed["model"]["merges"]
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self._special_text = regex.compile(
            "(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")"
        ) if self.special else None
        self.n_ids = 1 + max([*vocabulary.values(), *self.special.values()])
        to_byte = printable_bytes()
        end = parsed["model"].get("end_of_word_suffix") or ""
        self._byte_ids, self._last_ids = np.zeros(256, np.int64), np.zeros(256, np.int64)
        for char, byte in to_byte.items():
            self._byte_ids[byte], self._last_ids[byte] = vocabulary[char], vocabulary[char + end]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        keys = np.array([vocabulary[a] * self.n_ids + vocabulary[b] for a, b in pairs], np.int64)
        self._rank_of = np.argsort(keys)
        self._keys = keys[self._rank_of]
        self._merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        # every id's bytes, end to end
        pieces = [b""] * self.n_ids
        for token, i in vocabulary.items():
            pieces[i] = bytes(to_byte[c] for c in token.removesuffix(end)) + (b" " if end and token.endswith(end) else b"")
        for token, i in self.special.items():
            pieces[i] = token.encode()
        self._lengths = np.array([len(p) for p in pieces], np.int64)
        self._starts = np.cumsum(self._lengths) - self._lengths
        self._bytes = np.frombuffer(b"".join(pieces), np.uint8)
        self._words: dict[str, bytes] = {}

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self.n_ids + right
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[at] == keys, self._rank_of[at], NONE)

    def merge_words(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word, as little-endian unsigned 32-bit integers; none of the
        words may be empty."""
        data = np.frombuffer(b"".join(words), np.uint8)
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        ends = np.append(word[1:] != word[:-1], True)  # a word's last symbol has no pair
        symbols = np.where(ends, self._last_ids[data], self._byte_ids[data])
        ranks = np.full(len(symbols), NONE)
        inner = np.flatnonzero(~ends)
        ranks[inner] = self._ranks(symbols[inner], symbols[inner + 1])
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            starts = np.flatnonzero(np.append(True, ends[:-1]))
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(np.append(starts, len(symbols))))
            open_ = lowest != NONE
            if not open_.all():
                done.append((word[~open_], symbols[~open_]))
                symbols, word, ends, ranks, lowest = (x[open_] for x in (symbols, word, ends, ranks, lowest))
                if not len(symbols):
                    break
            at = np.flatnonzero(ranks == lowest)
            # of overlapping pairs, as in "aaa", every second one merges, from the left
            n = np.arange(len(at))
            run = np.maximum.accumulate(np.where(np.append(True, np.diff(at) != 1), n, 0))
            at = at[(n - run) % 2 == 0]
            symbols[at] = self._merged[ranks[at]]
            ends[at] = ends[at + 1]
            stale = np.zeros(len(symbols), bool)
            stale[at] = True
            stale[at[at > 0] - 1] = True
            left = np.ones(len(symbols), bool)
            left[at + 1] = False
            symbols, word, ends, ranks, stale = (x[left] for x in (symbols, word, ends, ranks, stale))
            ranks[stale] = NONE
            again = np.flatnonzero(stale & ~ends)
            ranks[again] = self._ranks(symbols[again], symbols[again + 1])
        words_done = np.concatenate([w for w, _ in done])
        ids = np.concatenate([s for _, s in done])[np.argsort(words_done, kind="stable")].astype("<u4").tobytes()
        ends = (4 * np.cumsum(np.bincount(words_done, minlength=len(words)))).tolist()
        return [ids[start:end] for start, end in pairwise([0, *ends])]

    def split(self, text: str, words: Callable[[str], list[str]] = WORD.findall) -> list[str]:
        """The text's words, and the special tokens among them."""
        if self._special_text is None or not self._special_text.search(text):
            return words(text)
        parts = self._special_text.split(text)  # every second part is a special token
        return [w for i, p in enumerate(parts) for w in ([p] if i % 2 else words(p))]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit integers."""
        split = [self.split(t) for t in texts]
        if len(self._words) > REMEMBERED:
            self._words.clear()
        if not self._words:
            self._words |= {t: np.array([i], "<u4").tobytes() for t, i in self.special.items()}
        new = list(set().union(*split).difference(self._words))
        if new:
            self._words.update(zip(new, self.merge_words([w.encode() for w in new]), strict=True))
        return [b"".join(map(self._words.__getitem__, words)) for words in split]

    def decode(self, ids: bytes) -> str:
        """The text of these ids; bytes that aren't UTF-8 become U+FFFD."""
        i = np.frombuffer(ids, "<u4").astype(np.int64)
        lengths = self._lengths[i]
        ends = np.cumsum(lengths)
        at = np.repeat(self._starts[i] - ends + lengths, lengths) + np.arange(lengths.sum())
        return self._bytes[at].tobytes().decode("utf-8", "replace")


@lru_cache(maxsize=2)
def load_pairs(definition: str) -> BytePairs:
    """One vocabulary, with the words it has merged, for all tasks of a worker."""
    return BytePairs(definition)


def in_parts(texts: list[str], at_once: int = AT_ONCE) -> Iterator[list[str]]:
    """Runs of texts of about so many characters."""
    start = size = 0
    for end, text in enumerate(texts, 1):
        size += len(text)
        if size >= at_once or end == len(texts):
            yield texts[start:end]
            start, size = end, 0


def bpe_codec(spark: SparkSession, tokenizer_file: str) -> tuple[Callable[[Column], Column], Callable[[Column], Column]]:
    """``(encode, decode)`` as column functions for a byte-level BPE vocabulary.

    ``encode`` turns a text column into binary ids, little-endian unsigned 32-bit
    integers; ``decode`` turns these back into text.  Null counts as empty.
    Special tokens that stand in a text get their own ids.  The file is read
    here, once, and sent to the executors.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        pairs = load_pairs(definition.value)
        return pd.Series([
            ids for part in in_parts([t or "" for t in texts]) for ids in pairs.encode(part)], dtype=object)

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        pairs = load_pairs(definition.value)
        return pd.Series([pairs.decode(i or b"") for i in ids], dtype=object)

    return encode, decode
