"""Packing of tokenised documents into sequences of equal length.

Documents are dealt into random groups, and each group is packed by itself.
Whatever fills a sequence on its own is cut off first; the remainders are packed
first-fit decreasing.  A tournament tree over the room left in each sequence finds
the first one that fits in a logarithmic number of steps.
"""

from __future__ import annotations

import json
import unicodedata
from functools import lru_cache
from itertools import chain, islice, pairwise, repeat

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.llm.bpe import BytePairs, in_parts

#: Strings that a worker remembers with their ids, and characters that it encodes at once.
#: Both take memory from whatever runs in the worker later.
REMEMBERED, AT_ONCE = 200_000, 1_000_000
#: Stands between the ids of two strings; no vocabulary has an id whose last byte isn't 0.
BREAK = b"\xff\xff\xff\xff"


class Rooms:
    """A tournament tree: each node holds the larger room of its two children,
    the leaves the room left in each bin."""

    def __init__(self, bins: int, capacity: int) -> None:
        self._leaves = 1 << max(bins - 1, 0).bit_length()
        self._room = [capacity] * (2 * self._leaves)

    def take(self, size: int) -> tuple[int, int]:
        """Put an item into the first bin with room: its bin, and the room that was
        there before."""
        node, room = 1, self._room
        while node < self._leaves:
            node *= 2
            if room[node] < size:
                node += 1
        found, before = node - self._leaves, room[node]
        room[node] -= size
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
        return found, before


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Each item's bin and offset in it; no item may be larger than a bin.
    Items of equal size go in the order given."""
    bins, offsets = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    rooms = Rooms(len(sizes), capacity)
    for i in np.argsort(-sizes, kind="stable"):
        bins[i], before = rooms.take(int(sizes[i]))
        offsets[i] = capacity - before
    return bins, offsets


class WordIds:
    """Token ids by a lower-case BPE vocabulary with word ends.

    No token of it spans white space, so a text's ids are those of its strings between
    white space, and each string is split and merged once.
    """

    def __init__(self, definition: str) -> None:
        self._pairs = BytePairs(definition)
        steps = json.loads(definition)["pre_tokenizer"]["pretokenizers"]
        self._word = regex.compile(steps[0]["pattern"]["Regex"] + r"|\n")  # strings are parted by line feeds
        self._ids = {"\n": BREAK} | {t: np.array([i], "<u4").tobytes() for t, i in self._pairs.special.items()}
        # strings by number, and the ids of all of them end to end
        self._numbers: dict[bytes, int] = {}
        self._ends, self._known = np.zeros(1, np.int64), np.empty(0, "<u4")

    def _words(self, text: str) -> list[str]:
        # the vocabulary has no final sigma of its own
        return self._word.findall(unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3").lower())

    def _forget(self) -> None:
        """Keep the first half of the strings and words; frequent ones came first."""
        half = len(self._numbers) // 2
        self._numbers = dict(islice(self._numbers.items(), half))
        self._ends = self._ends[: half + 1]
        self._known = self._known[: self._ends[-1]]
        self._ids = dict(islice(self._ids.items(), 1 + len(self._pairs.special) + len(self._ids) // 2))

    def _learn(self, new: list[bytes]) -> None:
        """Number these strings and append their ids."""
        words = self._pairs.split((b"\n".join(new) + b"\n").decode(), self._words)
        unknown = list(set(words).difference(self._ids))
        if unknown:
            self._ids.update(zip(unknown, self._pairs.merge_words([w.encode() for w in unknown]), strict=True))
        ids = np.frombuffer(b"".join(map(self._ids.__getitem__, words)), "<u4")
        breaks = ids == np.frombuffer(BREAK, "<u4")
        ends = np.flatnonzero(breaks) - np.arange(len(new)) + len(self._known)
        self._numbers.update(zip(new, range(len(self._numbers), len(self._numbers) + len(new)), strict=True))
        self._ends = np.concatenate((self._ends, ends))
        self._known = np.concatenate((self._known, ids[~breaks]))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        split = [t.encode("utf-8", "replace").split() for t in texts]  # at ASCII white space
        strings = list(chain.from_iterable(split))
        if len(self._numbers) > REMEMBERED:
            self._forget()
        numbers = np.fromiter(map(self._numbers.get, strings, repeat(-1)), np.int64, len(strings))
        at = np.flatnonzero(numbers < 0)
        if len(at):
            unknown = [strings[i] for i in at.tolist()]
            self._learn(list(dict.fromkeys(unknown)))
            numbers[at] = np.fromiter(map(self._numbers.__getitem__, unknown), np.int64, len(at))
        starts = self._ends[numbers]
        lengths = self._ends[numbers + 1] - starts
        ends = np.append(0, np.cumsum(lengths))
        ids = self._known[np.repeat(starts - ends[:-1], lengths) + np.arange(ends[-1])].tobytes()
        cuts = 4 * ends[np.cumsum([0, *map(len, split)])]
        return [ids[start:end] for start, end in pairwise(cuts.tolist())]


@lru_cache(maxsize=2)
def load_words(definition: str) -> WordIds:
    """One tokenizer, with the words it has encoded, for all tasks of a worker."""
    return WordIds(definition)


def pack_documents(
    docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
    capacity: int = 2048, end_id: int = 1, group_bytes: int = 6_000_000,
) -> DataFrame:
    """Pack every document, followed by ``end_id``, into sequences of up to
    ``capacity`` tokens.

    Returns a row per piece: ``(id_col, start, length, ids, doc_tokens,
    sequence_id, offset)``.  ``start`` counts the document's tokens before the
    piece and ``offset`` those of its sequence; ``ids`` holds little-endian
    unsigned 32-bit integers.  A document is cut only where it fills sequences of
    its own.  Null counts as an empty text, of which only ``end_id`` is packed.
    Repeated rows are packed each by itself; other columns are ignored.

    ``tokenizer_file`` defines a tokenizer without tokens across white space.
    Groups are packed in one task each, and hold ``group_bytes`` of text on average.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    groups = (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // group_bytes + 1
    end = np.array([end_id], "<u4").tobytes()

    def pack(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["id", "text"], kind="stable")
        words = load_words(definition.value)
        ids = [i + end for part in in_parts([t or "" for t in group["text"]], AT_ONCE) for i in words.encode(part)]
        pieces = [
            (doc, start, min(capacity, len(x) // 4 - start), x[4 * start : 4 * (start + capacity)], len(x) // 4)
            for doc, x in zip(group["id"], ids, strict=True) for start in range(0, len(x) // 4, capacity)]
        found = pd.DataFrame(pieces, columns=["id", "start", "length", "ids", "doc_tokens"])
        bins, found["offset"] = first_fit_decreasing(found["length"].to_numpy(), capacity)
        found["sequence_id"] = (int(key[0]) << 32) + bins
        return found[["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]]

    kind = rows.schema["id"].dataType.simpleString()
    return (
        rows.withColumn("pack", F.pmod(F.xxhash64("id", "text", F.lit("packing")), F.lit(groups)))
        .groupBy("pack").applyInPandas(
            pack, f"id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
        .withColumnRenamed("id", id_col)
    )
