"""Near-duplicate documents by MinHash, with odd sketches to test candidates.

A document is the set of its five-word shingles.  MinHash samples of the sets are
banded: documents that agree on a whole band share a bucket.  The samples are also
folded into an odd sketch (Mitzenmacher, Pagh and Pham, 2014), a bitmap in which each
sample flips one bit.  The number of bits in which two sketches differ estimates high
similarities precisely, so few pairs of a bucket are compared by their whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphloom.llm.links import linked_groups
from graphloom.llm.tables import saved

WORDS = 5
#: With 28 bands of 4 samples, two sets of similarity 0.8 share no bucket once in
#: two million pairs.
BANDS, BAND_SIZE = 28, 4
#: Bands by which groups of copies form first.
FIRST_BANDS = 3
SAMPLES = 128
SKETCH_BITS = 512
#: Sketches of sets of similarity 0.8 differ in 46 bits on average; more than this
#: many are over five standard deviations away.
MOST_BITS = 90

_random = np.random.default_rng(20140407)
_FACTORS = _random.integers(0, 1 << 32, SAMPLES, np.uint32) | np.uint32(1)
_OFFSETS = _random.integers(0, 1 << 32, SAMPLES, np.uint32)
_LOWER = bytes(range(256)).replace(bytes(range(65, 91)), bytes(range(97, 123)))


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's shingles.

    Words are parted by ASCII white space, A-Z in lower case.  A text of fewer than
    five words is one shingle; one without words has none.
    """
    words = (text or "").encode("utf-8", "replace").translate(_LOWER).split()
    if not words:
        return np.empty(0, np.uint64)
    ends = range(min(WORDS, len(words)), len(words) + 1)
    return np.unique(np.fromiter(
        (xxhash.xxh3_64_intdigest(b" ".join(words[max(e - WORDS, 0) : e])) for e in ends), np.uint64, len(ends)))


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def min_hashes(hashes: np.ndarray) -> np.ndarray:
    """The MinHash samples of a set that isn't empty."""
    least = np.full(SAMPLES, np.iinfo(np.uint32).max, np.uint32)
    for part in np.array_split(hashes.astype(np.uint32), len(hashes) // 4096 + 1):
        np.minimum(least, (_FACTORS[:, None] * part + _OFFSETS[:, None]).min(axis=1), out=least)
    return least


def band_keys(samples: np.ndarray) -> np.ndarray:
    """One bucket for each band."""
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in samples[: BANDS * BAND_SIZE].reshape(BANDS, BAND_SIZE).T:
        keys = _mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys.view(np.int64)


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """The parity bitmap of the samples, in 64-bit words."""
    bits = _mix((np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32)) | samples) % np.uint64(SKETCH_BITS)
    return np.packbits(np.bincount(bits.astype(np.int64), minlength=SKETCH_BITS).astype(np.uint8) & 1).view(np.int64)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for i, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            s = shingles(text)
            if len(s):
                samples = min_hashes(s)
                same = (int(s.sum().view(np.int64)), int(_mix(s).sum().view(np.int64)))
                rows.append((i, len(s), *same, band_keys(samples), odd_sketch(samples)))
            else:
                rows.append((i, 0, None, None, [], []))
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _TYPES, strict=True)] if rows
            else [pa.array([], t) for t in _TYPES], _NAMES)


_NAMES = ["id", "n_shingles", "sum", "mixed", "bands", "sketch"]
_TYPES = [pa.int64()] * 4 + [pa.list_(pa.int64())] * 2
_SCHEMA = "id long, n_shingles long, sum long, mixed long, bands array<long>, sketch array<long>"


def _few_bits_differ(a: Column, b: Column) -> Column:
    return sum(F.bit_count(a[i].bitwiseXOR(b[i])) for i in range(SKETCH_BITS // 64)) <= MOST_BITS


def _hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingles(t).view(np.int64) for t in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sets, pa.list_(pa.int64())), batch.column(2)], ["id", "content", "detail"])


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80,
) -> DataFrame:
    """``(id_col, n_shingles, component_id, kept)`` for every document.

    Two documents are linked if their sets' intersection is at least ``percent`` per
    cent of the union (80 or more, for which bands and sketches are made).  The component
    is the smallest id that links reach, and its document is the one kept.  Documents
    without words, null or empty, have no shingles and stay by themselves.

    Ids are 64-bit integers and should not repeat; rows that repeat one share its
    component.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sets = saved(texts.mapInArrow(_describe, _SCHEMA), "shingle-sets")
    # equal sets are one class, of which only the smallest id goes on
    same = ["n_shingles", "sum", "mixed"]
    classes = sets.where("n_shingles > 0").groupBy(*same).agg(F.min("id").alias("first"))
    members = saved(sets.join(classes, same, "left").select(
        "id", "n_shingles", F.coalesce("first", "id").alias("first"), "bands", "sketch"), "classes")
    firsts = members.where("id = first AND n_shingles > 0")

    def shingle_sets(ids: DataFrame) -> DataFrame:
        sketches = firsts.select("id", "sketch").join(ids, "id", "left_semi")
        return texts.join(sketches, "id").select("id", "text", "sketch").mapInArrow(
            _hash_texts, "id long, content array<long>, detail array<long>")

    def similar(a: Column, b: Column) -> Column:
        both = F.size(F.array_intersect(a, b))
        return both * (100 + percent) >= (F.size(a) + F.size(b)) * percent

    groups = linked_groups(
        firsts.select("id", F.col("bands").alias("keys")), shingle_sets, _few_bits_differ, similar,
        rounds=(FIRST_BANDS, BANDS))
    return members.join(groups.withColumnRenamed("id", "first"), "first", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "first").alias("component_id"),
        F.col("id").eqNullSafe(F.coalesce("component", "first")).alias("kept"))
