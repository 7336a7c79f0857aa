"""A uniform random shuffle into shards of exact sizes.

The method follows Gustedt, "Engineering Parallel In-Place Random Generation of Integer
Permutations" (2008): how many rows each partition sends to each bin is drawn first, from
the distribution that a shuffle of all rows would have (multivariate hypergeometric).  Then
every partition permutes its own rows and cuts them by its counts, bins exchange rows, and
every bin permutes what it got.

A shard is a run of bins whose sizes are set beforehand.  So a row's slot in its shard is
known without any step over the whole shard, and no task holds more than a bin.  The matrix
of counts is never built: partitions are the leaves of a binary tree, every node of which
draws from its own seed what its left half gets, and a task walks down to its own partition.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphloom.llm.tables import saved

#: Rows of a bin, at most.
BIN_ROWS = 1_000_000
#: Numpy draws from urns of fewer items than this.
_NUMPY_ITEMS = 1_000_000_000


def bin_sizes(rows: int, shards: int, bin_rows: int = BIN_ROWS) -> np.ndarray:
    """Sizes of all bins, a row per shard.  Shards differ by one row at most, as do the
    bins of a shard."""
    bins = max(-(-rows // (shards * bin_rows)), 1)
    shard = rows // shards + (np.arange(shards) < rows % shards)
    return shard[:, None] // bins + (np.arange(bins) < (shard % bins)[:, None])


def _large_hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """Good items among ``draws`` of a large urn, by inversion over the values within 12
    standard deviations of the mean."""
    total = good + bad
    mean = draws * good / total
    spread = 12 * math.sqrt(mean * (bad / total) * ((total - draws) / max(total - 1, 1))) + 12
    low, high = max(0, draws - bad, int(mean - spread)), min(good, draws, int(mean + spread))
    k = np.arange(low, high, dtype=float)
    steps = np.log(good - k) + np.log(draws - k) - np.log(k + 1) - np.log(bad - draws + k + 1)
    weights = np.concatenate(([0.0], np.cumsum(steps)))
    chances = np.cumsum(np.exp(weights - weights.max()))
    return low + int(np.searchsorted(chances, rng.random() * chances[-1]))


def draw_counts(rng: np.random.Generator, sizes: np.ndarray, draws: int) -> np.ndarray:
    """How many of ``draws`` rows each bin gets, if it has room for ``sizes``."""
    total = int(sizes.sum())
    if total < _NUMPY_ITEMS:
        return rng.multivariate_hypergeometric(sizes, draws, method="marginals")
    if len(sizes) == 1:
        return np.array([draws])
    half = len(sizes) // 2
    left = int(sizes[:half].sum())
    first = _large_hypergeometric(rng, left, total - left, draws)
    return np.concatenate((draw_counts(rng, sizes[:half], first), draw_counts(rng, sizes[half:], draws - first)))


def partition_counts(partition: int, ends: np.ndarray, sizes: np.ndarray, seed: int) -> np.ndarray:
    """Rows that a partition sends to each bin.  ``ends`` has the running total of rows up
    to each partition."""
    low, high, left = 0, len(ends), sizes
    while high - low > 1:
        middle = (low + high) // 2
        before = int(ends[low - 1]) if low else 0
        first = draw_counts(np.random.default_rng([seed, low, high]), left, int(ends[middle - 1]) - before)
        low, high, left = (low, middle, first) if partition < middle else (middle, high, left - first)
    return left


def _deal(ends: np.ndarray, sizes: np.ndarray, seed: int) -> Callable[[Column, Column], Column]:
    """A column function from a row's partition and place there to its bin."""

    @F.pandas_udf("int")
    def bin_of(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        current, permuted = None, None  # rows of a partition mostly follow one another
        for partition, place in batches:
            found = np.empty(len(partition), np.int32)
            for p in partition.unique():
                if p != current:
                    bins = np.repeat(np.arange(len(sizes), dtype=np.int32), partition_counts(p, ends, sizes, seed))
                    current, permuted = p, np.random.default_rng([seed, int(p)]).permutation(bins)
                mine = (partition == p).to_numpy()
                found[mine] = permuted[place[mine]]
            yield pd.Series(found)

    return bin_of


def shuffle_into_shards(docs: DataFrame, shards: int, seed: int = 0, bin_rows: int = BIN_ROWS) -> DataFrame:
    """``(document, shard, slot)`` for every row: a uniform shuffle into shards whose sizes
    differ by one row at most.

    ``document`` is a struct of all the row's columns, whatever their names.  Slots run
    from 0 without gaps in each shard.  Rows are shuffled one by one: repeated rows, nulls
    and long texts make no difference, and an empty table has no result rows.  All columns
    of ``docs`` are moved, so pass those that are needed.  Equal seeds give equal shards
    while the partitions of ``docs`` stay the same.
    """
    row = F.monotonically_increasing_id()  # partition and place in one number
    rows = saved(docs.select(F.struct("*").alias("document"), row.alias("row")), "shard-input")
    partition, place = F.shiftright("row", 33).cast("int"), F.col("row").bitwiseAND((1 << 33) - 1)
    held = rows.groupBy(partition.alias("partition")).count().collect()  # a number per partition
    counts = np.zeros(max((r["partition"] for r in held), default=0) + 1, np.int64)
    for r in held:
        counts[r["partition"]] = r["count"]
    sizes = bin_sizes(int(counts.sum()), shards, bin_rows)
    n_bins = sizes.shape[1]
    starts = (np.cumsum(sizes, axis=1) - sizes).ravel()
    dealt = rows.withColumn("bin", _deal(np.cumsum(counts), sizes.ravel(), seed)(partition, place))
    # a bin's rows are numbered in random order: the hash maps different numbers to different ones
    shuffled = dealt.selectExpr("*", f"row_number() OVER (PARTITION BY bin ORDER BY xxhash64(row + {int(seed)})) - 1 AS at")
    start = F.element_at(F.lit([int(s) for s in starts]), F.col("bin") + 1)
    return shuffled.select(
        "document", F.floor(F.col("bin") / n_bins).cast("int").alias("shard"), (start + F.col("at")).cast("long").alias("slot"))
