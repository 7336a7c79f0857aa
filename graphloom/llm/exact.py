"""Exact duplicates by a tree merge of sorted digest runs.

Every input partition reduces its texts to a sorted run of digests, kept as packed
blocks.  Runs are then merged in rounds: partition ``p`` hands its run to partition
``p - p % 2**(b * round)``, as in a binomial tree whose nodes take ``2**b``
children at once.  Blocks of one run don't overlap, so a merge that takes blocks by
their first digest holds about one of each run at a time.  Every merge keeps one row
per text with the id that stays and the number of rows behind it, so a text with very
many copies shrinks in the first rounds, before its rows can meet in one task.  Runs
are cut by the first digits of the digest, and each slice has its own tree; so the
last round, too, is spread over the cluster.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.llm.tables import saved

#: Runs that one merge takes, as a power of two.
FAN_IN_BITS = 3

#: Texts in a block.
BLOCK_ROWS = 1 << 14

#: A text in a run.  Its key is the SHA-256 digest and the length, 8 bytes; ``best`` is the id
#: that stays, and counts only if ``known``.
_TEXT = np.dtype([("key", "S40"), ("known", "i1"), ("best", "i8"), ("size", "i8")])

_BLOCKS = "slice int, run int, first binary, texts binary"

#: Part of a run: slice, run and texts by rising key.
_Part = tuple[int, int, np.ndarray]


def _collapse(texts: np.ndarray, largest: bool) -> np.ndarray:
    """One row per text.  The stable sort merges stretches that are in order already."""
    texts = texts[np.argsort(texts["key"], kind="stable")]
    first = np.flatnonzero(np.append(True, texts["key"][1:] != texts["key"][:-1]))
    pick = np.maximum if largest else np.minimum  # a null id is below all others
    merged = texts[first]
    for column, reduce in (("known", pick), ("best", pick), ("size", np.add)):
        merged[column] = reduce.reduceat(texts[column], first)
    return merged


def _merge(parts: Iterable[_Part], largest: bool) -> Iterator[_Part]:
    """Merge parts that come by slice, run and first key into one run for each slice and run."""
    place, rest = None, None
    for *now, texts in parts:
        if now != place:
            if rest is not None:
                yield *place, rest
            place, rest = now, _collapse(texts, largest)
            continue
        final = int(np.searchsorted(rest["key"], texts["key"][0]))  # no later part has smaller keys
        if final:
            yield *place, rest[:final]
        rest = _collapse(np.concatenate([rest[final:], texts]), largest)
    if rest is not None:
        yield *place, rest


def _packed(parts: Iterable[_Part]) -> Iterator[pa.RecordBatch]:
    """Write a run as blocks of about ``BLOCK_ROWS`` texts."""
    def block() -> pa.RecordBatch:
        texts = np.concatenate(waiting)
        return pa.RecordBatch.from_arrays(
            [pa.array([place[0]], pa.int32()), pa.array([place[1]], pa.int32()),
             pa.array([texts["key"][:1].tobytes()], pa.binary()), pa.array([texts.tobytes()], pa.binary())],
            ["slice", "run", "first", "texts"])

    place, waiting = None, []
    for *now, texts in parts:
        if waiting and (now != place or sum(map(len, waiting)) >= BLOCK_ROWS):
            yield block()
            waiting = []
        place = now
        waiting.append(texts)
    if waiting:
        yield block()


def _sorted_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[_Part]:
    """Rows ``(slice, run, key, id)``, sorted by these, as parts of runs."""
    for batch in batches:
        if not len(batch):
            continue
        texts = np.empty(len(batch), _TEXT)
        texts["key"] = np.frombuffer(b"".join(batch["key"].to_pylist()), "S40")
        texts["known"] = batch["id"].is_valid().to_numpy(zero_copy_only=False)
        texts["best"] = batch["id"].fill_null(np.iinfo(np.int64).min).to_numpy()
        texts["size"] = 1
        slices, run = batch["slice"].to_numpy(), batch["run"][0].as_py()
        cuts = np.flatnonzero(slices[1:] != slices[:-1]) + 1
        for start, part in zip([0, *cuts], np.split(texts, cuts)):
            yield int(slices[start]), run, part


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[_Part]:
    for batch in batches:
        for place, run, texts in zip(batch["slice"], batch["run"], batch["texts"]):
            yield place.as_py(), run.as_py(), np.frombuffer(texts.as_buffer(), _TEXT)


def _texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts of finished runs as rows."""
    for _, _, texts in _blocks(batches):
        keys = pa.FixedSizeBinaryArray.from_buffers(
            pa.binary(40), len(texts), [None, pa.py_buffer(np.ascontiguousarray(texts["key"]))])
        yield pa.RecordBatch.from_arrays(
            [keys.cast(pa.binary()), pa.array(texts["best"], mask=texts["known"] == 0), pa.array(texts["size"])],
            ["key", "best", "size"])


def merge_runs(rows: DataFrame, n_runs: int, largest: bool) -> DataFrame:
    """``(key, best, size)`` per text from rows ``(slice, run, key, id)``; a run lies in one partition."""
    runs = rows.select("slice", "run", "key", "id").sortWithinPartitions("slice", "run", "key").mapInArrow(
        lambda batches: _packed(_merge(_sorted_rows(batches), largest)), _BLOCKS)
    while n_runs > 1:
        runs = (
            runs.withColumn("run", F.shiftright("run", FAN_IN_BITS)).repartition("slice", "run")
            .sortWithinPartitions("slice", "run", "first")
            .mapInArrow(lambda batches: _packed(_merge(_blocks(batches), largest)), _BLOCKS))
        n_runs = (n_runs + (1 << FAN_IN_BITS) - 1) >> FAN_IN_BITS
    return runs.mapInArrow(_texts, "key binary, best long, size long")


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest",
) -> DataFrame:
    """``(id_col, keep_id, group_size, kept, text_sha256)`` for every row.

    Texts are equal if they are the same after A-Z is put in lower case; null
    counts as empty.  ``keep`` says whose row stays, that of the ``smallest`` or
    the ``largest`` id (a 64-bit integer; null is below all others).  Rows that repeat
    the id that stays are all kept and all counted.  Other columns are ignored.
    """
    spark = docs.sparkSession
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    text = F.translate(F.coalesce(F.col(text_col), F.lit("")), upper, upper.lower())
    length = F.unhex(F.lpad(F.hex(F.octet_length(text).cast("long")), 16, "0"))
    digests = saved(
        docs.select(
            F.col(id_col).cast("long").alias("id"), F.concat(F.unhex(F.sha2(text, 256)), length).alias("key"),
            F.spark_partition_id().alias("run")),
        "digests")
    # a file read back may be split or joined with others, so runs are those of the new partitions
    rows = digests.select("id", "key", F.spark_partition_id().alias("run"))
    n_runs = (rows.agg(F.max("run")).first()[0] or 0) + 1
    # about four slices for each shuffle partition, by up to 16 bits of the digest
    slices = min(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), 1 << 16)
    start = F.conv(F.hex(F.substring("key", 1, 2)), 16, 10).cast("int")
    stays = merge_runs(rows.withColumn("slice", start % slices), n_runs, keep == "largest")
    return digests.join(stays, "key").select(
        F.col("id").alias(id_col), F.col("best").alias("keep_id"), F.col("size").alias("group_size"),
        F.col("id").eqNullSafe(F.col("best")).alias("kept"),
        F.lower(F.hex(F.substring("key", 1, 32))).alias("text_sha256"))
