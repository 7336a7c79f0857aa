"""Keyed follow-pair table maintained by upserting delivery batches.

The table has one row per ``(src, dst)``: ``n_rows``, ``first_created_at``,
``last_created_at`` and ``last_loaded_at``.  A batch of deliveries is first
aggregated per pair (partial aggregation before the shuffle), then merged
with the buckets of the table that hold its pairs: counts add, first and last
times take the lesser and greater non-NULL value.  The merge is associative and
commutative per key, so applying consecutive delivery hours together equals
applying them one hour at a time.

Each batch is committed as a version of the table together with its delivery
hours (see :mod:`graphloom.streaming.versions`); rows of committed hours are
skipped, so re-applying a batch changes nothing and a restart resumes after the
last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom import workspace
from graphloom.operators.follows import PAIR_COLUMNS, pair_aggs
from graphloom.operators.hubs import shuffle_parts
from graphloom.streaming.versions import BucketTable


def _merge_aggs() -> list:
    """How the rows of one pair become one."""
    return [F.sum("n_rows").alias("n_rows"), F.min("first_created_at").alias("first_created_at"),
            F.max("last_created_at").alias("last_created_at"), F.max("last_loaded_at").alias("last_loaded_at")]


def pair_table(spark: SparkSession, out: str) -> BucketTable:
    return BucketTable(
        spark, f"{out}/pairs", "src bigint, dst bigint, n_rows bigint, first_created_at timestamp_ntz, "
        "last_created_at timestamp_ntz, last_loaded_at timestamp_ntz", ["src", "dst"], _merge_aggs(), shuffle_parts(spark))


def apply_batch(table: BucketTable, rows: DataFrame) -> None:
    """Upsert the hours of ``rows`` that aren't applied yet."""
    rows = table.without_applied(rows).persist()
    if not rows.isEmpty():
        done = table.versions()
        batch = rows.groupBy("src", "dst").agg(*pair_aggs()).select(*PAIR_COLUMNS)
        table.merge(done[-1] + 1 if done else 1, batch, rows)
    rows.unpersist()


def upsert_hourly(
    spark: SparkSession, rows: DataFrame, out_dir: str | None = None,
    hours_per_batch: int = 24 * 28,
) -> DataFrame:
    """Apply follow deliveries in ``loaded_at`` order, ``hours_per_batch``
    consecutive delivery hours per batch, and return the final table.

    Batch boundaries are whole hours aligned to the epoch, so a rerun with
    the same ``out_dir`` sees the same batches and skips the applied ones.
    """
    table = pair_table(spark, (out_dir or workspace.new_run_dir(spark, "pair-upsert")).rstrip("/"))
    keyed = hour_batches(rows, hours_per_batch)
    for b in batch_numbers(keyed):
        apply_batch(table, keyed.where(F.col("_batch") == b).drop("_batch"))
    return table.current()


def hour_batches(rows: DataFrame, hours_per_batch: int) -> DataFrame:
    """Tag rows with ``_batch``: consecutive ``loaded_at`` hours, epoch-aligned.

    They are saved by batch, so that every batch reads its own rows only.
    """
    micros = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', "
                    "CAST(loaded_at AS TIMESTAMP_NTZ))")
    tagged = rows.withColumn(
        "_batch", F.floor(micros / F.lit(3_600_000_000 * hours_per_batch)).cast("bigint"))
    path = workspace.new_run_dir(rows.sparkSession, "hour-batches")
    tagged.write.partitionBy("_batch").parquet(path)
    return rows.sparkSession.read.schema(tagged.schema).parquet(path)


def batch_numbers(keyed: DataFrame) -> list[int]:
    """The batch numbers in time order (one small row per batch)."""
    return [r["_batch"] for r in keyed.select("_batch").distinct().orderBy("_batch").collect()]
