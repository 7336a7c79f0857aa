"""Streaming daily follow counts and exact-repeat removal.

Input is a stream of follow rows ``(src, dst, created_at, loaded_at)``, in any order
and split over files in any way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom import workspace

ROW_KEY = ["src", "dst", "created_at", "loaded_at"]


def run_available(writer, checkpoint: str) -> None:
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def counted_day(rows: DataFrame, grace_days: int = 3) -> DataFrame:
    """Tag rows with their UTC ``day`` and whether they count for it.

    A row counts when ``loaded_at`` is at most ``grace_days`` after the end
    of its day: the rule depends on the row alone, so the counts do not
    depend on how rows are split into micro-batches.
    """
    day = F.to_date("created_at")
    cutoff = F.date_add(day, grace_days + 1).cast("timestamp_ntz")
    return rows.where(F.col("created_at").isNotNull()).select(
        "src", "dst", "created_at", "loaded_at", day.alias("day"),
        (F.col("loaded_at").cast("timestamp_ntz") <= cutoff).alias("counted"))


def stream_daily_counts(
    spark: SparkSession, stream: DataFrame, out_dir: str | None = None,
    grace_days: int = 3,
) -> DataFrame:
    """Daily counts by event time of a follow-row stream.

    Each micro-batch writes its late rows to ``<out>/late/batch=<id>`` and
    its per-(day, pair) row counts to ``<out>/pairs/batch=<id>``; a replayed
    batch overwrites its own folders, so a restart from ``<out>/checkpoint``
    counts no row twice.  Returns ``(day, n_rows, n_pairs)`` over all
    committed batches.
    """
    out = (out_dir or workspace.new_run_dir(spark, "stream-daily")).rstrip("/")

    def apply(batch: DataFrame, batch_id: int) -> None:
        tagged = counted_day(batch, grace_days).persist()
        tagged.where(~F.col("counted")).drop("counted").write.mode("overwrite").parquet(
            f"{out}/late/batch={batch_id}")
        (tagged.where("counted").groupBy("day", "src", "dst")
         .agg(F.count(F.lit(1)).alias("n")).write.mode("overwrite")
         .parquet(f"{out}/pairs/batch={batch_id}"))
        tagged.unpersist()

    run_available(stream.writeStream.foreachBatch(apply), f"{out}/checkpoint")
    return daily_counts_from_parts(spark, out)


def daily_counts_from_parts(spark: SparkSession, out_dir: str) -> DataFrame:
    pairs = spark.read.parquet(f"{out_dir}/pairs").groupBy("day", "src", "dst").agg(
        F.sum("n").alias("n"))
    return pairs.groupBy("day").agg(
        F.sum("n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_pairs"))


def append_new(batch: DataFrame, batch_id: int, path: str, part: str, key: list[str]) -> None:
    """Append the rows of a micro-batch whose ``key`` earlier batches haven't stored.

    ``part`` names a column that is a function of the key; stored rows are laid out by
    it, so only the parts that the batch touches are read.  A replayed batch is compared
    with earlier ones only, and overwrites what it wrote.
    """
    spark = batch.sparkSession
    new = batch.dropDuplicates(key)
    earlier = [
        f"{path}/{name}" for name in workspace.list_dirs(spark, path)
        if name.startswith("batch=") and int(name.split("=")[1]) < batch_id]
    if earlier:
        stored = spark.read.schema(batch.schema).option("basePath", path).parquet(*earlier).alias("s")
        n = new.alias("n")
        new = n.join(
            stored, [F.col(f"n.{c}").eqNullSafe(F.col(f"s.{c}")) for c in dict.fromkeys([part, *key])], "left_anti")
    new.write.mode("overwrite").partitionBy(part).parquet(f"{path}/batch={batch_id}")


def stream_dedup(spark: SparkSession, stream: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Emit each distinct delivery once (rows equal in all four columns, nulls equal).

    New rows are compared with the stored ones of the same delivery day.  There is no
    watermark, so files may arrive in any order, and no state grows in the stream.
    """
    out = (out_dir or workspace.new_run_dir(spark, "stream-dedup")).rstrip("/")

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*ROW_KEY).withColumn("day", F.to_date("loaded_at"))
        append_new(rows, batch_id, f"{out}/rows", "day", ROW_KEY)

    run_available(stream.writeStream.foreachBatch(apply), f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/rows").select(*ROW_KEY)
