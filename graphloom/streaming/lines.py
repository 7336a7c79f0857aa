"""Streaming ingest of delivered text lines into typed tables.

Lines may arrive in any order and the same line may be delivered twice under
its ``line_id``.  Valid and malformed rows are written to folders keyed by the batch
id and by ranges of line ids.  A new line is compared with the stored ones of its
range, so the stream itself keeps no state; a replay after a restart overwrites
instead of appending twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom import workspace
from graphloom.sources import lines as L
from graphloom.streaming.follows import append_new, run_available

#: Line ids stored together.
LINES_PER_RANGE = 10_000_000


def stream_ingest(
    spark: SparkSession,
    stream: DataFrame,
    parser: Callable[[DataFrame], tuple[DataFrame, DataFrame]],
    out_dir: str | None = None,
) -> DataFrame:
    """Run ``parser`` over a stream of ``(line_id, file, line)`` rows.

    Writes ``<out>/table/batch=<id>`` and ``<out>/malformed/batch=<id>`` and
    returns the typed table over all committed batches.
    """
    out = (out_dir or workspace.new_run_dir(spark, "stream-ingest")).rstrip("/")

    def apply(batch: DataFrame, batch_id: int) -> None:
        for rows, name in zip(parser(batch), ("table", "malformed"), strict=True):
            ranged = rows.withColumn("range", F.floor(F.col("line_id") / LINES_PER_RANGE))
            append_new(ranged, batch_id, f"{out}/{name}", "range", ["line_id"])

    run_available(stream.writeStream.foreachBatch(apply), f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/table").drop("batch", "range")


def stream_edge_lines(spark: SparkSession, stream: DataFrame, out_dir: str | None = None):
    """Follower edge lines -> ``(line_id, src, dst)``."""
    return stream_ingest(spark, stream, L.parse_edge_lines, out_dir)


def stream_arc_lines(spark: SparkSession, stream: DataFrame, out_dir: str | None = None):
    """DIMACS arc lines -> ``(line_id, src, dst, weight)``."""
    return stream_ingest(spark, stream, L.parse_arc_lines, out_dir)
