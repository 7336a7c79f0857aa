"""Typed loaders for the delivered graph tables (Parquet).

Each loader selects only the columns its callers need, so the Parquet scan
prunes the rest (``ReadSchema`` in ``explain``) and filters placed after it
are pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def follow_rows(spark: SparkSession, folder: str) -> DataFrame:
    """All delivered follow rows: src, dst, created_at, loaded_at."""
    return _read(spark, folder, "follow_edges").select(
        "src", "dst", "created_at", "loaded_at"
    )


def follow_edges(spark: SparkSession, folder: str) -> DataFrame:
    """The follower graph's directed edges (src, dst); every row is an edge."""
    return _read(spark, folder, "follow_edges").select("src", "dst")


def vertex_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered label rows (id, label), repeats and conflicts as delivered."""
    return _read(spark, folder, "vertex_labels").select("id", "label")


def road_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Listed road junction ids (may repeat)."""
    return _read(spark, folder, "road_nodes").select("id")


def road_arcs(spark: SparkSession, folder: str) -> DataFrame:
    """All road arc rows (src, dst, weight), weight possibly NULL or negative."""
    return _read(spark, folder, "road_arcs").select("src", "dst", "weight")


def raw_lines(spark: SparkSession, folder: str, prefix: str | None = None) -> DataFrame:
    """Delivered text lines; ``prefix`` keeps the files whose name starts with it."""
    df = _read(spark, folder, "raw_lines").select("line_id", "file", "line_no", "line")
    if prefix is not None:
        df = df.where(F.col("file").startswith(prefix))
    return df


def pattern_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Pattern nodes (pattern_name, pattern_id, label); copies merged."""
    return (
        _read(spark, folder, "pattern_nodes")
        .select("pattern_name", "pattern_id", "label")
        .distinct()
    )


def pattern_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Pattern edges (pattern_name, pattern_src, pattern_dst)."""
    return (
        _read(spark, folder, "pattern_edges")
        .select("pattern_name", "pattern_src", "pattern_dst")
        .distinct()
    )
