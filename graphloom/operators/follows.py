"""Maintenance and reporting over the delivered follow rows.

Rows are ``(src, dst, created_at, loaded_at)``: ``created_at`` is when the
follow happened (may be NULL), ``loaded_at`` when the row was delivered.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphloom.operators.graph import vertices_from_edges

def pair_aggs() -> list:
    """Per-pair aggregates: row count, first and last follow, last delivery."""
    return [
        F.count(F.lit(1)).alias("n_rows"),
        F.min("created_at").alias("first_created_at"),
        F.max("created_at").alias("last_created_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    ]


PAIR_COLUMNS = ["src", "dst", "n_rows", "first_created_at", "last_created_at", "last_loaded_at"]


def dedup_pairs(rows: DataFrame) -> DataFrame:
    """One row per directed pair with delivery count and first/last times."""
    return rows.groupBy("src", "dst").agg(*pair_aggs())


def _hours_between(later: str, earlier: str):
    """Whole hours from ``earlier`` to ``later``, rounded down (time-zone free)."""
    micros = F.expr(f"timestampdiff(MICROSECOND, {earlier}, {later})")
    return F.floor(micros / F.lit(3_600_000_000)).cast("bigint")


def late_rows(rows: DataFrame, max_hours: int = 24) -> DataFrame:
    """Rows with no follow time or delivered more than ``max_hours`` after it."""
    lateness = _hours_between("loaded_at", "created_at")
    late = F.col("created_at").isNull() | (
        F.col("loaded_at") > F.col("created_at") + F.expr(f"INTERVAL {int(max_hours)} HOURS"))
    return rows.where(late).select(
        "src", "dst", "created_at", "loaded_at", lateness.alias("lateness_hours"))


def daily_new_follows(rows: DataFrame) -> DataFrame:
    """``(day, n_rows, n_pairs, n_followers)`` per UTC day of ``created_at``.

    Rows are summed up by pair, then by follower, then by day: each step gets fewer rows.
    """
    pairs = rows.where(F.col("created_at").isNotNull()).groupBy(
        F.to_date("created_at").alias("day"), "src", "dst").agg(F.count(F.lit(1)).alias("n_rows"))
    followers = pairs.groupBy("day", "src").agg(
        F.sum("n_rows").alias("n_rows"), F.count(F.when(F.col("src").isNotNull(), F.col("dst"))).alias("n_pairs"))
    return followers.groupBy("day").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_pairs").alias("n_pairs"), F.count("src").alias("n_followers"))


def quality_report(rows: DataFrame, max_hours: int = 24) -> DataFrame:
    """Count each kind of irregular row; always the six checks.

    ``exact_repeat`` and ``repeat_pair`` count rows beyond the first of each
    group: they are group sizes minus one, from two partially aggregated
    group-bys; the per-row checks share one scan.
    """
    late = F.col("loaded_at") > F.col("created_at") + F.expr(f"INTERVAL {int(max_hours)} HOURS")
    per_row = rows.agg(
        F.count(F.when(F.col("src") == F.col("dst"), 1)).alias("self_loop"),
        F.count(F.when((F.col("src") < 0) | (F.col("dst") < 0), 1)).alias("negative_id"),
        F.count(F.when(F.col("created_at").isNull(), 1)).alias("null_created"),
        F.count(F.when(late, 1)).alias("late"),
    )
    exact = rows.groupBy("src", "dst", "created_at", "loaded_at").count().agg(
        F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("exact_repeat"))
    pair = rows.groupBy("src", "dst").count().agg(
        F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("repeat_pair"))
    wide = per_row.crossJoin(exact).crossJoin(pair)
    names = ["self_loop", "negative_id", "null_created", "late", "exact_repeat", "repeat_pair"]
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("check_name"), F.col(n).cast("bigint").alias("n_rows"))
        for n in names
    ])).alias("c")).select("c.*")


def follower_counts(edges: DataFrame) -> DataFrame:
    """``(id, n_followers)``: distinct other accounts following each dst."""
    return (
        edges.select("src", "dst").distinct()
        .groupBy(F.col("dst").alias("id"))
        .agg(F.count(F.when(F.col("src") != F.col("dst"), 1)).alias("n_followers"))
    )


def top_followed(edges: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` accounts with most distinct followers: ``(position, id, n_followers)``."""
    order = [F.col("n_followers").desc(), F.col("id").asc()]
    top = follower_counts(edges).orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        "id", "n_followers")


def approx_distinct_followers(edges: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``(id, approx_followers)`` by HyperLogLog sketches (relative sd ``rsd``).

    The sketch is partially aggregated per task, so a hot account's followers
    are merged as sketches rather than shuffled as rows.  A sketch grows with its
    followers up to its full size, so most accounts need a few bytes only.
    """
    precision = math.ceil(2 * math.log2(1.04 / rsd))
    return edges.groupBy(F.col("dst").alias("id")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("src", F.lit(precision))).cast("double").alias("approx_followers"))


def approx_in_degree_quantiles(
    edges: DataFrame, qs=(0.5, 0.9, 0.99, 0.999), accuracy: int = 10_000
) -> DataFrame:
    """``(q, value)``: approximate in-degree quantiles over all vertices.

    In-degrees are zero for pure sources.  ``percentile_approx`` keeps a
    mergeable sketch with rank error about ``1 / accuracy``.
    """
    indeg = edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))
    deg = vertices_from_edges(edges).join(indeg, "id", "left").select(
        F.coalesce("in_degree", F.lit(0)).cast("bigint").alias("in_degree"))
    qarr = deg.agg(F.percentile_approx("in_degree", list(qs), accuracy).alias("v"))
    return qarr.select(F.explode(F.arrays_zip(
        F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("v").alias("value"))).alias("z")
    ).select(F.col("z.q").alias("q"), F.col("z.value").cast("bigint").alias("value"))
