"""Weakly connected components by alternating large-star / small-star.

The algorithm of Kiveris et al. ("Connected Components in MapReduce and
Beyond", SoCC 2014) rewrites an undirected edge set until it becomes a forest
of stars, each centred on the smallest id of its component.  The number of
rounds grows with log(n) rather than with the graph's diameter, and each
round is a constant number of joins and partially aggregated shuffles, so
hub vertices never have to gather their neighbourhood in one task: the most frequent ends are
counted while a round is saved, and what the next one joins to them is broadcast.

Edges are kept oriented as ``(hi, lo)`` with ``hi > lo`` and no self-loops.
``m(x)`` is the smallest neighbour of ``x`` below it (or ``x`` itself).

* large-star: each edge ``(hi, lo)`` becomes ``(hi, m(lo))``;
* small-star: each vertex ``hi`` links itself and its smaller neighbours to
  ``m(hi)``.

The state is saved every round, so a stopped run resumes.  Convergence
is detected from a fingerprint (count and hash sum) of the edge set gathered
while the round is materialised, and then confirmed exactly once: the edge
set is a star forest when every ``hi`` has one edge and no ``lo`` is a ``hi``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.operators.graph import vertices_from_edges
from graphloom.operators.hubs import shuffle_parts
from graphloom.operators.rounds import RoundState, check_limit


def _orient(edges: DataFrame) -> DataFrame:
    return (
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo"))
        .distinct()
    )


def _with_least(edges: DataFrame, least: DataFrame, key: str, hot: list[int], how: str) -> DataFrame:
    """Join ``least`` (unique in ``key``) to the edges.  Edges of ``hot`` keys stay where they are."""
    if not hot:
        return edges.join(least, key, how)
    is_hot = F.col(key).isin(hot)
    return edges.where(~is_hot).join(least.where(~is_hot), key, how).unionByName(
        edges.where(is_hot).join(F.broadcast(least.where(is_hot)), key, how))


def _star_round(e: DataFrame, hot: dict[str, list[int]]) -> DataFrame:
    # m(x): smallest neighbour below x, for every x that has one
    m = e.groupBy("hi").agg(F.min("lo").alias("m"))
    # large-star
    large = (
        _with_least(e, m.select(F.col("hi").alias("lo"), F.col("m").alias("mlo")), "lo", hot["lo"], "left")
        .select("hi", F.coalesce("mlo", "lo").alias("lo"))
        .distinct()
    )
    # small-star
    m2 = large.groupBy("hi").agg(F.min("lo").alias("m"))
    linked = (
        _with_least(large, m2, "hi", hot["hi"], "inner")
        .where(F.col("lo") != F.col("m"))
        .select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    )
    return linked.unionByName(m2.select("hi", F.col("m").alias("lo"))).distinct()


def _hot_ends(seen: dict, n_parts: int) -> dict[str, list[int]]:
    """Take the most frequent ends out of ``seen``: those with more than a task's share of the edges."""
    share = seen["n"] / n_parts
    return {end: [x["item"] for x in seen.pop(f"top_{end}") or [] if x["count"] > share] for end in ("hi", "lo")}


def _is_star_forest(e: DataFrame) -> bool:
    counts = e.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("hi").alias("h")).first()
    if counts["n"] != counts["h"]:
        return False
    inner = e.select("lo").distinct().join(
        e.select(F.col("hi").alias("lo")), "lo", "left_semi")
    return inner.isEmpty()


def connected_components(
    spark: SparkSession,
    edges: DataFrame,
    vertices: DataFrame | None = None,
    state_dir: str | None = None,
    max_rounds: int | None = None,
) -> DataFrame:
    """``(id, component)`` for every vertex; component = smallest id in it.

    Direction is ignored; parallel edges and self-loops change nothing.
    ``vertices`` (``id`` column) adds isolated vertices; by default the
    vertices are the edge endpoints.  ``state_dir`` makes the run resumable.
    """
    if vertices is None:
        vertices = vertices_from_edges(edges)
    rounds = RoundState(spark, "components", state_dir)
    rounds.check_input(edges.select("src", "dst"))
    resumed = rounds.latest()
    if resumed is None:
        k, e = 0, rounds.save(0, _orient(edges))
    else:
        k, e = resumed
    n_parts = shuffle_parts(spark)
    fingerprint = {
        "n": F.count(F.lit(1)),
        "h": F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)")),
        **{f"top_{end}": F.expr(f"approx_top_k({end}, {n_parts}, {max(10_000, 8 * n_parts)})") for end in ("hi", "lo")},
    }
    prev = e.agg(*[c.alias(n) for n, c in fingerprint.items()]).first().asDict()
    hot = _hot_ends(prev, n_parts)
    while True:
        check_limit(k, max_rounds, "connected_components")
        k += 1
        e, fp = rounds.commit(k, _star_round(e, hot), fingerprint)
        hot = _hot_ends(fp, n_parts)
        if fp == prev and _is_star_forest(e):
            break
        prev = fp
    e = rounds.save(k, e)
    return (
        vertices.select("id").join(e.select(F.col("hi").alias("id"), "lo"), "id", "left")
        .select("id", F.coalesce("lo", "id").alias("component"))
    )


def component_sizes(components: DataFrame) -> DataFrame:
    """``(component, n_vertices)`` from a components table."""
    return components.groupBy("component").agg(F.count(F.lit(1)).alias("n_vertices"))
