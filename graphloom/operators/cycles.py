"""Strongly connected components: groups of vertices that all reach one another.

Each phase works on the edges that may still lie on a cycle:

1. Vertices without an in- or an out-edge are on no cycle; their edges go.
2. Every vertex takes the least rank of those that reach it.  Edges between vertices of
   different rank are on no cycle.
3. Whatever reaches the vertex that its rank belongs to, along edges within that rank, is a
   component with it.  Its vertices leave the graph.

Vertices with many in- and out-edges rank first, so the giant component that most networks have
goes in the first phase.  Otherwise ranks are random, which splits what is left into parts
whose size falls by a constant factor on average (Blelloch, Gu, Shun and Sun, "Parallelism in
Randomized Incremental Algorithms", 2016).  Reachability is relaxed block by block, so a long
cycle takes few rounds if its ids follow it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom import workspace
from graphloom.operators.blocks import relax_labels
from graphloom.operators.graph import degrees, vertices_from_edges
from graphloom.operators.hubs import join_groups

RANK = ["distance", "n_arcs"]


def _on_cycles(edges: DataFrame) -> DataFrame:
    """Edges whose source has an in-edge and whose end has an out-edge."""
    ends, starts = edges.select(F.col("dst").alias("src")).distinct(), edges.select(F.col("src").alias("dst")).distinct()
    return edges.join(ends, "src", "left_semi").join(starts, "dst", "left_semi").select("src", "dst")


def _reach(spark: SparkSession, edges: DataFrame, start: DataFrame) -> DataFrame:
    """``(id, distance, n_arcs)``: the least label of ``start`` that leads to each vertex."""
    free = edges.withColumn("weight", F.lit(0).cast("bigint"))
    found, _ = relax_labels(free, start, workspace.new_run_dir(spark, "reach"), step=0)
    return found.drop("source")


def strongly_connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every endpoint; component = smallest id in it.

    A vertex that is on no cycle with others is its own component.  Parallel edges and
    self-loops change nothing.
    """
    zero = F.lit(0).cast("bigint")
    left = workspace.saved(edges.select("src", "dst").where("src <> dst").distinct(), "cycle-edges")
    found = []
    while True:
        left = workspace.saved(_on_cycles(_on_cycles(left)), "cycle-edges")
        if left.isEmpty():
            break
        ranks = workspace.saved(degrees(left).select(
            zero.alias("source"), "id", (-F.col("out_degree") * F.col("in_degree")).alias("distance"),
            F.xxhash64("id").alias("n_arcs")), "ranks")  # the hash differs for every id
        least = _reach(spark, left, ranks)
        rank_of = lambda end: least.select(F.col("id").alias(end), F.struct(*RANK).alias(f"{end}_rank"))
        left = workspace.saved(
            left.join(rank_of("src"), "src").join(rank_of("dst"), "dst").where("src_rank = dst_rank").select("src", "dst"),
            "cycle-edges")
        heads = ranks.join(least, ["id", *RANK], "left_semi").select(
            "source", "id", zero.alias("distance"), zero.alias("n_arcs"))
        back = _reach(spark, left.toDF("dst", "src"), heads)
        members = workspace.saved(least.join(back.select("id"), "id"), "cycle-members")
        groups = members.groupBy(*RANK).agg(F.min("id").alias("component"), F.count(F.lit(1)).alias("n"))
        found.append(workspace.saved(join_groups(members, groups, RANK).select("id", "component"), "strong-components"))
        left = left.join(found[-1].select(F.col("id").alias("src")), "src", "left_anti").join(
            found[-1].select(F.col("id").alias("dst")), "dst", "left_anti").select("src", "dst")
    vertices = vertices_from_edges(edges)
    if not found:
        return vertices.select("id", F.col("id").alias("component"))
    known = found[0]
    for more in found[1:]:
        known = known.unionByName(more)
    return vertices.join(known, "id", "left").select("id", F.coalesce("component", "id").alias("component"))
