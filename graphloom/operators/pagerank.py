"""Thresholded-delta PageRank.

Every vertex starts with ``rank = delta = reset``.  Each round, a vertex
whose ``delta`` exceeds ``tol`` sends ``delta / out_degree`` along each of its
out-edges (parallel edges and self-loops count); a receiver sets ``delta =
(1 - reset) * received`` and adds it to its rank, a vertex receiving nothing
gets ``delta = 0``.  The run stops when nothing is sent.  Mass that reaches a
vertex without out-edges stays there, so ranks are unnormalised unless
``normalize=True`` rescales them to sum to the vertex count.

Parallel edges are first collapsed into one link with a multiplicity.
Each round joins only the active senders to the links (persisted once,
partitioned by ``src`` with hub sources split over several partitions, see
:mod:`graphloom.operators.hubs`) and sums messages per ``dst`` with map-side
partial aggregation, so hot receivers are combined before the shuffle.  The number of still-active vertices is observed while the round's
state is materialised: one action per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphloom.operators.graph import degrees
from graphloom.operators.hubs import hub_links
from graphloom.operators.rounds import RoundState, check_limit


def pagerank(
    spark: SparkSession,
    edges: DataFrame,
    tol: float = 0.01,
    reset: float = 0.15,
    normalize: bool = False,
    state_dir: str | None = None,
    max_rounds: int | None = None,
) -> DataFrame:
    """``(id, rank)`` for every endpoint of ``edges``."""
    e = edges.select("src", "dst")
    links = hub_links(spark, e.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("mult")))
    rounds = RoundState(spark, "pagerank", state_dir, key="id")
    rounds.check_input(e, tol=tol, reset=reset)
    resumed = rounds.latest()
    if resumed is None:
        state = degrees(e).select(
            "id", "out_degree",
            F.lit(reset).cast("double").alias("rank"),
            F.lit(reset).cast("double").alias("delta"),
        )
        k, state = 0, rounds.save(0, state)
    else:
        k, state = resumed
    tol_c = F.lit(tol).cast("double")
    active = None if resumed is not None else 1
    while True:
        # senders of this round: saved state tells who is still active
        senders = state.where((F.col("delta") > tol_c) & (F.col("out_degree") > 0)).select(
            F.col("id").alias("src"),
            (F.col("delta") / F.col("out_degree")).alias("share"),
        )
        if active is None:
            active = 0 if senders.isEmpty() else 1
        if active == 0:
            break
        check_limit(k, max_rounds, "pagerank")
        received = (
            links.join(senders)
            .groupBy(F.col("dst").alias("id"))
            .agg(F.sum(F.col("share") * F.col("mult")).alias("received"))
        )
        delta = (F.lit(1.0 - reset) * F.coalesce(F.col("received"), F.lit(0.0)))
        nxt = (
            state.join(received, "id", "left")
            .select("id", "out_degree", (F.col("rank") + delta).alias("rank"),
                    delta.alias("delta"))
        )
        k += 1
        state, obs = rounds.commit(
            k, nxt,
            {"active": F.count(F.when((F.col("delta") > tol_c) & (F.col("out_degree") > 0), 1))},
        )
        active = obs["active"]
    state = rounds.save(k, state)
    links.unpersist()
    ranks = state.select("id", "rank")
    if normalize:
        ranks = rescale_ranks(ranks)
    return ranks


def rescale_ranks(ranks: DataFrame) -> DataFrame:
    """Multiply every rank by one factor so that ranks sum to the vertex count."""
    total = ranks.agg(F.count(F.lit(1)).alias("n"), F.sum("rank").alias("s"))
    return ranks.crossJoin(F.broadcast(total)).select(
        "id", (F.col("rank") * (F.col("n") / F.col("s"))).alias("rank")
    )


def top_ranked(ranks: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` highest ranks, ties by id: ``(position, id, rank)``.

    ``orderBy(...).limit(n)`` plans as a per-partition top-n followed by a
    single merge of at most ``n`` rows per partition.
    """
    top = ranks.orderBy(F.col("rank").desc(), F.col("id").asc()).limit(n)
    w = Window.orderBy(F.col("rank").desc(), F.col("id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("position"), "id", "rank")
