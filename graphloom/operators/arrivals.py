"""When pattern matches first held, in a graph whose edges arrive over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom import workspace
from graphloom.operators.patterns import KEY, pattern_matches, required_successors
from graphloom.operators.rounds import RoundState, check_limit, claim_folder


def first_matches(
    spark: SparkSession, rows: DataFrame, labels: DataFrame, nodes: DataFrame, pedges: DataFrame,
    state_dir: str | None = None, max_rounds: int | None = None,
) -> DataFrame:
    """``(pattern_name, pattern_id, id, first_matched_at)`` for every match of the whole graph.

    An edge ``(src, dst)`` is there from its earliest ``loaded_at`` on.  More edges never end a
    match, so each one has a first time: when, for every successor that its pattern node needs,
    some edge and the match at its end are both there.  Times start from the vertex's first row
    and rise until they all agree; matches on a pattern cycle so wait for the row that closes it.

    ``state_dir`` makes the run resumable.
    """
    folder = (state_dir or workspace.new_run_dir(spark, "first-matches")).rstrip("/")
    if state_dir:
        claim_folder(spark, folder, rows.select("src", "dst", "loaded_at"), labels.select("id", "label"), nodes, pedges)
    edges = workspace.written(
        rows.groupBy("src", "dst").agg(F.min("loaded_at").alias("since")), f"{folder}/edges")
    matches = pattern_matches(spark, edges, labels, nodes, pedges, f"{folder}/matches" if state_dir else None)
    # every way to meet a need: an edge to a match of the successor node
    ways = workspace.written(
        matches.join(required_successors(pedges), ["pattern_name", "pattern_id"])
        .join(edges.withColumnRenamed("src", "id"), "id")
        .join(matches.toDF("pattern_name", "q", "dst"), ["pattern_name", "q", "dst"])
        .select(*KEY, "q", "dst", "since"), f"{folder}/ways")
    seen = edges.select(F.explode(F.array("src", "dst")).alias("id"), "since").groupBy("id").agg(
        F.min("since").alias("first_matched_at"))
    rounds = RoundState(spark, "times", f"{folder}/times")
    k, state = rounds.latest() or (0, rounds.save(0, matches.join(seen, "id").select(
        *KEY, "first_matched_at", F.lit(True).alias("later"))))
    changed = state.where("later").count()
    while changed:
        check_limit(k, max_rounds, "first_matches")
        ends = state.select("pattern_name", F.col("pattern_id").alias("q"), F.col("id").alias("dst"), "first_matched_at")
        met = ways.join(ends, ["pattern_name", "q", "dst"]).groupBy(*KEY, "q").agg(
            F.min(F.greatest("since", "first_matched_at")).alias("met"))
        needed = met.groupBy(*KEY).agg(F.max("met").alias("met"))
        k += 1
        state, found = rounds.commit(
            k, state.join(needed, KEY, "left").select(
                *KEY, F.greatest("first_matched_at", "met").alias("first_matched_at"),
                F.coalesce(F.col("met") > F.col("first_matched_at"), F.lit(False)).alias("later")),
            {"later": F.count(F.when(F.col("later"), 1))})
        changed = found["later"]
    return state.drop("later")
