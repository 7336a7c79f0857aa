"""Graph-simulation pattern matching over a labelled directed graph.

A pattern is a small labelled directed graph, stored as rows
``(pattern_name, pattern_id, label)`` and ``(pattern_name, pattern_src,
pattern_dst)``; many patterns are matched in one pass, keyed by name.  The
result for a pattern is the largest relation ``M`` of (pattern node, vertex)
pairs such that, for each ``(p, v)`` in ``M``, ``label(p) = label(v)`` and for
every pattern edge ``p -> q`` the vertex has an edge ``v -> w`` with ``(q, w)``
in ``M`` (simulation in the sense of Henzinger, Henzinger and Kopke, 1995).

Plan:

* candidates join the vertex labels to the pattern nodes on label.  The
  pattern side is broadcast after its row count is checked, so the large
  vertex side is never shuffled by label (labels have few, skewed values);
* the data edges are cut down once to those between candidate vertices;
* every vertex keeps, for each pattern, its matches and how many successors are matched to
  the nodes that these need.  A round removes the matches that lack a successor, and tells
  only the predecessors of their vertices, along edges that stay where they are.  The loop
  stops when nothing is removed.  Every round is saved, and a stopped run resumes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom import workspace
from graphloom.operators.graph import join_vertices, source_vertices
from graphloom.operators.hubs import hub_links, join_groups
from graphloom.operators.rounds import RoundState, check_limit

#: patterns larger than this are joined without a broadcast hint
MAX_BROADCAST_PATTERN_ROWS = 100_000

KEY = ["pattern_name", "pattern_id", "id"]


def broadcast_if_small(df: DataFrame, what: str) -> DataFrame:
    """Broadcast ``df`` when its row count is within the checked bound.

    Larger pattern tables fall back to an ordinary (shuffled) join.
    """
    n = df.count()
    return F.broadcast(df) if n <= MAX_BROADCAST_PATTERN_ROWS else df


def required_successors(pedges: DataFrame) -> DataFrame:
    """Pattern edges as ``(pattern_name, pattern_id, q)``, broadcast if small."""
    return broadcast_if_small(pedges.select(
        "pattern_name", F.col("pattern_src").alias("pattern_id"),
        F.col("pattern_dst").alias("q")), "pattern edges")


def candidates(
    edges: DataFrame, labels: DataFrame, nodes: DataFrame, pedges: DataFrame
) -> DataFrame:
    """Initial pairs ``(pattern_name, pattern_id, id)``.

    Equal labels, and the vertex has an out-edge wherever the pattern node
    has one (a pattern self-loop counts).  ``labels`` is ``(id, label)``;
    vertices with a NULL label match nothing.
    """
    needs_out = pedges.select(
        "pattern_name", F.col("pattern_src").alias("pattern_id")).distinct().withColumn(
        "needs_out", F.lit(True))
    pnodes = nodes.join(needs_out, ["pattern_name", "pattern_id"], "left").select(
        "pattern_name", "pattern_id", "label",
        F.coalesce("needs_out", F.lit(False)).alias("needs_out"))
    pairs = labels.where(F.col("label").isNotNull()).join(broadcast_if_small(pnodes, "pattern nodes"), "label")
    has_out = source_vertices(edges).withColumn("has_out", F.lit(True))
    return (
        pairs.join(has_out, "id", "left")
        .where(~F.col("needs_out") | F.col("has_out").isNotNull())
        .select(*KEY)
    )


def candidate_edges(edges: DataFrame, cand: DataFrame) -> DataFrame:
    """Data edges whose two endpoints are both candidates of some pattern."""
    ids = cand.select("id").distinct()
    return (
        edges.select("src", "dst")
        .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi")
        .join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
    )


def successor_support(edges: DataFrame, matches: DataFrame) -> DataFrame:
    """``(pattern_name, id, pattern_id, support)``: edges ``id -> w`` with
    ``(pattern_id, w)`` in ``matches``; parallel edges each count, zeros
    omitted.  Edges to a vertex with a large share of them all stay in the
    tasks where they are, and are counted there."""
    links = edges.select("src", "dst")
    matched = matches.groupBy(F.col("id").alias("dst")).agg(
        F.collect_list(F.struct("pattern_name", "pattern_id")).alias("nodes"))
    sizes = links.groupBy("dst").agg(F.count(F.lit(1)).alias("n"))
    return (
        join_groups(links, matched.join(sizes, "dst"), ["dst"])
        .select(F.col("src").alias("id"), F.inline("nodes"))
        .groupBy("pattern_name", "id", "pattern_id")
        .agg(F.count(F.lit(1)).alias("support"))
    )


def _supported(edges: DataFrame, matches: DataFrame) -> DataFrame:
    """Distinct ``(pattern_name, q, id)``: ``id`` has a successor matched to ``q``."""
    return (
        matches.withColumnRenamed("id", "dst")
        .join(edges.select("src", "dst"), "dst")
        .select("pattern_name", F.col("pattern_id").alias("q"), F.col("src").alias("id"))
        .distinct()
    )


def violations(edges: DataFrame, pedges: DataFrame, matches: DataFrame,
               required: DataFrame | None = None) -> DataFrame:
    """Pairs of ``matches`` lacking a matched successor for some pattern edge.

    ``required`` is ``required_successors(pedges)``, passed in by loops that reuse it.
    """
    if required is None:
        required = required_successors(pedges)
    need = matches.join(required, ["pattern_name", "pattern_id"])
    return (
        need.join(_supported(edges, matches), ["pattern_name", "q", "id"], "left_anti")
        .select(*KEY)
        .distinct()
    )


def refine(edges: DataFrame, pedges: DataFrame, matches: DataFrame,
           required: DataFrame | None = None) -> DataFrame:
    """One refinement round: ``matches`` minus its violations."""
    return matches.join(violations(edges, pedges, matches, required), KEY, "left_anti")


def _with_needs(matches: DataFrame, pedges: DataFrame) -> DataFrame:
    """Add the pattern nodes that each match ``needs`` a successor of."""
    needs = pedges.groupBy("pattern_name", F.col("pattern_src").alias("pattern_id")).agg(
        F.collect_set("pattern_dst").alias("needs"))
    return matches.join(broadcast_if_small(needs, "needed nodes"), ["pattern_name", "pattern_id"], "left").withColumn(
        "needs", F.coalesce("needs", F.array().cast("array<bigint>")))


def _without_unsupported(state: DataFrame) -> DataFrame:
    """Move the matches that need a successor of a node without any from ``nodes`` to ``removed``."""
    counts = F.filter("counts", lambda c: c["n"] > 0)
    lacks = lambda node: F.size(F.array_except(node["needs"], F.col("counts.q"))) > 0
    return state.withColumn("counts", counts).select(
        "pattern_name", "id", F.filter("nodes", lambda n: ~lacks(n)).alias("nodes"), "counts",
        F.filter("nodes", lacks)["pattern_id"].alias("removed"))


def _first_matches(cut: DataFrame, cand: DataFrame, pedges: DataFrame) -> DataFrame:
    """``(pattern_name, id, nodes, counts, removed)`` after the first removal.

    ``nodes`` are the vertex's matches with the nodes that each ``needs``, and ``counts`` the
    successors matched to those.
    """
    nodes = _with_needs(cand, pedges).groupBy("pattern_name", "id").agg(
        F.collect_list(F.struct("pattern_id", "needs")).alias("nodes"))
    counts = successor_support(cut, cand).groupBy("pattern_name", "id").agg(
        F.collect_list(F.struct(F.col("pattern_id").alias("q"), F.col("support").alias("n"))).alias("counts"))
    needed = F.flatten(F.col("nodes.needs"))
    return _without_unsupported(nodes.join(counts, ["pattern_name", "id"], "left").select(
        "pattern_name", "id", "nodes", F.coalesce(
            F.filter("counts", lambda c: F.array_contains(needed, c["q"])),
            F.array().cast("array<struct<q:bigint,n:bigint>>")).alias("counts")))


def pattern_matches(
    spark: SparkSession,
    edges: DataFrame,
    labels: DataFrame,
    nodes: DataFrame,
    pedges: DataFrame,
    state_dir: str | None = None,
    max_rounds: int | None = None,
) -> DataFrame:
    """The simulation fixpoint ``(pattern_name, pattern_id, id)``.

    A pattern node with no match has no rows and does not remove the
    matches of the other nodes.
    """
    rounds = RoundState(spark, "patterns", state_dir, key=["pattern_name", "id"])
    rounds.check_input(edges.select("src", "dst"), labels.select("id", "label"), nodes, pedges)
    resumed = rounds.latest()
    if resumed is None:
        cand = workspace.written(candidates(edges, labels, nodes, pedges), f"{rounds.state_dir}/candidates")
        cut = workspace.written(candidate_edges(edges, cand).distinct(), f"{rounds.state_dir}/edges")
        k, (state, _) = 0, rounds.commit(0, _first_matches(cut, cand, pedges))
    else:
        cut = spark.read.parquet(f"{rounds.state_dir}/edges")
        k, state = resumed
    removed = F.count(F.when(F.size("removed") > 0, 1))
    left = state.agg(removed).first()[0]
    links = hub_links(spark, cut.select(F.col("dst").alias("src"), F.col("src").alias("dst"))) if left else None
    while left:
        check_limit(k, max_rounds, "pattern_matches")
        gone = state.where(F.size("removed") > 0).select(
            F.col("id").alias("src"), "pattern_name", F.explode("removed").alias("q"))
        lost = links.join(gone).groupBy("pattern_name", F.col("dst").alias("id"), "q").agg(
            F.count(F.lit(1)).alias("n")).groupBy("pattern_name", "id").agg(
            F.map_from_entries(F.collect_list(F.struct("q", "n"))).alias("lost"))
        fewer = F.transform("counts", lambda c: F.struct(
            c["q"].alias("q"), (c["n"] - F.coalesce(F.try_element_at("lost", c["q"]), F.lit(0))).alias("n")))
        k += 1
        state, seen = rounds.commit(k, _without_unsupported(
            state.where(F.size("nodes") > 0).join(lost, ["pattern_name", "id"], "left").withColumn("counts", fewer)),
            {"removed": removed})
        left = seen["removed"]
    if links:
        links.unpersist()
    return workspace.written(
        state.select("pattern_name", F.explode("nodes.pattern_id").alias("pattern_id"), "id"), f"{rounds.state_dir}/matches")


def match_state(
    spark: SparkSession, edges: DataFrame, labels: DataFrame, nodes: DataFrame, pedges: DataFrame,
) -> DataFrame:
    """``(pattern_name, id, matches, deletions, support)`` for every pattern and vertex.

    A vertex starts with its candidate nodes.  The table of successor counts then updates it:
    ``support`` counts edges to candidates of each pattern node, by rising ``pattern_id``, and
    ``deletions`` are the matches that need a successor of a node without any.

    Until it is updated, a vertex has one row with what it matches only.  Rows for every pattern,
    mostly zeros, would be small when shuffled but large when sorted.
    """
    cand = candidates(edges, labels, nodes, pedges)
    none, uncounted = F.array().cast("array<bigint>"), F.array().cast(
        "array<struct<pattern_name:string,pattern_id:bigint,support:bigint>>")
    matched = _with_needs(cand, pedges).groupBy("id").agg(
        F.collect_set(F.struct("pattern_name", "pattern_id", "needs")).alias("matches"))
    start = labels.select("id").join(matched, "id", "left").withColumns(
        {"deletions": F.filter("matches", lambda m: F.lit(False)), "support": uncounted})
    counts = successor_support(edges, cand).groupBy("id").agg(
        F.collect_list(F.struct("pattern_name", "pattern_id", "support")).alias("counts"))
    table = source_vertices(edges).join(counts, "id", "left").withColumn("counts", F.coalesce("counts", uncounted))
    lacks = lambda m: F.exists(m["needs"], lambda q: ~F.exists(
        "new.counts", lambda c: (c["pattern_name"] == m["pattern_name"]) & (c["pattern_id"] == q)))
    updated = join_vertices(start, table, {
        "support": F.col("new.counts"), "deletions": F.filter("old.matches", lacks)})

    patterns = nodes.groupBy("pattern_name").agg(F.array_sort(F.collect_set("pattern_id")).alias("nodes"))
    own = lambda column: F.filter(column, lambda m: m["pattern_name"] == F.col("pattern_name"))
    ids = lambda column: F.coalesce(F.array_sort(own(column)["pattern_id"]), none).alias(column)
    found = F.map_from_entries(F.transform(own("support"), lambda c: F.struct(c["pattern_id"], c["support"])))
    return updated.crossJoin(broadcast_if_small(patterns, "patterns")).withColumn("found", found).select(
        "pattern_name", "id", ids("matches"), ids("deletions"),
        F.transform("nodes", lambda q: F.coalesce(F.try_element_at("found", q), F.lit(0).cast("bigint"))).alias("support"))


def simulation_sets(spark: SparkSession, vertices: DataFrame, nodes: DataFrame,
                    matches: DataFrame) -> DataFrame:
    """``(pattern_name, id, pattern_ids)`` for every pattern and every vertex.

    The pattern names (a checked small table) are broadcast against the
    vertices; match sets are gathered per (pattern, vertex), so each group is
    bounded by the pattern's size.
    """
    names = nodes.select("pattern_name").distinct()
    grid = vertices.select("id").crossJoin(broadcast_if_small(names, "pattern names"))
    sets = matches.groupBy("pattern_name", "id").agg(
        F.sort_array(F.collect_set("pattern_id")).alias("pattern_ids"))
    return grid.join(sets, ["pattern_name", "id"], "left").select(
        "pattern_name", "id",
        F.coalesce("pattern_ids", F.array().cast("array<bigint>")).alias("pattern_ids"))


def match_counts(nodes: DataFrame, matches: DataFrame) -> DataFrame:
    """``(pattern_name, pattern_id, n_matches)`` for every pattern node."""
    counts = matches.groupBy("pattern_name", "pattern_id").agg(
        F.count(F.lit(1)).alias("n_matches"))
    return nodes.select("pattern_name", "pattern_id").distinct().join(
        counts, ["pattern_name", "pattern_id"], "left").select(
        "pattern_name", "pattern_id", F.coalesce("n_matches", F.lit(0)).cast("bigint").alias("n_matches"))


def pattern_predecessors(nodes: DataFrame, pedges: DataFrame) -> DataFrame:
    """``(pattern_name, pattern_id, predecessors)``; empty array when none."""
    preds = pedges.groupBy("pattern_name", F.col("pattern_dst").alias("pattern_id")).agg(
        F.sort_array(F.collect_set("pattern_src")).alias("predecessors"))
    return nodes.select("pattern_name", "pattern_id").distinct().join(
        preds, ["pattern_name", "pattern_id"], "left").select(
        "pattern_name", "pattern_id",
        F.coalesce("predecessors", F.array().cast("array<bigint>")).alias("predecessors"))
