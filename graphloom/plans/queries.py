"""Named queries over a folder of delivered graph tables.

Every function takes ``(spark, folder)``, where ``folder`` holds the Parquet
tables ``follow_edges``, ``vertex_labels``, ``road_nodes``, ``road_arcs``,
``raw_lines``, ``pattern_nodes`` and ``pattern_edges``, and returns a
DataFrame.  Queries that save tables write them to a fresh folder under the
session's ``spark.checkpoint.dir``.

Conventions shared by the follower queries: every ``follow_edges`` row is one
directed edge ``src -> dst`` (repeats, parallel edges and self-loops kept,
timestamps ignored) and the vertices are the distinct endpoints.  Road
queries route over arcs with a non-NULL, non-negative weight; their vertices
are the listed junctions plus every endpoint of any arc.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom import workspace
from graphloom.operators import components as cc
from graphloom.operators import alike, arrivals, cycles, follows, graph, occurrences, patterns
from graphloom.operators.pagerank import pagerank as _pagerank
from graphloom.operators.pagerank import top_ranked
from graphloom.operators.rounds import claim_folder
from graphloom.plans import jobs
from graphloom.sources import lines as L
from graphloom.sources import tables as T

# -- follower graph: structure ---------------------------------------------------


def vertices_from_edges(spark: SparkSession, folder: str) -> DataFrame:
    return graph.vertices_from_edges(T.follow_edges(spark, folder))


def source_vertices(spark: SparkSession, folder: str) -> DataFrame:
    return graph.source_vertices(T.follow_edges(spark, folder))


def graph_counts(spark: SparkSession, folder: str) -> DataFrame:
    return graph.graph_counts(T.follow_edges(spark, folder))


def out_degrees(spark: SparkSession, folder: str) -> DataFrame:
    return graph.degrees(T.follow_edges(spark, folder))


def sink_vertices(spark: SparkSession, folder: str) -> DataFrame:
    return graph.sink_vertices(T.follow_edges(spark, folder))


def out_degree_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return graph.out_degree_distribution(T.follow_edges(spark, folder))


def reciprocal_follows(spark: SparkSession, folder: str) -> DataFrame:
    return graph.reciprocal_pairs(T.follow_edges(spark, folder))


def successor_sets(spark: SparkSession, folder: str) -> DataFrame:
    return graph.successor_sets(T.follow_edges(spark, folder))


def predecessor_sets(spark: SparkSession, folder: str) -> DataFrame:
    return graph.predecessor_sets(T.follow_edges(spark, folder))


def label_by_modulo(spark: SparkSession, folder: str, modulus: int = 100) -> DataFrame:
    return graph.label_by_modulo(vertices_from_edges(spark, folder), modulus)


# -- labels --------------------------------------------------------------------


def filter_by_label(spark: SparkSession, folder: str, max_label: int = 8) -> DataFrame:
    return graph.filter_by_label(T.vertex_labels(spark, folder), max_label)


def label_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return graph.label_conflicts(T.vertex_labels(spark, folder))


def build_labelled_graph(spark: SparkSession, folder: str) -> DataFrame:
    vertices, conflicts = graph.build_labelled_graph(
        T.follow_edges(spark, folder), T.vertex_labels(spark, folder))
    out = workspace.new_run_dir(spark, "labelled-graph")
    conflicts.write.parquet(f"{out}/label_conflicts")
    return vertices


def _resolved(spark: SparkSession, folder: str) -> DataFrame:
    return graph.vertex_labels_resolved(
        vertices_from_edges(spark, folder), T.vertex_labels(spark, folder))


def label_counts(spark: SparkSession, folder: str) -> DataFrame:
    return graph.count_by(_resolved(spark, folder), "label")


def join_vertices(spark: SparkSession, folder: str) -> DataFrame:
    base = label_by_modulo(spark, folder)
    table = graph.resolve_labels(T.vertex_labels(spark, folder)).where(F.col("label").isNotNull())
    return graph.join_vertices(base, table, ["label"])


def triplets(spark: SparkSession, folder: str) -> DataFrame:
    return graph.triplets(T.follow_edges(spark, folder), _resolved(spark, folder), "label")


def induced_subgraph(spark: SparkSession, folder: str, max_label: int = 8) -> DataFrame:
    keep = graph.filter_by_label(T.vertex_labels(spark, folder), max_label)
    return graph.induced_subgraph(T.follow_edges(spark, folder), keep)


# -- follower graph: algorithms ----------------------------------------------------


def connected_components(spark: SparkSession, folder: str) -> DataFrame:
    return cc.connected_components(spark, T.follow_edges(spark, folder))


def component_sizes(spark: SparkSession, folder: str) -> DataFrame:
    return cc.component_sizes(connected_components(spark, folder))


def pagerank(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    return _pagerank(spark, T.follow_edges(spark, folder), state_dir=state_dir)


def pagerank_normalized(spark: SparkSession, folder: str) -> DataFrame:
    return _pagerank(spark, T.follow_edges(spark, folder), normalize=True)


def pagerank_top_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return top_ranked(pagerank(spark, folder), 100)


def pagerank_by_label(spark: SparkSession, folder: str) -> DataFrame:
    ranked = pagerank(spark, folder).join(_resolved(spark, folder), "id", "left")
    return ranked.groupBy("label").agg(
        F.count(F.lit(1)).alias("n_vertices"),
        F.sum("rank").alias("rank_sum"),
    ).select("label", "n_vertices", "rank_sum",
             (F.col("rank_sum") / F.col("n_vertices")).alias("rank_mean"))


def incremental_components(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    from graphloom.streaming.components import hourly_components

    return hourly_components(spark, T.follow_rows(spark, folder), out_dir=out_dir)


def strongly_connected_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of accounts that can all reach one another along follows."""
    return cycles.strongly_connected_components(spark, T.follow_edges(spark, folder))


def coordinated_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """All pairs of accounts that follow largely the same accounts."""
    return alike.coordinated_accounts(spark, T.follow_edges(spark, folder))


# -- follow rows: maintenance ------------------------------------------------------


def follow_edges_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return follows.dedup_pairs(T.follow_rows(spark, folder))


def follow_edges_upsert(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    from graphloom.streaming.upsert import upsert_hourly

    return upsert_hourly(spark, T.follow_rows(spark, folder), out_dir=out_dir)


def late_follow_rows(spark: SparkSession, folder: str) -> DataFrame:
    return follows.late_rows(T.follow_rows(spark, folder))


def daily_new_follows(spark: SparkSession, folder: str) -> DataFrame:
    return follows.daily_new_follows(T.follow_rows(spark, folder))


def follow_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return follows.quality_report(T.follow_rows(spark, folder))


def top_followed_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return follows.top_followed(T.follow_edges(spark, folder), 100)


def approx_distinct_followers(spark: SparkSession, folder: str) -> DataFrame:
    return follows.approx_distinct_followers(T.follow_edges(spark, folder))


def approx_in_degree_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return follows.approx_in_degree_quantiles(T.follow_edges(spark, folder))


# -- road graph -------------------------------------------------------------------


def _check_same(expected: DataFrame, actual: DataFrame, what: str) -> None:
    """Raise unless ``actual`` holds exactly the rows of ``expected`` (multiset)."""
    cols = expected.columns
    diff = expected.select(*cols).exceptAll(actual.select(*cols)).unionByName(
        actual.select(*cols).exceptAll(expected.select(*cols)))
    if not diff.isEmpty():
        raise AssertionError(f"{what} copy does not read back unchanged")


# -- patterns ---------------------------------------------------------------------


def _pattern_inputs(spark: SparkSession, folder: str):
    edges = T.follow_edges(spark, folder)
    labels = graph.label_by_modulo(graph.vertices_from_edges(edges), 100)
    return edges, labels, T.pattern_nodes(spark, folder), T.pattern_edges(spark, folder)


def pattern_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return patterns.candidates(*_pattern_inputs(spark, folder))


def successor_support(spark: SparkSession, folder: str) -> DataFrame:
    edges, labels, nodes, pedges = _pattern_inputs(spark, folder)
    cand = patterns.candidates(edges, labels, nodes, pedges)
    return patterns.successor_support(edges, cand)


def pattern_violations(spark: SparkSession, folder: str) -> DataFrame:
    edges, labels, nodes, pedges = _pattern_inputs(spark, folder)
    cand = patterns.candidates(edges, labels, nodes, pedges)
    return patterns.violations(edges, pedges, cand)


def pattern_refine(spark: SparkSession, folder: str) -> DataFrame:
    edges, labels, nodes, pedges = _pattern_inputs(spark, folder)
    cand = patterns.candidates(edges, labels, nodes, pedges)
    return patterns.refine(edges, pedges, cand)


def pattern_matches(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    return patterns.pattern_matches(spark, *_pattern_inputs(spark, folder), state_dir=state_dir)


def pattern_match_state(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Every vertex's matches, the deletions among them and its successor counts, per pattern."""
    state = patterns.match_state(spark, *_pattern_inputs(spark, folder))
    return workspace.written(state, f"{(out_dir or workspace.new_run_dir(spark, 'match-state')).rstrip('/')}/state")


def pattern_first_matches(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """When each account first matched each pattern node as follow rows were delivered."""
    _, labels, nodes, pedges = _pattern_inputs(spark, folder)
    return arrivals.first_matches(spark, T.follow_rows(spark, folder), labels, nodes, pedges, state_dir=state_dir)


def pattern_occurrences(spark: SparkSession, folder: str) -> DataFrame:
    """Every occurrence of the stored patterns, by delivered labels, with an account per node."""
    edges = T.follow_edges(spark, folder)
    labels = graph.vertex_labels_resolved(graph.vertices_from_edges(edges), T.vertex_labels(spark, folder))
    return occurrences.pattern_occurrences(
        spark, edges, labels, T.pattern_nodes(spark, folder), T.pattern_edges(spark, folder))


def graph_simulation(spark: SparkSession, folder: str) -> DataFrame:
    edges, labels, nodes, pedges = _pattern_inputs(spark, folder)
    m = patterns.pattern_matches(spark, edges, labels, nodes, pedges)
    return patterns.simulation_sets(spark, labels, nodes, m)


def pattern_match_counts(spark: SparkSession, folder: str) -> DataFrame:
    edges, labels, nodes, pedges = _pattern_inputs(spark, folder)
    return patterns.match_counts(nodes, patterns.pattern_matches(spark, edges, labels, nodes, pedges))


def pattern_predecessors(spark: SparkSession, folder: str) -> DataFrame:
    return patterns.pattern_predecessors(T.pattern_nodes(spark, folder), T.pattern_edges(spark, folder))


def labelled_pattern_matches(spark: SparkSession, folder: str) -> DataFrame:
    edges = T.follow_edges(spark, folder)
    labels = T.vertex_labels(spark, folder)
    out = workspace.new_run_dir(spark, "labelled-patterns")
    graph.label_conflicts(labels).write.parquet(f"{out}/label_conflicts")
    resolved = graph.vertex_labels_resolved(graph.vertices_from_edges(edges), labels)
    return patterns.pattern_matches(
        spark, edges, resolved, T.pattern_nodes(spark, folder), T.pattern_edges(spark, folder))


def filtered_pattern_matches(spark: SparkSession, folder: str, max_label: int = 8) -> DataFrame:
    edges = T.follow_edges(spark, folder)
    resolved = graph.vertex_labels_resolved(
        graph.vertices_from_edges(edges), T.vertex_labels(spark, folder))
    kept = resolved.where(F.col("label") <= max_label)
    sub = graph.induced_subgraph(edges, kept)
    return patterns.pattern_matches(
        spark, sub, kept, T.pattern_nodes(spark, folder), T.pattern_edges(spark, folder))


# -- delivered text files -------------------------------------------------------------


def _report_malformed(spark: SparkSession, malformed: DataFrame, out_dir: str | None) -> None:
    malformed.write.mode("overwrite").parquet(
        f"{(out_dir or workspace.new_run_dir(spark, 'read-lines')).rstrip('/')}/malformed")


def read_edge_list(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    parsed, malformed = L.parse_edge_lines(T.raw_lines(spark, folder, "follows_"))
    _report_malformed(spark, malformed, out_dir)
    return parsed.select("src", "dst")


def read_weighted_arcs(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    parsed, malformed = L.parse_arc_lines(T.raw_lines(spark, folder, "road_"))
    _report_malformed(spark, malformed, out_dir)
    return parsed.select("src", "dst", "weight")


def read_vertex_list(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    parsed, malformed = L.parse_node_lines(T.raw_lines(spark, folder, "nodes_"))
    _report_malformed(spark, malformed, out_dir)
    return parsed.select("id")


def read_vertex_labels(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    parsed, malformed = L.parse_label_lines(T.raw_lines(spark, folder, "labels_"))
    _report_malformed(spark, malformed, out_dir)
    return parsed.select("id", "label")


def follow_lines_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.ingest_edges(spark, T.raw_lines(spark, folder, "follows_"))


def road_lines_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.ingest_arcs(spark, T.raw_lines(spark, folder, "road_"))


def node_lines_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.ingest_nodes(spark, T.raw_lines(spark, folder, "nodes_"))


def label_lines_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.ingest_labels(spark, T.raw_lines(spark, folder, "labels_"))


def follower_components_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    return jobs.follower_components_job(spark, T.raw_lines(spark, folder, "follows_"), out_dir=out_dir)


def follower_pagerank_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    return jobs.follower_pagerank_job(spark, T.raw_lines(spark, folder, "follows_"), out_dir=out_dir)


def road_distance_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    return jobs.road_distance_job(
        spark, T.raw_lines(spark, folder, "road_"), T.raw_lines(spark, folder, "nodes_"), out_dir=out_dir)


def follower_pattern_match_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    return jobs.follower_pattern_match_job(
        spark, T.raw_lines(spark, folder, "follows_"),
        T.pattern_nodes(spark, folder), T.pattern_edges(spark, folder), out_dir=out_dir)


# -- streams ------------------------------------------------------------------------


def _stream(spark: SparkSession, folder: str, name: str, columns: list[str]) -> DataFrame:
    """A file stream over one delivered table, a file or a folder of part files (new
    files become new batches)."""
    path = f"{folder.rstrip('/')}/{name}"
    return (
        spark.readStream.schema(spark.read.parquet(f"{path}.parquet").schema)
        .option("maxFilesPerTrigger", 64)
        .parquet(f"{path}[.]parquet")  # a stream takes a single file only by a pattern
        .select(*columns)
    )


def follow_stream_daily_counts(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    from graphloom.streaming.follows import stream_daily_counts

    return stream_daily_counts(
        spark, _stream(spark, folder, "follow_edges", ["src", "dst", "created_at", "loaded_at"]), out_dir=out_dir)


def follow_stream_dedup(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    from graphloom.streaming.follows import stream_dedup

    return stream_dedup(
        spark, _stream(spark, folder, "follow_edges", ["src", "dst", "created_at", "loaded_at"]), out_dir=out_dir)


def follow_lines_stream_ingest(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    from graphloom.streaming.lines import stream_edge_lines

    lines = _stream(spark, folder, "raw_lines", ["line_id", "file", "line"]).where(
        F.col("file").startswith("follows_"))
    return stream_edge_lines(spark, lines, out_dir=out_dir)


def road_lines_stream_ingest(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    from graphloom.streaming.lines import stream_arc_lines

    lines = _stream(spark, folder, "raw_lines", ["line_id", "file", "line"]).where(
        F.col("file").startswith("road_"))
    return stream_arc_lines(spark, lines, out_dir=out_dir)
