"""End-to-end jobs: delivered text lines in, typed tables and results out.

Each job writes its outputs below ``out_dir`` (a fresh folder under the
session's ``spark.checkpoint.dir`` when not given) and returns its main
result read back from storage.  Malformed lines are written to
``<out_dir>/malformed``.  Iterative jobs keep their round state in
``<out_dir>/rounds``: running a job again with the same ``out_dir`` resumes
from the last saved round and yields the same result.  With other input or
parameters it is refused, before anything is overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom import workspace
from graphloom.operators import components, graph, paths, patterns, roads
from graphloom.operators.pagerank import pagerank
from graphloom.operators.rounds import claim_folder
from graphloom.sources import lines as L


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return (out_dir or workspace.new_run_dir(spark, name)).rstrip("/")


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def ingest_edges(spark: SparkSession, lines: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Parse follower edge lines into ``<out>/edges (line_id, src, dst)``."""
    out = _out(spark, out_dir, "edges")
    parsed, bad = L.parse_edge_lines(lines)
    _write(bad, f"{out}/malformed")
    return _write(parsed, f"{out}/edges")


def ingest_arcs(spark: SparkSession, lines: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Parse DIMACS arc lines into ``<out>/arcs (line_id, src, dst, weight)``."""
    out = _out(spark, out_dir, "arcs")
    parsed, bad = L.parse_arc_lines(lines)
    _write(bad, f"{out}/malformed")
    return _write(parsed, f"{out}/arcs")


def ingest_nodes(spark: SparkSession, lines: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Parse vertex lines into ``<out>/nodes (line_id, id)``."""
    out = _out(spark, out_dir, "nodes")
    parsed, bad = L.parse_node_lines(lines)
    _write(bad, f"{out}/malformed")
    return _write(parsed, f"{out}/nodes")


def ingest_labels(spark: SparkSession, lines: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Parse label lines into ``<out>/labels (line_id, id, label)``."""
    out = _out(spark, out_dir, "labels")
    parsed, bad = L.parse_label_lines(lines)
    _write(bad, f"{out}/malformed")
    return _write(parsed, f"{out}/labels")


def _counts(spark: SparkSession, edges: DataFrame, out: str) -> DataFrame:
    return _write(graph.graph_counts(edges), f"{out}/counts")


def follower_components_job(spark: SparkSession, lines: DataFrame,
                            out_dir: str | None = None) -> DataFrame:
    """Components of the delivered follower graph -> ``<out>/components``."""
    claim_folder(spark, out_dir, lines)
    out = _out(spark, out_dir, "follower-components")
    edges = ingest_edges(spark, lines, f"{out}/ingest").select("src", "dst")
    _counts(spark, edges, out)
    cc = components.connected_components(spark, edges, state_dir=f"{out}/rounds")
    return _write(cc, f"{out}/components")


def follower_pagerank_job(spark: SparkSession, lines: DataFrame,
                          out_dir: str | None = None) -> DataFrame:
    """Thresholded-delta PageRank of the delivered follower graph -> ``<out>/ranks``."""
    claim_folder(spark, out_dir, lines)
    out = _out(spark, out_dir, "follower-pagerank")
    edges = ingest_edges(spark, lines, f"{out}/ingest").select("src", "dst")
    _counts(spark, edges, out)
    ranks = pagerank(spark, edges, state_dir=f"{out}/rounds")
    return _write(ranks, f"{out}/ranks")


def road_distance_job(spark: SparkSession, arc_lines: DataFrame, node_lines: DataFrame,
                      out_dir: str | None = None, source: int = 1) -> DataFrame:
    """Distances from ``source`` over the delivered road files.

    Writes ``<out>/distances``, the arcs set aside for negative weight
    (``<out>/set_aside``) and the distance total (``<out>/total``, 100 per
    unreachable vertex).
    """
    claim_folder(spark, out_dir, arc_lines, node_lines, source=source)
    out = _out(spark, out_dir, "road-distance")
    arcs = ingest_arcs(spark, arc_lines, f"{out}/ingest_arcs").select("src", "dst", "weight")
    nodes = ingest_nodes(spark, node_lines, f"{out}/ingest_nodes").select("id")
    _write(roads.unusable_arcs(arcs), f"{out}/set_aside")
    kept = roads.usable_arcs(arcs)
    verts = roads.road_vertices(nodes, kept)
    dist = paths.shortest_paths(spark, kept, verts, source, state_dir=f"{out}/rounds")
    dist = _write(dist, f"{out}/distances")
    _write(paths.total_distance(dist), f"{out}/total")
    return dist


def road_routes_job(spark: SparkSession, arcs_path: str, nodes_path: str,
                    out_dir: str | None = None, source: int = 1) -> DataFrame:
    """The quickest route from ``source`` to every junction it reaches, from road text files
    -> ``<out>/routes (id, distance, n_arcs, previous)``.

    Also writes the arcs set aside for negative weight (``<out>/set_aside``) and how many
    lines and arcs were left out, by reason (``<out>/left_out``).
    """
    arc_lines, node_lines = L.read_text_lines(spark, arcs_path), L.read_text_lines(spark, nodes_path)
    claim_folder(spark, out_dir, arc_lines.select("line"), node_lines.select("line"), source=source)
    out = _out(spark, out_dir, "road-routes")
    arcs = ingest_arcs(spark, arc_lines, f"{out}/ingest_arcs").select("src", "dst", "weight")
    nodes = ingest_nodes(spark, node_lines, f"{out}/ingest_nodes").select("id")
    left_out = [spark.read.parquet(f"{out}/{t}/malformed").select("reason") for t in ("ingest_arcs", "ingest_nodes")]
    left_out.append(_write(roads.unusable_arcs(arcs), f"{out}/set_aside").select("reason"))
    _write(left_out[0].unionByName(left_out[1]).unionByName(left_out[2]).groupBy("reason").count(), f"{out}/left_out")
    routes = paths.shortest_routes(
        spark, roads.usable_arcs(arcs), roads.road_vertices(nodes, arcs), source, state_dir=f"{out}/rounds")
    return _write(routes, f"{out}/routes")


def follower_pattern_match_job(spark: SparkSession, lines: DataFrame, nodes: DataFrame,
                               pedges: DataFrame, out_dir: str | None = None,
                               modulus: int = 100) -> DataFrame:
    """Graph-simulation matches on the delivered follower graph, ids labelled
    by ``id % modulus`` -> ``<out>/matches``."""
    claim_folder(spark, out_dir, lines, nodes, pedges, modulus=modulus)
    out = _out(spark, out_dir, "follower-patterns")
    edges = ingest_edges(spark, lines, f"{out}/ingest").select("src", "dst")
    labels = graph.label_by_modulo(graph.vertices_from_edges(edges), modulus)
    m = patterns.pattern_matches(spark, edges, labels, nodes, pedges, state_dir=f"{out}/rounds")
    return _write(m, f"{out}/matches")


def follower_text_files_job(spark: SparkSession, path: str, nodes: DataFrame, pedges: DataFrame,
                            out_dir: str | None = None, modulus: int = 100) -> DataFrame:
    """Component, PageRank and matched patterns of every account in a folder of follower
    text files -> ``<out>/accounts (id, component, rank, patterns)``.

    Lines are parsed once; everything else starts from the saved edge table.
    """
    lines = L.read_text_lines(spark, path)
    claim_folder(spark, out_dir, lines.select("line"), nodes, pedges, modulus=modulus)
    out = _out(spark, out_dir, "follower-files")
    edges = ingest_edges(spark, lines, f"{out}/ingest").select("src", "dst")
    _counts(spark, edges, out)
    cc = components.connected_components(spark, edges, state_dir=f"{out}/rounds/components")
    ranks = pagerank(spark, edges, state_dir=f"{out}/rounds/ranks")
    labels = graph.label_by_modulo(graph.vertices_from_edges(edges), modulus)
    matches = patterns.pattern_matches(spark, edges, labels, nodes, pedges, state_dir=f"{out}/rounds/patterns")
    names = matches.groupBy("id").agg(F.sort_array(F.collect_set("pattern_name")).alias("patterns"))
    accounts = cc.join(ranks, "id").join(names, "id", "left")
    return _write(accounts.select(
        "id", "component", "rank", F.coalesce("patterns", F.array().cast("array<string>")).alias("patterns")),
        f"{out}/accounts")


__all__ = [
    "ingest_edges", "ingest_arcs", "ingest_nodes", "ingest_labels",
    "follower_components_job", "follower_pagerank_job", "road_distance_job", "road_routes_job",
    "follower_pattern_match_job", "follower_text_files_job",
]
