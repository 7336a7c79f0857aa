"""Graph construction, joins, projections and neighbourhood aggregates.

Edges are ``(src, dst)`` DataFrames where every row is one directed edge:
parallel edges and self-loops are kept.  Vertices are ``(id, ...)``
DataFrames with one row per id.  Everything here is a handful of joins and
aggregations with partial (map-side) aggregation before each shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphloom.functions import signed_mod


# -- vertex sets -------------------------------------------------------------

def vertices_from_edges(edges: DataFrame) -> DataFrame:
    """Distinct ids occurring as either endpoint: ``(id)``.

    One scan; each row contributes both endpoints and the distinct is
    partially aggregated before its shuffle.
    """
    return edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()


def source_vertices(edges: DataFrame) -> DataFrame:
    """Distinct ids with at least one outgoing edge: ``(id)``."""
    return edges.select(F.col("src").alias("id")).distinct()


def label_by_modulo(vertices: DataFrame, modulus: int = 100) -> DataFrame:
    """``(id, label)`` with label = id remainder modulus, sign of the id."""
    return vertices.select("id", signed_mod(F.col("id"), modulus).alias("label"))


def filter_by_label(labels: DataFrame, max_label: int = 8) -> DataFrame:
    """Label rows whose label is not NULL and at most ``max_label``."""
    return labels.where(F.col("label") <= F.lit(max_label))


# -- labels ------------------------------------------------------------------

def resolve_labels(labels: DataFrame) -> DataFrame:
    """One row per labelled id: ``(id, label)``.

    ``label`` is the id's single distinct non-NULL label, or NULL when it has
    none or two different ones.  ``min``/``max`` replace a distinct count, so
    this is a single partially aggregated shuffle.
    """
    return labels.groupBy("id").agg(
        F.when(F.min("label") == F.max("label"), F.min("label")).alias("label")
    )


def label_conflicts(labels: DataFrame) -> DataFrame:
    """Ids with two or more distinct non-NULL labels: ``(id, labels)``."""
    return (
        labels.where(F.col("label").isNotNull())
        .groupBy("id")
        .agg(F.min("label").alias("lo"), F.max("label").alias("hi"),
             F.collect_set("label").alias("labels"))
        .where(F.col("lo") != F.col("hi"))
        .select("id", F.sort_array("labels").alias("labels"))
    )


def build_labelled_graph(edges: DataFrame, labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Follower vertex table with one label per vertex, plus a quarantine.

    Vertices are the edge endpoints plus every labelled id.  Returns
    ``(vertices(id, label), conflicts(id, labels))`` where conflicting ids get
    a NULL label and are listed with all their labels in ``conflicts``.
    """
    ids = (
        edges.select(F.explode(F.array("src", "dst")).alias("id"))
        .unionByName(labels.select("id"))
        .distinct()
    )
    vertices = ids.join(resolve_labels(labels), "id", "left")
    return vertices, label_conflicts(labels)


def vertex_labels_resolved(vertices: DataFrame, labels: DataFrame) -> DataFrame:
    """``(id, label)`` for the given vertices; label rows of other ids ignored."""
    return vertices.select("id").join(resolve_labels(labels), "id", "left")


def join_vertices(
    vertices: DataFrame, table: DataFrame, updates: list[str] | dict[str, Column], keys: tuple[str, ...] = ("id",),
) -> DataFrame:
    """Update vertex attributes from a keyed table.

    ``updates`` maps attributes to expressions over the vertex's present ones, ``old.<name>``,
    and its row in ``table``, ``new.<name>``; all see the old values.  A list names columns that take the
    table's values.  Vertices without a row keep their attributes, and rows of ``table`` that
    are no vertices add nothing.
    """
    if not isinstance(updates, dict):
        updates = {c: F.col(f"new.{c}") for c in updates}
    found = table.withColumn("_matched", F.lit(True)).alias("new")
    same = [F.col(f"old.{k}") == F.col(f"new.{k}") for k in keys]
    return vertices.alias("old").join(found, same, "left").select(*(
        F.when(F.col("new._matched"), updates[c]).otherwise(F.col(f"old.{c}")).alias(c) if c in updates
        else F.col(f"old.{c}") for c in vertices.columns))


# -- edges ---------------------------------------------------------------------

def triplets(edges: DataFrame, vertices: DataFrame, attr: str = "label") -> DataFrame:
    """Every edge with both endpoints' attribute: ``(src, dst, src_<a>, dst_<a>)``.

    Two equi-joins on vertex id; endpoints without a vertex row get NULL.
    Hot endpoints are split by adaptive skew-join handling.
    """
    v = vertices.select("id", attr)
    return (
        edges.join(v.withColumnRenamed("id", "src").withColumnRenamed(attr, f"src_{attr}"),
                   "src", "left")
        .join(v.withColumnRenamed("id", "dst").withColumnRenamed(attr, f"dst_{attr}"),
              "dst", "left")
        .select("src", "dst", f"src_{attr}", f"dst_{attr}")
    )


def induced_subgraph(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Edges whose two endpoints are both in ``vertices`` (direction kept)."""
    keep = vertices.select("id").distinct()
    return (
        edges.join(keep.withColumnRenamed("id", "src"), "src", "left_semi")
        .join(keep.withColumnRenamed("id", "dst"), "dst", "left_semi")
        .select(*edges.columns)
    )


# -- neighbourhoods and degrees ------------------------------------------------

def successor_sets(edges: DataFrame) -> DataFrame:
    """``(id, successors)``: distinct out-neighbours ascending, sources only.

    Pairs are made distinct first, a shuffle balanced over both endpoints,
    so a hub's neighbourhood is deduplicated by many tasks; its task then
    only appends already-distinct ids.
    """
    pairs = edges.select("src", "dst").distinct()
    return pairs.groupBy(F.col("src").alias("id")).agg(
        F.sort_array(F.collect_list("dst")).alias("successors")
    )


def predecessor_sets(edges: DataFrame) -> DataFrame:
    """``(id, predecessors)`` for every vertex; empty array when none."""
    pairs = edges.select("src", "dst").distinct()
    preds = pairs.groupBy(F.col("dst").alias("id")).agg(
        F.sort_array(F.collect_list("src")).alias("predecessors")
    )
    return (
        vertices_from_edges(edges)
        .join(preds, "id", "left")
        .select("id", F.coalesce("predecessors", F.array().cast("array<bigint>"))
                .alias("predecessors"))
    )


def degrees(edges: DataFrame) -> DataFrame:
    """``(id, out_degree, in_degree)`` for every endpoint, repeats counted.

    A single scan emits both endpoints of each edge; one partially
    aggregated shuffle sums them.
    """
    ends = edges.select(
        F.explode(F.array(
            F.struct(F.col("src").alias("id"), F.lit(1).alias("o"), F.lit(0).alias("i")),
            F.struct(F.col("dst").alias("id"), F.lit(0).alias("o"), F.lit(1).alias("i")),
        )).alias("e")
    ).select("e.*")
    return ends.groupBy("id").agg(
        F.sum("o").cast("bigint").alias("out_degree"),
        F.sum("i").cast("bigint").alias("in_degree"),
    )


def sink_vertices(edges: DataFrame) -> DataFrame:
    """Vertices that are a dst but never a src: ``(id)``."""
    return (
        edges.select(F.col("dst").alias("id")).distinct()
        .join(edges.select(F.col("src").alias("id")), "id", "left_anti")
    )


def out_degree_distribution(edges: DataFrame) -> DataFrame:
    """``(out_degree, n_vertices)``, zero out-degree included."""
    return degrees(edges).groupBy("out_degree").agg(F.count(F.lit(1)).alias("n_vertices"))


def reciprocal_pairs(edges: DataFrame) -> DataFrame:
    """Pairs ``a < b`` with at least one edge each way: ``(a, b)``.

    Each non-loop edge is keyed by its unordered pair with a direction flag;
    one partially aggregated shuffle keeps pairs seen in both directions.
    """
    e = edges.where(F.col("src") != F.col("dst"))
    return (
        e.select(
            F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"),
            (F.col("src") < F.col("dst")).alias("fwd"),
        )
        .groupBy("a", "b")
        .agg(F.max(F.col("fwd").cast("int")).alias("f"),
             F.min(F.col("fwd").cast("int")).alias("r"))
        .where((F.col("f") == 1) & (F.col("r") == 0))
        .select("a", "b")
    )


def graph_counts(edges: DataFrame, vertices: DataFrame | None = None) -> DataFrame:
    """One row: ``n_vertices, n_edges, n_sources``."""
    if vertices is None:
        vertices = vertices_from_edges(edges)
    nv = vertices.agg(F.count(F.lit(1)).alias("n_vertices"))
    ne = edges.agg(
        F.count(F.lit(1)).alias("n_edges"),
        F.count_distinct("src").alias("n_sources"),
    )
    return nv.crossJoin(ne).select("n_vertices", "n_edges", "n_sources")


def count_by(df: DataFrame, key: str | Column, name: str = "n_vertices") -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))
