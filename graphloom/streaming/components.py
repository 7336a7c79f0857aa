"""Connected components kept current as follow deliveries arrive.

A batch is merged by relabelling its edges with the current components, running
components on that small label graph, and mapping every old label to its new,
smaller one; old components are closed sets, so the result equals a full
recomputation over all edges seen so far.  Each batch commits the rows that it changes
as a version of the table (see :mod:`graphloom.streaming.versions`), so a restart resumes after the
last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom import workspace
from graphloom.operators.components import connected_components
from graphloom.operators.graph import vertices_from_edges
from graphloom.streaming.follows import run_available
from graphloom.streaming.upsert import batch_numbers, hour_batches
from graphloom.streaming.versions import FallingTable


def component_table(spark: SparkSession, out: str) -> FallingTable:
    return FallingTable(spark, f"{out}/components", "component")


def changed_components(spark: SparkSession, table: DataFrame, edges: DataFrame) -> DataFrame:
    """The rows of the component table that a batch of ``(src, dst)`` edges adds or changes."""
    comp = table.select(F.col("id").alias("x"), F.col("component").alias("c"))
    labelled = (
        edges.select("src", "dst")
        .join(comp.withColumnRenamed("x", "src"), "src", "left")
        .select(F.coalesce("c", "src").alias("src"), "dst")
        .join(comp.withColumnRenamed("x", "dst"), "dst", "left")
        .select("src", F.coalesce("c", "dst").alias("dst"))
    )
    # most edges lie within a component, and only the others can change one
    between = workspace.saved(labelled.where("src <> dst").distinct(), "component-links")
    relabel = connected_components(spark, between)
    fallen = relabel.where("component < id").select(F.col("id").alias("component"), F.col("component").alias("n"))
    old = table.join(fallen, "component").select("id", F.col("n").alias("component"))
    new_ids = vertices_from_edges(edges).join(table.select("id"), "id", "left_anti")
    return old.unionByName(new_ids.join(relabel, "id", "left").select("id", F.coalesce("component", "id").alias("component")))


def apply_edges(spark: SparkSession, table: FallingTable, version: int, rows: DataFrame) -> None:
    """Commit the component table after a batch of follow rows."""
    now = table.current().persist()
    table.add(version, changed_components(spark, now, rows), rows)
    now.unpersist()


def stream_components(spark: SparkSession, stream: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Keep the component table current over a stream of follow rows.

    Every micro-batch is one version, whatever hours its rows belong to; a batch
    that is replayed after its commit is skipped.
    """
    out = (out_dir or workspace.new_run_dir(spark, "stream-components")).rstrip("/")
    table = component_table(spark, out)

    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch_id not in table.versions():
            batch = batch.select("src", "dst", "loaded_at").persist()
            apply_edges(spark, table, batch_id, batch)
            batch.unpersist()

    run_available(stream.writeStream.foreachBatch(apply), f"{out}/checkpoint")
    return table.current()


def hourly_components(
    spark: SparkSession, rows: DataFrame, out_dir: str | None = None,
    hours_per_batch: int = 24 * 28,
) -> DataFrame:
    """Apply follow deliveries in ``loaded_at`` order, ``hours_per_batch``
    consecutive delivery hours per batch; return the final component table.

    Rerunning with the same ``out_dir`` skips the batches already applied.
    """
    table = component_table(spark, (out_dir or workspace.new_run_dir(spark, "hourly-components")).rstrip("/"))
    keyed = hour_batches(rows.select("src", "dst", "loaded_at"), hours_per_batch)
    for b in batch_numbers(keyed):
        new = table.without_applied(keyed.where(F.col("_batch") == b).drop("_batch")).persist()
        if not new.isEmpty():
            done = table.versions()
            apply_edges(spark, table, done[-1] + 1 if done else 1, new)
        new.unpersist()
    return table.current()
