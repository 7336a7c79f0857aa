"""Streams over delivery folders: multi-batch results and restarts."""

from __future__ import annotations

import os
import tempfile

import duckdb

from graphloom.plans import queries as Q
from graphloom.plans.reference import reference_sql
from graphloom.streaming.components import stream_components
from graphloom.streaming.follows import stream_daily_counts, stream_dedup
from graphloom.streaming.lines import stream_edge_lines
from tests.compare import assert_same, duckdb_rows, spark_rows

SCHEMA = "src bigint, dst bigint, created_at timestamp_ntz, loaded_at timestamp_ntz"


def _deliver(spark, folder, target, parts):
    """Copy follow rows into ``parts`` files by loaded_at order, as deliveries."""
    rows = spark.read.parquet(f"{folder}/follow_edges.parquet")
    bounds = duckdb.sql(
        f"SELECT quantile_disc(loaded_at, {[i / parts for i in range(1, parts)]}) "
        f"FROM '{folder}/follow_edges.parquet'").fetchall()[0][0]
    edges = [None, *bounds, None]
    for i in range(parts):
        part = rows
        if edges[i] is not None:
            part = part.where(rows.loaded_at > edges[i])
        if edges[i + 1] is not None:
            part = part.where(rows.loaded_at <= edges[i + 1])
        part.coalesce(1).write.parquet(os.path.join(target, f"part{i}"))
    return [os.path.join(target, f"part{i}") for i in range(parts)]


def _stream(spark, folder):
    return (spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(folder))


def test_daily_counts_over_batches_and_restart(spark, sf001):
    base = tempfile.mkdtemp(prefix="graphloom-stream-")
    incoming = os.path.join(base, "incoming")
    parts = _deliver(spark, sf001, os.path.join(base, "staged"), 3)
    os.makedirs(incoming)
    out = os.path.join(base, "out")
    expected = duckdb_rows(sf001, reference_sql()["follow_stream_daily_counts"])
    # first two deliveries, stop, then the third: nothing is counted twice
    for p in parts[:2]:
        os.rename(p, os.path.join(incoming, os.path.basename(p)))
    stream_daily_counts(spark, _stream(spark, incoming), out)
    os.rename(parts[2], os.path.join(incoming, os.path.basename(parts[2])))
    result = stream_daily_counts(spark, _stream(spark, incoming), out)
    assert_same(spark_rows(result), expected, "daily counts")
    again = stream_daily_counts(spark, _stream(spark, incoming), out)
    assert_same(spark_rows(again), expected, "daily counts after restart")
    late = spark.read.parquet(f"{out}/late").count()
    assert late == duckdb.sql(
        f"SELECT count(*) FROM '{sf001}/follow_edges.parquet' WHERE created_at IS NOT NULL "
        "AND loaded_at > CAST(CAST(created_at AS DATE) + INTERVAL 4 DAY AS TIMESTAMP)").fetchall()[0][0]


def test_dedup_over_batches_and_restart(spark, sf001):
    base = tempfile.mkdtemp(prefix="graphloom-stream-")
    incoming = os.path.join(base, "incoming")
    parts = _deliver(spark, sf001, os.path.join(base, "staged"), 3)
    os.makedirs(incoming)
    out = os.path.join(base, "out")
    for p in parts:
        os.rename(p, os.path.join(incoming, os.path.basename(p)))
    first = spark_rows(stream_dedup(spark, _stream(spark, incoming), out))
    again = spark_rows(stream_dedup(spark, _stream(spark, incoming), out))
    expected = duckdb_rows(sf001, reference_sql()["follow_stream_dedup"])
    assert_same(first, expected, "dedup")
    assert_same(again, expected, "dedup after restart")


def test_line_ingest_drops_redelivered_lines(spark):
    base = tempfile.mkdtemp(prefix="graphloom-stream-")
    incoming = os.path.join(base, "incoming")
    # made-up delivery for the test: line 2 arrives twice, line 3 is malformed
    rows = [(1, "follows_a.tsv", "1\t2"), (2, "follows_a.tsv", "3\t4"), (3, "follows_a.tsv", "x")]
    spark.createDataFrame(rows, "line_id bigint, file string, line string").write.parquet(
        os.path.join(incoming, "a"))
    spark.createDataFrame([rows[1]], "line_id bigint, file string, line string").write.parquet(
        os.path.join(incoming, "b"))
    stream = (spark.readStream.schema("line_id bigint, file string, line string")
              .option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true")
              .parquet(incoming))
    out = os.path.join(base, "out")
    got = spark_rows(stream_edge_lines(spark, stream, out))
    assert sorted(got) == [(1, 1, 2), (2, 3, 4)]
    assert [r[0] for r in spark.read.parquet(f"{out}/malformed").select("line_id").collect()] == [3]


def _overlapping(spark, folder, target):
    """A table as a folder of four part files whose delivery times overlap."""
    rows = spark.read.parquet(f"{folder}/follow_edges.parquet")
    path = os.path.join(target, "follow_edges.parquet")
    rows.repartition(4).write.parquet(path)
    return path


def test_streams_lose_nothing_on_overlapping_files(spark, sf001):
    base = tempfile.mkdtemp(prefix="graphloom-stream-")
    _overlapping(spark, sf001, base)
    for query in (Q.follow_stream_dedup, Q.follow_stream_daily_counts):
        expected = duckdb_rows(sf001, reference_sql()[query.__name__])
        out = os.path.join(base, query.__name__)
        assert_same(spark_rows(query(spark, base)), expected, query.__name__)
        assert_same(spark_rows(query(spark, base, out_dir=out)), expected, query.__name__)
        assert_same(spark_rows(query(spark, base, out_dir=out)), expected, "after a restart")


def test_dedup_over_many_small_batches_in_any_order(spark, sf001):
    base = tempfile.mkdtemp(prefix="graphloom-stream-")
    path = _overlapping(spark, sf001, base)
    got = stream_dedup(spark, _stream(spark, path), os.path.join(base, "out"))
    assert_same(spark_rows(got), duckdb_rows(sf001, reference_sql()["follow_stream_dedup"]), "dedup")


def test_component_stream_takes_hours_split_over_batches(spark):
    base = tempfile.mkdtemp(prefix="graphloom-stream-")
    for i, pair in enumerate(((1, 2), (3, 4), (2, 3))):
        spark.createDataFrame([pair], "src bigint, dst bigint").selectExpr(
            "*", "TIMESTAMP_NTZ'2026-01-01 00:00:00' AS created_at", "TIMESTAMP_NTZ'2026-01-01 01:00:00' AS loaded_at"
        ).write.parquet(os.path.join(base, "in", str(i)))
    got = stream_components(spark, _stream(spark, os.path.join(base, "in")), os.path.join(base, "out"))
    assert sorted(spark_rows(got)) == [(i, 1) for i in (1, 2, 3, 4)]
