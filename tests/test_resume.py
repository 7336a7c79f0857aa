"""Stopped runs resume from saved rounds and give the same answer."""

from __future__ import annotations

import os
import tempfile

import pytest

from graphloom.operators import components as cc
from graphloom.operators import graph, patterns
from graphloom.operators.pagerank import pagerank
from graphloom.operators.rounds import RoundLimitReached
from graphloom.plans import queries as Q
from graphloom.sources import tables as T
from tests.compare import assert_same, spark_rows


def _state_dir():
    return os.path.join(tempfile.mkdtemp(prefix="graphloom-resume-"), "state")


def _stop_then_resume(run):
    state = _state_dir()
    with pytest.raises(RoundLimitReached):
        run(state, 2)
    return run(state, None)


def test_pagerank_resumes(spark, sf001):
    e = T.follow_edges(spark, sf001)
    resumed = _stop_then_resume(lambda d, m: pagerank(spark, e, state_dir=d, max_rounds=m))
    assert_same(spark_rows(resumed), spark_rows(pagerank(spark, e)))


def test_components_resume(spark, sf001):
    e = T.follow_edges(spark, sf001)
    resumed = _stop_then_resume(
        lambda d, m: cc.connected_components(spark, e, state_dir=d, max_rounds=m))
    assert_same(spark_rows(resumed), spark_rows(cc.connected_components(spark, e)))


def test_pattern_matches_resume(spark, sf01):
    e = T.follow_edges(spark, sf01)
    labels = graph.label_by_modulo(graph.vertices_from_edges(e), 100)
    nodes, pe = T.pattern_nodes(spark, sf01), T.pattern_edges(spark, sf01)
    resumed = _stop_then_resume(lambda d, m: patterns.pattern_matches(
        spark, e, labels, nodes, pe, state_dir=d, max_rounds=m))
    assert_same(spark_rows(resumed), spark_rows(Q.pattern_matches(spark, sf01)))


def test_job_rerun_reuses_state(spark, sf001):
    from graphloom.plans import jobs

    out = _state_dir()
    lines = T.raw_lines(spark, sf001, "follows_")
    first = spark_rows(jobs.follower_pagerank_job(spark, lines, out))
    again = spark_rows(jobs.follower_pagerank_job(spark, lines, out))
    assert_same(again, first)
    assert spark.read.parquet(f"{out}/counts").count() == 1


def test_incremental_components_equal_full(spark, sf001):
    from graphloom.streaming.components import hourly_components

    rows = T.follow_rows(spark, sf001)
    out = _state_dir()
    inc = hourly_components(spark, rows, out, hours_per_batch=24 * 21)
    assert_same(spark_rows(inc), spark_rows(Q.connected_components(spark, sf001)))
    # a rerun skips every applied hour and leaves the table as it is
    again = hourly_components(spark, rows, out, hours_per_batch=24 * 21)
    assert_same(spark_rows(again), spark_rows(inc))


def test_batch_compares_only_edges_between_components(spark, monkeypatch):
    from graphloom.streaming import components

    seen = []
    monkeypatch.setattr(components, "connected_components", lambda spark, edges: (
        seen.append(edges.count()), cc.connected_components(spark, edges))[1])
    table = spark.createDataFrame([(1, 1), (2, 1), (3, 1), (5, 5), (6, 5)], "id bigint, component bigint")
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 6), (2, 5), (8, 8)], "src bigint, dst bigint")
    got = components.changed_components(spark, table, edges)
    assert {tuple(r) for r in got.collect()} == {(5, 1), (6, 1), (8, 8)}
    assert seen == [1]


def test_upsert_reapply_changes_nothing(spark, sf001):
    from graphloom.streaming.upsert import upsert_hourly

    rows = T.follow_rows(spark, sf001)
    out = _state_dir()
    first = spark_rows(upsert_hourly(spark, rows, out, hours_per_batch=24 * 14))
    assert_same(spark_rows(upsert_hourly(spark, rows, out, hours_per_batch=24 * 14)), first)
    assert_same(first, spark_rows(Q.follow_edges_dedup(spark, sf001)))


def test_upsert_stopped_between_table_and_commit(spark, sf001, monkeypatch):
    from graphloom import workspace

    out, write = _state_dir(), workspace.write_marker
    monkeypatch.setattr(workspace, "write_marker", lambda *a: (_ for _ in ()).throw(KeyboardInterrupt()))
    with pytest.raises(KeyboardInterrupt):
        Q.follow_edges_upsert(spark, sf001, out_dir=out)
    monkeypatch.setattr(workspace, "write_marker", write)
    again = Q.follow_edges_upsert(spark, sf001, out_dir=out)
    assert_same(spark_rows(again), spark_rows(Q.follow_edges_dedup(spark, sf001)))


def test_changed_input_is_refused(spark):
    state = _state_dir()
    edges = spark.createDataFrame([(1, 2), (3, 4)], "src bigint, dst bigint")
    cc.connected_components(spark, edges, state_dir=state).count()
    with pytest.raises(ValueError, match="other input"):
        cc.connected_components(spark, edges.union(spark.createDataFrame([(2, 3)], edges.schema)), state_dir=state)


def test_text_files_job_equals_the_single_jobs(spark, tmp_path):
    from graphloom.plans import jobs

    # made-up follower files: a carriage return, a comment and a malformed line
    (tmp_path / "a.tsv").write_bytes(b"1\t2\r\n2\t1\n# x\nbad\n")
    (tmp_path / "b.tsv").write_bytes(b"5\t6\n")
    nodes = spark.createDataFrame([("p", 1, 1)], "pattern_name string, pattern_id bigint, label bigint")
    pedges = spark.createDataFrame([], "pattern_name string, pattern_src bigint, pattern_dst bigint")
    out = _state_dir()
    rows = {r["id"]: r for r in jobs.follower_text_files_job(spark, str(tmp_path), nodes, pedges, out).collect()}
    assert {i: (r["component"], r["patterns"]) for i, r in rows.items()} == {1: (1, ["p"]), 2: (1, []), 5: (5, []), 6: (5, [])}
    assert [r["line"] for r in spark.read.parquet(f"{out}/ingest/malformed").collect()] == ["bad"]


def test_upsert_rewrites_only_buckets_of_new_rows(spark, tmp_path):
    from graphloom.streaming.upsert import apply_batch, pair_table

    def rows(hour, *pairs):
        return spark.createDataFrame(pairs, "src bigint, dst bigint").selectExpr(
            "*", "CAST(NULL AS timestamp_ntz) AS created_at", f"TIMESTAMP_NTZ'2026-01-01 0{hour}:00:00' AS loaded_at")

    table = pair_table(spark, str(tmp_path))
    apply_batch(table, rows(1, *((i, i + 1) for i in range(200))))
    files = {p: p.stat().st_mtime_ns for p in tmp_path.glob("pairs/version=1/table/bucket=*")}
    apply_batch(table, rows(2, (5, 6), (5, 6)))
    apply_batch(table, rows(2, (7, 8)))  # this hour is applied already
    assert len(files) == 8 and len(list(tmp_path.glob("pairs/version=2/table/bucket=*"))) == 1
    assert {p: p.stat().st_mtime_ns for p in files} == files
    counts = {(r["src"], r["n_rows"]) for r in table.current().collect()}
    assert counts == {(i, 3 if i == 5 else 1) for i in range(200)}
    for hour in (3, 4):
        apply_batch(table, rows(hour, (5, 6)))
    assert len(list(tmp_path.glob("pairs/version=*/table/bucket=*"))) == 9  # one version back stays readable
    assert table.current().where("src = 5").first()["n_rows"] == 5


def test_upsert_adds_to_large_buckets(spark, tmp_path, monkeypatch):
    from graphloom.streaming.upsert import apply_batch, pair_table
    from graphloom.streaming.versions import BucketTable

    monkeypatch.setattr(BucketTable, "SMALL", 0)
    monkeypatch.setattr(BucketTable, "COMPACT_EVERY", 2)
    table = pair_table(spark, str(tmp_path))
    for hour, pairs in enumerate([[(i, i + 1) for i in range(200)], [(5, 6), (5, 6)], [(5, 6)]], 1):
        apply_batch(table, spark.createDataFrame(pairs, "src bigint, dst bigint").selectExpr(
            "*", f"TIMESTAMP_NTZ'2026-01-0{hour} 00:00:00' AS created_at", f"TIMESTAMP_NTZ'2026-01-0{hour} 01:00:00' AS loaded_at"))
        found = {r["src"]: (r["n_rows"], r["first_created_at"].day, r["last_created_at"].day) for r in table.current().collect()}
        assert table.current().count() == 200
        assert found == {i: ((1, 3, 4)[hour - 1], 1, hour) if i == 5 else (1, 1, 1) for i in range(200)}
    sizes = [spark.read.parquet(f"{tmp_path}/pairs/version={v}/table").count() for v in (1, 2, 3)]
    assert sizes[:2] == [200, 1] and sizes[2] > 1  # the batch alone, and then its whole bucket


def test_component_table_is_compacted(spark, tmp_path, monkeypatch):
    from graphloom.streaming.components import apply_edges, component_table
    from graphloom.streaming.versions import FallingTable

    monkeypatch.setattr(FallingTable, "COMPACT_EVERY", 2)
    table = component_table(spark, str(tmp_path))
    batches = [[(5, 6), (8, 9)], [(6, 7)], [(4, 5)], [(9, 4), (1, 1)]]
    for version, pairs in enumerate(batches, 1):
        apply_edges(spark, table, version, spark.createDataFrame(pairs, "src bigint, dst bigint").selectExpr(
            "*", f"TIMESTAMP_NTZ'2026-01-01 0{version}:00:00' AS loaded_at"))
    assert sorted(spark_rows(table.current())) == [(1, 1), *((i, 4) for i in range(4, 10))]
    sizes = [spark.read.parquet(f"{tmp_path}/components/version={v}/table").count() for v in range(1, 5)]
    assert sizes == [4, 1, 6, 3]  # changed rows, and the whole table in the third
