"""Queries built on the algorithms, checked against plain-Python versions."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import duckdb
import pytest

from graphloom.operators import follows
from graphloom.plans import queries as Q
from tests import brute
from tests.compare import assert_same, spark_rows

SCALES = ["sf0.01", "odd"]


def _sql(q):
    return duckdb.sql(q).fetchall()


def _edges(folder):
    return _sql(f"SELECT src, dst FROM '{folder}/follow_edges.parquet'")


def _resolved(folder, ids):
    rows = _sql(f"SELECT id, label FROM '{folder}/vertex_labels.parquet'")
    labs = defaultdict(set)
    for i, l in rows:
        if l is not None:
            labs[i].add(l)
    return {v: (next(iter(labs[v])) if len(labs[v]) == 1 else None) for v in ids}


@pytest.mark.parametrize("scale", SCALES)
def test_pagerank_views(spark, scale):
    from tests.conftest import data_dir

    folder = data_dir(scale)
    e = _edges(folder)
    ranks = brute.pagerank(e)
    n, total = len(ranks), sum(ranks.values())
    norm = dict(spark_rows(Q.pagerank_normalized(spark, folder)))
    assert max(abs(norm[k] - ranks[k] * n / total) for k in ranks) < 1e-9
    labels = _resolved(folder, ranks)
    groups = defaultdict(list)
    for v, r in ranks.items():
        groups[labels[v]].append(r)
    got = {r[0]: r[1:] for r in spark_rows(Q.pagerank_by_label(spark, folder))}
    assert set(got) == set(groups)
    for lab, rs in groups.items():
        cnt, s, mean = got[lab]
        assert cnt == len(rs) and math.isclose(s, sum(rs), rel_tol=1e-9)
        assert math.isclose(mean, sum(rs) / len(rs), rel_tol=1e-9)


@pytest.mark.parametrize("scale", SCALES)
def test_approximate_followers_and_quantiles(spark, scale):
    from tests.conftest import data_dir

    folder = data_dir(scale)
    e = _edges(folder)
    exact = defaultdict(set)
    for s, d in e:
        exact[d].add(s)
    approx = dict(spark_rows(Q.approx_distinct_followers(spark, folder)))
    assert set(approx) == set(exact)
    errs = [abs(approx[k] - len(v)) / len(v) for k, v in exact.items()]
    assert max(errs) <= 0.20 and sum(x <= 0.05 for x in errs) >= 0.95 * len(errs)
    indeg = Counter(d for _, d in e)
    verts = {x for ed in e for x in ed}
    degs = sorted(indeg.get(v, 0) for v in verts)
    n = len(degs)
    for q, v in spark_rows(Q.approx_in_degree_quantiles(spark, folder)):
        below = sum(x < v for x in degs) / n
        at_most = sum(x <= v for x in degs) / n
        assert below <= q + 0.01 and at_most >= q - 0.01


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_jobs_from_text_lines(spark, scale):
    from tests.conftest import data_dir
    from tests.test_parsers import _expected, arc_rule, edge_rule, node_rule

    folder = data_dir(scale)
    good, _ = _expected(folder, "follows_", edge_rule)
    e = [(s, d) for _, s, d in good]
    assert_same(spark_rows(Q.follower_components_job(spark, folder)),
                list(brute.components(e).items()))
    ranks = brute.pagerank(e)
    got = dict(spark_rows(Q.follower_pagerank_job(spark, folder)))
    assert max(abs(got[k] - ranks[k]) for k in ranks) < 1e-9 and got.keys() == ranks.keys()
    arcs, _ = _expected(folder, "road_", arc_rule)
    ids, _ = _expected(folder, "nodes_", node_rule)
    kept = [(s, d, w) for _, s, d, w in arcs if w >= 0]
    verts = {i for _, i in ids} | {s for s, _, _ in kept} | {d for _, d, _ in kept}
    assert_same(spark_rows(Q.road_distance_job(spark, folder)),
                list(brute.dijkstra(kept, verts, 1).items()))
    labels = {v: (abs(v) % 100) * (1 if v >= 0 else -1) for ed in e for v in ed}
    nodes = _sql(f"SELECT DISTINCT pattern_name, pattern_id, label FROM '{folder}/pattern_nodes.parquet'")
    pedges = _sql(f"SELECT pattern_name, pattern_src, pattern_dst FROM '{folder}/pattern_edges.parquet'")
    assert_same(spark_rows(Q.follower_pattern_match_job(spark, folder)),
                list(brute.simulation(e, labels, nodes, pedges)))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_labelled_and_filtered_matches(spark, scale):
    from tests.conftest import data_dir

    folder = data_dir(scale)
    e = _edges(folder)
    verts = {x for ed in e for x in ed}
    res = _resolved(folder, verts)
    labels = {v: l for v, l in res.items() if l is not None}
    nodes = _sql(f"SELECT DISTINCT pattern_name, pattern_id, label FROM '{folder}/pattern_nodes.parquet'")
    pedges = _sql(f"SELECT pattern_name, pattern_src, pattern_dst FROM '{folder}/pattern_edges.parquet'")
    assert_same(spark_rows(Q.labelled_pattern_matches(spark, folder)),
                list(brute.simulation(e, labels, nodes, pedges)))
    kept = {v: l for v, l in labels.items() if l <= 8}
    sub = [(s, d) for s, d in e if s in kept and d in kept]
    assert_same(spark_rows(Q.filtered_pattern_matches(spark, folder)),
                list(brute.simulation(sub, kept, nodes, pedges)))


def test_estimates_of_small_accounts_are_exact(spark):
    edges = spark.range(300).selectExpr("id AS dst", "explode(sequence(0, id * 4)) AS src")
    got = dict(spark_rows(follows.approx_distinct_followers(edges)))
    assert {k: round(v) for k, v in got.items()} == {i: 4 * i + 1 for i in range(300)}


def test_daily_counts_take_every_row_once(spark):
    rows = spark.sql("""SELECT * FROM VALUES (1L, 2L, TIMESTAMP'2026-01-01 10:00:00'), (1L, 2L, TIMESTAMP'2026-01-01 11:00:00'),
        (1L, 3L, TIMESTAMP'2026-01-01 10:00:00'), (2L, 3L, TIMESTAMP'2026-01-02 10:00:00'), (2L, 3L, NULL)
        AS t(src, dst, created_at)""")
    days = follows.daily_new_follows(rows)
    assert sorted(r[1:] for r in spark_rows(days)) == [(1, 1, 1), (3, 2, 1)]
    assert "Expand" not in days._jdf.queryExecution().executedPlan().toString()
