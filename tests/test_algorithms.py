"""Iterative algorithms against plain-Python statements and small graphs."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from graphloom.operators import components as cc
from graphloom.operators import graph, patterns
from graphloom.operators.pagerank import pagerank
from graphloom.operators.rounds import RoundState
from graphloom.plans import queries as Q
from tests import brute
from tests.compare import assert_same, spark_rows

SCALES = ["sf0.001", "sf0.01", "odd"]


def _edges(folder):
    return duckdb.sql(f"SELECT src, dst FROM '{folder}/follow_edges.parquet'").fetchall()


def _df(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


# -- small graphs with known answers ------------------------------------------

TINY = [(1, 2), (1, 2), (1, 3), (2, 3), (4, 3), (5, 5), (7, 6)]


def test_tiny_components(spark):
    out = cc.connected_components(spark, _df(spark, TINY, "src bigint, dst bigint"))
    assert dict(spark_rows(out)) == {1: 1, 2: 1, 3: 1, 4: 1, 5: 5, 6: 6, 7: 6}


def test_edges_of_a_giant_component_are_not_gathered(spark, monkeypatch):
    joined, join = [], cc._with_least
    monkeypatch.setattr(cc, "_with_least", lambda e, m, key, hot, how: joined.append((key, hot)) or join(e, m, key, hot, how))
    edges = [(i, 0) for i in range(1, 200)] + [(i, i + 1) for i in range(1000, 1020)] + [(1005, 7)]
    found = cc.connected_components(spark, _df(spark, edges, "src bigint, dst bigint"))
    assert {r["component"] for r in found.collect()} == {0} and found.count() == 221
    assert ("lo", [0]) in joined


def test_tiny_pagerank(spark):
    e = _df(spark, TINY, "src bigint, dst bigint")
    ranks = dict(spark_rows(pagerank(spark, e)))
    expected = {1: 0.15, 2: 0.235, 3: 0.51975, 4: 0.15, 5: 0.946354, 6: 0.2775, 7: 0.15}
    assert {k: round(v, 6) for k, v in ranks.items()} == expected
    norm = dict(spark_rows(pagerank(spark, e, normalize=True)))
    assert round(norm[5], 6) == 2.727689 and round(norm[1], 6) == 0.432347


def _hub_graph():
    # vertex 0 holds most edges (with repeats), so it is split over several salts
    edges = [(0, d) for d in range(1, 120)] + [(0, 5)] * 30 + [(0, 0)] * 3
    edges += [(d, d + 1) for d in range(1, 119, 3)] + [(200, 0), (201, 200), (7, 201)]
    return edges


def test_hub_is_split_over_salts(spark):
    from graphloom.operators.hubs import hub_links

    distinct = sorted(set(_hub_graph()))
    e = _df(spark, distinct, "src bigint, dst bigint")
    hubs = hub_links(spark, e, n_parts=8)
    share = -(-len(distinct) // 8)
    fan = sum(1 for s, _ in distinct if s == 0)
    assert spark_rows(hubs.hot) == [(0, -(-fan // share))]
    salts = {r[0] for r in spark_rows(hubs.links.where("src = 0").select("salt"))}
    assert salts == set(range(-(-fan // share)))
    assert set(spark_rows(hubs.links.where("src <> 0").select("salt").distinct())) == {(0,)}
    joined = hubs.join(_df(spark, [(0, 1.0), (7, 2.0)], "src bigint, x double"))
    assert sorted(spark_rows(joined.select("src", "dst"))) == [
        ed for ed in distinct if ed[0] in (0, 7)]
    hubs.unpersist()


def test_links_without_hubs_stay_in_place(spark):
    from graphloom.operators.hubs import hub_links

    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        hubs = hub_links(spark, _df(spark, [(i, (i + 1) % 50) for i in range(50)], "src bigint, dst bigint"))
        joined = hubs.join(_df(spark, [(3, 1.0), (7, 2.0)], "src bigint, x double"))
        assert sorted(spark_rows(joined.select("src", "dst", "x"))) == [(3, 4, 1.0), (7, 8, 2.0)]
        joined.collect()
        plan = joined._jdf.queryExecution().executedPlan().toString()
        above = plan[plan.index("SortMergeJoin"):plan.index("InMemoryTableScan")]
        assert "Exchange" not in above and "Sort [" not in above
        hubs.unpersist()
    finally:
        spark.conf.set(key, before)


def test_keyed_rounds_stay_in_place(spark, tmp_path):
    rounds = RoundState(spark, "ranks", str(tmp_path), key="id")
    state, seen = rounds.commit(0, spark.range(100), {"n": F.count("id")})
    state, _ = rounds.commit(1, state.where("id < 50"))
    assert seen == {"n": 100} and {r["id"] for r in state.collect()} == set(range(50))
    sums = state.groupBy("id").count()
    assert "Exchange" not in sums._jdf.queryExecution().executedPlan().toString()
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("graphloom")]
    assert rounds.latest()[1].count() == 50
    rounds.commit(2, state.where("id < 0"))
    assert rounds.latest()[1].columns == ["id"] and rounds.latest()[1].isEmpty()


PATTERN8 = [(1, 2), (1, 3), (2, 4), (2, 8), (3, 4), (3, 7), (4, 1), (4, 8), (5, 3), (5, 6),
            (5, 8), (6, 2), (6, 7), (7, 4), (8, 4)]


def _pattern(spark, pedges, n):
    nodes = _df(spark, [("p", i, i) for i in range(1, n + 1)],
                "pattern_name string, pattern_id bigint, label bigint")
    pe = _df(spark, [("p", a, b) for a, b in pedges],
             "pattern_name string, pattern_src bigint, pattern_dst bigint")
    return nodes, pe


def test_cascade_reaches_fixpoint(spark):
    data = PATTERN8 + [(a + 100, b + 100) for a, b in PATTERN8 if (a, b) != (4, 1)]
    e = _df(spark, data, "src bigint, dst bigint")
    labels = graph.label_by_modulo(graph.vertices_from_edges(e), 100)
    nodes, pe = _pattern(spark, PATTERN8, 8)
    cand = patterns.candidates(e, labels, nodes, pe)
    assert cand.count() == 16
    assert patterns.refine(e, pe, cand).count() == 15
    m = patterns.pattern_matches(spark, e, labels, nodes, pe)
    assert sorted((p, v) for _, p, v in spark_rows(m)) == [(i, i) for i in range(1, 9)]
    assert patterns.violations(e, pe, m).count() == 0


def test_partial_pattern_keeps_sinks(spark):
    p6 = [(1, 2), (1, 3), (2, 4), (2, 5), (3, 6), (4, 3), (5, 6)]
    e = _df(spark, [(1, 3), (3, 6)], "src bigint, dst bigint")
    labels = graph.label_by_modulo(graph.vertices_from_edges(e), 100)
    nodes, pe = _pattern(spark, p6, 6)
    m = patterns.pattern_matches(spark, e, labels, nodes, pe)
    assert sorted((p, v) for _, p, v in spark_rows(m)) == [(3, 3), (6, 6)]


def test_empty_graph(spark):
    e = _df(spark, [], "src bigint, dst bigint")
    assert cc.connected_components(spark, e).count() == 0
    assert pagerank(spark, e).count() == 0


# -- the delivered tables against plain-Python statements ----------------------


@pytest.mark.parametrize("scale", SCALES)
def test_components_match_union_find(spark, scale):
    from tests.conftest import data_dir

    folder = data_dir(scale)
    expected = brute.components(_edges(folder))
    assert_same(spark_rows(Q.connected_components(spark, folder)), list(expected.items()))
    sizes = {}
    for c in expected.values():
        sizes[c] = sizes.get(c, 0) + 1
    assert_same(spark_rows(Q.component_sizes(spark, folder)), list(sizes.items()))


@pytest.mark.parametrize("scale", SCALES)
def test_pagerank_matches_recurrence(spark, scale):
    from tests.conftest import data_dir

    folder = data_dir(scale)
    expected = brute.pagerank(_edges(folder))
    actual = dict(spark_rows(Q.pagerank(spark, folder)))
    assert actual.keys() == expected.keys()
    assert max(abs(actual[k] - expected[k]) for k in expected) < 1e-9
    assert min(actual.values()) >= 0.15 - 1e-12
    top = spark_rows(Q.pagerank_top_accounts(spark, folder))
    want = sorted(expected.items(), key=lambda kv: (-kv[1], kv[0]))[:100]
    assert [r[1] for r in top] == [k for k, _ in want]
    assert [r[0] for r in top] == list(range(1, len(want) + 1))


@pytest.mark.parametrize("scale", SCALES)
def test_pattern_matches_match_fixpoint(spark, scale):
    from tests.conftest import data_dir

    folder = data_dir(scale)
    e = _edges(folder)
    labels = {v: (abs(v) % 100) * (1 if v >= 0 else -1) for ed in e for v in ed}
    nodes = duckdb.sql(f"SELECT DISTINCT pattern_name, pattern_id, label FROM "
                       f"'{folder}/pattern_nodes.parquet'").fetchall()
    pedges = duckdb.sql(f"SELECT pattern_name, pattern_src, pattern_dst FROM "
                        f"'{folder}/pattern_edges.parquet'").fetchall()
    expected = brute.simulation(e, labels, nodes, pedges)
    assert_same(spark_rows(Q.pattern_matches(spark, folder)), list(expected))
    counts = {}
    for n, p, _ in expected:
        counts[(n, p)] = counts.get((n, p), 0) + 1
    want = [(n, p, counts.get((n, p), 0)) for n, p, _ in nodes]
    assert_same(spark_rows(Q.pattern_match_counts(spark, folder)), want)
    sets = spark_rows(Q.graph_simulation(spark, folder))
    names = {n for n, _, _ in nodes}
    assert len(sets) == len(names) * len(labels)
    got = {(n, v, p) for n, v, ps in sets for p in ps}
    assert got == {(n, v, p) for n, p, v in expected}
