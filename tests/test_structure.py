"""Cycles, triangles, cores, recommendations, routes and occurrences against plain versions."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import defaultdict, deque

import pytest

from graphloom.operators import alike, arrivals, cycles, graph, occurrences, patterns
from tests.brute import simulation

EDGES = "src bigint, dst bigint"


def _graph(seed, n=40, m=110, hub=True):
    """Made-up edges with repeats, self-loops, negative ids and a hub."""
    rng = random.Random(seed)
    edges = [(rng.randrange(-5, n), rng.randrange(-5, n)) for _ in range(m)]
    if hub:
        edges += [(i, 0) for i in range(1, n, 2)] + [(0, i) for i in range(3, n, 5)]
    return edges + edges[:7]


def _rows(df):
    return {tuple(r) for r in df.collect()}


def _reached(edges):
    after = defaultdict(set)
    for s, d in edges:
        after[s].add(d)
    found = {}
    for v in {x for e in edges for x in e}:
        hops, queue = {v: 0}, deque([v])
        while queue:
            u = queue.popleft()
            for w in after[u] - hops.keys():
                hops[w] = hops[u] + 1
                queue.append(w)
        found[v] = hops
    return found


def _strong(edges):
    reached = _reached(edges)
    return {(v, min(w for w in r if v in reached[w])) for v, r in reached.items()}


def test_strong_components(spark):
    edges = _graph(1, m=50) + [(i, i + 1) for i in range(1000, 1300)] + [(1300, 1000)]  # a long cycle
    edges += [(i, i + 1) for i in range(2000, 2060)]  # and a path, which has none
    expected = _strong(edges)
    assert _rows(cycles.strongly_connected_components(spark, spark.createDataFrame(edges, EDGES))) == expected
    backward = [(d, s) for s, d in edges]
    assert _rows(cycles.strongly_connected_components(spark, spark.createDataFrame(backward, EDGES))) == expected


def _plain_routes(arcs, vertices):
    best = {1: (0, 0)} if 1 in vertices else {}
    for _ in vertices:
        for s, d, w in arcs:
            if s in best:
                new = (best[s][0] + w, best[s][1] + 1)
                best[d] = min(best.get(d, new), new)
    return {(v, *label, min((s for s, d, w in arcs if d == v and s != v and s in best
                             and (best[s][0] + w, best[s][1] + 1) == label), default=None)) for v, label in best.items()}


def test_routes_job_counts_what_it_leaves_out(spark, tmp_path):
    from graphloom.plans import jobs

    # made-up road files: no weight, a negative one, and a comment
    (tmp_path / "arcs").write_text("c roads\na 1 2 5\na 2 3 0\na 3 4\na 1 5 -1\n")
    (tmp_path / "nodes").write_text("1\nx\n")
    out = str(tmp_path / "out")
    routes = jobs.road_routes_job(spark, str(tmp_path / "arcs"), str(tmp_path / "nodes"), out)
    assert {(r["id"], r["distance"], r["previous"]) for r in routes.collect()} == {(1, 0, None), (2, 5, 1), (3, 5, 2)}
    assert _rows(spark.read.parquet(f"{out}/left_out")) == {("too_few_fields", 1), ("bad_value", 1), ("negative_weight", 1)}
    (tmp_path / "nodes").write_text("1\n2\n")
    with pytest.raises(ValueError, match="other input"):
        jobs.road_routes_job(spark, str(tmp_path / "arcs"), str(tmp_path / "nodes"), out)
    assert spark.read.parquet(f"{out}/ingest_nodes/malformed").count() == 1


NODES = [("cycle", 1, 0), ("cycle", 2, 1), ("cycle", 3, 2), ("twins", 1, 1), ("twins", 2, 0), ("twins", 3, 0), ("loop", 1, 0),
         ("apart", 1, 2), ("apart", 2, 2), ("missing", 1, 0), ("dense", 1, 0), ("dense", 2, 1), ("dense", 3, 0), ("dense", 4, 1)]
NEEDS = [("cycle", 1, 2), ("cycle", 2, 3), ("cycle", 3, 1), ("twins", 1, 2), ("twins", 1, 3), ("loop", 1, 1), ("missing", 1, 7),
         ("dense", 1, 2), ("dense", 2, 3), ("dense", 3, 4), ("dense", 1, 4), ("dense", 2, 1)]


@pytest.fixture()
def patterned(spark):
    edges = _graph(7, n=24, m=90) + [(3, 4), (4, 6), (6, 7), (3, 7), (4, 3)]
    labels = {v: abs(v) % 3 for e in edges for v in e}
    tables = (
        spark.createDataFrame(edges, EDGES), spark.createDataFrame(list(labels.items()), "id bigint, label bigint"),
        spark.createDataFrame(NODES, "pattern_name string, pattern_id bigint, label bigint"),
        spark.createDataFrame(NEEDS, "pattern_name string, pattern_src bigint, pattern_dst bigint"))
    return edges, labels, tables


def test_occurrences(spark, patterned):
    edges, labels, tables = patterned
    linked, expected = set(edges), set()
    for name in {n for n, _, _ in NODES} - {"missing"}:
        wanted = [label for n, _, label in NODES if n == name]
        for chosen in itertools.permutations(labels, len(wanted)) if len(wanted) < 4 else _dense(labels, linked):
            if [labels[v] for v in chosen] == wanted and all(
                    (chosen[p - 1], chosen[q - 1]) in linked for n, p, q in NEEDS if n == name):
                expected.add((name, chosen))
    got = occurrences.pattern_occurrences(spark, *tables).collect()
    assert {(r["pattern_name"], tuple(r["vertices"])) for r in got} == expected
    assert len(got) == len(expected) and {n for n, _ in expected} >= {"cycle", "twins", "apart", "dense"}


def _dense(labels, linked):
    return ((a, b, c, d) for a, b in linked for c, d in linked if len({a, b, c, d}) == 4)


def test_matches_and_their_state(spark, patterned):
    edges, labels, tables = patterned
    assert _rows(patterns.pattern_matches(spark, *tables)) == simulation(edges, labels, NODES, NEEDS)
    once = {(n, i, v) for n, i, v in _rows(patterns.refine(tables[0], tables[3], patterns.candidates(*tables)))}
    state = patterns.match_state(spark, *tables).collect()
    assert len(state) == len(labels) * 6
    assert {(r["pattern_name"], i, r["id"]) for r in state for i in r["matches"] if i not in r["deletions"]} == once
    counts = {(r["pattern_name"], r["id"], r["pattern_id"]): r["support"]
              for r in patterns.successor_support(tables[0], patterns.candidates(*tables)).collect()}
    for r in state:
        ids = sorted(i for n, i, _ in NODES if n == r["pattern_name"])
        assert r["support"] == [counts.get((r["pattern_name"], r["id"], i), 0) for i in ids]


def test_matching_keeps_only_what_is_left(spark, tmp_path):
    # each round removes the last vertex of the chain, and none of them has a match in the end
    edges = spark.createDataFrame([(i, i + 1) for i in range(5)] + [(9, 9)], "src bigint, dst bigint")
    labels = spark.createDataFrame([(i, 1) for i in [*range(6), 9]], "id bigint, label bigint")
    nodes = spark.createDataFrame([("loop", 1, 1)], "pattern_name string, pattern_id bigint, label bigint")
    needs = spark.createDataFrame([("loop", 1, 1)], "pattern_name string, pattern_src bigint, pattern_dst bigint")
    assert _rows(patterns.pattern_matches(spark, edges, labels, nodes, needs, str(tmp_path / "rounds"))) == {("loop", 1, 9)}
    saved = sorted((tmp_path / "rounds").glob("round-*"))
    assert len(saved) == 2 and spark.read.parquet(str(saved[-1])).where("size(nodes) > 0").count() == 1


def test_match_state_updates_one_row_per_vertex(spark, patterned, monkeypatch):
    seen = []
    monkeypatch.setattr(patterns, "join_vertices", lambda vertices, *a, **k: (
        seen.append(vertices.count()), graph.join_vertices(vertices, *a, **k))[1])
    _, labels, tables = patterned
    patterns.match_state(spark, *tables)
    assert seen == [len(labels)]


def test_updates_see_old_and_new_values(spark):
    vertices = spark.createDataFrame([(1, 5, 1), (2, 6, 1)], "id bigint, a bigint, b bigint")
    table = spark.createDataFrame([(1, 10), (3, 0)], "id bigint, a bigint")
    from pyspark.sql import functions as F

    got = graph.join_vertices(vertices, table, {"a": F.col("old.a") + F.col("new.a"), "b": F.col("old.a")})
    assert _rows(got) == {(1, 15, 5), (2, 6, 1)}


@pytest.mark.parametrize("similarity", [0.5, 0.7])
def test_coordinated_accounts(spark, similarity):
    rng = random.Random(12)
    edges = _graph(9, n=80, m=400)
    for a in range(100, 130):  # made-up accounts run together: copies of a few lists, some changed
        shared = random.Random(a % 4).sample(range(80), 4 + 3 * (a % 4))
        edges += [(a, c if rng.random() < 0.8 else rng.randrange(80)) for c in shared]
    follows = defaultdict(set)
    for s, d in edges:
        if s != d:
            follows[s].add(d)
    expected = {}
    for a, b in itertools.combinations(sorted(follows), 2):
        common, either = len(follows[a] & follows[b]), len(follows[a] | follows[b])
        if common >= 5 and common / either >= similarity:
            expected[a, b] = (common, common / either)
    got = alike.coordinated_accounts(spark, spark.createDataFrame(edges, EDGES), similarity=similarity).collect()
    assert {(r["a"], r["b"]): (r["n_common"], r["similarity"]) for r in got} == expected
    assert len(got) == len(expected) > 10


def test_first_matches(spark, patterned, tmp_path):
    edges, labels, tables = patterned
    start, rng = dt.datetime(2026, 1, 1), random.Random(13)
    rows = [(s, d, start + dt.timedelta(hours=rng.randrange(30))) for s, d in edges * 2]
    expected = {}
    for hour in range(30):
        now = [(s, d) for s, d, t in rows if t <= start + dt.timedelta(hours=hour)]
        there = {v for e in now for v in e}
        for match in simulation(now, {v: labels[v] for v in there}, NODES, NEEDS):
            expected.setdefault(match, start + dt.timedelta(hours=hour))
    delivered = spark.createDataFrame(rows, EDGES + ", loaded_at timestamp_ntz")
    for _ in range(2):  # the second run goes on from the first one's folder
        got = arrivals.first_matches(spark, delivered, *tables[1:], state_dir=str(tmp_path / "state"))
        assert {tuple(r)[:3]: r["first_matched_at"] for r in got.collect()} == expected


def test_edges_to_a_popular_account_are_not_gathered(spark):
    edges = [(i, 0) for i in range(1, 400)] + [(i, i + 1) for i in range(1, 40)] + [(5, 0)]
    matches = spark.createDataFrame([("p", 1, 0), ("q", 2, 0), ("p", 3, 7)], "pattern_name string, pattern_id bigint, id bigint")
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        support = patterns.successor_support(spark.createDataFrame(edges, EDGES), matches)
        assert _rows(support) == {(n, i, p, 1 + (i == 5)) for n, p in (("p", 1), ("q", 2)) for i in range(1, 400)} | {("p", 6, 3, 1)}
        assert "BroadcastHashJoin" in support._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(key, before)
