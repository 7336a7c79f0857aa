"""Line parsers, ingest jobs, writers and streams against plain-Python rules."""

from __future__ import annotations

import duckdb
import pytest

from graphloom.plans import queries as Q
from graphloom.sources import lines as L
from tests.compare import assert_same, spark_rows

SCALES = ["sf0.001", "sf0.01", "odd"]
I64 = (-(2**63), 2**63 - 1)


def to_int(text):
    body = text[1:] if text[:1] in "+-" else text
    if not body or not all(ch.isdecimal() for ch in body):
        return None
    value = int(text)
    return value if I64[0] <= value <= I64[1] else None


def blank(line):
    return line.strip() == ""


def edge_rule(line):
    if blank(line) or line.startswith("#"):
        return "skip"
    parts = line.split("\t")
    if len(parts) < 2:
        return None
    a, b = to_int(parts[0]), to_int(parts[1])
    return None if a is None or b is None else (a, b)


def arc_rule(line):
    if blank(line) or line.split(" ")[0] in ("c", "p"):
        return "skip"
    parts = line.split(" ")
    if parts[0] != "a" or len(parts) < 4:
        return None
    vals = [to_int(p) for p in parts[1:4]]
    return None if any(v is None for v in vals) else tuple(vals)


def node_rule(line):
    if blank(line):
        return "skip"
    v = to_int(line)
    return None if v is None else (v,)


def _lines(folder, prefix):
    return duckdb.sql(f"SELECT line_id, line FROM '{folder}/raw_lines.parquet' "
                      f"WHERE starts_with(file, '{prefix}')").fetchall()


def _expected(folder, prefix, rule):
    good, bad = [], []
    for line_id, line in _lines(folder, prefix):
        r = rule(line)
        if r is None:
            bad.append(line_id)
        elif r != "skip":
            good.append((line_id, *r))
    return good, bad


CASES = [
    ("follows_", edge_rule, Q.read_edge_list, Q.follow_lines_ingest_job, L.parse_edge_lines),
    ("labels_", edge_rule, Q.read_vertex_labels, Q.label_lines_ingest_job, L.parse_label_lines),
    ("road_", arc_rule, Q.read_weighted_arcs, Q.road_lines_ingest_job, L.parse_arc_lines),
    ("nodes_", node_rule, Q.read_vertex_list, Q.node_lines_ingest_job, L.parse_node_lines),
]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("case", CASES, ids=[c[0] for c in CASES])
def test_parsers_follow_line_rules(spark, scale, case):
    from tests.conftest import data_dir

    folder = data_dir(scale)
    prefix, rule, reader, job, parser = case
    good, bad = _expected(folder, prefix, rule)
    assert_same(spark_rows(reader(spark, folder)), [g[1:] for g in good], prefix)
    assert_same(spark_rows(job(spark, folder)), good, prefix)
    from graphloom.sources.tables import raw_lines

    _, malformed = parser(raw_lines(spark, folder, prefix))
    assert sorted(r[0] for r in malformed.select("line_id").collect()) == sorted(bad)


def test_odd_lines_are_read_by_value(spark):
    # made-up lines for the test: other scripts' digits, signs, blanks, extras
    rows = [(1, "f", "١٢\t+7"), (2, "f", "  "), (3, "f", "# note"),
            (4, "f", "5\t6\textra"), (5, "f", "5 6"), (6, "f", "9223372036854775808\t1"),
            (7, "f", "-3\t4\r"), (8, "f", "3.5\t1"), (9, "f", "\t1")]
    df = spark.createDataFrame(rows, "line_id bigint, file string, line string")
    parsed, bad = L.parse_edge_lines(df)
    assert sorted(spark_rows(parsed)) == [(1, 12, 7), (4, 5, 6)]
    assert sorted(r[0] for r in bad.collect()) == [5, 6, 7, 8, 9]


def test_arc_lines(spark):
    # made-up DIMACS lines for the test
    rows = [(1, "r", "c comment"), (2, "r", "p sp 3 2"), (3, "r", "a 1 2 -4"),
            (4, "r", "a 1 2"), (5, "r", "a\t1\t2\t3"), (6, "r", "e 1 2 3"),
            (7, "r", "a 1  2 3"), (8, "r", "a 1 2 3 9")]
    df = spark.createDataFrame(rows, "line_id bigint, file string, line string")
    parsed, bad = L.parse_arc_lines(df)
    assert sorted(spark_rows(parsed)) == [(3, 1, 2, -4), (8, 1, 2, 3)]
    assert sorted(r[0] for r in bad.collect()) == [4, 5, 6, 7]


@pytest.mark.parametrize("name", ["follow_lines_stream_ingest", "road_lines_stream_ingest"])
def test_stream_ingest_equals_batch(spark, sf001, name):
    batch = {"follow_lines_stream_ingest": Q.follow_lines_ingest_job,
             "road_lines_stream_ingest": Q.road_lines_ingest_job}[name]
    assert_same(spark_rows(getattr(Q, name)(spark, sf001)), spark_rows(batch(spark, sf001)), name)
