"""Helpers to compare Spark results with reference rows as multisets."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["follow_edges", "vertex_labels", "road_nodes", "road_arcs", "raw_lines",
          "pattern_nodes", "pattern_edges"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v + 1e-10, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def normalize(rows) -> list:
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0)
                                          for x in r))


def duckdb_rows(folder: str, sql: str) -> list:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


def spark_rows(df) -> list:
    return [tuple(r) for r in df.collect()]


def assert_same(actual, expected, what: str = "") -> None:
    a, e = normalize(actual), normalize(expected)
    if a != e:
        sa, se = set(a), set(e)
        raise AssertionError(
            f"{what}: {len(a)} rows vs {len(e)} expected; "
            f"extra {sorted(sa - se, key=str)[:5]} missing {sorted(se - sa, key=str)[:5]}")
