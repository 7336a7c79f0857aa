"""Concrete occurrences of small patterns in a labelled graph (subgraph matching).

Simulation (:mod:`graphloom.operators.patterns`) first removes vertices that can't take part.
The data edges that may stand for each pattern edge are then found once, and all patterns grow
together: every step binds one more pattern node along an edge to a bound one, and the node's
other edges test what is found.  Hot vertices are split as in :mod:`graphloom.operators.hubs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom import workspace
from graphloom.operators.hubs import hub_links
from graphloom.operators.patterns import MAX_BROADCAST_PATTERN_ROWS, pattern_matches

_EDGE = ["pattern_name", "p", "q"]


def binding_steps(nodes: list[int], edges: list[tuple[int, int]]) -> list[dict]:
    """In which order to bind a pattern's nodes.

    Each step has the new ``node``, the pattern edge ``(p, q)`` to a bound node that finds it, that
    node's place ``at`` among the bound ones, and the ``tests``: further edges as places.  A node
    that no edge ties to bound ones has no ``p``.
    """
    order, steps = [], []
    while len(order) < len(nodes):
        ties = lambda n: sum((p == n and q in order) or (q == n and p in order) for p, q in edges)
        new = max((n for n in nodes if n not in order), key=lambda n: (ties(n), sum(n in e for e in edges), -n))
        tied = [e for e in edges if new in e and (e[0] in order or e[1] in order)]
        order.append(new)
        inner = [e for e in edges if new in e and e[0] in order and e[1] in order and e not in tied[:1]]
        p, q = tied[0] if tied else (None, None)
        steps.append({
            "node": new, "p": p, "q": q, "at": None if p is None else order.index(q if p == new else p),
            "tests": [(a, b, order.index(a), order.index(b)) for a, b in inner]})
    return steps


def pattern_occurrences(
    spark: SparkSession, edges: DataFrame, labels: DataFrame, nodes: DataFrame, pedges: DataFrame,
) -> DataFrame:
    """``(pattern_name, vertices)``: every way to give each pattern node a vertex of its label,
    different nodes different ones, so that each pattern edge has a data edge.

    ``vertices`` are ordered by ``pattern_id``.  A pattern with an edge of a missing node has no
    occurrence.  The pattern tables are small: their number of rows is checked.
    """
    shapes = {}
    for table, key in ((nodes.select("pattern_name", "pattern_id"), "nodes"), (pedges, "edges")):
        rows = table.distinct().limit(MAX_BROADCAST_PATTERN_ROWS + 1).collect()
        if len(rows) > MAX_BROADCAST_PATTERN_ROWS:
            raise ValueError("too many pattern rows")
        for name, *row in map(tuple, rows):
            shapes.setdefault(name, {"nodes": [], "edges": []})[key].append(row[0] if key == "nodes" else tuple(row))
    steps = {
        name: binding_steps(sorted(s["nodes"]), sorted(s["edges"])) for name, s in shapes.items()
        if {n for e in s["edges"] for n in e} <= set(s["nodes"])}
    table = lambda rows, schema: F.broadcast(spark.createDataFrame(rows, schema))
    whole = table([(name,) for name in steps], "pattern_name string")

    matches = workspace.saved(pattern_matches(spark, edges, labels, nodes, pedges).join(whole, "pattern_name"), "candidates")
    of = lambda end, node: matches.select("pattern_name", F.col("id").alias(end), F.col("pattern_id").alias(node))
    asked = table([(n, p, q) for n, s in steps.items() for p, q in shapes[n]["edges"]], "pattern_name string, p long, q long")
    arcs = workspace.saved(
        edges.select("src", "dst").distinct().join(of("src", "p"), "src").join(asked, ["pattern_name", "p"])
        .join(of("dst", "q"), ["pattern_name", "dst", "q"]).select(*_EDGE, "src", "dst"), "pattern-arcs")
    # keyed by pattern edge, direction and the vertex that is bound already
    ends = lambda out, a, b: F.struct(F.lit(out).alias("out"), F.col(a).alias("bound"), F.col(b).alias("dst"))
    key = [*_EDGE, "out", "bound"]
    links = hub_links(spark, arcs.select(*_EDGE, F.explode(F.array(ends(True, "src", "dst"), ends(False, "dst", "src"))).alias("e"))
                      .select(*_EDGE, "e.*").withColumn("src", F.xxhash64(*key)))

    def tested(rows: DataFrame, step: int) -> DataFrame:
        """The rows whose newest vertex also has its other edges."""
        for i in range(max((len(s[step]["tests"]) for s in steps.values() if step < len(s)), default=0)):
            tests = table([(n, *s[step]["tests"][i]) for n, s in steps.items() if step < len(s) and i < len(s[step]["tests"])],
                          "pattern_name string, p long, q long, a int, b int")
            ends = rows.join(tests, "pattern_name").withColumns({"src": F.get("bound_to", F.col("a")), "dst": F.get("bound_to", F.col("b"))})
            rows = ends.join(arcs, [*_EDGE, "src", "dst"], "left_semi").select("pattern_name", "bound_to").unionByName(
                rows.join(tests, "pattern_name", "left_anti"))
        return rows

    growing = spark.createDataFrame([(n, []) for n in steps], "pattern_name string, bound_to array<long>")
    finished = []
    for step in range(max(map(len, steps.values()), default=0)):
        now = [(n, s[step]) for n, s in steps.items() if step < len(s)]
        tied = table([(n, s["p"], s["q"], s["at"], s["q"] == s["node"]) for n, s in now if s["p"] is not None],
                     "pattern_name string, p long, q long, at int, out boolean")
        bound = growing.join(tied, "pattern_name").withColumn("bound", F.get("bound_to", F.col("at")))
        probe = bound.select(F.xxhash64(*key).alias("src"), F.struct(*key).alias("asked"), "bound_to")
        found = links.join(probe).where(F.struct(*key) == F.col("asked")).select("pattern_name", "bound_to", F.col("dst").alias("id"))
        alone = table([(n, s["node"]) for n, s in now if s["p"] is None], "pattern_name string, pattern_id long")
        free = growing.join(matches.join(alone, ["pattern_name", "pattern_id"]), "pattern_name").select("pattern_name", "bound_to", "id")
        new = found.unionByName(free).where(~F.array_contains("bound_to", F.col("id"))).select(
            "pattern_name", F.array_append("bound_to", F.col("id")).alias("bound_to"))
        growing = workspace.saved(tested(new, step), "occurrences")
        # places of the bound vertices by rising node number
        done = table([
            (n, [[t["node"] for t in s].index(i) for i in sorted(t["node"] for t in s)])
            for n, s in steps.items() if len(s) == step + 1], "pattern_name string, places array<int>")
        finished.append(growing.join(done, "pattern_name").select(
            "pattern_name", F.transform("places", lambda i: F.get("bound_to", i)).alias("vertices")))
    links.unpersist()
    result = spark.createDataFrame([], "pattern_name string, vertices array<long>")
    for part in finished:
        result = result.unionByName(part)
    return result
