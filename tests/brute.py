"""Plain-Python statements of the algorithms, for checking the Spark jobs."""

from __future__ import annotations

import heapq
from collections import defaultdict


def components(edges, vertices=None):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, d in edges:
        a, b = find(s), find(d)
        if a != b:
            parent[max(a, b)] = min(a, b)
    ids = set(vertices or []) | {x for e in edges for x in e}
    root_min = defaultdict(lambda: None)
    for v in ids:
        r = find(v)
        root_min[r] = v if root_min[r] is None else min(root_min[r], v)
    return {v: root_min[find(v)] for v in ids}


def pagerank(edges, tol=0.01, reset=0.15):
    out = defaultdict(list)
    ids = set()
    for s, d in edges:
        out[s].append(d)
        ids.update((s, d))
    rank = {v: reset for v in ids}
    delta = {v: reset for v in ids}
    while True:
        recv = defaultdict(float)
        sent = False
        for v in ids:
            if delta[v] > tol and out[v]:
                share = delta[v] / len(out[v])
                for w in out[v]:
                    recv[w] += share
                sent = True
        if not sent:
            return rank
        delta = {v: (1 - reset) * recv.get(v, 0.0) for v in ids}
        for v in ids:
            rank[v] += delta[v]


def dijkstra(arcs, vertices, source):
    adj = defaultdict(list)
    for s, d, w in arcs:
        adj[s].append((d, w))
    dist = {}
    if source not in vertices:
        return {v: None for v in vertices}
    pq = [(0, source)]
    while pq:
        d, u = heapq.heappop(pq)
        if u in dist:
            continue
        dist[u] = d
        for v, w in adj[u]:
            if v not in dist:
                heapq.heappush(pq, (d + w, v))
    return {v: dist.get(v) for v in vertices}


def simulation(edges, labels, nodes, pedges):
    """Largest simulation per pattern: set of (pattern_name, pattern_id, id)."""
    succ = defaultdict(set)
    for s, d in edges:
        succ[s].add(d)
    result = set()
    for name in {n for n, _, _ in nodes}:
        pn = {(p, l) for n, p, l in nodes if n == name}
        pe = defaultdict(set)
        for n, a, b in pedges:
            if n == name:
                pe[a].add(b)
        m = {(p, v) for p, l in pn for v, lv in labels.items() if lv == l}
        changed = True
        while changed:
            changed = False
            for p, v in list(m):
                for q in pe[p]:
                    if not any((q, w) in m for w in succ[v]):
                        m.discard((p, v))
                        changed = True
                        break
        result |= {(name, p, v) for p, v in m}
    return result
