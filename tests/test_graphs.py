import random

import numpy as np
from pyspark.sql import functions as F

from jobstar.operators.graph import connected_components, weighted_pagerank


def union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_connected_components_match_union_find(spark):
    rng = random.Random(3)
    nodes = [f"n{i:03d}" for i in range(120)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(80)]
    # A long chain, to exercise many propagation rounds.
    edges += [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(40)]
    nodes += [f"c{i:03d}" for i in range(41)]
    nd = spark.createDataFrame([(n,) for n in nodes], "node string")
    ed = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.label for r in connected_components(nd, ed).collect()}
    assert got == union_find(nodes, edges)


def test_weighted_pagerank_matches_power_iteration(spark):
    nodes = ["a", "b", "c", "d", "lonely"]
    edges = [("a", "b", 3.0), ("b", "c", 1.0), ("a", "c", 2.0), ("c", "d", 1.0)]
    nd = spark.createDataFrame([(n,) for n in nodes], "node string")
    ed = spark.createDataFrame(edges, "a string, b string, w double")
    got = {r.node: r.rank for r in weighted_pagerank(nd, ed).collect()}
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b, x in edges:
        w[idx[a], idx[b]] += x
        w[idx[b], idx[a]] += x
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        flow = np.zeros(n)
        for u in range(n):
            if out[u] > 0:
                flow += r[u] * w[u] / out[u]
        lost = sum(r[u] for u in range(n) if out[u] == 0)
        r = 0.15 / n + 0.85 * (flow + lost / n)
    for name, i in idx.items():
        assert abs(got[name] - r[i]) < 1e-9
    assert abs(sum(got.values()) - 1.0) < 1e-9
