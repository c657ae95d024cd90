"""Graph jobs against brute-force versions computed in plain Python."""

from collections import defaultdict

import numpy as np
import pytest

from missive.operators.graph import components_with_size, pagerank, triangles
from missive.plans.replies import address_pagerank, reply_graph_all


def _exact_pagerank(edges, d=0.85):
    nodes = sorted({u for u, _, _ in edges} | {v for _, v, _ in edges})
    index = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for u, v, w in edges:
        m[index[v], index[u]] += w
    out = m.sum(axis=0)
    dangling = out == 0
    m[:, ~dangling] /= out[~dangling]
    m[:, dangling] = 1.0 / n
    a = np.eye(n) - d * m
    pr = np.linalg.solve(a, np.full(n, (1 - d) / n))
    return dict(zip(nodes, pr))


def test_pagerank_small_graph_with_dangling_nodes(spark):
    # Made-up addresses for the test; "d" and "e" have no out-edges.
    edges = [("a", "b", 2), ("b", "a", 1), ("b", "c", 3), ("c", "a", 1), ("a", "d", 1), ("c", "e", 5)]
    df = spark.createDataFrame(edges, "replier string, author string, n_replies long")
    got = dict(pagerank(df).collect())
    want = _exact_pagerank(edges)
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k], rel=1e-6)
    assert sum(got.values()) == pytest.approx(1.0, rel=1e-9)


def test_pagerank_of_reply_graph(spark, small):
    edges = [tuple(r) for r in reply_graph_all(spark, small).collect()]
    want = _exact_pagerank(edges)
    got = dict(address_pagerank(spark, small).collect())
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k], rel=1e-4)


def _bfs_components(pairs):
    adj = defaultdict(set)
    for u, v in pairs:
        if u != v:
            adj[u].add(v)
            adj[v].add(u)
    label = {}
    for start in sorted(adj):
        if start in label:
            continue
        seen, stack = {start}, [start]
        while stack:
            x = stack.pop()
            for y in adj[x]:
                if y not in seen:
                    seen.add(y)
                    stack.append(y)
        for x in seen:
            label[x] = (min(seen), len(seen))
    return label


def test_components_long_chain_and_star(spark):
    # A chain of 300 nodes, a star around a hub and an isolated pair.
    chain = [(f"c{i:04d}", f"c{i + 1:04d}") for i in range(299)]
    star = [("hub", f"s{i:03d}") for i in range(50)]
    pairs = chain + star + [("x", "y"), ("y", "x")]
    df = spark.createDataFrame([(u, v, 1) for u, v in pairs],
                               "replier string, author string, n_replies long")
    got = {r.address: (r.component_id, r.component_size) for r in components_with_size(df).collect()}
    assert got == _bfs_components(pairs)


def test_triangles_brute_force(spark):
    pairs = [("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("d", "a"), ("d", "e"), ("b", "a"),
             ("e", "e")]
    df = spark.createDataFrame([(u, v, 1) for u, v in pairs],
                               "replier string, author string, n_replies long")
    adj = defaultdict(set)
    for u, v in pairs:
        if u != v:
            adj[u].add(v)
            adj[v].add(u)
    want = {}
    for x, nbs in adj.items():
        nb = sorted(nbs)
        t = sum(1 for i in range(len(nb)) for j in range(i + 1, len(nb)) if nb[j] in adj[nb[i]])
        want[x] = (len(nbs), t)
    got = {r.address: (r.degree, r.triangles) for r in triangles(df).collect()}
    assert got == want
