"""Connected components against worst-order chains and a plain union-find."""

import random

from carepath.operators.components import connected_components


def _expected(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in edges:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {x: find(x) for x in parent}


def _labels(spark, edges):
    rows = connected_components(spark.createDataFrame(edges, "x long, y long")).collect()
    assert len(rows) == len({r["id"] for r in rows})
    return {r["id"]: r["component"] for r in rows}


def test_long_chain_in_worst_order(spark):
    """Labels that fall along a chain move one link a round under plain propagation."""
    n = 500
    chain = [(i, i + 1) for i in range(n - 1)]
    zigzag = [1000 + (i // 2 if i % 2 == 0 else n - 1 - i // 2) for i in range(n)]
    edges = chain + list(zip(zigzag, zigzag[1:]))
    got = _labels(spark, edges)
    assert set(got.values()) == {0, 1000} and len(got) == 2 * n


def test_random_graph_with_repeats_and_loops(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)]
    edges += edges[:20] + [(7, 7)]
    want = {k: v for k, v in _expected(e for e in edges if e[0] != e[1]).items()}
    assert _labels(spark, edges) == want


def test_no_edges(spark):
    assert _labels(spark, []) == {}
