"""Connected components of edge lists."""

import random

from cardwatch.operators.graph import connected_components


def _components(spark, edges):
    frame = spark.createDataFrame(edges, "a long, b long")
    return {r["node"]: r["component"] for r in connected_components(frame).collect()}


def test_a_chain_of_a_thousand_nodes_is_one_component(spark):
    order = list(range(1000))
    random.Random(3).shuffle(order)
    got = _components(spark, list(zip(order, order[1:])))
    assert len(got) == 1000 and set(got.values()) == {0}


def test_random_graph_equals_union_find(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(300)] + [(900, 900), (None, 3), (4, None)]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a is not None and b is not None:
            lo, hi = sorted((find(a), find(b)))
            parent[hi] = lo
    assert _components(spark, edges) == {n: find(n) for n in parent}


def test_no_edges(spark):
    assert _components(spark, []) == {}
