"""Connected components against a simple union-find."""

import random

from custrelay.operators.components import connected_components


def expected(edges):
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {x: root(x) for x in parent}


def found(spark, edges, **options):
    rows = connected_components(spark.createDataFrame(edges, "src long, dst long"), **options).collect()
    assert len({r.node for r in rows}) == len(rows)
    return {r.node: r.component for r in rows}


def test_random_graph_with_loops_and_repeats(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(900), rng.randrange(900)) for _ in range(500)] + [(7, 7), (1000, 1000), (1, 2), (2, 1)]
    assert found(spark, edges) == expected(edges)


def test_long_chain_in_random_order_needs_few_rounds(spark):
    ids = list(range(1000))
    random.Random(6).shuffle(ids)
    edges = list(zip(ids, ids[1:]))
    assert set(found(spark, edges, max_rounds=20).values()) == {0}


def test_no_edges(spark):
    assert found(spark, []) == {}
