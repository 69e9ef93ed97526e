import random

from lexiscope.llm.components import connected_components


def smallest_reachable(edges):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a is not None and b is not None and a != b:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {x: root(x) for x in parent}


def test_chains_stars_cycles_and_odd_edges(spark):
    chance = random.Random(4)
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 230)] + [(1, 2), (2, 3), (3, 1), (1, 2), (5, 5), (9, None)]
    edges += [(chance.randrange(300, 400), chance.randrange(300, 400)) for _ in range(60)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert {r["node"]: r["component"] for r in found.collect()} == smallest_reachable(edges)


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
