import random
from collections import defaultdict

import pytest

from lexiscope.operators.cycles import cycle_members
from lexiscope.plans import enrichment as E
from tests.conftest import data_dir, rows
from tests.test_names import load


def reached(links):
    """{node: all nodes that one or more links lead to}"""
    ahead = defaultdict(set)
    for a, b in links:
        ahead[a].add(b)
    found = {}
    for start in list(ahead):
        seen, left = set(), list(ahead[start])
        while left:
            node = left.pop()
            if node not in seen:
                seen.add(node)
                left += ahead.get(node, ())
        found[start] = seen
    return found


def check(spark, links):
    far = reached(links)
    groups = {n: frozenset(m for m in far[n] if n in far.get(m, ())) for n in far if n in far[n]}
    found = rows(cycle_members(spark.createDataFrame(sorted(set(links)), "node string, next string")))
    assert [n for n, _ in found] == sorted(groups)
    labels = dict(found)
    assert all(labels[n] in group and {labels[m] for m in group} == {labels[n]} for n, group in groups.items())


@pytest.mark.parametrize("nodes, links", [(40, 40), (40, 60), (25, 60), (12, 60)])
def test_random_graphs(spark, nodes, links):
    chance = random.Random(nodes * links)
    check(spark, [(f"n{chance.randrange(nodes):02}", f"n{chance.randrange(nodes):02}") for _ in range(links)])


def test_interwoven_cycles_of_forks_only(spark):
    first, second = [[(f"{p}{i}", f"{p}{(i + step) % 5}") for i in range(5) for step in (1, 2)] for p in "ab"]
    check(spark, [*first, *second, ("a0", "b0"), ("b3", "b3")])


def test_a_long_cycle_with_branches(spark):
    ring = [(f"r{i:03}", f"r{(i + 1) % 700:03}") for i in range(700)]
    check(spark, [*ring, ("r100", "side"), ("side", "r200"), ("r300", "out"), ("in", "r400"), ("x", "y"), ("y", "x")])


def statements(links):
    return [(a, "P279", b) for a, b in links]


def test_circular_statements(spark):
    # made-up classes: a cycle of three with a way out, and a class of its own
    triples = spark.createDataFrame(statements(["AB", "BC", "CA", "CD", "AB", "EE", "DF"]), "s string, p string, o string")
    found = rows(E.subclass_cycles(triples, spark.createDataFrame([("A",)], "class_id string")))
    assert found == [("A", "B", "A", 3, True), ("B", "C", "A", 3, False), ("C", "A", "A", 3, False), ("E", "E", "E", 1, False)]
    assert E.subclass_cycles(triples.where("s = 'D'"), spark.createDataFrame([], "class_id string")).count() == 0


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_circular_statements_of_the_graph(spark, name):
    links = {(s, o) for s, p, o in load(name, "kg_triples", ["s", "p", "o"]) if p == "P279"}
    far = reached(links)
    expected = []
    for child, parent in links:
        if child == parent or child in far.get(parent, ()):
            group = {n for n in far[child] if child in far.get(n, ())}
            expected.append((child, parent, min(group), len(group), child == "Q34770" or "Q34770" in far[child]))
    found = rows(E.subclass_cycles_job(spark, data_dir(name)))
    assert found == sorted(expected) and found
