"""Cycles of a graph given as links(node, next), of any length and however they are interwoven.

Most of a large graph is on no cycle and drops out early. Nodes with a single link only pass on what reaches them, so
they are taken out, and the search goes on among the forks that are left. The way along such nodes is known in steps
of one, two, four and so on, so a cycle of a thousand nodes takes ten rounds. Every round is checkpointed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from lexiscope.operators.graph import materialize


def cycle_members(links: DataFrame) -> DataFrame:
    """(node, cycle): every node on a cycle. Nodes that reach each other share one value, the id of one of them.

    links: distinct rows (node, next) without NULLs. A node that links to itself is on a cycle.
    """
    ends, starts = links.select(F.col("next").alias("node")).distinct(), links.select(F.col("node").alias("next")).distinct()
    inner = materialize(links.join(ends, "node", "left_semi").join(starts, "next", "left_semi").select("node", "next"))
    if inner.isEmpty():
        return inner.select("node", F.col("node").alias("cycle"))
    single = materialize(inner.groupBy("node").agg(F.max("next").alias("next"), F.count("*").alias("links")).where("links = 1")
                         .select("node", "next", F.col("node").alias("least")))
    singles = single.count()
    if singles == 0:
        return cycle_members(inner) if inner.count() < links.count() else _members_by_colour(inner)
    hops = _hops(single, singles)
    rings = hops[-1].select(F.col("next").alias("node")).distinct().join(hops[-1].select("node", F.col("least").alias("cycle")), "node")
    forks = materialize(inner.join(single, "node", "left_anti"))
    if forks.isEmpty():
        return rings
    ways = materialize(_to_next_fork(forks, hops))
    among_forks = cycle_members(materialize(ways.select("node", F.col("fork").alias("next")).distinct()))
    among_forks = materialize(among_forks)
    closed = ways.join(among_forks, "node").join(among_forks.withColumnRenamed("node", "fork"), ["fork", "cycle"])
    passed = materialize(closed.select(F.col("first").alias("node"), "cycle").distinct())
    if not passed.isEmpty():
        for hop in hops:
            further = passed.join(hop, "node").select(F.col("next").alias("node"), "cycle")
            passed = materialize(passed.unionByName(further).distinct())
    return rings.unionByName(among_forks).unionByName(passed).distinct()


def _hops(single: DataFrame, singles: int) -> list[DataFrame]:
    """Where 1, 2, 4... steps along nodes with one link lead, and the least node passed.

    Who can take more steps than there are such nodes goes round in a ring; only these are in the last table.
    """
    hops = [single]
    while 1 << (len(hops) - 1) <= singles:
        ahead = hops[-1].select(F.col("node").alias("next"), F.col("next").alias("far"), F.col("least").alias("least_ahead"))
        hops.append(materialize(hops[-1].join(ahead, "next").select("node", F.col("far").alias("next"), F.least("least", "least_ahead").alias("least"))))
        if hops[-1].isEmpty():
            break
    return hops


def _to_next_fork(forks: DataFrame, hops: list[DataFrame]) -> DataFrame:
    """(node, first, fork): for every link of a fork, its end and the fork that it leads to, if any."""
    ways = forks.select("node", F.col("next").alias("first"), F.col("next").alias("fork"))
    for hop in reversed(hops[:-1]):
        ahead = hop.select(F.col("node").alias("fork"), "next")
        ways = ways.join(ahead, "fork", "left").select("node", "first", F.coalesce("next", "fork").alias("fork"))
    return ways.join(forks.select(F.col("node").alias("fork")).distinct(), "fork", "left_semi")


def _members_by_colour(links: DataFrame) -> DataFrame:
    """cycle_members() where every node is a fork: a node's colour is the least node that reaches it.

    The nodes of one cycle have one colour. Those that reach the node that gave the colour are on a cycle with it; the
    others are searched again without them.
    """
    colours = materialize(links.select("node", F.col("node").alias("colour")).distinct())
    changed = True
    while changed:
        passed_on = links.join(colours, "node").groupBy(F.col("next").alias("node")).agg(F.min("colour").alias("offered"))
        new = materialize(colours.join(passed_on, "node", "left").select(
            "node", F.least("colour", "offered").alias("colour"), F.coalesce(F.col("offered") < F.col("colour"), F.lit(False)).alias("changed")))
        changed = not new.where("changed").isEmpty()
        colours = new.select("node", "colour")
    same = materialize(links.join(colours, "node").join(colours.withColumnRenamed("node", "next"), ["next", "colour"]).select("node", "next", "colour"))
    members = frontier = materialize(same.where("next = colour").select("node", F.col("colour").alias("cycle")))
    while not frontier.isEmpty():
        before = same.join(frontier.select(F.col("node").alias("next")), "next", "left_semi").select("node", F.col("colour").alias("cycle")).distinct()
        frontier = materialize(before.join(members, "node", "left_anti"))
        members = materialize(members.unionByName(frontier))
    rest = same.select("node", "next").join(members, "node", "left_anti").join(members.select(F.col("node").alias("next")), "next", "left_anti")
    return members.unionByName(cycle_members(materialize(rest)))
