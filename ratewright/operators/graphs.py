"""Traverse graphs to any depth using iterative joins that double the path length each time."""

from pyspark.sql import DataFrame

from ratewright.operators.frames import summarize
from ratewright.operators.joins import join_lookup, prefilter_lookup
from ratewright.operators.sizing import get_shuffle_partitions
from ratewright.sources.storage import stage


def find_roots(edges: DataFrame) -> DataFrame:
    """Return each node's ``root`` and ``depth``, given one (node, parent) edge per node.

    A root is a parent with no edge of its own. Nodes in or leading into a cycle get nulls.
    Each iteration advances a node to its ancestor's ancestor (pointer jumping), so a chain of
    length n takes log2(n) iterations, and only unresolved nodes are rewritten. A tree has nodes at
    every depth up to its maximum, so once an iteration resolves no nodes, all remaining nodes are
    in or lead into cycles.
    """
    unresolved = stage(
        edges.selectExpr(
            "node", "parent AS ancestor", "1L AS depth", "false AS at_root"
        )
    )
    resolved = unresolved.where("at_root")
    while True:
        advanced = stage(_advance_ancestors(unresolved, resolved.union(unresolved)))
        unresolved = advanced.where("NOT at_root")
        newly_resolved = advanced.where("at_root")
        if newly_resolved.isEmpty():
            break
        resolved = resolved.union(newly_resolved)
    cyclic = unresolved.selectExpr("node", "NULL", "NULL")
    return resolved.selectExpr("node", "ancestor AS root", "depth").union(cyclic)


def _advance_ancestors(unresolved: DataFrame, nodes: DataFrame) -> DataFrame:
    ancestors = nodes.selectExpr(
        "node AS ancestor", "struct(ancestor, depth, at_root) AS onward"
    )
    ancestors = prefilter_lookup(ancestors, unresolved.select("ancestor"))
    return join_lookup(unresolved, ancestors, ["ancestor"]).selectExpr(
        "node",
        "coalesce(onward.ancestor, ancestor) AS ancestor",
        "depth + coalesce(onward.depth, 0) AS depth",
        "coalesce(onward.at_root, true) AS at_root",
    )


def find_shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum ``cost`` for each connected pair in ``edges`` (origin, target, cost).

    ``legs`` is the fewest edges among paths with that cost. Once the shortest paths of up to n legs
    are known, any better path of up to 2n legs must start with a shortest path of exactly n legs.
    Only those paths are extended, and the search stops when none remain.
    """
    paths = edges.selectExpr("origin", "target", "cost", "1 AS legs")
    legs, frontier = 1, paths
    while not frontier.isEmpty():
        # The join fans out, so it needs more partitions than the input scan provides.
        frontier = frontier.repartition(get_shuffle_partitions(frontier), "origin")
        frontier = frontier.toDF("origin", "via", "head_cost", "head_legs")
        extended = join_lookup(
            frontier, paths.withColumnRenamed("origin", "via"), ["via"], "inner"
        )
        extended = extended.where("origin <> target").selectExpr(
            "origin", "target", "head_cost + cost AS cost", "head_legs + legs AS legs"
        )
        # min() uses hash aggregation for numbers but sort aggregation for structs, so prune most
        # candidates with the numeric min first.
        per_length = summarize(
            paths.union(extended), ["origin", "target", "legs"], cost="min(cost)"
        )
        best = summarize(
            per_length, ["origin", "target"], best="min(struct(cost, legs))"
        )
        paths = stage(best.select("origin", "target", "best.*"))
        legs *= 2
        frontier = paths.where(f"legs = {legs}")
    return paths
