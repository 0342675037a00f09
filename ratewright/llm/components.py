"""Connected components using pointer jumping within a task and star contraction across tasks."""

import numpy as np
from pyspark.sql import DataFrame

from ratewright.llm.frames import materialize
from ratewright.operators.frames import summarize
from ratewright.operators.joins import join_lookup


def union_pairs(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Union node pairs in place. ``roots`` maps each node to the smallest node in its component."""
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in ``edges`` (node, other) to ``root``, its component's minimum.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until every component is a
    star, which takes a number of steps logarithmic in the component size. The edge count never
    grows, and the centre of a large star is only aggregated or looked up, which avoids task skew.
    """
    edges = edges.selectExpr(
        "greatest(node, other) AS high", "least(node, other) AS low"
    )
    edges = materialize(edges.where("high <> low").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.toDF("node", "root")


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_leaf)")
    nodes = summarize(endpoints, ["node"], degree="count(*)", is_leaf="any(is_leaf)")
    return nodes.where("is_leaf AND degree > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = summarize(edges, ["high"], least="min(low)").withColumnRenamed(
        "high", "low"
    )
    return join_lookup(edges, min_neighbours, ["low"]).selectExpr(
        "high", "coalesce(least, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = join_lookup(
        edges, summarize(edges, ["high"], least="min(low)"), ["high"], "inner"
    )
    return joined.selectExpr(
        "IF(low = least, high, low) AS high", "least AS low"
    ).distinct()
