"""Connected components using alternating large-star and small-star operations.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of edges
never grows, and a path graph converges in a number of iterations roughly logarithmic in its length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least

from yieldframe.llm.frames import skew_join
from yieldframe.storage import materialize


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, high, low, low, high) AS (node, neighbour)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    min_neighbours = (
        _symmetrize_edges(edges)
        .groupBy(col("node").alias("low"))
        .agg(F.min("neighbour").alias("target"))
    )
    return skew_join(
        edges, min_neighbours.filter("target < low"), ["low"], "high"
    ).selectExpr("high", "coalesce(target, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("target"))
    joined = skew_join(edges, min_neighbours, ["high"], "low")
    return joined.selectExpr(
        "if(low = target, high, low) AS high", "target AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    bounds = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("neighbour").alias("first"), F.max("neighbour").alias("last"))
    )
    return bounds.filter("first < node AND first < last").isEmpty()


def connected_components(pairs: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Return ``node, component`` for every node except the smallest in each component, which is the component id."""
    edges = pairs.select(
        greatest(left_col, right_col).alias("high"),
        least(left_col, right_col).alias("low"),
    )
    edges = materialize(edges.filter("high > low").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.selectExpr("high AS node", "low AS component")
