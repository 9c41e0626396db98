"""Connected components via alternating large-star/small-star (Kiveris et al., 2014), in about log(n) rounds.

Each step is an aggregation with map-side combining and a join that adaptive query execution can split,
so the neighbours of a high-degree node are never collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topuplens.workspace import truncate_lineage


def find_component_roots(raw_edges: DataFrame) -> DataFrame:
    """Given edges `(one, other)`, return `(node, root)` per non-root node. The root is the component's minimum."""
    edges = _canonicalize_edges(raw_edges)
    while not _is_star_forest(edges):
        edges = _canonicalize_edges(_small_star(_large_star(edges)))
    return edges.toDF("node", "root")


def _canonicalize_edges(raw_edges: DataFrame) -> DataFrame:
    edges = raw_edges.filter("one != other").selectExpr(
        "greatest(one, other) AS high", "least(one, other) AS low"
    )
    return truncate_lineage(edges.distinct())


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return (
        edges.groupBy(F.col("high").alias(node_col))
        .agg(F.min("low").alias("least"))
        .hint("rebalance")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    joined = edges.join(_min_neighbours(edges, "low"), "low", "left")
    return joined.selectExpr("high", "coalesce(least, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = edges.join(_min_neighbours(edges, "high"), "high")
    return joined.selectExpr("if(low = least, high, low) AS one", "least AS other")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, points)")
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.bool_or("points").alias("points")
    )
    return degrees.filter("points AND degree > 1").isEmpty()
