"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.steps import stored


def component_roots(raw_edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``raw_edges`` has two columns of non-null node ids. The loop runs until every component is a star, which takes
    a number of iterations logarithmic in the component size. Adjacency lists are never collected: minima are
    aggregated map-side and joined back from materialised tables so that Spark can split a skewed join.
    """
    src_col, dst_col = raw_edges.columns
    edges = _canonicalize_edges(raw_edges, src_col, dst_col)
    while True:
        symmetric_edges = edges.selectExpr(
            "stack(2, high, low, low, high) AS (node, neighbour)"
        )
        node_stats = symmetric_edges.groupBy("node").agg(
            F.min("neighbour").alias("least"), F.count("*").alias("degree")
        )
        internal_nodes = stored(
            node_stats.filter("least < node AND degree > 1").selectExpr(
                "node AS low", "least"
            )
        )
        if internal_nodes.isEmpty():
            return edges.selectExpr("high AS node", "low AS root")
        edges = _small_star(
            stored(
                edges.join(internal_nodes, "low", "left").selectExpr(
                    "high", "coalesce(least, low) AS low"
                )
            )
        )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    neighbour_ranges = edges.groupBy("high").agg(
        F.min("low").alias("least"), F.max("low").alias("greatest")
    )
    multi_parent_nodes = stored(
        neighbour_ranges.filter("least < greatest").drop("greatest")
    )
    rewired_edges = edges.join(multi_parent_nodes, "high", "left").selectExpr(
        "IF(low > least, low, high) AS node", "coalesce(least, low) AS neighbour"
    )
    return _canonicalize_edges(rewired_edges, "node", "neighbour")


def _canonicalize_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    ordered = edges.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    return stored(ordered.filter("high > low").distinct())
