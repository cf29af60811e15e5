"""Connected components of a graph stored as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from loadprism.functions.sql import named_expressions
from loadprism.sources.scratch import broadcast_if_small, materialize


def _summarize_nodes(edges: DataFrame) -> DataFrame:
    """Return each node's ``lowest`` smaller neighbour and whether it is a star's centre or leaf (``fits_star``)."""
    return (
        edges.selectExpr("stack(2, high, low, low, NULL) AS (node, smaller)")
        .groupBy("node")
        .agg(
            *named_expressions(
                lowest="min(smaller)", fits_star="count(smaller) = 0 OR count(*) = 1"
            )
        )
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(broadcast_if_small(nodes), col("low") == col("node"))
    return joined.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = edges.join(edges.groupBy("high").agg(F.min("low").alias("lowest")), "high")
    return joined.selectExpr("stack(2, high, lowest, low, lowest) AS (high, low)")


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return each ``node`` in the two-column ``edge_list`` with its ``component``, the lowest reachable node.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), which never increase the edge
    count and shorten long chains geometrically. Each iteration is materialized, so losing an executor
    requires recomputing only one iteration.
    """
    edges = edge_list.toDF("a", "b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    while True:
        edges = materialize(edges.filter("high != low").distinct(), "edges")
        nodes = materialize(_summarize_nodes(edges), "nodes")
        if nodes.filter("NOT fits_star").isEmpty():
            return nodes.selectExpr("node", "coalesce(lowest, node) AS component")
        edges = _small_star(_large_star(edges, nodes))
