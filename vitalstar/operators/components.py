"""Connected components of a graph represented as an edge DataFrame.

Implements the alternating large-star/small-star algorithm of Kiveris et al., "Connected Components
in MapReduce and Beyond" (SoCC 2014). Each iteration halves a path instead of shortening it by one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, greatest, least

from vitalstar.sources.scratch import materialize


def connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component.

    Roots themselves are not listed. Self-loops and edges with a null endpoint are ignored.
    """
    edges = _orient_edges(
        input_edges.select(col(src_col).alias("node"), col(dst_col).alias("other"))
    )
    edges = materialize(edges.distinct(), "links")
    while not _is_star_forest(edges):
        edges = materialize(_large_star(edges), "links")
        edges = materialize(_small_star(edges), "links")
    return edges.withColumnRenamed("other", "root")


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Direct every edge from its larger endpoint to its smaller one."""
    endpoints = greatest("node", "other").alias("node"), least("node", "other").alias(
        "other"
    )
    return edges.filter("node != other").select(*endpoints)


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("other", "node"))


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Join each node's minimum neighbour, materialized first so AQE can split skewed partitions."""
    min_neighbours = edges.groupBy("node").agg(F.min("other").alias("smallest"))
    return edges.join(materialize(min_neighbours, "neighbours"), "node")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges)).filter(
        "other > node"
    )
    return larger_neighbours.selectExpr(
        "other AS node", "least(node, smallest) AS other"
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    endpoints = _with_min_neighbour(edges).select(
        "smallest", explode(array("node", "other"))
    )
    return (
        endpoints.selectExpr("col AS node", "smallest AS other")
        .filter("node != other")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    by_node = _symmetrize_edges(edges).groupBy("node")
    degrees = by_node.agg(count("*").alias("degree"), F.min("other").alias("smallest"))
    return degrees.filter("smallest < node AND degree > 1").isEmpty()
