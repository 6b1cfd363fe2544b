"""Connected components of an undirected graph.

The algorithm alternates the large-star and small-star steps of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). It needs O(log^2 n) iterations even for one long chain,
and the edge count never grows. Each step is an aggregation and a join, so adjacency lists are never
collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropmart.operators.joins import join_summary
from dropmart.sources.folders import Scratch


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map every non-root ``node`` to its ``root``, the smallest node in its component.

    ``input_edges`` has two columns of non-null nodes. Duplicate edges and self-loops are ignored.
    """
    node_cols = input_edges.columns
    edges = input_edges.select(
        F.greatest(*node_cols).alias("high"), F.least(*node_cols).alias("low")
    )
    scratch = Scratch(input_edges.sparkSession)
    edges = scratch.store(edges.filter("high != low").distinct())
    while not _is_star_forest(edges):
        previous_scratch = scratch
        scratch = Scratch(input_edges.sparkSession)
        edges = scratch.store(_small_star(_large_star(edges)))
        previous_scratch.close()
    return edges.toDF("node", "root")


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_col)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = join_summary(edges, _min_neighbours(edges, "low"), ["low"], "left")
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = join_summary(edges, _min_neighbours(edges, "high"), ["high"])
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node that has a smaller neighbour has no other neighbour."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, has_lower)"
    )
    unconverged = F.bool_or("has_lower") & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(unconverged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
