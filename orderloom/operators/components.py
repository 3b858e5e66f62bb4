"""Connected components by alternating large-star and small-star steps.

From Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
iterations grows with the logarithm of a component's size, not with its diameter, and the number of
edges never grows. Neighbourhoods are aggregated rather than collected into lists, so nodes of any
degree are supported.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import lookup
from orderloom.runtime import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to the ``root``: its component's smallest node.

    Root nodes have no row of their own in the result.
    """
    endpoint_cols = edges.columns
    current_edges = checkpoint(
        _links(edges.select(F.greatest(*endpoint_cols), F.least(*endpoint_cols)))
    )
    while not _has_converged(current_edges):
        current_edges = checkpoint(_small_star(_large_star(current_edges)))
    return current_edges.toDF("node", "root")


def _links(pairs: DataFrame) -> DataFrame:
    return pairs.toDF("high", "low").where("high != low").distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(F.col("high").alias("low")).agg(
        F.min("low").alias("lowest")
    )
    return lookup(edges, min_neighbours, "low", "left").select(
        "high", F.coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    return _links(
        lookup(edges, min_neighbours, "high").select(
            F.explode(F.array("high", "low")), "lowest"
        )
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every component is a star, meaning that all non-root nodes have degree 1."""
    endpoints = edges.selectExpr("posexplode(array(low, high)) as (points, node)")
    degrees = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), F.count("*").alias("links")
    )
    return degrees.where("points = 1 and links > 1").isEmpty()
