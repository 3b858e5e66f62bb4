"""PageRank on the item co-occurrence graph, without materializing item-to-item edges.

An item receives each of its baskets' total contribution minus its own. Each iteration is therefore
two aggregations over the basket-item memberships, with linear cost regardless of basket size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.baskets import Baskets
from orderloom.operators.joins import lookup
from orderloom.runtime import checkpoint

_ITERATIONS_PER_CHECKPOINT = 4


def basket_pagerank(
    baskets: Baskets, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return the ``score`` and ``total_weight`` of each ``item`` that shares a basket with another.

    The edge weight between two items is the number of baskets that they share.
    """
    members = baskets.members.where("size > 1")
    # Integer ids make the repeated joins below much cheaper than string ids would.
    nodes = checkpoint(
        members.groupBy("item")
        .agg(
            F.sum(F.col("size") - 1).alias("total_weight"),
            F.count("*").alias("baskets"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    hubs = checkpoint(
        members.select("basket")
        .distinct()
        .withColumn("hub", F.monotonically_increasing_id())
    )
    basket_edges = lookup(lookup(members, nodes, "item"), hubs, "basket").select(
        "node", "hub", "total_weight", F.lit(1).alias("factor")
    )
    # A synthetic hub per item, with a negative factor, cancels the item's contribution to itself.
    correction_edges = nodes.selectExpr(
        "node", "-1 - node as hub", "total_weight", "-baskets as factor"
    )
    edges = checkpoint(basket_edges.unionByName(correction_edges))

    initial_score = 1 / max(nodes.count(), 1)
    contribution = F.sum(F.col("score") / F.col("total_weight")).alias("offered")
    new_score = (1 - damping) * initial_score + damping * F.sum(
        F.col("offered") * F.col("factor")
    )
    scores = nodes.select("node", F.lit(initial_score).alias("score"))
    for iteration in range(1, iterations + 1):
        hub_totals = lookup(edges, scores, "node").groupBy("hub").agg(contribution)
        scores = (
            lookup(edges, hub_totals, "hub")
            .groupBy("node")
            .agg(new_score.alias("score"))
        )
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            scores = checkpoint(scores)
    return nodes.join(scores, "node").select("item", "total_weight", "score")
