"""Market basket analysis: co-purchase pairs, frequent itemsets and product PageRank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.numbers import ratio
from orderloom.operators.baskets import Baskets
from orderloom.operators.joins import lookup
from orderloom.operators.numbering import Numbering
from orderloom.operators.pagerank import basket_pagerank
from orderloom.runtime import checkpoint, run_concurrently
from orderloom.warehouse.star import Star


def build_order_baskets(star: Star) -> Baskets:
    """Build a basket of distinct known products for each order id, regardless of order status."""
    return Baskets.of(
        star.with_product(star.fact_order_items), "order_id", "product_id"
    )


def find_copurchase_pairs(baskets: Baskets, min_orders: int = 2) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_orders`` baskets, with their lift."""
    pairs = (
        baskets.frequent_sets(min_orders, max_size=2)
        .where("size(items) = 2")
        .selectExpr(
            "items[0] as product_a", "items[1] as product_b", "baskets as orders_both"
        )
    )
    for side in "ab":
        support = baskets.items.selectExpr(
            f"item as product_{side}", f"baskets as orders_{side}"
        )
        pairs = lookup(pairs, support, f"product_{side}")
    support_product = F.col("orders_a").cast("double") * F.col("orders_b")
    lift = F.col("orders_both").cast("double") * baskets.count() / support_product
    return pairs.select(
        "product_a",
        "product_b",
        "orders_both",
        "orders_a",
        "orders_b",
        lift.alias("lift"),
    )


def find_frequent_itemsets(
    baskets: Baskets, min_baskets: int = 5, min_size: int = 2, max_size: int = 4
) -> DataFrame:
    """Return itemsets that occur in at least ``min_baskets`` baskets.

    ``best_confidence`` is the highest confidence among the association rules that predict one
    item from the rest of the itemset.
    """
    if not 2 <= min_size <= max_size:
        raise ValueError("set sizes must start at 2 or more and form a range")
    itemsets = checkpoint(baskets.frequent_sets(min_baskets, max_size))
    antecedents = (
        itemsets.where(F.size("items") >= min_size)
        .withColumn("member", F.explode("items"))
        .withColumn("others", F.array_remove("items", F.col("member")))
    )
    return (
        lookup(antecedents, itemsets.toDF("others", "baskets_of_others"), "others")
        .groupBy("items", "baskets")
        .agg(
            ratio(F.col("baskets"), F.min("baskets_of_others")).alias("best_confidence")
        )
        .select(
            F.array_join("items", "|").alias("product_ids"),
            F.size("items").alias("set_size"),
            "baskets",
            "best_confidence",
        )
    )


def compute_copurchase_pagerank(baskets: Baskets, iterations: int = 20) -> DataFrame:
    """Compute each product's weighted PageRank in the co-purchase graph."""
    scores, neighbour_counts = run_concurrently(
        baskets.members.sparkSession,
        lambda: basket_pagerank(baskets, iterations),
        lambda: checkpoint(baskets.neighbour_counts()),
    )
    return neighbour_counts.join(scores, "item").withColumnRenamed("item", "product_id")


def rank_products(star: Star, iterations: int = 20) -> DataFrame:
    """Run ``compute_copurchase_pagerank`` on order baskets, using integer-encoded ids internally."""
    items = checkpoint(star.fact_order_items.select("order_id", "product_key"))
    order_index = Numbering.of(items, "order_id")
    product_index = Numbering.of(star.dim_products, "product_id")
    encoded = star.with_product_numbers(
        order_index.encode(items, "order_id"), product_index
    )
    ranks = compute_copurchase_pagerank(
        Baskets.of(encoded, "order_id", "product_id"), iterations
    )
    return product_index.decode(ranks, "product_id")
