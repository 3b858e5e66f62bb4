"""Product recommendations from co-purchase association rules, with best sellers as a fallback.

Customers are never scored against the whole catalogue. Each product has a ranked list of
co-purchased products, and the best-seller list applies to everyone. For a customer with n purchased
products, the top k new ones are within the first n + k entries of each list, so pruning is exact.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.analytics.customers import PERSON_KEY
from orderloom.operators.baskets import Baskets
from orderloom.operators.frames import explode_records, union_all
from orderloom.operators.joins import lookup
from orderloom.operators.numbering import Numbering
from orderloom.operators.ordered import OrderedRows
from orderloom.runtime import checkpoint, get_shuffle_partitions
from orderloom.warehouse.star import Star

# Pseudo-count added to the confidence denominator to penalize rules for rarely sold products.
_SHRINKAGE = 5
_BLOCK_SIZE = 16


def purchases(star: Star) -> DataFrame:
    """Return the customer, order, product and order date for each purchase of a known product."""
    items = star.with_customer(star.with_product(star.dated_items()))
    return items.select(PERSON_KEY, "order_id", "product_id", "order_date")


def recommend_before(star: Star, cutoff: date, top_k: int = 10) -> DataFrame:
    """Run ``recommend`` on purchases before ``cutoff``, encoding ids as integers internally."""
    orders = star.with_customer(
        star.dated_orders().where(F.col("order_date") < cutoff.isoformat())
    )
    order_no = F.monotonically_increasing_id().alias("order_no")
    orders = checkpoint(orders.select("order_id", PERSON_KEY, order_no))
    person_ids = Numbering.of(orders, PERSON_KEY)
    product_ids = Numbering.of(star.dim_products, "product_id")
    items = lookup(
        star.fact_order_items, person_ids.encode(orders, PERSON_KEY), "order_id"
    )
    history = star.with_product_numbers(items, product_ids).selectExpr(
        PERSON_KEY, "order_no as order_id", "product_id"
    )
    return person_ids.decode(
        product_ids.decode(recommend(history, top_k), "product_id"), PERSON_KEY
    )


def recommend(
    history: DataFrame, top_k: int = 10, min_shared_orders: int = 2
) -> DataFrame:
    """Return each customer's ``top_k`` unpurchased products, given a history from ``purchases``.

    A product's score is the highest confidence among rules from the customer's purchased products,
    with its share of all purchases as a baseline. Rules need a support of ``min_shared_orders``.
    """
    history = checkpoint(history)
    purchased = checkpoint(history.select(PERSON_KEY, "product_id").distinct())
    rules = _mine_association_rules(
        Baskets.of(history, "order_id", "product_id"), min_shared_orders
    )
    blocks = checkpoint(
        _group_rules_into_blocks(rules.unionByName(_popularity_rules(purchased)))
    )
    block_limits = purchased.groupBy(PERSON_KEY).agg(
        F.floor((F.count("*") + top_k - 1) / _BLOCK_SIZE).alias("reads_to")
    )
    last_blocks = blocks.groupBy("given").agg(F.max("block").alias("ends_at"))
    antecedents = lookup(purchased, block_limits, PERSON_KEY).withColumn(
        "given", F.array("product_id")
    )
    block_ranges = union_all(
        [
            lookup(antecedents, last_blocks, "given"),
            block_limits.withColumn("given", F.array()),
        ]
    )
    # Every customer joins to the best sellers, so salt that hot key and replicate its blocks.
    salt = F.pmod(
        F.hash(PERSON_KEY), F.lit(get_shuffle_partitions(history.sparkSession))
    )
    required_blocks = block_ranges.select(
        PERSON_KEY,
        "given",
        F.explode(F.sequence(F.lit(0), F.least("reads_to", "ends_at"))).alias("block"),
        F.when(F.size("given") == 0, salt).otherwise(0).alias("share"),
    )
    salted_blocks = lookup(
        required_blocks.drop(PERSON_KEY).distinct(), blocks, ["given", "block"]
    )
    candidates = lookup(
        required_blocks, salted_blocks, ["given", "block", "share"]
    ).select(PERSON_KEY, F.inline("offers"))
    scores = (
        union_all([candidates, purchased.withColumn("is_owned", F.lit(True))])
        .groupBy(PERSON_KEY, "product_id")
        .agg(F.max("score").alias("score"), F.count("is_owned").alias("owned"))
        .where("owned = 0")
    )
    # Using the window only for ranking lets Spark apply the top-k limit before the shuffle.
    rank = F.row_number().over(
        Window.partitionBy(PERSON_KEY).orderBy(F.desc("score"), "product_id")
    )
    ranked = scores.select(
        PERSON_KEY, rank.alias("recommendation_rank"), "product_id", "score"
    )
    return ranked.where(F.col("recommendation_rank") <= top_k)


def _mine_association_rules(baskets: Baskets, min_shared_orders: int) -> DataFrame:
    """Return ``given`` -> ``product_id`` association rules, scored by smoothed confidence."""
    pairs = baskets.frequent_sets(min_shared_orders, max_size=2).where(
        "size(items) = 2"
    )
    directed_pairs = explode_records(
        {
            "item": F.col("items")[index],
            "product_id": F.col("items")[1 - index],
            "shared": F.col("baskets"),
        }
        for index in (0, 1)
    )
    confidence = F.col("shared") / (F.col("baskets") + _SHRINKAGE)
    return lookup(pairs.select(directed_pairs), baskets.items, "item").select(
        F.array("item").alias("given"), "product_id", confidence.alias("score")
    )


def _popularity_rules(purchased: DataFrame) -> DataFrame:
    """Score products by their share of all purchases, as rules with an empty antecedent."""
    popularity = (F.count("*") / max(purchased.count(), 1)).alias("score")
    return (
        purchased.groupBy("product_id").agg(popularity).withColumn("given", F.array())
    )


def _group_rules_into_blocks(rules: DataFrame) -> DataFrame:
    """Group each antecedent's rules into numbered blocks of ``offers`` by descending score."""
    with_sort_key = checkpoint(rules.withColumn("descending", -F.col("score")))
    ordered = OrderedRows.of(with_sort_key, ["given"], ["descending", "product_id"])
    ranked = ordered.sum_before(ahead=F.lit(1)).rows
    return ranked.groupBy(
        "given", F.floor(F.col("ahead") / _BLOCK_SIZE).alias("block")
    ).agg(F.collect_list(F.struct("product_id", "score")).alias("offers"))
