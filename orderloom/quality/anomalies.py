"""Detect row-level anomalies that pass the standard checks but would distort the reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.datasets import ROW_NUMBER_COLUMN
from orderloom.functions.text import tidy
from orderloom.functions.times import seconds_between
from orderloom.operators.frames import explode_records
from orderloom.operators.joins import flag_unmatched, lookup
from orderloom.operators.quantiles import exact_medians
from orderloom.runtime import materialize
from orderloom.warehouse.star import Star

# Rule name -> (earlier, later) timestamp columns, in their expected order.
SEQUENCE_RULES = {
    "approved_before_purchase": ("order_purchase_timestamp", "order_approved_at"),
    "carrier_before_approval": ("order_approved_at", "order_delivered_carrier_date"),
    "delivered_before_carrier": (
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
    ),
    "delivered_before_purchase": (
        "order_purchase_timestamp",
        "order_delivered_customer_date",
    ),
}


def orphan_items(
    items: DataFrame, orders: DataFrame, products: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Return items whose order, product or seller is missing, with a flag for each."""
    flagged_df = (
        items.transform(flag_unmatched, orders, "order_id", "missing_order")
        .transform(flag_unmatched, products, "product_id", "missing_product")
        .transform(flag_unmatched, sellers, "seller_id", "missing_seller")
    )
    flag_cols = ["missing_order", "missing_product", "missing_seller"]
    return flagged_df.where(F.greatest(*flag_cols)).select(
        ROW_NUMBER_COLUMN, "order_id", "product_id", "seller_id", *flag_cols
    )


def suggest_id_repairs(
    child_df: DataFrame, parent_df: DataFrame, key: str
) -> DataFrame:
    """Return orphaned IDs that match exactly one parent ID after normalizing case and padding."""
    id_counts = (
        child_df.where(F.isnotnull(key))
        .groupBy(key)
        .agg(F.count("*").alias("child_rows"))
    )
    unambiguous_parents = (
        parent_df.groupBy(tidy(key).alias("tidied"))
        .agg(F.min(key).alias("parent_id"), F.max(key).alias("last_parent_id"))
        .where("parent_id = last_parent_id")
    )
    return (
        lookup(id_counts.withColumn("tidied", tidy(key)), unambiguous_parents, "tidied")
        .where(F.col(key) != F.col("parent_id"))
        .select(F.col(key).alias("written_id"), "parent_id", "child_rows")
    )


def find_timeline_violations(orders: DataFrame) -> DataFrame:
    """Find out-of-order timestamps and status mismatches, one row per order and violated rule."""
    is_delivered = F.col("order_status").eqNullSafe("delivered")
    has_delivery_date = F.isnotnull("order_delivered_customer_date")
    null_gap = F.lit(None).cast("bigint")
    rules = {
        rule: (
            F.col(later_col) < F.col(earlier_col),
            seconds_between(F.col(later_col), F.col(earlier_col)).cast("bigint"),
        )
        for rule, (earlier_col, later_col) in SEQUENCE_RULES.items()
    }
    rules["delivered_without_date"] = (is_delivered & ~has_delivery_date, null_gap)
    rules["date_without_delivered"] = (has_delivery_date & ~is_delivered, null_gap)
    rule_results = explode_records(
        {"rule": F.lit(rule), "gap_seconds": gap, "broken": is_violated}
        for rule, (is_violated, gap) in rules.items()
    )
    return orders.select("order_id", rule_results).where("broken").drop("broken")


def price_outliers(star: Star, factor: int = 3, min_items: int = 5) -> DataFrame:
    """Return items priced at least ``factor`` times above or below their product's exact median."""
    items = star.fact_order_items.select(
        "order_id", "order_item_id", "product_key", "price"
    )
    valid_items = materialize(items.where("price > 0 and product_key is not null"))
    medians = exact_medians(valid_items, ["product_key"], "price").where(
        F.col("rows") >= min_items
    )
    product_medians = lookup(medians, star.dim_products, "product_key").select(
        "product_key",
        "product_id",
        F.col("median").cast("decimal(11,3)").alias("median_price"),
    )
    price = F.col("price")
    median = F.col("median_price")
    direction = F.when(price >= median * factor, "high").when(
        price * factor <= median, "low"
    )
    return (
        lookup(valid_items, product_medians, "product_key")
        .withColumn("direction", direction)
        .where(F.isnotnull("direction"))
        .select(
            "order_id",
            "order_item_id",
            "product_id",
            "price",
            "median_price",
            "direction",
        )
    )
