"""Reconcile report revenue with the order fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.numbers import total
from orderloom.operators.frames import union_all
from orderloom.operators.joins import lookup
from orderloom.warehouse.star import Star


def reconcile_reports(
    star: Star, categories: DataFrame, sellers: DataFrame, cohorts: DataFrame
) -> DataFrame:
    """Return total revenue, the amounts each report excludes, and each report's total, per month.

    Total revenue = not delivered + unknown product + category report
                  = not delivered + unknown seller + seller report
                  = unknown customer + cohort report
    """
    revenue = F.col("total_value")
    is_delivered = F.col("order_status").eqNullSafe("delivered")
    # Reduce each ID to a flag right after its lookup so it can be pruned from later joins.
    orders = star.with_customer(star.dated_orders(), "left")
    orders = orders.withColumn("no_customer", F.isnull("customer_id"))
    line_items = (
        lookup(star.fact_order_items, orders, "order_id")
        .transform(star.with_product, "left")
        .withColumn("no_product", F.isnull("product_id"))
        .transform(star.with_seller, "left")
    )
    amounts = union_all(
        [
            line_items.select(
                F.col("order_month").alias("report_month"),
                revenue.alias("all_revenue"),
                F.when(~is_delivered, revenue).alias("not_delivered"),
                F.when(is_delivered & F.col("no_product"), revenue).alias(
                    "unknown_product"
                ),
                F.when(is_delivered & F.isnull("seller_id"), revenue).alias(
                    "unknown_seller"
                ),
                F.when(F.col("no_customer"), revenue).alias("unknown_customer"),
            ),
            categories.selectExpr("report_month", "gross_revenue as category_report"),
            sellers.selectExpr("report_month", "total_revenue as seller_report"),
            cohorts.selectExpr(
                "order_month as report_month", "cohort_revenue as cohort_report"
            ),
        ]
    )
    return (
        amounts.groupBy("report_month")
        .agg(
            *(total(name).alias(name) for name in amounts.columns[1:]),
            F.count("all_revenue").alias("items"),
        )
        .where("items > 0")
        .drop("items")
    )
