"""The four standard reports. Amounts are exact decimals, and means and rates are rounded once."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.datasets import AMOUNT_TYPE
from orderloom.functions.numbers import exact_ratio
from orderloom.functions.times import timestamp_ntz_literal
from orderloom.warehouse.star import Star

LOOKBACK_DAYS = 90
REVENUE = "decimal(14,2)"
RATE = "decimal(6,4)"


def daily_revenue(
    star: Star, as_of: date, run_time: datetime, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Compute orders and revenue per calendar day since ``as_of - lookback_days``, all statuses."""
    start_date = as_of - timedelta(days=lookback_days)
    # The fact table is partitioned by order_month, so filtering on it enables partition pruning.
    recent_orders = star.orders.where(
        (F.col("order_month") >= start_date.replace(day=1).isoformat())
        & (F.col("order_date") >= start_date.isoformat())
    )
    status = F.col("order_status")
    counts = {
        "total_orders": F.count("*"),
        "delivered_orders": F.count_if(status == "delivered"),
        "cancelled_orders": F.count_if(status == "canceled"),
    }
    sums = {
        "gross_revenue": F.sum("total_revenue"),
        "total_freight": F.sum("total_freight"),
        "net_revenue": F.sum(F.col("total_revenue") - F.col("total_freight")),
    }
    daily_metrics = (
        star.blank_unknown_customers(star.with_orders(recent_orders).fact_orders)
        .groupBy(F.col("order_date").alias("report_date"))
        .agg(
            *(measure.alias(name) for name, measure in (counts | sums).items()),
            _mean("total_order_value", AMOUNT_TYPE).alias("avg_order_value"),
            F.count_distinct("customer_key").alias("unique_customers"),
        )
    )
    date_spine = star.dim_date.where(F.col("full_date") >= start_date.isoformat())
    return (
        date_spine.selectExpr("full_date as report_date")
        .join(daily_metrics, "report_date", "left")
        .select(
            "report_date",
            *(F.zeroifnull(name).alias(name) for name in counts),
            *(F.zeroifnull(name).try_cast(REVENUE).alias(name) for name in sums),
            "avg_order_value",
            F.zeroifnull("unique_customers").alias("unique_customers"),
            timestamp_ntz_literal(run_time).alias("updated_at"),
        )
    )


def category_performance(star: Star) -> DataFrame:
    """Aggregate delivered sales by month and category. The freight ratio is averaged over items."""
    # Sum the ratios as exact decimals so the result does not depend on the partitioning.
    # The mean is exact to 14 decimal places; dropping the extra digits preserves rounding ties.
    freight_ratio = F.try_divide(
        F.col("freight_value").cast("decimal(16,8)"), "total_value"
    )
    avg_ratio = F.try_divide(F.sum(freight_ratio), F.count(freight_ratio)).cast(
        "decimal(28,14)"
    )
    # The FILTER clause makes Spark count orders separately instead of shuffling each sum per order.
    order_key = star.order_identity
    order_count = F.expr(
        f"count(distinct {order_key}) filter (where {order_key} is not null)"
    )
    return (
        star.delivered_sales()
        .groupBy(F.col("order_month").alias("report_month"), "category_name")
        .agg(
            order_count.alias("total_orders"),
            F.count("*").alias("units_sold"),
            F.sum("total_value").try_cast(REVENUE).alias("gross_revenue"),
            _mean("price", AMOUNT_TYPE).alias("avg_price"),
            avg_ratio.try_cast(RATE).alias("avg_freight_ratio"),
        )
    )


def customer_cohort(star: Star, by_person: bool = False) -> DataFrame:
    """Compute retention and revenue by first-order month and activity month, across all statuses.

    A customer is a single account, or all of a person's accounts if ``by_person`` is set.
    """
    revenue = F.sum("total_revenue").alias("total_revenue")
    valid_orders = star.fact_orders.where(
        "order_month is not null and customer_key is not null"
    )
    # Pre-aggregate to at most one row per customer and month, regardless of order volume.
    activity = star.with_customer(
        valid_orders.groupBy("customer_key", "order_month").agg(revenue)
    )
    key_col = "customer_unique_id" if by_person else "customer_key"
    if by_person:
        activity = activity.groupBy(key_col, "order_month").agg(revenue)
    cohort_metrics = (
        activity.withColumn(
            "cohort_month", F.min("order_month").over(Window.partitionBy(key_col))
        )
        .groupBy("cohort_month", "order_month")
        .agg(F.count("*").alias("active_customers"), revenue)
    )
    # The whole cohort is active in its first month, so the maximum active count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohort_metrics.withColumn("cohort_size", cohort_size).select(
        "cohort_month",
        "order_month",
        "cohort_size",
        "active_customers",
        exact_ratio(F.col("active_customers"), F.col("cohort_size"), RATE).alias(
            "retention_rate"
        ),
        F.col("total_revenue").try_cast(REVENUE).alias("cohort_revenue"),
    )


def seller_performance(star: Star) -> DataFrame:
    """Aggregate delivered sales by month and seller, weighting delivery metrics by item, not order.

    An order whose on-time status is unknown counts as not on time.
    """
    monthly_df = aggregate_seller_months(star)
    return star.with_seller(monthly_df).select(
        "report_month", "seller_id", *monthly_df.columns[1:]
    )


def aggregate_seller_months(star: Star) -> DataFrame:
    """Compute ``seller_performance`` measures by month and ``seller_key``, keeping unknown keys."""
    on_time_rate = exact_ratio(F.count_if("is_delivered_on_time"), F.count("*"), RATE)
    measures = {
        "total_orders": F.count_distinct(star.order_identity),
        "total_revenue": F.sum("total_value").try_cast(REVENUE),
        "avg_delivery_days": _mean("delivery_days", "decimal(6,2)"),
        "on_time_rate": on_time_rate,
    }
    return (
        star.dated_items("delivered")
        .groupBy(F.col("order_month").alias("report_month"), "seller_key")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )


def _mean(col_name: str, result_type: str) -> Column:
    return exact_ratio(F.sum(col_name), F.count(col_name), result_type)
