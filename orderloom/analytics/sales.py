"""Sales analytics by product, region and time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.numbers import TOTAL_TYPE, ratio, total
from orderloom.functions.text import first_matching_label
from orderloom.functions.times import month_start
from orderloom.operators.ordered import OrderedRows
from orderloom.runtime import checkpoint
from orderloom.warehouse.star import Star

# Cumulative revenue thresholds, in percent. A product gets the first class whose threshold exceeds
# the combined revenue share of all higher-ranked products.
ABC_THRESHOLDS = {"A": 80, "B": 95}


def revenue_cube(star: Star) -> DataFrame:
    """Aggregate delivered sales by year, customer state and category, labeling subtotals 'ALL'."""
    # An order has one year and one state, so distinct order counts are additive over both. They are
    # not additive over categories, so compute that subtotal per order and cube the rest as sums.
    state = F.coalesce("customer_state", F.lit("NONE"))
    sales = star.with_customer(star.delivered_sales(), "left").withColumns(
        {"order_year": F.year("order_date").cast("string"), "customer_state": state}
    )
    dims = ["order_year", "customer_state"]
    per_order = (
        sales.withColumn(
            "category_name", F.explode(F.array("category_name", F.lit("ALL")))
        )
        .groupBy(*dims, "category_name", "order_id")
        .agg(F.count("*").alias("units"), F.sum("total_value").alias("value"))
    )
    grouping_sets = [
        [*subset, "category_name"] for subset in (dims, dims[:1], dims[1:], [])
    ]
    return (
        per_order.groupingSets(grouping_sets, *dims, "category_name")
        .agg(
            F.count("*").alias("total_orders"),
            F.sum("units").alias("units_sold"),
            total("value").alias("revenue"),
        )
        .fillna("ALL", dims)
    )


def category_revenue_trend(star: Star) -> DataFrame:
    """Compute gap-filled daily revenue per category, with trailing and month-to-date totals."""
    daily = checkpoint(
        star.delivered_sales()
        .groupBy("category_name", F.col("order_date").alias("report_date"))
        .agg(F.sum("total_value").alias("sold"))
    )
    date_range = daily.agg(
        F.sequence(F.min("report_date"), F.max("report_date"))
    ).scalar()
    category_dates = (
        daily.select("category_name").distinct().withColumn("span", date_range)
    )
    gap_filled = category_dates.select(
        "category_name", F.explode("span").alias("report_date")
    ).join(daily, ["category_name", "report_date"], "left")
    # Each category has one row per calendar day, so these window partitions stay small.
    daily_window = Window.partitionBy("category_name").orderBy("report_date")
    mtd_window = Window.partitionBy(
        "category_name", month_start("report_date")
    ).orderBy("report_date")
    revenue = F.zeroifnull("sold")
    totals = {
        "revenue": revenue,
        "revenue_7d": F.sum(revenue).over(daily_window.rowsBetween(-6, 0)),
        "revenue_28d": F.sum(revenue).over(daily_window.rowsBetween(-27, 0)),
        "month_to_date": F.sum(revenue).over(mtd_window),
    }
    return gap_filled.select(
        "category_name",
        "report_date",
        *(amount.try_cast(TOTAL_TYPE).alias(name) for name, amount in totals.items()),
    ).withColumn(
        "ratio_28d",
        ratio(F.col("revenue_28d"), F.lag("revenue_28d", 28).over(daily_window)),
    )


def top_products_per_category(star: Star, count: int = 3) -> DataFrame:
    """Return the top ``count`` products by revenue per category and month, with revenue share."""
    group_keys = ["report_month", "category_name"]
    products = checkpoint(
        star.delivered_sales()
        .groupBy(
            F.col("order_month").alias("report_month"), "category_name", "product_id"
        )
        .agg(F.count("*").alias("units_sold"), total("total_value").alias("revenue"))
    )
    # Using this window only for ranking lets Spark keep each task's top rows before the shuffle.
    rank_window = Window.partitionBy(*group_keys).orderBy(
        F.desc("revenue"), F.desc("units_sold"), "product_id"
    )
    top_products = products.withColumn(
        "product_rank", F.row_number().over(rank_window)
    ).where(F.col("product_rank") <= count)
    category_totals = products.groupBy(*group_keys).agg(
        F.sum("revenue").alias("category_revenue")
    )
    share = ratio(F.col("revenue"), F.col("category_revenue")).alias("revenue_share")
    return top_products.join(category_totals, group_keys).select(
        *group_keys, "product_rank", "product_id", "units_sold", "revenue", share
    )


def product_abc_classes(star: Star) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes by preceding cumulative share."""
    products = (
        star.delivered_sales()
        .groupBy("product_id")
        .agg(total("total_value").alias("revenue"))
        .where("revenue > 0")
        .withColumn("descending", -F.col("revenue"))
    )
    ordered = OrderedRows.of(products, group=[], order=["descending", "product_id"])
    ranked = ordered.sum_before(ahead=F.lit(1), revenue_ahead=F.col("revenue")).rows
    preceding_revenue = F.col("revenue_ahead")
    total_revenue = F.col("overall")
    class_rules = {
        name: preceding_revenue * 100 < total_revenue * pct
        for name, pct in ABC_THRESHOLDS.items()
    }
    return ranked.withColumn(
        "overall", ordered.rows.agg(F.sum("revenue")).scalar()
    ).select(
        "product_id",
        "revenue",
        (F.col("ahead") + 1).alias("product_rank"),
        ratio(preceding_revenue + F.col("revenue"), total_revenue).alias(
            "cumulative_share"
        ),
        first_matching_label(class_rules, otherwise="C").alias("abc_class"),
    )


def order_time_profile(star: Star) -> DataFrame:
    """Count orders and cancellations for all 168 hours of the week, starting Monday 00:00."""
    purchase_col = "order_purchase_timestamp"
    hourly_counts = star.orders.groupBy(
        (F.weekday(purchase_col) * 24 + F.hour(purchase_col)).alias("slot")
    ).agg(
        F.count("*").alias("total_orders"),
        F.count_if(F.col("order_status") == "canceled").alias("cancelled_orders"),
    )
    hour_spine = hourly_counts.sparkSession.range(7 * 24, numPartitions=1).toDF("slot")
    grand_total = F.sum("total_orders").over(Window.partitionBy())
    return (
        hour_spine.join(hourly_counts, "slot", "left")
        .fillna(0)
        .select(
            F.floor(F.col("slot") / 24).cast("int").alias("order_day_of_week"),
            (F.col("slot") % 24).cast("int").alias("order_hour"),
            "total_orders",
            "cancelled_orders",
            ratio(F.col("total_orders"), grand_total).alias("order_share"),
        )
    )


def estimate_order_value_quantiles(star: Star, accuracy: int = 10_000) -> DataFrame:
    """Estimate monthly p50, p90 and p99 order value, with relative rank error ``1 / accuracy``."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx(
        "total_order_value", list(quantiles.values()), accuracy
    )
    return (
        star.fact_orders.where(
            "order_month is not null and total_order_value is not null"
        )
        .groupBy("order_month")
        .agg(
            F.count("*").alias("total_orders"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )
