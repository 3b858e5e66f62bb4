"""Order fulfilment and delivery performance analytics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.numbers import TOTAL_TYPE, ratio
from orderloom.functions.text import tidy
from orderloom.functions.times import seconds_between
from orderloom.operators.frames import explode_records
from orderloom.operators.joins import lookup
from orderloom.operators.ordered import OrderedRows
from orderloom.warehouse.star import Star

# Start and end timestamp columns for each fulfilment stage.
STAGES = {
    "approval": ("order_purchase_timestamp", "order_approved_at"),
    "handover": ("order_approved_at", "order_delivered_carrier_date"),
    "transit": ("order_delivered_carrier_date", "order_delivered_customer_date"),
}
_SECONDS_PER_HOUR = 3600
_BACKLOG_TYPES = {
    "open_orders": "bigint",
    "open_value": TOTAL_TYPE,
    "overdue_orders": "bigint",
}


def delivery_lanes(star: Star) -> DataFrame:
    """Compute delivery days and on-time rate per state-to-state lane. Orders count once per lane."""
    lane_keys = ["seller_state", "customer_state"]
    orders = star.with_customer(
        star.orders.where("order_status = 'delivered' and delivery_days >= 0")
    )
    origins = (
        star.with_seller(star.fact_order_items)
        .select("order_id", "seller_state")
        .distinct()
    )
    # Reduce each lane to a histogram of delivery days, then derive exact quantiles from it.
    histogram = (
        lookup(origins, orders, "order_id")
        .dropna(subset=lane_keys)
        .groupBy(*lane_keys, "delivery_days")
        .agg(
            F.count("*").alias("orders"),
            F.count_if("is_delivered_on_time").alias("on_time"),
        )
    )
    lane_window = Window.partitionBy(*lane_keys)
    cumulative = histogram.withColumns(
        {
            "reached": F.sum("orders").over(lane_window.orderBy("delivery_days")),
            "lane_orders": F.sum("orders").over(lane_window),
        }
    )

    def compute_percentile(percent: int) -> Column:
        meets_threshold = F.col("reached") * 100 >= F.col("lane_orders") * percent
        return F.min(F.when(meets_threshold, F.col("delivery_days")))

    return cumulative.groupBy(*lane_keys).agg(
        F.sum("orders").alias("total_orders"),
        ratio(F.sum(F.col("orders") * F.col("delivery_days")), F.sum("orders")).alias(
            "avg_days"
        ),
        compute_percentile(50).alias("median_days"),
        compute_percentile(90).alias("p90_days"),
        ratio(F.sum("on_time"), F.sum("orders")).alias("on_time_rate"),
    )


def compute_fulfilment_funnel(star: Star) -> DataFrame:
    """Compute entered and completed order counts and durations per purchase month and stage."""
    stages, entered = [], F.lit(True)
    for stage, (start, end) in STAGES.items():
        completed = entered & (F.col(end) >= F.col(start))
        seconds = F.when(completed, seconds_between(F.col(start), F.col(end)))
        stages.append(
            {"stage": F.lit(stage), "has_entered": entered, "seconds": seconds}
        )
        entered = completed
    return (
        star.orders.where(F.isnotnull("order_month"))
        .select("order_month", explode_records(stages))
        .groupBy("order_month", "stage")
        .agg(
            F.count_if("has_entered").alias("entered"),
            F.count("seconds").alias("completed"),
            ratio(F.count("seconds"), F.count_if("has_entered")).alias(
                "completion_rate"
            ),
            _mean_hours("seconds").alias("avg_hours"),
            ratio(F.max("seconds"), F.lit(_SECONDS_PER_HOUR)).alias("max_hours"),
        )
    )


def shipping_limit_breaches(star: Star) -> DataFrame:
    """Summarize each seller's items shipped past the deadline and how many were delivered late."""
    shipped_at = F.col("order_delivered_carrier_date")
    deadline = F.col("shipping_limit")
    orders = star.orders.where(shipped_at.isNotNull()).select(
        "order_id", shipped_at, "is_delivered_on_time"
    )
    is_breached = shipped_at > deadline
    seller_metrics = (
        lookup(star.fact_order_items.where(deadline.isNotNull()), orders, "order_id")
        .withColumn(
            "seconds_over", F.when(is_breached, seconds_between(deadline, shipped_at))
        )
        .groupBy("seller_key")
        .agg(
            F.count("*").alias("judged_items"),
            F.count("seconds_over").alias("breached_items"),
            ratio(F.count("seconds_over"), F.count("*")).alias("breach_rate"),
            _mean_hours("seconds_over").alias("avg_hours_over"),
            F.count_if(is_breached & ~F.col("is_delivered_on_time")).alias(
                "breached_and_late"
            ),
        )
    )
    return star.with_seller(seller_metrics).select(
        "seller_id", *seller_metrics.columns[1:]
    )


def open_order_backlog(star: Star) -> DataFrame:
    """Compute the backlog of open and overdue orders at the end of each calendar day.

    Instead of exploding an order into one row per open day, emit a positive delta when it enters
    the backlog and a negative delta when it leaves, then take a running sum over the calendar.
    """
    status = F.coalesce("order_status", F.lit(""))
    missing_delivery_date = (status == "delivered") & F.isnull("delivery_date")
    is_tracked = (
        F.isnotnull("order_date")
        & ~status.isin("canceled", "unavailable")
        & ~missing_delivery_date
    )
    daily_deltas = (
        star.fact_orders.where(is_tracked)
        .select(explode_records(_backlog_deltas()))
        .groupBy("report_date")
        .agg(*(F.sum(name).alias(name) for name in _BACKLOG_TYPES))
    )
    # There is one row per calendar day, so the unpartitioned window is small at any data volume.
    running_window = Window.orderBy("report_date")
    running_totals = {
        name: F.zeroifnull(F.sum(name).over(running_window)).try_cast(data_type)
        for name, data_type in _BACKLOG_TYPES.items()
    }
    date_spine = star.dim_date.selectExpr("full_date as report_date")
    return date_spine.join(daily_deltas, "report_date", "left").withColumns(
        running_totals
    )


def compute_status_transitions(updates: DataFrame) -> DataFrame:
    """Compute the count and average duration of each order status transition in the change feed.

    Duration is measured from when the order entered the status; repeated updates do not reset it.
    """
    status = F.coalesce(tidy("order_status"), F.lit("NONE")).alias("status")
    events = updates.where(F.isnotnull("order_id")).select(
        "order_id", "changed_at", "update_id", status
    )
    ordered = OrderedRows.of(
        events.distinct(), ["order_id"], ["changed_at", "update_id"]
    )
    changes = ordered.last_before(previous=F.col("status")).where(
        F.expr("not previous <=> status")
    )
    return (
        changes.last_before(before=F.struct("status", "changed_at"))
        .rows.where("before is not null")
        .withColumn(
            "seconds", seconds_between(F.col("before.changed_at"), F.col("changed_at"))
        )
        .groupBy(
            F.col("before.status").alias("from_status"),
            F.col("status").alias("to_status"),
        )
        .agg(
            F.count("*").alias("transitions"), _mean_hours("seconds").alias("avg_hours")
        )
    )


def _backlog_deltas() -> list[dict[str, Column]]:
    """Build the deltas for an order opening and becoming overdue, with reversals on delivery."""
    delivery_date = F.col("delivery_date")
    zero_deltas = dict.fromkeys(_BACKLOG_TYPES, F.lit(0))

    def build_deltas(start: Column, **amounts: Column) -> list[dict[str, Column]]:
        is_open = delivery_date.isNull() | (delivery_date > start)
        reversals = {name: -amount for name, amount in amounts.items()}
        return [
            {"report_date": F.when(is_open, start)} | zero_deltas | amounts,
            {"report_date": F.when(is_open, delivery_date)} | zero_deltas | reversals,
        ]

    first_overdue_date = F.greatest("order_date", F.date_add("estimated_date", 1))
    overdue_from = F.when(F.isnotnull("estimated_date"), first_overdue_date)
    return [
        *build_deltas(
            F.col("order_date"), open_orders=F.lit(1), open_value=F.col("total_revenue")
        ),
        *build_deltas(overdue_from, overdue_orders=F.lit(1)),
    ]


def _mean_hours(seconds_col: str) -> Column:
    return ratio(F.sum(seconds_col), F.count(seconds_col) * _SECONDS_PER_HOUR)
