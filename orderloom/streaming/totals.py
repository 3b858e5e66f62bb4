"""Streaming aggregations that maintain running totals in small report tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.cleaning.cleaners import clean_orders
from orderloom.datasets import LANDED_AT, ROW_NUMBER_COLUMN
from orderloom.functions.numbers import total, within_percent
from orderloom.functions.text import tidy
from orderloom.functions.times import (
    day_of,
    from_event_time,
    hour_of,
    hours_interval,
    month_start,
    to_event_time,
    week_start,
)
from orderloom.operators.joins import filter_by_keys_with_pushdown
from orderloom.quality.checks import NULL_THRESHOLD_PCT
from orderloom.reports.standard import REVENUE
from orderloom.runtime import checkpoint, materialize
from orderloom.storage.loading import collect_distinct_dates, read_partitions, upsert
from orderloom.storage.store import Table, TableStore
from orderloom.streaming.job import StreamJob

COUNTED_UPDATES = Table(
    "live", "counted_updates", ("update_id",), partition_by="sent_week"
)
DAILY_TOTALS = Table("live", "daily_revenue", ("report_date",), "month")
STATUS_COUNTS = Table(
    "live", "status_counts", ("window_start", "status_label"), "month"
)
NULL_ID_WINDOWS = Table("live", "null_id_windows", ("window_start",))

LATE_AFTER_HOURS = 24
_ORDER_SUMS = ("gross_revenue", "total_freight")
# Wide enough that a running sum never overflows; narrowed to the report's type on read.
_RUNNING_SUM = "decimal(28,2)"


def item_totals(items: DataFrame) -> DataFrame:
    """Materialize item totals per order, sorted by id, as the static side of ``daily_revenue``."""
    order_totals = items.groupBy("order_id").agg(
        F.sum("total_value").alias("gross_revenue"),
        F.sum("freight_value").alias("total_freight"),
    )
    return materialize(order_totals.orderBy("order_id"))


def daily_revenue(raw_orders: DataFrame, order_totals: DataFrame) -> StreamJob:
    """Aggregate by purchase date, counting only each order's first record, however late it arrives.

    Duplicates can arrive arbitrarily late, so Spark's state store tracks the batch in which each
    order was first seen. It holds a few values per order, and a batch accesses only its own keys.
    """
    # In a stream, current_timestamp() is the batch timestamp, which is stable across retries.
    cleaned = clean_orders(raw_orders).withColumns(
        {
            "order_date": day_of("order_purchase_timestamp"),
            "batch_time": F.current_timestamp(),
        }
    )
    deduplicated = cleaned.groupBy("order_id").agg(
        F.min_by(F.struct("order_date", "order_status"), ROW_NUMBER_COLUMN).alias(
            "first"
        ),
        (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
    )

    def process_batch(store: TableStore, batch_df: DataFrame) -> None:
        new_orders = checkpoint(batch_df.where("is_new").select("order_id", "first.*"))
        new_order_totals = filter_by_keys_with_pushdown(
            order_totals, new_orders, "order_id"
        )
        status = F.col("order_status")
        increments = new_orders.join(new_order_totals, "order_id", "left").select(
            F.col("order_date").alias("report_date"),
            F.lit(1).alias("total_orders"),
            (status == "delivered").cast("int").alias("delivered_orders"),
            (status == "canceled").cast("int").alias("cancelled_orders"),
            *_ORDER_SUMS,
        )
        _increment_totals_once(
            store, DAILY_TOTALS, increments.where(F.isnotnull("report_date"))
        )

    return StreamJob("daily_revenue", deduplicated, process_batch, "update")


def read_daily_revenue(store: TableStore) -> DataFrame:
    """Return the live daily report: order counts, gross revenue, freight and net revenue."""
    amount_cols = {name: F.col(name) for name in _ORDER_SUMS}
    amount_cols["net_revenue"] = F.col("gross_revenue") - F.col("total_freight")
    cast_cols = {name: amount.try_cast(REVENUE) for name, amount in amount_cols.items()}
    return store.read(DAILY_TOTALS).drop("month").withColumns(cast_cols)


def status_counts(updates: DataFrame) -> StreamJob:
    """Count on-time and late status changes per event-time hour.

    Updates are deduplicated regardless of arrival time. Duplicates share a ``sent_at``, so
    processed ids are partitioned by its week and a batch reads only its own weeks. The ids are
    committed last: a retried batch finds the same new updates, and skips the counts if they are
    already committed.
    """
    is_late = F.col("sent_at") > F.col("changed_at") + hours_interval(LATE_AFTER_HOURS)
    events = updates.select(
        "update_id",
        week_start(day_of("sent_at")).alias("sent_week"),
        hour_of("changed_at").alias("window_start"),
        F.coalesce(tidy("order_status"), F.lit("NONE")).alias("status_label"),
        (~is_late).cast("int").alias("timely_updates"),
        is_late.cast("int").alias("late_updates"),
    )

    def process_batch(store: TableStore, batch_df: DataFrame) -> None:
        if store.finished(COUNTED_UPDATES):
            return
        processed_ids = read_partitions(
            store,
            COUNTED_UPDATES,
            collect_distinct_dates(batch_df, "sent_week"),
            like=batch_df,
        )
        new_updates = checkpoint(
            batch_df.distinct().join(processed_ids, "update_id", "left_anti")
        )
        _increment_totals_once(
            store, STATUS_COUNTS, new_updates.drop("update_id", "sent_week")
        )
        store.append(COUNTED_UPDATES, new_updates.select("update_id", "sent_week"))

    return StreamJob("status_counts", events, process_batch)


def read_status_counts(store: TableStore) -> DataFrame:
    """Return the counts of on-time and late status changes per hour and status."""
    return store.read(STATUS_COUNTS).drop("month")


def null_id_monitor(
    raw_orders: DataFrame, threshold_pct: float = NULL_THRESHOLD_PCT
) -> StreamJob:
    """Count null ids in 24-hour windows sliding by 6 hours; set ``alert`` above ``threshold_pct``.

    Windows are never evicted, so state grows by four small rows per day.
    """
    window_counts = (
        raw_orders.withColumn("landed", to_event_time(LANDED_AT))
        .groupBy(F.window("landed", "24 hours", "6 hours"))
        .agg(
            F.count("*").alias("total_rows"),
            F.count_if(F.isnull("order_id")).alias("null_order_ids"),
            F.count_if(F.isnull("customer_id")).alias("null_customer_ids"),
        )
    )
    max_null_count = F.greatest("null_order_ids", "null_customer_ids")
    window_metrics = window_counts.select(
        from_event_time(F.col("window.start")).alias("window_start"),
        *window_counts.columns[1:],
        (~within_percent(max_null_count, F.col("total_rows"), threshold_pct)).alias(
            "alert"
        ),
    )

    def process_batch(store: TableStore, batch_df: DataFrame) -> None:
        upsert(store, NULL_ID_WINDOWS, batch_df)

    return StreamJob("null_id_monitor", window_metrics, process_batch, "update")


def _increment_totals_once(
    store: TableStore, table: Table, increments: DataFrame
) -> None:
    """Idempotently add a batch's increments to the totals, rewriting only the affected months."""
    sum_exprs = [
        total(name, _RUNNING_SUM if name in _ORDER_SUMS else "bigint").alias(name)
        for name in increments.drop(*table.key).columns
    ]
    increments_with_month = increments.withColumn(
        "month", month_start(day_of(table.key[0]))
    )
    batch_totals = checkpoint(
        increments_with_month.groupBy(*table.key, "month").agg(*sum_exprs)
    )
    months = collect_distinct_dates(batch_totals, "month")
    combined = batch_totals.unionByName(
        read_partitions(store, table, months, like=batch_totals)
    )
    updated_totals = table.arrange(
        combined.groupBy(*table.key, "month").agg(*sum_exprs)
    )
    store.once(
        table, lambda: store.draft(table, updated_totals).replace_partitions(months)
    )
