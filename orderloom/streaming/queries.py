"""Backfill entry points that replay each streaming job over the history in an extract folder.

Each job writes under ``target``, which should be a new path and defaults to a new folder under
``spark.checkpoint.dir``. The job stops and restarts from its checkpoint between ``slices``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.datasets import LANDED_AT, ORDERS, ROW_NUMBER_COLUMN
from orderloom.sources.extracts import Extracts, read_table
from orderloom.storage.store import TableStore
from orderloom.streaming import ingest, orphans, shipments, totals
from orderloom.streaming.replay import SLICES, replay
from orderloom.warehouse.star import build_star_from_extracts


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, target: str | None = None, slices: int = SLICES
) -> DataFrame:
    """Ingest order files as they land and append their cleaned rows to staging exactly once."""
    store = TableStore.at(spark, target)
    files = read_table(spark, data_dir, "landed_files").where(
        F.col("dataset") == ORDERS.name
    )
    replay(store, ingest.order_file_ingest, [files], "file_id", slices)
    return store.read(ingest.STAGED_ORDERS).select(
        "file_id",
        "record_no",
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
    )


def stream_clean_order_items(
    spark: SparkSession, data_dir: str, target: str | None = None, slices: int = SLICES
) -> DataFrame:
    """Clean incoming items, route them to staging or quarantine, and count outcomes per day."""
    store = TableStore.at(spark, target)
    replay(
        store,
        ingest.item_cleaning,
        [Extracts(spark, data_dir)["order_items"]],
        ROW_NUMBER_COLUMN,
        slices,
    )
    return ingest.item_outcomes(store)


def stream_order_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None, slices: int = SLICES
) -> DataFrame:
    """Return each order's current state from a CDC feed with duplicate and out-of-order events."""
    store = TableStore.at(spark, target)
    replay(
        store,
        ingest.order_upsert,
        [_read_order_updates(spark, data_dir)],
        "sent_at",
        slices,
    )
    return store.read(ingest.CURRENT_ORDERS).select(
        "order_id",
        "update_id",
        "changed_at",
        "customer_id",
        "order_status",
        "order_delivered_customer_date",
    )


def stream_daily_revenue(
    spark: SparkSession, data_dir: str, target: str | None = None, slices: int = SLICES
) -> DataFrame:
    """Incrementally aggregate daily order counts and revenue, including late-arriving orders."""
    store = TableStore.at(spark, target)
    order_totals = totals.item_totals(
        build_star_from_extracts(spark, data_dir).fact_order_items
    )
    orders = Extracts(spark, data_dir)["orders"]
    replay(
        store,
        lambda stream: totals.daily_revenue(stream, order_totals),
        [orders],
        ROW_NUMBER_COLUMN,
        slices,
    )
    return totals.read_daily_revenue(store)


def stream_status_counts(
    spark: SparkSession, data_dir: str, target: str | None = None, slices: int = SLICES
) -> DataFrame:
    """Count deduplicated status changes per event-time hour, split into on-time and late."""
    store = TableStore.at(spark, target)
    replay(
        store,
        totals.status_counts,
        [_read_order_updates(spark, data_dir)],
        "sent_at",
        slices,
    )
    return totals.read_status_counts(store)


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, target: str | None = None, slices: int = SLICES
) -> DataFrame:
    """Count null ids in orders over a 24-hour sliding window, alerting above the threshold."""
    store = TableStore.at(spark, target)
    replay(
        store,
        totals.null_id_monitor,
        [Extracts(spark, data_dir)["orders"]],
        LANDED_AT,
        slices,
    )
    return store.read(totals.NULL_ID_WINDOWS)


def stream_orphan_items(
    spark: SparkSession, data_dir: str, target: str | None = None, slices: int = SLICES
) -> DataFrame:
    """Match the item and order streams, returning items whose order did not land within 30 days."""
    store = TableStore.at(spark, target)
    extracts = Extracts(spark, data_dir)
    replay(
        store,
        orphans.orphan_item_watch,
        [extracts["order_items"], extracts["orders"]],
        LANDED_AT,
        slices,
    )
    orphans.stop_waiting(store)
    return store.read(orphans.ORPHAN_ITEMS)


def stream_stalled_shipments(
    spark: SparkSession, data_dir: str, target: str | None = None, slices: int = SLICES
) -> DataFrame:
    """Return an alert for each order neither delivered nor canceled within 14 days of shipping."""
    store = TableStore.at(spark, target)
    updates = _read_order_updates(spark, data_dir)
    replay(store, shipments.stalled_shipment_watch, [updates], "sent_at", slices)
    return shipments.read_alerts(store)


def _read_order_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_updates")
