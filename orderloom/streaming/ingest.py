"""Streaming ingestion: clean valid rows into staging, quarantine invalid ones, upsert changes."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.cleaning.cleaners import clean_order_items, clean_orders
from orderloom.datasets import LANDED_AT, ORDERS
from orderloom.functions.times import day_of, month_start
from orderloom.operators.dedup import keep_last
from orderloom.operators.frames import existing_columns, union_all
from orderloom.operators.joins import filter_by_batch_keys
from orderloom.operators.merge import get_superseding_rows
from orderloom.runtime import run_concurrently
from orderloom.sources import landed
from orderloom.storage.loading import (
    ORIGIN,
    quarantine_table,
    read_partitions,
    staging_table,
    upsert_partitions,
    with_origin,
)
from orderloom.storage.store import Table, TableStore
from orderloom.streaming.job import StreamJob, append_once

STAGED_ORDERS = staging_table("orders")
STAGED_ITEMS = staging_table("order_items")
REJECTED_ITEMS = quarantine_table("order_items")
# Most updates affect recent orders, so a batch rewrites only the last few monthly partitions.
CURRENT_ORDERS = Table("live", "orders", ORDERS.key, partition_by="purchase_month")


def order_file_ingest(files: DataFrame) -> StreamJob:
    """Append the cleaned records of landed order files to staging, and quarantine the rest."""

    def process_batch(store: TableStore, batch_df: DataFrame) -> None:
        parsed = landed.parse_files(batch_df)
        orders = clean_orders(landed.dataset_rows(parsed, ORDERS.name))
        run_concurrently(
            store.spark,
            lambda: append_once(store, STAGED_ORDERS, orders),
            lambda: append_once(
                store, landed.QUARANTINE, landed.get_quarantine_records(parsed)
            ),
        )

    return StreamJob(
        "order_file_ingest", files.where(F.col("dataset") == ORDERS.name), process_batch
    )


def item_cleaning(raw_items: DataFrame) -> StreamJob:
    """Clean incoming items, appending valid rows to staging and rejected rows to quarantine."""

    def process_batch(store: TableStore, batch_df: DataFrame) -> None:
        run_concurrently(
            store.spark,
            lambda: append_once(store, STAGED_ITEMS, clean_order_items(batch_df)),
            lambda: append_once(
                store, REJECTED_ITEMS, clean_order_items.rejected(batch_df)
            ),
        )

    return StreamJob("item_cleaning", raw_items, process_batch)


def item_outcomes(store: TableStore) -> DataFrame:
    """Return ``item_cleaning`` row counts and accepted item value by landing date and outcome."""
    accepted = store.read(STAGED_ITEMS).withColumn("reason", F.lit("accepted"))
    all_items = union_all(
        [
            accepted.select(LANDED_AT, "reason", "total_item_value"),
            store.read(REJECTED_ITEMS).select(LANDED_AT, "reason"),
        ]
    )
    landed_date = day_of(LANDED_AT).alias("landed_date")
    outcome = F.col("reason").alias("outcome")
    return all_items.groupBy(landed_date, outcome).agg(
        F.count("*").alias("row_count"), F.sum("total_item_value").alias("item_value")
    )


def order_upsert(updates: DataFrame) -> StreamJob:
    """Upsert the latest update for each order, ignoring duplicate and stale updates."""

    def process_batch(
        store: TableStore, batch_df: DataFrame, months: list[date | None]
    ) -> None:
        existing = read_partitions(store, CURRENT_ORDERS, months, like=batch_df)
        matched = with_origin(
            CURRENT_ORDERS, filter_by_batch_keys(existing, batch_df, ORDERS.key)
        )
        latest = keep_last(batch_df, ORDERS.key, "update_id")
        upserts = get_superseding_rows(
            matched, latest, ORDERS.key, "update_id", lowest_wins=False, carry=[ORIGIN]
        )
        upsert_partitions(store, CURRENT_ORDERS, upserts)

    cleaned = clean_orders(updates)
    events = cleaned.select(
        "update_id",
        "changed_at",
        *existing_columns(cleaned, ORDERS.columns),
        month_start(day_of("order_purchase_timestamp")).alias("purchase_month"),
    )
    return StreamJob.tracking_dates(
        "order_upsert", events, "order_id", "purchase_month", process_batch
    )
