"""Predefined loads and end-to-end jobs over an extract directory.

Each job writes under ``target``, which defaults to a new directory under ``spark.checkpoint.dir``,
and returns a DataFrame describing the stored result.
"""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.cleaning.cleaners import clean_all, clean_order_items, clean_orders
from orderloom.datasets import DATASETS, LANDED_AT, ORDERS, ROW_NUMBER_COLUMN
from orderloom.defaults import AS_OF, RUN_TIME
from orderloom.functions.numbers import total
from orderloom.functions.text import first_matching_label
from orderloom.functions.times import day_of, timestamp_ntz_literal, month_start
from orderloom.operators.dedup import keep_first
from orderloom.operators.frames import status_frame, union_all
from orderloom.operators.joins import flag_unmatched
from orderloom.plans.backfill import run_backfill
from orderloom.reports import refresh
from orderloom.reports.refresh import CATEGORY_PERFORMANCE, STANDARD_TABLES
from orderloom.runtime import checkpoint
from orderloom.sources.extracts import (
    Extracts,
    landed_before,
    read_table,
    with_late_rows,
)
from orderloom.storage.loading import (
    load_staging,
    require_success,
    staging_table,
    try_load,
    upsert,
)
from orderloom.storage.store import Table, TableStore
from orderloom.warehouse.changes import clean_order_updates
from orderloom.warehouse.tables import FACT_ORDERS

CUTOFFS = (datetime(2024, 7, 1), datetime(2024, 12, 1))
LATEST_ORDERS = Table("raw", "latest_orders", ORDERS.key, partition_by="purchase_month")


def load_staging_tables(
    spark: SparkSession, data_dir: str, target: str | None = None, passes: int = 2
) -> DataFrame:
    """Overwrite the six staging tables and return loaded and stored counts for the last pass."""
    store = TableStore.at(spark, target)
    cleaned = clean_all(Extracts(spark, data_dir))
    outcomes = {}
    for _ in range(passes):
        outcomes = load_staging(store, cleaned)
    load_statuses = status_frame(
        spark,
        [
            {"dataset": name, "status": outcome.status, "rows_loaded": outcome.rows}
            for name, outcome in outcomes.items()
        ],
        "dataset string, status string, rows_loaded long",
    )
    ids = union_all(
        store.read_or_empty(staging_table(name), like=cleaned[name]).select(
            F.lit(name).alias("dataset"), F.col(dataset.key[0]).alias("id")
        )
        for name, dataset in DATASETS.items()
    )
    stored_counts = ids.groupBy("dataset").agg(
        F.count("*").alias("rows_stored"), F.count_distinct("id").alias("distinct_ids")
    )
    return load_statuses.join(stored_counts, "dataset", "left").fillna(0)


def load_write_modes(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: datetime = datetime(2024, 1, 1),
) -> DataFrame:
    """Load older and newer items into one table in each write mode and return per-step counts."""
    store = TableStore.at(spark, target)
    table = staging_table("order_items")
    items = clean_order_items(Extracts(spark, data_dir)["order_items"])
    is_new = F.col(LANDED_AT) >= timestamp_ntz_literal(cutoff)
    old_df = items.where(~is_new)
    new_df = items.where(is_new)
    empty_df = items.where(F.lit(False))
    steps = [
        ("append", old_df),
        ("append", new_df),
        ("fail", old_df),
        ("replace", empty_df),
        ("replace", new_df),
    ]

    records, snapshots = [], []
    for step_no, (mode, df) in enumerate(steps, start=1):
        outcome = try_load(store, table, df, mode)
        records.append(
            {
                "step_no": step_no,
                "write_mode": mode,
                "status": outcome.status,
                "rows_written": outcome.rows,
            }
        )
        snapshots.append(
            store.read_or_empty(table, items).select(F.lit(step_no).alias("step_no"))
        )
    stored_counts = (
        union_all(snapshots).groupBy("step_no").agg(F.count("*").alias("rows_stored"))
    )
    schema = "step_no int, write_mode string, status string, rows_written long"
    return (
        status_frame(spark, records, schema)
        .join(stored_counts, "step_no", "left")
        .fillna(0)
    )


def upsert_orders(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the change feed into the stored orders and return each order with its ``action``."""
    store = TableStore.at(spark, target)
    month = month_start(day_of("order_purchase_timestamp"))
    orders = keep_first(
        clean_orders(Extracts(spark, data_dir)["orders"]), ORDERS.key, ROW_NUMBER_COLUMN
    )
    store.replace(
        LATEST_ORDERS, orders.select(*ORDERS.columns, month.alias("purchase_month"))
    )
    before_df = store.read(LATEST_ORDERS)
    changes = clean_order_updates(read_table(spark, data_dir, "order_updates"))
    upsert(
        store,
        LATEST_ORDERS,
        changes.withColumn("purchase_month", month),
        order_by="update_id",
    )
    after_df = flag_unmatched(store.read(LATEST_ORDERS), changes, "order_id", "is_kept")
    action = first_matching_label(
        {"kept": F.col("is_kept"), "inserted": F.col("is_new")}, "updated"
    )
    return flag_unmatched(after_df, before_df, "order_id", "is_new").select(
        *ORDERS.columns, action.alias("action")
    )


def _day_before(timestamp: datetime) -> date:
    return timestamp.date() - timedelta(days=1)
