"""Predefined report refreshes over an extract directory.

Each upserts its report under ``target`` and returns the stored table. If ``target`` is omitted, a
new directory under ``spark.checkpoint.dir`` is used.
"""

from collections.abc import Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.cleaning.cleaners import (
    clean_all,
    clean_dataset,
    clean_order_items,
    clean_orders,
)
from orderloom.defaults import AS_OF, RUN_TIME
from orderloom.operators.dedup import keep_first_sparse
from orderloom.operators.frames import status_frame
from orderloom.operators.joins import lookup
from orderloom.operators.merge import label_changes
from orderloom.reports import refresh, standard
from orderloom.reports.reconciliation import reconcile_reports
from orderloom.reports.user_sql import try_run_sql_file
from orderloom.runtime import checkpoint
from orderloom.sources.extracts import Extracts, landed_before, read_table
from orderloom.storage.inventory import summarize_tables
from orderloom.storage.loading import Outcome, require_success
from orderloom.storage.store import Table, TableStore
from orderloom.warehouse import rows
from orderloom.warehouse.changes import apply_order_updates
from orderloom.warehouse.loading import WAREHOUSE_DATASETS, Warehouse
from orderloom.warehouse.queries import build_dim_sellers
from orderloom.warehouse.star import DerivedStar, StoredStar, build_star_from_extracts
from orderloom.warehouse.tables import FACT_ORDER_ITEMS

BUNDLED_REPORTS = f"file:{Path(__file__).resolve().parent / 'custom'}"

# The reports to refresh. One name is unknown, so the result also shows how a failure is recorded.
SCHEDULE = (
    "daily_revenue",
    "category_performance",
    "no_such_report",
    "customer_cohort",
    "seller_performance",
)


def daily_revenue(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: date = AS_OF,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Refresh daily order counts and revenue from 90 days before ``as_of``, filling date gaps."""
    report_df = standard.daily_revenue(
        build_star_from_extracts(spark, data_dir), as_of, run_time
    )
    return _read_stored_report(
        TableStore.at(spark, target), refresh.DAILY_REVENUE, report_df
    )


def category_performance(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Refresh delivered orders, units, revenue, price and freight ratio per month and category."""
    report_df = standard.category_performance(build_star_from_extracts(spark, data_dir))
    return _read_stored_report(
        TableStore.at(spark, target), refresh.CATEGORY_PERFORMANCE, report_df
    )


def customer_cohort(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Refresh account retention and revenue by first-order month and activity month."""
    report_df = standard.customer_cohort(build_star_from_extracts(spark, data_dir))
    return _read_stored_report(
        TableStore.at(spark, target), refresh.CUSTOMER_COHORT, report_df
    )


def customer_cohort_by_person(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Refresh cohort retention by person, so returning under a new account counts as retained."""
    report_df = standard.customer_cohort(
        build_star_from_extracts(spark, data_dir), by_person=True
    )
    return _read_stored_report(
        TableStore.at(spark, target), refresh.PERSON_COHORT, report_df
    )


def seller_performance(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Refresh the monthly seller scorecard: orders, revenue, delivery days and on-time rate."""
    store = TableStore.at(spark, target)
    keys_df = build_dim_sellers(spark, data_dir, store.root).select(
        "seller_id", "seller_key"
    )
    monthly_df = standard.aggregate_seller_months(
        build_star_from_extracts(spark, data_dir)
    )
    joined_df = lookup(
        monthly_df.withColumnRenamed("seller_key", "seller_id"), keys_df, "seller_id"
    )
    report_df = joined_df.select("report_month", "seller_id", *monthly_df.columns[1:])
    return _read_stored_report(store, refresh.SELLER_PERFORMANCE, report_df)


def daily_revenue_second_refresh(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    first_as_of: date = date(2024, 10, 31),
    first_run_time: datetime = datetime(2024, 11, 1),
) -> DataFrame:
    """Refresh daily revenue from rows landed before ``first_run_time``, then from all rows.

    Late-arriving rows update days still in the lookback window; older days are left unchanged.
    """
    store = TableStore.at(spark, target)
    raw = Extracts(spark, data_dir)
    initial_star = DerivedStar(
        lambda name: clean_dataset(name, landed_before(raw[name], first_run_time))
    )
    initial_df = standard.daily_revenue(initial_star, first_as_of, first_run_time)
    refresh.upsert_report(store, refresh.DAILY_REVENUE, initial_df)
    return daily_revenue(spark, data_dir, store.root)


def seller_performance_second_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Restate the stored seller scorecard after applying the order change feed, and label changes.

    A row whose orders were all returned is no longer produced; it is retained and marked 'stale'.
    """
    store = TableStore.at(spark, target)
    raw = Extracts(spark, data_dir)
    warehouse = Warehouse(store, RUN_TIME)
    table = refresh.SELLER_PERFORMANCE
    build_dim_sellers(spark, data_dir, store.root)
    warehouse.load_items(clean_order_items(raw["order_items"]))
    cleaned = clean_orders(raw["orders"])
    orders = rows.build_order_rows(cleaned)
    order_months = rows.select_order_ids_and_month(cleaned)
    warehouse.load_orders(orders, store.read(FACT_ORDER_ITEMS), outline=order_months)
    before_df = _read_stored_report(
        store, table, standard.seller_performance(StoredStar(store))
    )

    apply_order_updates(warehouse, read_table(spark, data_dir, "order_updates"))
    restated_df = checkpoint(standard.seller_performance(StoredStar(store)))
    changes_df = label_changes(before_df, restated_df, table.key, missing="stale")
    after_df = _read_stored_report(store, table, restated_df)
    return after_df.join(changes_df, list(table.key)).select(
        *before_df.columns, "change"
    )


def refresh_all_reports(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    schedule: Sequence[str] = SCHEDULE,
    passes: int = 2,
) -> DataFrame:
    """Load the warehouse, refresh the scheduled reports and summarize the last pass.

    Refreshes are idempotent, and a failed report does not block the others.
    """
    store = TableStore.at(spark, target)
    _load_warehouse(store, data_dir)
    reports = refresh.standard_reports(AS_OF, RUN_TIME)
    outcomes = {}
    for _ in range(passes):
        outcomes = refresh.refresh_reports(store, reports, schedule)
    records = [
        {
            "name": name,
            "status": outcome.status,
            "rows_affected": outcome.rows if outcome.succeeded else None,
            "error": outcome.error,
        }
        for name, outcome in outcomes.items()
    ]
    return (
        status_frame(
            spark,
            records,
            "name string, status string, rows_affected long, error string",
        )
        .join(summarize_tables(store, refresh.STANDARD_TABLES), "name", "left")
        .selectExpr(
            "name as report",
            "status",
            "rows_affected",
            "row_count as rows_stored",
            "amount as revenue",
            "error",
        )
    )


def custom_report_refresh(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    name: str = "sales_by_day_kind",
    key: Sequence[str] = ("year", "quarter", "day_kind"),
    sql_dir: str = BUNDLED_REPORTS,
) -> DataFrame:
    """Refresh a report from a SQL file; by default, sales on holidays, weekends and workdays.

    If the file is missing or the query fails, return a single failure status row instead.
    """
    store = TableStore.at(spark, target)
    _load_warehouse(store, data_dir, read_table(spark, data_dir, "holidays"))
    report = refresh.sql_report(sql_dir, name, key)
    outcome = report.refresh(store, StoredStar(store))
    return (
        store.read(report.table)
        if outcome.succeeded
        else _build_failure_status(spark, name, outcome)
    )


def report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile total monthly revenue with the category, seller and cohort reports."""
    star = build_star_from_extracts(
        spark, data_dir, dedup=keep_first_sparse
    ).materialized()
    return reconcile_reports(
        star,
        categories=standard.category_performance(star),
        sellers=standard.seller_performance(star),
        cohorts=standard.customer_cohort(star),
    )


def _load_warehouse(
    store: TableStore, data_dir: str, holidays: DataFrame | None = None
) -> Warehouse:
    raw = Extracts(store.spark, data_dir)
    warehouse = Warehouse(store, RUN_TIME)
    cleaned = clean_all(
        {name: raw[name] for name in WAREHOUSE_DATASETS}, keep_first_sparse
    )
    warehouse.load_all(cleaned, holidays)
    return warehouse


def _build_failure_status(
    spark: SparkSession, name: str, outcome: Outcome
) -> DataFrame:
    record = {"report": name, "status": outcome.status, "error": outcome.error}
    return status_frame(spark, [record], "report string, status string, error string")


def _read_stored_report(
    store: TableStore, table: Table, report_df: DataFrame
) -> DataFrame:
    refresh.upsert_report(store, table, report_df)
    return refresh.read_report(store, table)
