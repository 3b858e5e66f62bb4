"""Refresh report tables by upsert, overwriting recomputed keys and preserving all others."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.datasets import Dataset, Field
from orderloom.functions.times import month_start
from orderloom.operators.joins import filter_by_batch_keys
from orderloom.quality.checks import check_duplicates
from orderloom.reports import standard
from orderloom.reports.user_sql import run_sql_file
from orderloom.runtime import run_for_each
from orderloom.storage.loading import (
    SUCCESS,
    Outcome,
    collect_distinct_dates,
    in_partitions,
    upsert,
)
from orderloom.storage.maintenance import is_retained
from orderloom.storage.publishing import publish_folder
from orderloom.storage.store import Table, TableStore
from orderloom.warehouse.star import StoredStar
from orderloom.warehouse.tables import CUSTOMER, FACT_ORDERS, PRODUCT, SELLER

MONTH = "report_month"
DAILY_REVENUE = Table("metrics", "daily_revenue", ("report_date",), MONTH)
CATEGORY_PERFORMANCE = Table(
    "metrics", "category_performance", (MONTH, "category_name"), MONTH
)
SELLER_PERFORMANCE = Table("metrics", "seller_performance", (MONTH, SELLER.key), MONTH)
_COHORT_KEY = ("cohort_month", "order_month")
CUSTOMER_COHORT = Table("metrics", "customer_cohort", _COHORT_KEY, "cohort_month")
PERSON_COHORT = Table("metrics", "customer_cohort_by_person", _COHORT_KEY)
STANDARD_TABLES = (
    DAILY_REVENUE,
    CATEGORY_PERFORMANCE,
    CUSTOMER_COHORT,
    SELLER_PERFORMANCE,
)

_KEY_FIELDS = {
    "category_name": Field("category_name", max_length=100, required=True),
    SELLER.key: Field(SELLER.key, "bigint", required=True, parent=SELLER.table.name),
}
# Constraints that a relational database would enforce on the report tables.
REPORT_CONSTRAINTS = {
    table.name: Dataset(
        table.name,
        table.key,
        tuple(
            _KEY_FIELDS.get(name, Field(name, "date", required=True))
            for name in table.key
        ),
    )
    for table in STANDARD_TABLES
}


@dataclass(frozen=True)
class Change:
    """Inputs to an incremental refresh: the ``stored`` report rows, the order fact snapshot at the
    last refresh (``before``), and the order partitions written since then (``months``).
    """

    stored: DataFrame
    before: DataFrame
    months: list[date]


@dataclass(frozen=True)
class Report:
    """A report's target table and the functions that compute one row per key from the warehouse.

    The optional ``update`` returns only the rows that a change may have affected. ``first_day`` is
    the earliest date that the report covers.
    """

    table: Table
    compute: Callable[[StoredStar], DataFrame]
    update: Callable[[StoredStar, Change], DataFrame] | None = None
    first_day: date = date.min

    def refresh(self, store: TableStore, star: StoredStar) -> Outcome:
        """Recompute and upsert the report. A failure is recorded and leaves the table unchanged."""
        return self._upsert(store, star, self.compute)

    def catch_up(self, store: TableStore) -> Outcome:
        """Incrementally refresh the report from the warehouse in ``store``.

        Every refresh records its source table versions. Changing an item always rewrites its
        order, so only the order fact's partitions are checked. Falls back to a full refresh if
        products or sellers were reloaded, or if the previous order snapshot is no longer retained.
        """
        star = StoredStar(store)
        previous_sources = store.version(self.table).notes
        current_sources = self._sources(star)
        can_update = (
            self.update
            and current_sources["first_day"]
            >= previous_sources.get("first_day", date.max.isoformat())
            and current_sources["catalogue"] == previous_sources["catalogue"]
            and is_retained(store, FACT_ORDERS, previous_sources["orders"])
        )
        if not can_update:
            return self.refresh(store, star)
        if previous_sources == current_sources:
            return Outcome(SUCCESS)
        change = Change(
            store.read(self.table),
            store.read(FACT_ORDERS, previous_sources["orders"]),
            store.changed_partitions(FACT_ORDERS, since=previous_sources["orders"]),
        )
        return self._upsert(store, star, lambda star: self.update(star, change))

    def _sources(self, star: StoredStar) -> dict:
        return {
            "orders": star.version_of(FACT_ORDERS),
            "catalogue": [
                star.version_of(dimension.table) for dimension in (PRODUCT, SELLER)
            ],
            "first_day": self.first_day.isoformat(),
        }

    def _upsert(
        self,
        store: TableStore,
        star: StoredStar,
        compute: Callable[[StoredStar], DataFrame],
    ) -> Outcome:
        try:
            rows_written = upsert_report(
                store, self.table, compute(star), **self._sources(star)
            )
        except Exception as error:
            return Outcome.failure(f"refresh of {self.table}", error)
        return Outcome(SUCCESS, rows_written)


def standard_reports(as_of: date, run_time: datetime) -> dict[str, Report]:
    """Return the four reports that every run refreshes, keyed by name."""
    first_day = as_of - timedelta(days=standard.LOOKBACK_DAYS)

    def compute_daily(star: StoredStar) -> DataFrame:
        return standard.daily_revenue(star, as_of, run_time)

    def compute_daily_incremental(star: StoredStar, change: Change) -> DataFrame:
        days = star.dim_date.where(F.col("full_date") >= first_day.isoformat()).select(
            "full_date"
        )
        new_days = days.subtract(change.stored.select("report_date"))
        months = [
            *change.months,
            *collect_distinct_dates(new_days, month_start("full_date")),
        ]
        days = compute_daily(star.in_months(months)).withColumn(
            MONTH, month_start("report_date")
        )
        return days.where(in_partitions(DAILY_REVENUE, months))

    def build_monthly_report(
        table: Table, compute: Callable[[StoredStar], DataFrame]
    ) -> Report:
        return Report(
            table, compute, lambda star, change: compute(star.in_months(change.months))
        )

    reports = (
        Report(DAILY_REVENUE, compute_daily, compute_daily_incremental, first_day),
        build_monthly_report(CATEGORY_PERFORMANCE, standard.category_performance),
        Report(CUSTOMER_COHORT, standard.customer_cohort, _compute_affected_cohorts),
        build_monthly_report(SELLER_PERFORMANCE, standard.seller_performance),
    )
    return {report.table.name: report for report in reports}


def sql_report(sql_dir: str, name: str, key_cols: Iterable[str]) -> Report:
    """Build a report from the query in ``<sql_dir>/<name>.sql``; see ``run_sql_file``."""
    table = Table("metrics", name, tuple(key_cols))

    def compute(star: StoredStar) -> DataFrame:
        df = run_sql_file(star.store, f"{sql_dir}/{name}.sql")
        if not check_duplicates(df, table.key).first().passed:
            raise ValueError(
                f"{name}.sql gives several rows for one {', '.join(table.key)}"
            )
        return df

    return Report(table, compute)


def refresh_reports(
    store: TableStore,
    reports: Mapping[str, Report],
    names: Iterable[str] | None = None,
    changed_only: bool = False,
    publish_to: str | None = None,
) -> dict[str, Outcome]:
    """Refresh the named reports sequentially, or all concurrently, from the stored warehouse.

    An unknown name or a failure does not stop the others. ``changed_only`` enables incremental
    refresh; see ``Report.catch_up``. If ``publish_to`` is set, each refreshed report is also
    published as a plain Parquet directory at ``<publish_to>/<name>``.
    """
    star = StoredStar(store)

    def refresh_report(name: str) -> Outcome:
        try:
            if name not in reports:
                raise LookupError(f"no report named {name}")
            report = reports[name]
            outcome = (
                report.catch_up(store) if changed_only else report.refresh(store, star)
            )
            if publish_to and outcome.succeeded:
                publish_folder(read_report(store, report.table), f"{publish_to}/{name}")
        except Exception as error:
            return Outcome.failure(f"refresh of {name}", error)
        return outcome

    if names is None:
        return run_for_each(store.spark, refresh_report, reports)
    return {name: refresh_report(name) for name in dict.fromkeys(names)}


def upsert_report(store: TableStore, table: Table, df: DataFrame, **notes) -> int:
    """Upsert a report's rows, one per key. Daily revenue is partitioned by month."""
    output_df = (
        df.withColumn(MONTH, month_start("report_date"))
        if table == DAILY_REVENUE
        else df
    )
    return upsert(store, table, output_df, one_per_key=True, **notes)


def read_report(store: TableStore, table: Table) -> DataFrame:
    """Read a stored report, dropping any partition column that was added on write."""
    return (
        store.read(table).drop(MONTH) if table == DAILY_REVENUE else store.read(table)
    )


def _compute_affected_cohorts(star: StoredStar, change: Change) -> DataFrame:
    """Recompute the previous and current cohorts of accounts whose orders changed."""
    key_cols = [CUSTOMER.key]
    snapshots = (change.before, star.fact_orders)
    old_df, new_df = (
        orders.where(in_partitions(FACT_ORDERS, change.months)).select(
            *key_cols, "order_month", "total_revenue", F.lit(sign).alias("sign")
        )
        for orders, sign in zip(snapshots, (-1, 1))
    )
    diff_df = (
        old_df.union(new_df)
        .groupBy(*old_df.columns[:-1])
        .agg(F.sum("sign").alias("gained"))
    )
    cohort_months = {
        month
        for orders in snapshots
        for month in collect_distinct_dates(
            filter_by_batch_keys(orders, diff_df.where("gained != 0"), key_cols)
            .groupBy(*key_cols)
            .agg(F.min("order_month").alias("cohort_month")),
            "cohort_month",
        )
    }
    cohort_orders = star.fact_orders.where(in_partitions(FACT_ORDERS, cohort_months))
    cohort_star = star.with_orders(
        filter_by_batch_keys(star.fact_orders, cohort_orders, key_cols)
    )
    return standard.customer_cohort(cohort_star).where(
        in_partitions(CUSTOMER_COHORT, cohort_months)
    )
