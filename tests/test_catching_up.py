"""Tests for how incremental refreshes interact with full refreshes and retention cleanup."""

import shutil
from datetime import date, datetime
from pathlib import Path

import pytest

from orderloom.cleaning.cleaners import clean_all
from orderloom.defaults import RUN_TIME
from orderloom.reports import refresh
from orderloom.storage.loading import upsert
from orderloom.warehouse.loading import Warehouse
from orderloom.warehouse.star import StoredStar
from orderloom.warehouse.tables import FACT_ORDERS
from tests.shop import customer, order, raw_datasets
from tests.support import frame, sorted_rows

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
COHORT_REPORT = refresh.standard_reports(date(2024, 3, 31), datetime(2024, 4, 1))[
    "customer_cohort"
]


@pytest.fixture
def shop(spark, store):
    """Load a warehouse with two customers: one with a January order, one with a February order."""
    raw = raw_datasets(
        spark,
        orders=[order("a", "x", "2024-01-31"), order("b", "y", "2024-02-05")],
        customers=[customer(customer_id, customer_id) for customer_id in "xy"],
    )
    Warehouse(store, RUN_TIME).load_all(clean_all(raw))
    return store


def restate_february(store, revenue: int | None) -> None:
    update_df = frame(
        store.spark, "order_id string, total_revenue int", [("b", revenue)]
    )
    upsert(store, FACT_ORDERS, update_df)


def read_cohort_revenues(store) -> dict:
    return dict(
        sorted_rows(
            store.read(COHORT_REPORT.table).select("cohort_month", "cohort_revenue")
        )
    )


def test_incremental_refresh_starts_from_last_full_refresh(shop):
    COHORT_REPORT.catch_up(shop)
    restate_february(shop, 5)
    COHORT_REPORT.refresh(shop, StoredStar(shop))
    assert read_cohort_revenues(shop) == {JANUARY: None, FEBRUARY: 5}
    restate_february(shop, None)
    result = COHORT_REPORT.catch_up(shop)
    assert read_cohort_revenues(shop) == {JANUARY: None, FEBRUARY: None}
    assert result.rows == 1


def test_falls_back_to_full_refresh_when_superseded_partition_is_deleted(shop):
    COHORT_REPORT.catch_up(shop)
    (superseded_partition,) = Path(shop.location(FACT_ORDERS)).glob(
        f"*/order_month={FEBRUARY}"
    )
    restate_february(shop, 5)
    shutil.rmtree(superseded_partition)
    assert COHORT_REPORT.catch_up(shop).rows == 2
    assert read_cohort_revenues(shop) == {JANUARY: None, FEBRUARY: 5}
