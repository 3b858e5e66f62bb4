"""Test the standard reports against hand-calculated results, and test report refreshes."""

from datetime import date, datetime

import pytest

from orderloom.cleaning.cleaners import clean_all
from orderloom.definitions import build_sql
from orderloom.reports import queries, refresh, standard
from orderloom.reports.user_sql import try_run_sql_file
from orderloom.storage.store import TableStore
from orderloom.warehouse.loading import Warehouse
from orderloom.warehouse.star import Star, StoredStar
from tests.shop import customer, item, order, product, raw_datasets, seller, build_star
from tests.support import assert_same_rows, executed_plan, sorted_rows, open_duckdb

RUN_TIME = datetime(2021, 3, 1)


@pytest.fixture(scope="module")
def raw(spark):
    return raw_datasets(
        spark,
        orders=[
            order(
                "a",
                "x",
                "2021-01-15",
                delivered="2021-01-17 23:00:00",
                promised="2021-01-17",
            ),
            order(
                "b", "z", "2021-01-15", delivered="2021-01-23", promised="2021-01-22"
            ),
            order("c", "y", "2021-02-10", status="canceled"),
            order("d", "x", "2021-02-10"),
        ],
        order_items=[
            item("a", 1, "ball", "s", "10", "2"),
            item("a", 2, "ball", "s", "20", "3"),
            item("b", 1, "novel", "s", "40", "10"),
            item("c", 1, "ball", "t", "10", "1"),
            item("d", 1, "novel", "t", "0", "0"),
        ],
        customers=[customer("x", "ann"), customer("y", "ann"), customer("z", "bo")],
        products=[product("ball", "toys"), product("novel", "books")],
        sellers=[seller("s"), seller("t")],
    )


@pytest.fixture(scope="module")
def stored_star(spark, raw, tmp_path_factory) -> StoredStar:
    store = TableStore(spark, str(tmp_path_factory.mktemp("star")))
    Warehouse(store, RUN_TIME).load_all(clean_all(raw))
    return StoredStar(store)


@pytest.fixture(params=["derived", "stored"])
def star(request, raw, stored_star) -> Star:
    return build_star(raw) if request.param == "derived" else stored_star


def as_text(report_df) -> list[str]:
    return [" ".join(map(str, row)) for row in sorted_rows(report_df)]


def test_daily_revenue_includes_all_statuses_and_fills_date_gaps(star):
    daily_rows = as_text(
        standard.daily_revenue(star, date(2021, 2, 10), RUN_TIME).drop("updated_at")
    )
    assert len(daily_rows) == 27
    assert [daily_rows[0], daily_rows[1], daily_rows[-1]] == [
        "2021-01-15 2 2 0 85.00 15.00 70.00 42.50 2",
        "2021-01-16 0 0 0 0.00 0.00 0.00 None 0",
        "2021-02-10 2 1 1 11.00 1.00 10.00 5.50 2",
    ]


def test_lookback_window_includes_start_date_and_has_no_upper_bound(stored_star):
    report_df = standard.daily_revenue(
        stored_star, date(2021, 2, 5), RUN_TIME, lookback_days=2
    )
    assert [row[0].day for row in sorted_rows(report_df)] == list(range(3, 11))
    assert (
        ">= 2021-02-01)]"
        in executed_plan(report_df).split("PartitionFilters: [isnotnull")[1]
    )


def test_category_freight_ratio_is_averaged_over_items(star):
    assert as_text(standard.category_performance(star)) == [
        "2021-01-01 books 1 1 50.00 40.00 0.2000",
        "2021-01-01 toys 1 2 35.00 15.00 0.1486",
        "2021-02-01 books 1 1 0.00 0.00 None",
    ]


def test_cohorts_by_account_and_by_person(star):
    assert as_text(standard.customer_cohort(star)) == [
        "2021-01-01 2021-01-01 2 2 1.0000 85.00",
        "2021-01-01 2021-02-01 2 1 0.5000 0.00",
        "2021-02-01 2021-02-01 1 1 1.0000 11.00",
    ]
    assert as_text(standard.customer_cohort(star, by_person=True)) == [
        "2021-01-01 2021-01-01 2 2 1.0000 85.00",
        "2021-01-01 2021-02-01 2 1 0.5000 11.00",
    ]


def test_seller_delivery_metrics_are_weighted_by_item(star):
    assert as_text(standard.seller_performance(star).drop("seller_key")) == [
        "2021-01-01 s 2 85.00 4.00 0.6667",
        "2021-02-01 t 1 0.00 None 0.0000",
    ]


def test_second_refresh_updates_lookback_window_and_preserves_older_days(
    spark, rough_dir
):
    second_sql = build_sql("daily_revenue")
    first_sql = second_sql.replace("2024-12-31", "2024-10-31").replace(
        "2025-02-01", "2024-11-01"
    )
    first_rows = (
        open_duckdb(rough_dir, landed_before="2024-11-01").sql(first_sql).fetchall()
    )
    second_rows = open_duckdb(rough_dir).sql(second_sql).fetchall()
    rows_by_day = {row[0]: row for row in first_rows + second_rows}
    assert len(rows_by_day) > len(second_rows)
    assert_same_rows(
        queries.daily_revenue_second_refresh(spark, rough_dir), rows_by_day.values()
    )


def test_sql_reads_surrogate_keys_via_qualified_table_names(stored_star, tmp_path):
    (tmp_path / "keys.sql").write_text("""WITH fact_orders AS (SELECT 1 AS decoy)
        SELECT count(order_key), count(DISTINCT customer_key), 'warehouse.fact_orders'
        FROM Warehouse.`fact_orders`""")
    outcome, result_df = try_run_sql_file(stored_star.store, f"{tmp_path}/keys.sql")
    assert outcome.succeeded and sorted_rows(result_df) == [
        (4, 3, "warehouse.fact_orders")
    ]
    assert (
        try_run_sql_file(stored_star.store, f"{tmp_path}/missing.sql")[0].status
        == "failed"
    )


def test_sql_report_upserts_and_failed_refresh_leaves_table_unchanged(
    spark, store, stored_star, tmp_path
):
    report = refresh.sql_report(str(tmp_path), "statuses", ["order_status"])

    def refresh_with_sql(sql: str):
        (tmp_path / "statuses.sql").write_text(sql)
        return report.refresh(store, stored_star)

    assert report.refresh(store, stored_star).status == "failed"
    assert (
        refresh_with_sql(
            "SELECT DISTINCT order_status, '{old}' AS tag FROM Fact_Orders;\n"
        ).rows
        == 2
    )
    assert (
        refresh_with_sql(
            "SELECT 'canceled' AS order_status, 'new' AS tag -- one key"
        ).rows
        == 1
    )
    for invalid_sql in (
        "SELEC 1",
        "DROP TABLE fact_orders",
        "SELECT order_status FROM fact_orders",
    ):
        assert refresh_with_sql(invalid_sql).error
    assert sorted_rows(store.read(report.table)) == [
        ("canceled", "new"),
        ("delivered", "{old}"),
    ]
