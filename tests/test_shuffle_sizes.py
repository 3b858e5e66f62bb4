"""Check that jobs shuffle IDs and full rows no more often than necessary."""

import pytest
from pyspark.sql import functions as F

from orderloom.analytics.queries import product_copurchase_rank
from orderloom.cleaning.cleaners import clean_all, clean_order_items
from orderloom.defaults import RUN_TIME
from orderloom.models.queries import product_recommendations
from orderloom.quality.constraints import check_constraints
from orderloom.reports import refresh, standard
from orderloom.reports.queries import (
    BUNDLED_REPORTS,
    custom_report_refresh,
    report_reconciliation,
)
from orderloom.reports.user_sql import run_sql_file
from orderloom.sources.extracts import Extracts
from orderloom.storage import loading
from orderloom.storage.store import TableStore
from orderloom.warehouse import tables
from orderloom.warehouse.keys import validate_keys
from orderloom.warehouse.loading import Warehouse
from orderloom.warehouse.queries import order_lines_export
from orderloom.warehouse.reach import ChangeScope, loose_ends
from orderloom.warehouse.star import StoredStar
from tests.shop import customer, order, raw_datasets
from tests.shuffles import (
    ITEMS,
    ORDERS,
    long_id,
    measure_shuffle_bytes,
    write_sample_extracts,
)


@pytest.fixture(scope="module")
def shop_dir(spark, tmp_path_factory) -> str:
    directory = tmp_path_factory.mktemp("shop")
    write_sample_extracts(spark, directory)
    return str(directory)


@pytest.fixture(scope="module")
def star(spark, shop_dir) -> StoredStar:
    store = TableStore.at(spark)
    Warehouse(store, RUN_TIME).load_all(clean_all(Extracts(spark, shop_dir)))
    return StoredStar(store)


def test_change_scope_does_not_shuffle_unaffected_facts(spark, star):
    changed_orders_df = star.orders.where(F.col("order_key") % 100 == 0)
    loose_ends(star.store)

    def collect_affected_items() -> None:
        assert (
            len(ChangeScope(star.store, changed_orders_df).items().collect())
            == 3 * changed_orders_df.count()
            > 0
        )

    assert measure_shuffle_bytes(spark, collect_affected_items) / (ITEMS + ORDERS) < 20


def test_initial_load_shuffles_full_item_rows_only_twice(spark, star, store, shop_dir):
    store.replace(tables.PRODUCT.table, star.dim_products)
    store.replace(tables.SELLER.table, star.dim_sellers)
    items_df = clean_order_items(Extracts(spark, shop_dir)["order_items"])
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: Warehouse(store, RUN_TIME).load_items(items_df)
    )
    resolved_df = store.read(tables.FACT_ORDER_ITEMS).dropna(
        subset=["product_key", "seller_key"]
    )
    assert resolved_df.count() == ITEMS
    assert shuffle_bytes / ITEMS < 220


def test_reload_shuffles_full_item_rows_once_and_preserves_keys(
    spark, star, store, shop_dir
):
    for table in (tables.PRODUCT.table, tables.SELLER.table, tables.FACT_ORDER_ITEMS):
        store.replace(table, star.store.read(table))
    items_df = clean_order_items(Extracts(spark, shop_dir)["order_items"])
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: Warehouse(store, RUN_TIME).load_items(items_df)
    )
    reloaded_df = store.read(tables.FACT_ORDER_ITEMS).select(
        *star.fact_order_items.columns
    )
    assert sorted(reloaded_df.collect()) == sorted(star.fact_order_items.collect())
    assert shuffle_bytes / ITEMS < 200


def test_upsert_copies_unchanged_rows_without_shuffle(spark, star, store):
    table = tables.FACT_ORDERS
    store.replace(table, star.orders)
    update_df = star.orders.where("order_key = 1").withColumn(
        "order_status", F.lit("returned")
    )
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: loading.upsert_partitions(store, table, update_df)
    )
    status_counts_df = store.read(table).groupBy("order_status").count()
    assert dict(status_counts_df.collect()) == {"delivered": ORDERS - 1, "returned": 1}
    assert shuffle_bytes / ORDERS < 80


def test_custom_report_shuffles_full_customer_rows_only_for_duplicates(
    spark, store, tmp_path
):
    accounts = [
        customer(long_id("account", i), long_id("person", i)) for i in range(ITEMS)
    ]
    datasets = raw_datasets(
        spark,
        customers=[*accounts, customer(long_id("account", 0), "later copy")],
        orders=[order("a", long_id("account", 0), "2024-01-05")],
    )
    for name, df in datasets.items():
        df.coalesce(1).write.parquet(f"{tmp_path}/raw_{name}.parquet")
    spark.sql("SELECT DATE '2024-01-05' holiday_date").write.parquet(
        f"{tmp_path}/holidays.parquet"
    )

    def refresh_report() -> None:
        report_df = custom_report_refresh(spark, str(tmp_path), store.root)
        assert report_df.select("day_kind", "total_orders").collect() == [
            ("holiday", 1)
        ]

    shuffle_bytes = measure_shuffle_bytes(spark, refresh_report)
    customers_df = store.read(tables.CUSTOMER.table).select(
        "customer_id", "customer_unique_id"
    )
    assert sorted(customers_df.collect()) == sorted(
        tuple(account.values()) for account in accounts
    )
    assert shuffle_bytes / len(accounts) < 100


def test_recommendations_shuffle_numeric_keys_instead_of_ids(spark, shop_dir):
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: product_recommendations(spark, shop_dir).collect()
    )
    assert shuffle_bytes / ITEMS < 700


@pytest.mark.parametrize(
    "report", [standard.category_performance, standard.seller_performance]
)
def test_reports_count_orders_by_surrogate_key(spark, star, report):
    assert measure_shuffle_bytes(spark, report(star).collect) / ITEMS < 60


def test_stored_ids_are_compressed(spark, star):
    files_df = spark.read.format("binaryFile").load(star.dim_customers.inputFiles())
    assert files_df.agg(F.sum("length")).first()[0] / star.dim_customers.count() < 55


def test_report_refresh_skips_lookup_of_existing_rows(spark, star, store):
    table = refresh.SELLER_PERFORMANCE
    report_df = star.orders.selectExpr(
        "order_month report_month", "order_key seller_key", "order_id"
    )
    refresh.upsert_report(store, table, report_df)
    updates_df = report_df.where("seller_key % 2 = 0")
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: refresh.upsert_report(store, table, updates_df)
    )
    assert sorted(store.read(table).collect()) == sorted(report_df.collect())
    assert shuffle_bytes / ORDERS < 130


def test_order_trace_counts_items_only_for_reported_dates(spark, star, store):
    date_key = F.when(F.col("order_key") <= 100, F.col("order_date_key"))
    store.replace(
        tables.FACT_ORDERS, star.orders.withColumn("order_date_key", date_key)
    )
    store.replace(tables.FACT_ORDER_ITEMS, star.fact_order_items)
    store.replace(tables.DIM_DATE, star.dim_date)
    report_df = star.dim_date.selectExpr(
        "full_date report_date", "0 total_orders", "0 unique_customers"
    )
    refresh.upsert_report(store, refresh.DAILY_REVENUE, report_df)

    def trace_orders() -> None:
        trace_df = run_sql_file(store, f"{BUNDLED_REPORTS}/orders_across_layers.sql")
        assert trace_df.select("warehouse_orders", "warehouse_items").collect() == [
            (100, 300)
        ]

    assert measure_shuffle_bytes(spark, trace_orders) / ITEMS < 30


def test_ranking_shuffles_numeric_keys_instead_of_ids(spark, shop_dir):
    def rank_products() -> None:
        ranked_rows = product_copurchase_rank(spark, shop_dir, iterations=2).collect()
        assert {row.product_id for row in ranked_rows} == {
            long_id("product", i) for i in range(300)
        }

    assert measure_shuffle_bytes(spark, rank_products) / ITEMS < 360


def test_key_validation_does_not_shuffle_ids(spark, star, store):
    draft = store.draft(tables.FACT_ORDERS, star.orders)
    parent_keys = {"customer_key": star.dim_customers.select("customer_key")}
    assert (
        measure_shuffle_bytes(
            spark, lambda: validate_keys(draft, "order_key", parent_keys)
        )
        / ORDERS
        < 30
    )


def test_constraint_checks_do_not_shuffle_full_rows(spark, star):
    stored_tables = {table.name: star.store.read(table) for table in tables.STAR_TABLES}
    checks_df = check_constraints(stored_tables, tables.STAR_CONSTRAINTS)
    assert measure_shuffle_bytes(spark, checks_df.collect) / ITEMS < 60


def test_row_with_two_invalid_foreign_keys_counts_as_one_violation(spark, star):
    negated_keys = {key: -F.col(key) for key in ("product_key", "seller_key")}
    items_df = star.fact_order_items.withColumns(negated_keys)
    dimensions = {"dim_products": star.dim_products, "dim_sellers": star.dim_sellers}
    checks_df = check_constraints(
        dimensions | {"fact_order_items": items_df}, tables.STAR_CONSTRAINTS
    )
    failed_df = checks_df.where("not passed").select("rule", "violations")
    assert failed_df.collect() == [("foreign_key", ITEMS)]


def test_reconciliation_shuffles_flags_instead_of_ids(spark, shop_dir):
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: report_reconciliation(spark, shop_dir).collect()
    )
    assert shuffle_bytes / ITEMS < 390


def test_export_joins_dimensions_while_rows_are_narrow(spark, shop_dir):
    assert (
        measure_shuffle_bytes(spark, lambda: order_lines_export(spark, shop_dir))
        / ITEMS
        < 1000
    )
