"""Tests for stable surrogate keys, validation before publishing, and the monthly export."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from orderloom.cleaning.cleaners import clean_all
from orderloom.warehouse import export, queries, tables
from orderloom.warehouse.keys import IntegrityError, validate_keys
from orderloom.warehouse.loading import INVALID_ITEMS, Warehouse
from orderloom.warehouse.tables import CUSTOMER, FACT_ORDER_ITEMS, FACT_ORDERS, SELLER
from tests.shop import customer, item, order, product, raw_datasets, seller, build_star
from tests.support import frame, sorted_rows

MONDAY = datetime(2025, 3, 3)
TUESDAY = datetime(2025, 3, 4)


def test_reload_preserves_surrogate_keys_and_updates_in_place(
    spark, store, many_partitions
):
    def load_and_get_keys(ids: str, city: str, run_time: datetime) -> dict[str, dict]:
        raw = raw_datasets(
            spark,
            orders=[order(id_, id_, "2024-01-05") for id_ in ids],
            order_items=[item(id_, 1, id_, id_, "1") for id_ in ids],
            customers=[customer(id_, "u", customer_city=city) for id_ in ids],
            products=[product(id_) for id_ in ids],
            sellers=[seller(id_) for id_ in ids],
        )
        Warehouse(store, run_time).load_all(clean_all(raw))
        tables_by_key = {"order_key": FACT_ORDERS, "item_key": FACT_ORDER_ITEMS}
        tables_by_key |= {
            dim.key: dim.table for dim in (CUSTOMER, tables.PRODUCT, SELLER)
        }
        return {
            key_col: dict(store.read(table).select(table.key[0], key_col).collect())
            for key_col, table in tables_by_key.items()
        }

    initial_keys = load_and_get_keys("wxyz", "old", MONDAY)
    reloaded_keys = load_and_get_keys("abcxyz", "new", TUESDAY)
    for key_col, key_by_id in reloaded_keys.items():
        assert all(key_by_id[id_] == initial_keys[key_col][id_] for id_ in "xyz")
        assert (
            len(set(key_by_id.values())) == len(key_by_id)
            and min(key_by_id.values()) > 0
        )
        assert not {key_by_id[id_] for id_ in "abc"} & set(
            initial_keys[key_col].values()
        )
    accounts_df = store.read(CUSTOMER.table).where("customer_id in ('a', 'w', 'x')")
    assert sorted_rows(accounts_df.select("customer_id", "city", "valid_from")) == [
        ("a", "new", TUESDAY),
        ("w", "old", MONDAY),
        ("x", "new", MONDAY),
    ]


def test_dimension_with_duplicate_natural_key_is_not_published(spark, store):
    with pytest.raises(IntegrityError, match="seller_id"):
        Warehouse(store, MONDAY).load_dimension(
            SELLER, frame(spark, "seller_id string", [("a",), ("a",)])
        )
    assert not store.exists(SELLER.table)


@pytest.mark.parametrize(
    ("second_row", "fault"),
    [
        ((1, "b", 7), "seller_key"),
        ((2, None, 7), "seller_id"),
        ((None, "b", 7), "seller_key"),
        ((2, "b", 8), "link"),
    ],
)
def test_validation_error_identifies_violated_constraint(
    spark, store, second_row, fault
):
    df = frame(
        spark,
        "seller_key long, seller_id string, link long",
        [(1, "a", None), second_row],
    )
    with pytest.raises(IntegrityError, match=fault):
        validate_keys(
            store.draft(SELLER.table, df), "seller_key", {"link": spark.range(8)}
        )


def test_invalid_items_are_rejected_before_deduplication(spark, store):
    items = [
        item("a", 1, "p", "s", "99999999", "1"),
        item("a", 1, "p", "s", "19.995"),
        item("a", None, "p", "s", "1"),
    ]
    Warehouse(store, MONDAY).load_items(
        clean_all(raw_datasets(spark, order_items=items))["order_items"]
    )
    assert sorted_rows(
        store.read(FACT_ORDER_ITEMS).select("price", "product_key", "loaded_at")
    ) == [(20, None, MONDAY)]
    assert sorted_rows(store.read(INVALID_ITEMS).select("row_no", "reason")) == [
        (0, "amount_too_large"),
        (2, "null_order_item_id"),
    ]


def test_product_reload_preserves_surrogate_keys(spark, rough_dir):
    reloaded_rows = queries.dim_products_reload(spark, rough_dir).collect()
    assert len({row.product_key for row in reloaded_rows}) == len(reloaded_rows)
    for row in reloaded_rows:
        assert row.previous_key == (
            None if row.change == "inserted" else row.product_key
        )


def test_reexporting_one_month_preserves_other_partitions(spark, store):
    raw = raw_datasets(
        spark,
        orders=[order("a", "x", "2024-01-05"), order("b", "x", "2024-02-05")],
        order_items=[item("a", 1, "p", "s", "1"), item("b", 1, "p", "s", "1")],
    )
    export_dir = f"{store.root}/lines"
    export.export_order_lines(build_star(raw), export_dir)
    initial_files = set(spark.read.parquet(export_dir).inputFiles())
    raw["orders"] = raw["orders"].withColumn("order_status", F.lit("new"))
    assert (
        export.export_order_lines(build_star(raw), export_dir, [date(2024, 2, 1)]) == 1
    )
    exported_df = spark.read.parquet(export_dir)
    assert sorted_rows(exported_df.select("order_id", "order_status")) == [
        ("a", "delivered"),
        ("b", "new"),
    ]
    assert export.exported_months(spark, export_dir) == [
        date(2024, 1, 1),
        date(2024, 2, 1),
    ]
    unchanged_files = initial_files & set(exported_df.inputFiles())
    assert ["order_month=2024-01-01" in path for path in unchanged_files] == [True]


def test_product_and_seller_keys_are_resolved_independently(spark, store):
    id_pairs = [("p", "s"), ("p", None), ("p", "gone"), ("gone", "s")]
    items = [item("a", item_id, *pair, "1") for item_id, pair in enumerate(id_pairs)]
    items.append(item("a", 0, "gone", None, "1"))
    raw = raw_datasets(
        spark, order_items=items, products=[product("p")], sellers=[seller("s")]
    )
    Warehouse(store, MONDAY).load_all(clean_all(raw))
    stored_df = store.read(FACT_ORDER_ITEMS).selectExpr(
        "source_product_id",
        "source_seller_id",
        "isnotnull(product_key)",
        "isnotnull(seller_key)",
    )
    assert sorted_rows(stored_df) == sorted_rows(
        (*pair, pair[0] == "p", pair[1] == "s") for pair in id_pairs
    )
