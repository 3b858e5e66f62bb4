"""Tests for the cleaners on small handwritten inputs. All IDs and corrupted values are synthetic."""

from datetime import datetime
from decimal import Decimal

import pytest

from orderloom.cleaning import cleaners
from orderloom.datasets import ORDER_ITEMS
from orderloom.storage.store import Table
from tests.support import frame, sorted_rows

CUSTOMER_SCHEMA = "row_no long, customer_id string, customer_unique_id string, customer_zip_code_prefix string"


def test_clean_orders_normalizes_columns_and_adds_calendar_fields(spark):
    raw_df = frame(
        spark,
        "` Order_ID` string, `CUSTOMER_ID ` string, order_status string, "
        "order_purchase_timestamp string, `channel.name` string",
        [
            ("a", "x", " DELIVERED\t", "2023-06-09 10:00:00", "web"),
            ("b", "y", None, "pending", "app"),
            ("c", None, "shipped", "2023-06-09", "web"),
            (None, "z", "shipped", "2023-06-09", "web"),
        ],
    )
    assert sorted_rows(cleaners.clean_orders(raw_df)) == [
        ("a", "x", "delivered", datetime(2023, 6, 9, 10), "web", 2023, 6, 4, 10),
        ("b", "y", None, None, "app", None, None, None, None),
    ]


def test_clean_orders_omits_calendar_fields_without_purchase_column(spark):
    raw_df = frame(
        spark,
        "order_id string, customer_id string, order_status string",
        [("a", "x", "A")],
    )
    assert sorted_rows(cleaners.clean_orders(raw_df)) == [("a", "x", "a")]


def test_clean_order_items_zeroes_unparseable_amounts_and_rejects_negative_prices(
    spark,
):
    raw_df = frame(
        spark,
        "order_id string, product_id string, price string, freight_value string",
        [
            ("a", "p", "31", "1"),
            ("b", "p", "bad", "5"),
            ("c", "p", "4", "-4"),
            ("d", "p", "-0.01", "3"),
            ("e", None, "1", "1"),
            ("f", "p", "5e-1", None),
        ],
    )
    cleaned_df = cleaners.clean_order_items(raw_df).select(
        "order_id", "total_item_value", "freight_ratio"
    )
    assert sorted_rows(cleaned_df) == [
        ("a", 32, 0.0312),
        ("b", 5, 1),
        ("c", 0, None),
        ("f", 0.5, 0),
    ]
    rejected_df = cleaners.clean_order_items.rejected(raw_df).select(
        "order_id", "price", "reason"
    )
    assert sorted_rows(rejected_df) == [
        ("d", "-0.01", "negative_price"),
        ("e", "1", "null_product_id"),
    ]


def test_clean_order_items_accepts_numeric_amount_columns(spark):
    schema = "order_id string, product_id string, price double, freight_value int"
    raw_df = frame(
        spark,
        schema,
        [("a", "p", float("nan"), 2), ("b", "p", -5.0, 1), ("c", "p", 1e7, 0)],
    )
    cleaned_df = cleaners.clean_order_items(raw_df).select(
        "order_id", "total_item_value"
    )
    assert sorted_rows(cleaned_df) == [("a", 2), ("c", 1e7)]


def test_clean_customers_rejects_incomplete_rows_before_deduplicating(
    spark, many_partitions
):
    rows = [
        (1, "a", None, "1"),
        *((row_no, "a", f"u{row_no}", "22") for row_no in range(40, 1, -1)),
    ]
    raw_df = frame(spark, CUSTOMER_SCHEMA, rows).repartition(7)
    assert sorted_rows(cleaners.clean_customers(raw_df)) == [("a", 2, "u2", "00022")]
    rejected_df = (
        cleaners.clean_customers.rejected(raw_df)
        .groupBy("reason", "kept_row_no")
        .count()
    )
    assert sorted_rows(rejected_df) == [
        ("duplicate", 2, 38),
        ("null_customer_unique_id", None, 1),
    ]


def test_deduplication_uses_input_order_without_row_numbers(spark):
    raw_df = frame(
        spark, CUSTOMER_SCHEMA, [(0, "a", "z", "1"), (0, "a", "b", "2")]
    ).drop("row_no")
    assert cleaners.clean_customers(raw_df).first().customer_unique_id == "z"


def test_clean_products_normalizes_category_and_computes_volume(spark):
    raw_df = frame(
        spark,
        "row_no long, product_id string, product_category_name string, "
        "product_length_cm string, product_height_cm string, product_width_cm string",
        [
            (1, "a", None, "2", "3", "4.5"),
            (2, "b", " Toys", "2", "?", "4"),
            (3, None, " ", "1", "1", "1"),
            (4, None, "games", "2", "2", "2"),
        ],
    )
    columns = ["product_id", "product_category_name", "product_volume_cm3"]
    cleaned_df = cleaners.clean_products(raw_df).select(*columns)
    assert sorted_rows(cleaned_df) == [
        (None, "", 1),
        ("a", "unknown", 27),
        ("b", "toys", None),
    ]
    missing_width_df = cleaners.clean_products(raw_df.drop("product_width_cm")).select(
        "product_volume_cm3"
    )
    assert sorted_rows(missing_width_df) == [(None,), (0,), (0,)]


def test_cast_to_schema_applies_declared_types(spark):
    schema = (
        "order_id int, order_item_id string, shipping_limit_date string, price double"
    )
    typed_df = cleaners.cast_to_schema(
        frame(spark, schema, [(7, "2.0", "2024-01-02", 1.005)]), ORDER_ITEMS
    )
    assert dict(typed_df.dtypes) == {
        field.name: field.type for field in ORDER_ITEMS.fields
    }
    assert typed_df.select(*ORDER_ITEMS.columns).first() == (
        ("7", 2, None, None, datetime(2024, 1, 2), Decimal("1.01"), None)
    )
