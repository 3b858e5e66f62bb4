"""Builders for small raw datasets, so tests only need to specify the relevant values."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from orderloom.cleaning.cleaners import clean_dataset
from orderloom.datasets import DATASETS
from orderloom.warehouse.star import DerivedStar
from tests.support import frame

LANDED = datetime(2024, 1, 1)


def order(
    order_id,
    customer,
    purchased,
    status="delivered",
    delivered=None,
    promised=None,
    **overrides,
) -> dict:
    return {
        "order_id": order_id,
        "customer_id": customer,
        "order_status": status,
        "order_purchase_timestamp": purchased,
        "order_delivered_customer_date": delivered,
        "order_estimated_delivery_date": promised,
    } | overrides


def item(order_id, number, product, seller, price, freight="0", **overrides) -> dict:
    return {
        "order_id": order_id,
        "order_item_id": number,
        "product_id": product,
        "seller_id": seller,
        "price": price,
        "freight_value": freight,
    } | overrides


def customer(customer_id, unique_id, **overrides) -> dict:
    return {"customer_id": customer_id, "customer_unique_id": unique_id} | overrides


def product(product_id, category=None) -> dict:
    return {"product_id": product_id, "product_category_name": category}


def seller(seller_id) -> dict:
    return {"seller_id": seller_id}


def raw_dataset(spark: SparkSession, name: str, records: list[dict]) -> DataFrame:
    """Build a raw dataset from records. ``row_no`` defaults to each record's index."""
    dataset = DATASETS[name]
    column_types = {"row_no": "long", "landed_at": "timestamp_ntz"}
    column_types |= {
        column: "int" if column in dataset.counters else "string"
        for column in dataset.columns
    }
    records_with_defaults = [
        {"row_no": row_no, "landed_at": LANDED} | record
        for row_no, record in enumerate(records)
    ]
    schema = ", ".join(f"{column} {dtype}" for column, dtype in column_types.items())
    return frame(
        spark,
        schema,
        [tuple(map(record.get, column_types)) for record in records_with_defaults],
    )


def raw_datasets(spark: SparkSession, **records: list[dict]) -> dict[str, DataFrame]:
    """Build all six raw datasets, leaving unspecified ones empty."""
    return {name: raw_dataset(spark, name, records.get(name, [])) for name in DATASETS}


def build_star(datasets: dict[str, DataFrame]) -> DerivedStar:
    return DerivedStar(lambda name: clean_dataset(name, datasets[name]))
