"""Built-in cleaning queries over an extract directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.cleaning.cleaners import CLEANERS
from orderloom.datasets import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    ROW_NUMBER_COLUMN,
)
from orderloom.defaults import RUN_TIME
from orderloom.operators.frames import existing_columns, status_frame, union_all
from orderloom.sources.extracts import Extracts
from orderloom.storage.store import TableStore


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse order timestamps, normalize status, add calendar fields and drop rows missing IDs."""
    calendar_columns = ["order_year", "order_month", "order_day_of_week", "order_hour"]
    return _load_cleaned(
        spark,
        data_dir,
        "orders",
        [ROW_NUMBER_COLUMN, *ORDERS.columns, *calendar_columns],
    )


def clean_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse amounts, add total and freight ratio; drop rows with missing IDs or negative prices."""
    derived_columns = ["total_item_value", "freight_ratio"]
    return _load_cleaned(
        spark,
        data_dir,
        "order_items",
        [ROW_NUMBER_COLUMN, *ORDER_ITEMS.columns, *derived_columns],
    )


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first complete row per customer ID and standardize its address."""
    id_column, *attribute_columns = CUSTOMERS.columns
    return _load_cleaned(
        spark, data_dir, "customers", [id_column, ROW_NUMBER_COLUMN, *attribute_columns]
    )


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first row per product, parse measurements, normalize the category and add volume."""
    return _load_cleaned(
        spark,
        data_dir,
        "products",
        [ROW_NUMBER_COLUMN, *PRODUCTS.columns, "product_volume_cm3"],
    )


def _load_cleaned(
    spark: SparkSession, data_dir: str, dataset_name: str, columns: list[str]
) -> DataFrame:
    cleaned_df = CLEANERS[dataset_name](Extracts(spark, data_dir)[dataset_name])
    return cleaned_df.select(*existing_columns(cleaned_df, columns))
