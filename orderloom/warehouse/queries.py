"""Entry points that build warehouse tables from an extract folder.

Each writes to ``target`` (by default a new folder under ``spark.checkpoint.dir``) and reads the
result back. Rebuilding into the same target preserves all surrogate keys.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.cleaning.cleaners import (
    clean_all,
    clean_customers,
    clean_order_items,
    clean_orders,
    clean_products,
)
from orderloom.datasets import ROW_NUMBER_COLUMN
from orderloom.defaults import RUN_TIME
from orderloom.operators.dedup import keep_first_sparse
from orderloom.operators.merge import label_changes
from orderloom.quality.constraints import check_constraints
from orderloom.runtime import run_concurrently
from orderloom.sources.extracts import Extracts, read_table
from orderloom.storage.store import TableStore
from orderloom.warehouse import export, history, rows, tables
from orderloom.warehouse.loading import WAREHOUSE_DATASETS, Warehouse
from orderloom.warehouse.star import build_star_from_extracts
from orderloom.warehouse.tables import CUSTOMER, PRODUCT, SELLER, Dimension


def build_dim_customers(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Build the customer dimension: one row per account, with a stable surrogate key."""
    store = TableStore.at(spark, target)
    customers = clean_customers(Extracts(spark, data_dir)["customers"])
    Warehouse(store, run_time).load_customers(customers)
    return store.read(CUSTOMER.table).drop(ROW_NUMBER_COLUMN)


def build_dim_products(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Build the product dimension: category, weight and volume, with a stable surrogate key."""
    store = TableStore.at(spark, target)
    products = clean_products(Extracts(spark, data_dir)["products"])
    Warehouse(store, run_time).load_products(products)
    return store.read(PRODUCT.table)


def build_dim_sellers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the seller dimension: normalized addresses, with a stable surrogate key."""
    store = TableStore.at(spark, target)
    Warehouse(store, RUN_TIME).load_sellers(Extracts(spark, data_dir)["sellers"])
    return store.read(SELLER.table)


def build_dim_date(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build a gapless date dimension, with holidays, covering all purchase and delivery dates."""
    store = TableStore.at(spark, target)
    days = rows.select_order_dates(build_star_from_extracts(spark, data_dir).orders)
    Warehouse(store, RUN_TIME).load_calendar(
        days, read_table(spark, data_dir, "holidays")
    )
    return store.read(tables.DIM_DATE)


def build_fact_orders(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Build the order fact: customer and date keys, item totals and delivery measures per order."""
    store = TableStore.at(spark, target)
    raw = Extracts(spark, data_dir)
    build_dim_customers(spark, data_dir, store.root, run_time)
    cleaned = clean_orders(raw["orders"])
    orders = rows.build_order_rows(cleaned)
    order_id_months = rows.select_order_ids_and_month(cleaned)
    items = rows.build_item_rows(clean_order_items(raw["order_items"]))
    Warehouse(store, run_time).load_orders(orders, items, outline=order_id_months)
    return store.read(tables.FACT_ORDERS).select(
        "order_key",
        "order_id",
        *_key_and_id(CUSTOMER),
        "order_date_key",
        "delivery_date_key",
        "order_status",
        *rows.ITEM_TOTALS,
        "delivery_days",
        "is_delivered_on_time",
    )


def build_fact_order_items(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Build the item fact: product and seller keys and decimal amounts, one row per unit sold."""
    store = TableStore.at(spark, target)
    run_concurrently(
        spark,
        lambda: build_dim_products(spark, data_dir, store.root, run_time),
        lambda: build_dim_sellers(spark, data_dir, store.root),
    )
    items = clean_order_items(Extracts(spark, data_dir)["order_items"])
    Warehouse(store, run_time).load_items(items)
    return store.read(tables.FACT_ORDER_ITEMS).select(
        "item_key",
        "order_id",
        "order_item_id",
        *_key_and_id(PRODUCT),
        *_key_and_id(SELLER),
        "price",
        "freight_value",
        "total_value",
    )


def check_warehouse_constraints(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the star schema and count the rows that violate its relational constraints."""
    store = TableStore.at(spark, target)
    raw = Extracts(spark, data_dir)
    Warehouse(store, RUN_TIME).load_all(
        clean_all({name: raw[name] for name in WAREHOUSE_DATASETS})
    )
    loaded_tables = {table.name: store.read(table) for table in tables.STAR_TABLES}
    return check_constraints(loaded_tables, tables.STAR_CONSTRAINTS)


def dim_products_reload(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the product dimension, reload it from ``raw_products_next`` and report the changes."""
    store = TableStore.at(spark, target)
    previous = build_dim_products(spark, data_dir, store.root)
    incoming = rows.build_product_rows(
        clean_products(read_table(spark, data_dir, "raw_products_next"))
    )
    Warehouse(store, RUN_TIME).load_dimension(PRODUCT, incoming)
    return (
        store.read(PRODUCT.table)
        .join(
            previous.selectExpr("product_id", "product_key as previous_key"),
            "product_id",
            "left",
        )
        .join(label_changes(previous, incoming, ["product_id"]), "product_id")
        .select(
            "product_id",
            "product_key",
            "previous_key",
            *rows.PRODUCT_ATTRIBUTES,
            "change",
        )
    )


def dim_customers_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 customer dimension: one version per account change."""
    store = TableStore.at(spark, target)
    history.load_customer_history(
        store, history.account_versions(_read_account_states(spark, data_dir))
    )
    return store.read(tables.CUSTOMER_HISTORY)


def revenue_by_state_at_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue by the customer's home state at purchase time."""
    star = build_star_from_extracts(spark, data_dir)
    return history.revenue_by_state_at_purchase(
        star, _read_account_states(spark, data_dir)
    )


def order_lines_export(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export order lines by month, then refresh the latest month, which is still open."""
    folder = f"{TableStore.at(spark, target).root}/export/order_lines"
    star = build_star_from_extracts(spark, data_dir, dedup=keep_first_sparse)
    export.export_order_lines(star, folder)
    export.export_order_lines(
        star, folder, months=export.exported_months(spark, folder)[-1:]
    )
    schema = export.order_lines(star).schema
    return spark.read.schema(schema).parquet(folder).select(*schema.names)


def _read_account_states(spark: SparkSession, data_dir: str) -> DataFrame:
    customers = clean_customers(Extracts(spark, data_dir)["customers"])
    return history.account_states(
        customers, read_table(spark, data_dir, "customer_updates")
    )


def _key_and_id(dimension: Dimension) -> tuple[str, Column]:
    """Return a fact's surrogate and natural keys for a dimension; both are null if unmatched."""
    matched_id = F.when(F.isnotnull(dimension.key), F.col(dimension.source_id))
    return dimension.key, matched_id.alias(dimension.id)
