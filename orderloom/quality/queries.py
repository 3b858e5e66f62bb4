"""Predefined data quality queries over an extract directory."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.cleaning.cleaners import clean_all, clean_order_items, clean_orders
from orderloom.datasets import INGESTION_COLUMNS, DATASETS, LANDED_AT
from orderloom.functions.times import day_of
from orderloom.operators.frames import status_frame, union_all
from orderloom.quality import anomalies, profiling
from orderloom.quality.constraints import check_constraints
from orderloom.quality.gate import apply_order_quality_gate
from orderloom.quality.volume import detect_volume_anomalies
from orderloom.sources.extracts import Extracts
from orderloom.storage.store import TableStore
from orderloom.warehouse.star import build_star_from_extracts

# Columns that downstream consumers expect in addition to the declared schema.
EXPECTED_COLUMNS = {"orders": ("sales_channel",)}

# Relation name -> (child dataset, parent dataset, join key).
RELATIONS = {
    "orders_customers": ("orders", "customers", "customer_id"),
    "items_orders": ("order_items", "orders", "order_id"),
    "items_products": ("order_items", "products", "product_id"),
    "items_sellers": ("order_items", "sellers", "seller_id"),
    "payments_orders": ("order_payments", "orders", "order_id"),
}

VALUE_BOUNDS = {
    "order_items": {},
    "order_payments": {},
    "products": {},
}

LANDING_FEEDS = ("orders", "order_items", "order_payments", "customers")
MONITORED_ID_COLUMNS = {
    "order_items": ("seller_id", "product_id"),
    "orders": ("customer_id",),
}


def check_declared_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged rows that violate the declared key and size constraints."""
    return check_constraints(clean_all(Extracts(spark, data_dir)))


def orphan_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned items that reports would drop due to a missing order, product or seller."""
    raw = Extracts(spark, data_dir)
    items = clean_order_items(raw["order_items"])
    orders = clean_orders(raw["orders"])
    return anomalies.orphan_items(items, orders, raw["products"], raw["sellers"])


def orphan_id_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest upstream fixes for orphaned IDs that differ from a parent only in case or padding."""
    raw = Extracts(spark, data_dir)
    return union_all(
        anomalies.suggest_id_repairs(raw[child], raw[parent], join_key).select(
            F.lit(name).alias("relation"), "*"
        )
        for name, (child, parent, join_key) in RELATIONS.items()
    )


def check_landing_volumes(
    spark: SparkSession, data_dir: str, factor: float = 2.0, as_of: date | None = None
) -> DataFrame:
    """Compare each feed's daily row count with its baseline to detect missing or duplicate loads.

    All feeds are checked through ``as_of``, which defaults to the latest landing date of any feed.
    """
    raw = Extracts(spark, data_dir)
    landing_times = union_all(raw[name].select(LANDED_AT) for name in LANDING_FEEDS)
    as_of = as_of or landing_times.agg(F.max(day_of(LANDED_AT))).first()[0]
    return union_all(
        detect_volume_anomalies(raw[name], as_of, factor).select(
            F.lit(name).alias("dataset"), "*"
        )
        for name in LANDING_FEEDS
    )


def order_timeline_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose timestamps are out of sequence or inconsistent with their status."""
    return anomalies.find_timeline_violations(
        build_star_from_extracts(spark, data_dir).orders
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items priced at least three times, or at most a third of, their product's median."""
    return anomalies.price_outliers(build_star_from_extracts(spark, data_dir))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-null counts, lengths and approximate distinct counts of all raw string columns."""
    return union_all(
        profiling.profile_text_columns(df).select(F.lit(name).alias("dataset"), "*")
        for name, df in Extracts(spark, data_dir).items()
    )


def approx_dominant_ids(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find frequent seller, product and customer IDs in the raw extracts, using bounded memory."""
    raw = Extracts(spark, data_dir)
    return union_all(
        profiling.find_frequent_values(raw[name], id_cols, share)
        for name, id_cols in MONITORED_ID_COLUMNS.items()
    )


def _build_layers(raw: Mapping[str, DataFrame]) -> dict[str, Mapping[str, DataFrame]]:
    return {"raw": raw, "clean": clean_all(raw)}
