"""Export a denormalized order item table for dashboards, partitioned by month."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators.joins import lookup
from orderloom.storage.files import FileSystem
from orderloom.storage.publishing import publish_folder
from orderloom.warehouse.star import Star

MONTH = "order_month"


def order_lines(star: Star) -> DataFrame:
    """Return the items of dated orders, left-joined to their product, seller and customer."""
    # Join items and orders to their own dimensions first, while their rows are still narrow.
    orders = star.with_customer(star.dated_orders(), "left")
    return (
        star.with_product(star.fact_order_items, "left")
        .transform(star.with_seller, "left")
        .transform(lookup, orders, "order_id")
        .select(
            "order_id",
            "order_item_id",
            "order_month",
            "order_date",
            "order_status",
            "product_id",
            "category_name",
            "seller_id",
            "seller_state",
            "customer_unique_id",
            "customer_state",
            "price",
            "freight_value",
            "total_value",
            "delivery_days",
            "is_delivered_on_time",
        )
    )


def export_order_lines(
    star: Star, folder: str, months: list[date] | None = None
) -> int:
    """Publish ``order_lines`` as plain Parquet, in full or for the given month partitions only."""
    lines = order_lines(star if months is None else star.in_months(months))
    return publish_folder(lines, folder, MONTH, months)


def exported_months(spark: SparkSession, folder: str) -> list[date]:
    """List the month partitions of an export, in order."""
    names = FileSystem(spark, folder).names_in(folder)
    return [
        date.fromisoformat(name.partition("=")[2])
        for name in names
        if name.startswith(MONTH)
    ]
