"""Transform staged datasets into dimension and fact rows. Surrogate keys are added on load."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.cleaning.cleaners import clean_sellers
from orderloom.datasets import (
    AMOUNT_TYPE,
    ORDER_ITEMS,
    ORDER_TOTAL_TYPE,
    ORDERS,
    ROW_NUMBER_COLUMN,
)
from orderloom.functions.text import first_matching_label
from orderloom.functions.times import (
    date_key,
    day_name,
    day_of,
    month_name,
    month_start,
    to_timestamp,
)
from orderloom.operators.dedup import Dedup, keep_first
from orderloom.operators.frames import add_missing_columns

CUSTOMER_ATTRIBUTES = ("customer_unique_id", "zip_code_prefix", "city", "state")
PRODUCT_ATTRIBUTES = ("category_name", "weight_g", "volume_cm3", "photos_qty")
ITEM_TOTALS = ("total_items", "total_revenue", "total_freight", "total_order_value")
# The first and last partition of the item fact in which an order has items.
ITEM_MONTHS = "item_months"


def build_customer_rows(
    customers: DataFrame, carry: tuple[str, ...] = (ROW_NUMBER_COLUMN,)
) -> DataFrame:
    """Map cleaned customers to the dimension's schema, passing through the ``carry`` columns."""
    return _with_address(customers, "customer").select(
        "customer_id", *CUSTOMER_ATTRIBUTES, *carry
    )


def build_product_rows(products: DataFrame) -> DataFrame:
    """Build dimension rows from cleaned products with an id. Measures that overflow become null."""
    products = add_missing_columns(
        products, ["product_weight_g", "product_photos_qty"], "double"
    )
    return products.where(F.isnotnull("product_id")).select(
        "product_id",
        F.col("product_category_name").alias("category_name"),
        F.col("product_weight_g").try_cast(AMOUNT_TYPE).alias("weight_g"),
        F.col("product_volume_cm3").try_cast("decimal(12,2)").alias("volume_cm3"),
        F.round("product_photos_qty").try_cast("int").alias("photos_qty"),
    )


def build_seller_rows(sellers: DataFrame) -> DataFrame:
    """Return the first row for each seller. Sellers are staged raw, so they are cleaned here."""
    return _with_address(clean_sellers(sellers), "seller").select(
        "seller_id", "zip_code_prefix", "city", "state"
    )


def select_order_dates(orders: DataFrame) -> DataFrame:
    """Return all purchase and delivery dates of the orders in a single ``day`` column."""
    return orders.select(F.explode(F.array("order_date", "delivery_date")).alias("day"))


def build_calendar_rows(
    days: DataFrame, holidays: DataFrame | None = None
) -> DataFrame:
    """Build one row per date from the earliest to latest ``day``. Monday is 0 and weeks are ISO."""
    day = F.col("full_date")
    calendar = days.select(
        F.explode(F.sequence(F.min("day"), F.max("day"))).alias("full_date")
    )
    is_holiday = F.lit(False)
    if holidays is not None:
        holiday_dates = holidays.select("holiday_date").distinct()
        calendar = calendar.join(holiday_dates, day == F.col("holiday_date"), "left")
        is_holiday = F.isnotnull("holiday_date")
    return calendar.select(
        date_key(day).alias("date_key"),
        day,
        F.year(day).alias("year"),
        F.quarter(day).alias("quarter"),
        F.month(day).alias("month"),
        month_name(day).alias("month_name"),
        F.weekofyear(day).alias("week"),
        F.dayofmonth(day).alias("day_of_month"),
        F.weekday(day).alias("day_of_week"),
        day_name(day).alias("day_name"),
        (F.weekday(day) >= 5).alias("is_weekend"),
        is_holiday.alias("is_holiday"),
    )


def build_item_rows(items: DataFrame, dedup: Dedup = keep_first) -> DataFrame:
    """Return the first valid row for each cleaned item, with exact decimal amounts."""
    is_valid = _item_rejection_reason().isNull()
    projected = add_missing_columns(
        items, ["seller_id", "shipping_limit_date"], "string"
    ).select(
        *ORDER_ITEMS.key,
        F.col("product_id").alias("source_product_id"),
        F.col("seller_id").alias("source_seller_id"),
        F.col("price_amount").alias("price"),
        F.col("freight_amount").alias("freight_value"),
        to_timestamp("shipping_limit_date").alias("shipping_limit"),
        # Null out the row number of invalid rows instead of filtering them first: Spark would
        # push that filter down below the amount parsing and parse the amounts several times.
        F.when(is_valid, F.col(ROW_NUMBER_COLUMN)).alias(ROW_NUMBER_COLUMN),
    )
    return with_item_measures(
        dedup(projected, ORDER_ITEMS.key, ROW_NUMBER_COLUMN).where(
            F.isnotnull(ROW_NUMBER_COLUMN)
        )
    )


def with_item_measures(items: DataFrame) -> DataFrame:
    """Add ``total_value`` (price plus freight) and ``shipping_month`` (from the shipping limit)."""
    return items.withColumns(
        {
            "total_value": (F.col("price") + F.col("freight_value")).try_cast(
                AMOUNT_TYPE
            ),
            "shipping_month": month_start(day_of("shipping_limit")),
        }
    )


def select_item_ids_and_month(items: DataFrame) -> DataFrame:
    """Select cleaned items' ids and month using the fact's column names, keeping duplicates."""
    return add_missing_columns(
        items, ["seller_id", "shipping_limit_date"], "string"
    ).select(
        *ORDER_ITEMS.key,
        F.col("product_id").alias("source_product_id"),
        F.col("seller_id").alias("source_seller_id"),
        month_start(to_timestamp("shipping_limit_date").cast("date")).alias(
            "shipping_month"
        ),
    )


def find_invalid_items(items: DataFrame) -> DataFrame:
    """Return the cleaned items rejected from the item fact, with the rejection ``reason``."""
    return items.withColumn("reason", _item_rejection_reason()).where(
        F.isnotnull("reason")
    )


def build_order_rows(orders: DataFrame) -> DataFrame:
    """Return the first row for each cleaned order, with its dates and delivery measures."""
    orders = add_missing_columns(
        orders, ORDERS.columns_of_type("timestamp_ntz"), "timestamp_ntz"
    )
    return with_delivery_measures(
        keep_first(
            orders.select(*ORDERS.columns, ROW_NUMBER_COLUMN),
            ORDERS.key,
            ROW_NUMBER_COLUMN,
        )
    )


def select_order_ids_and_month(orders: DataFrame) -> DataFrame:
    """Select cleaned orders' ids and month using the fact's column names, keeping duplicates."""
    orders = add_missing_columns(
        orders, ORDERS.columns_of_type("timestamp_ntz"), "timestamp_ntz"
    )
    return with_delivery_measures(orders).select(
        *ORDERS.key, "source_customer_id", "order_month"
    )


def with_delivery_measures(orders: DataFrame) -> DataFrame:
    """Add date columns and delivery measures, using calendar days and ignoring time of day."""
    order_date = day_of("order_purchase_timestamp")
    delivery_date = day_of("order_delivered_customer_date")
    estimated_date = day_of("order_estimated_delivery_date")
    return orders.withColumnRenamed("customer_id", "source_customer_id").withColumns(
        {
            "order_date": order_date,
            "delivery_date": delivery_date,
            "estimated_date": estimated_date,
            "order_date_key": date_key(order_date),
            "delivery_date_key": date_key(delivery_date),
            "delivery_days": F.datediff(delivery_date, order_date),
            "is_delivered_on_time": delivery_date <= estimated_date,
            "order_month": month_start(order_date),
        }
    )


def with_item_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Add each order's item count and sums. Revenue includes freight; it is null without items."""
    totals = items.groupBy("order_id").agg(
        F.count("*").alias("total_items"),
        F.sum("total_value").try_cast(ORDER_TOTAL_TYPE).alias("total_revenue"),
        F.sum("freight_value").try_cast(ORDER_TOTAL_TYPE).alias("total_freight"),
        F.array(F.min("shipping_month"), F.max("shipping_month")).alias(ITEM_MONTHS),
    )
    return orders.join(totals, "order_id", "left").withColumns(
        {
            "total_items": F.coalesce("total_items", F.lit(0)).try_cast("int"),
            "total_order_value": F.col("total_revenue"),
        }
    )


def item_months(orders: DataFrame) -> DataFrame:
    """Return every ``shipping_month`` that may contain items of the given stored orders."""
    month_ranges = orders.select(F.col(ITEM_MONTHS).alias("span")).distinct()
    return month_ranges.selectExpr(
        "explode(sequence(span[0], span[1], interval 1 month)) shipping_month"
    )


def _with_address(df: DataFrame, prefix: str) -> DataFrame:
    column_mapping = {
        f"{prefix}_{name}": name for name in ("zip_code_prefix", "city", "state")
    }
    return add_missing_columns(df, column_mapping, "string").withColumnsRenamed(
        column_mapping
    )


def _item_rejection_reason() -> Column:
    item_total = (F.col("price_amount") + F.col("freight_amount")).try_cast(AMOUNT_TYPE)
    return first_matching_label(
        {
            "null_order_item_id": F.isnull("order_item_id"),
            "amount_too_large": item_total.isNull(),
        }
    )
