"""One cleaner per dataset. Ids are never trimmed or case-folded; unknown columns pass through."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.datasets import (
    AMOUNT_TYPE,
    ORDER_PAYMENTS,
    ORDERS,
    PRODUCTS,
    ROW_NUMBER_COLUMN,
    Dataset,
)
from orderloom.functions.numbers import (
    round_half_even,
    to_amount,
    to_integer,
    to_number,
)
from orderloom.functions.text import first_matching_label, tidy, zero_pad
from orderloom.functions.times import to_timestamp
from orderloom.operators.dedup import Dedup, keep_first
from orderloom.operators.frames import normalize_columns, existing_columns, union_all
from orderloom.operators.joins import lookup

UNKNOWN_CATEGORY = "unknown"
ZIP_PREFIX_WIDTH = 5


@dataclass(frozen=True)
class Cleaner:
    """Validate, standardize and deduplicate a dataset.

    Cleaned and rejected rows are derived from the same rules, so their counts sum to the input.

    A row is rejected if a ``required`` column is null or it matches one of the ``rules``, which map
    a rejection reason to a non-nullable predicate on the raw row. The ``dedup`` operator then keeps
    the lowest ``row_no`` per ``unique_by`` key, using the current row order if ``row_no`` is missing.
    """

    standardize: Callable[[DataFrame], DataFrame]
    required: tuple[str, ...] = ()
    rules: Mapping[str, Callable[[], Column]] = field(default_factory=dict)
    unique_by: tuple[str, ...] = ()

    def __call__(self, raw: DataFrame, dedup: Dedup = keep_first) -> DataFrame:
        rows = self.standardize(self._valid(self._prepare(raw)))
        return (
            dedup(rows, self.unique_by, ROW_NUMBER_COLUMN) if self.unique_by else rows
        )

    def rejected(self, raw: DataFrame) -> DataFrame:
        """Return the rejected raw rows with a ``reason`` and, for duplicates, ``kept_row_no``."""
        raw = self._prepare(raw)
        reject_rules = self._faults()
        rejected_dfs = [self._later_copies(self._valid(raw))] if self.unique_by else []
        if reject_rules:
            null_row_no = F.lit(None).cast("bigint")
            labelled = raw.withColumns(
                {
                    "reason": first_matching_label(reject_rules),
                    "kept_row_no": null_row_no,
                }
            )
            rejected_dfs.append(labelled.where(F.isnotnull("reason")))
        return union_all(rejected_dfs)

    def _prepare(self, raw: DataFrame) -> DataFrame:
        rows = normalize_columns(raw)
        if self.unique_by and ROW_NUMBER_COLUMN not in rows.columns:
            rows = rows.withColumn(ROW_NUMBER_COLUMN, F.monotonically_increasing_id())
        return rows

    def _faults(self) -> dict[str, Column]:
        null_checks = {f"null_{name}": F.isnull(name) for name in self.required}
        return null_checks | {reason: rule() for reason, rule in self.rules.items()}

    def _valid(self, rows: DataFrame) -> DataFrame:
        for is_invalid in self._faults().values():
            rows = rows.where(~is_invalid)
        return rows

    def _later_copies(self, rows: DataFrame) -> DataFrame:
        # Wrap the join key in a struct so that null ids compare as equal.
        keyed = rows.withColumn("_identity", F.struct(*self.unique_by))
        duplicate_keys = (
            keyed.groupBy("_identity")
            .agg(
                F.min(ROW_NUMBER_COLUMN).alias("kept_row_no"),
                F.count("*").alias("copies"),
            )
            .where("copies > 1")
            .select("_identity", F.lit("duplicate").alias("reason"), "kept_row_no")
        )
        duplicates = lookup(keyed, duplicate_keys, "_identity").drop("_identity")
        return duplicates.where(F.col(ROW_NUMBER_COLUMN) != F.col("kept_row_no"))


def standardize_orders(rows: DataFrame) -> DataFrame:
    """Parse timestamps, normalize the status and derive purchase date parts (Monday is 0)."""
    timestamp_cols = existing_columns(rows, ORDERS.columns_of_type("timestamp_ntz"))
    rows = rows.withColumns(
        {"order_status": tidy("order_status")}
        | {name: to_timestamp(name) for name in timestamp_cols}
    )
    purchase_col = "order_purchase_timestamp"
    if purchase_col not in timestamp_cols:
        return rows
    return rows.withColumns(
        {
            "order_year": F.year(purchase_col),
            "order_month": F.month(purchase_col),
            "order_day_of_week": F.weekday(purchase_col),
            "order_hour": F.hour(purchase_col),
        }
    )


def standardize_order_items(rows: DataFrame) -> DataFrame:
    """Parse price and freight (0 if unparseable) and add the item total and freight ratio.

    ``price_amount`` and ``freight_amount`` hold the same values, exact to the cent, for the
    warehouse. They are parsed here because only the raw strings retain the original precision.
    """
    zero = F.lit(0.0)
    item_total = F.col("price") + F.col("freight_value")
    return rows.withColumns(
        {
            "price": F.coalesce(to_number("price"), zero),
            "freight_value": F.coalesce(to_number("freight_value"), zero),
            "price_amount": to_amount("price", unreadable=0),
            "freight_amount": to_amount("freight_value", unreadable=0),
        }
    ).withColumns(
        {
            "total_item_value": item_total,
            "freight_ratio": round_half_even(
                F.try_divide("freight_value", item_total), 4
            ),
        }
    )


def standardize_address(rows: DataFrame, entity: str) -> DataFrame:
    """Normalize ``<entity>_city`` and ``<entity>_state``, and zero-pad the zip code prefix."""
    zip_col = f"{entity}_zip_code_prefix"
    location_cols = existing_columns(rows, [f"{entity}_city", f"{entity}_state"])
    return rows.withColumns(
        {zip_col: zero_pad(zip_col, ZIP_PREFIX_WIDTH)}
        | {name: tidy(name) for name in location_cols}
    )


def standardize_products(rows: DataFrame) -> DataFrame:
    """Parse numeric columns, normalize the category and compute the product volume.

    A missing length, height or width column is treated as 0.
    """
    numeric_cols = existing_columns(rows, PRODUCTS.columns_of_type("int", AMOUNT_TYPE))
    category = F.coalesce(tidy("product_category_name"), F.lit(UNKNOWN_CATEGORY))
    length, height, width = (
        F.col(dimension) if dimension in numeric_cols else F.lit(0.0)
        for dimension in ("product_length_cm", "product_height_cm", "product_width_cm")
    )
    return rows.withColumns(
        {"product_category_name": category}
        | {name: to_number(name) for name in numeric_cols}
    ).withColumn("product_volume_cm3", length * height * width)


def cast_to_schema(rows: DataFrame, dataset: Dataset) -> DataFrame:
    """Cast columns to the dataset's schema. Invalid values and missing columns become null."""
    parsers = {
        "int": to_integer,
        "timestamp_ntz": to_timestamp,
        AMOUNT_TYPE: to_amount,
        "string": F.col,
    }
    source_types = dict(rows.dtypes)
    casts = {}
    for column in dataset.fields:
        if column.name not in source_types:
            casts[column.name] = F.lit(None).cast(column.type)
        elif source_types[column.name] != column.type:
            casts[column.name] = parsers[column.type](column.name).cast(column.type)
    return rows.withColumns(casts)


def _has_negative_price() -> Column:
    # Check for a minus sign first so that nearly all rows skip the numeric regex.
    is_negative = F.col("price").cast("string").contains("-") & (to_number("price") < 0)
    return F.coalesce(is_negative, F.lit(False))


clean_orders = Cleaner(standardize_orders, required=("order_id", "customer_id"))
clean_order_items = Cleaner(
    standardize_order_items,
    required=("order_id", "product_id"),
    rules={"negative_price": _has_negative_price},
)
clean_customers = Cleaner(
    lambda rows: standardize_address(rows, "customer"),
    required=("customer_id", "customer_unique_id"),
    unique_by=("customer_id",),
)
clean_products = Cleaner(standardize_products, unique_by=("product_id",))

# The cleaning stage passes sellers and payments through; these cleaners are applied downstream.
clean_sellers = Cleaner(
    lambda rows: standardize_address(rows, "seller"),
    required=("seller_id",),
    unique_by=("seller_id",),
)
clean_payments = Cleaner(
    lambda rows: cast_to_schema(rows, ORDER_PAYMENTS),
    required=ORDER_PAYMENTS.key,
    unique_by=ORDER_PAYMENTS.key,
)
clean_customer_updates = Cleaner(clean_customers.standardize, clean_customers.required)

CLEANERS = {
    "orders": clean_orders,
    "order_items": clean_order_items,
    "customers": clean_customers,
    "products": clean_products,
}


def clean_dataset(name: str, raw: DataFrame, dedup: Dedup = keep_first) -> DataFrame:
    """Apply the cleaner registered for ``name``, or only normalize column names if there is none."""
    return CLEANERS[name](raw, dedup) if name in CLEANERS else normalize_columns(raw)


def requires_dedup(name: str) -> bool:
    """Return whether cleaning the dataset includes deduplication, which requires a shuffle."""
    return name in CLEANERS and bool(CLEANERS[name].unique_by)


def clean_all(
    datasets: Mapping[str, DataFrame], dedup: Dedup = keep_first
) -> dict[str, DataFrame]:
    """Clean all given datasets. A missing required column raises before any data is read."""
    return {name: clean_dataset(name, raw, dedup) for name, raw in datasets.items()}
