"""Schemas, keys and constraints for the six source datasets.

Readers use the column names, typed staging uses the data types, and the constraint checks use
the remaining metadata.
"""

from dataclasses import dataclass

ROW_NUMBER_COLUMN = "row_no"
LANDED_AT = "landed_at"
# Ingestion metadata: each row's position in the source and its arrival time.
INGESTION_COLUMNS = (ROW_NUMBER_COLUMN, LANDED_AT)

AMOUNT_TYPE = "decimal(10,2)"
ORDER_TOTAL_TYPE = "decimal(12,2)"
MAX_ID_LENGTH = 50


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints.

    ``parent`` declares a foreign key to that dataset's column of the same name, or else its key.
    """

    name: str
    type: str = "string"
    max_length: int | None = None
    required: bool = False
    parent: str | None = None


@dataclass(frozen=True)
class Dataset:
    """A dataset schema. Source values are strings, except for the integer ``counters`` columns.

    ``key`` is the primary key, and ``other_keys`` lists additional unique keys.
    """

    name: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]
    counters: tuple[str, ...] = ()
    other_keys: tuple[tuple[str, ...], ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    def columns_of_type(self, *types: str) -> list[str]:
        return [field.name for field in self.fields if field.type in types]


ORDERS = Dataset(
    "orders",
    key=("order_id",),
    fields=(
        Field("order_id", max_length=MAX_ID_LENGTH, required=True),
        Field(
            "customer_id", max_length=MAX_ID_LENGTH, required=True, parent="customers"
        ),
        Field("order_status", max_length=20),
        Field("order_purchase_timestamp", "timestamp_ntz"),
        Field("order_approved_at", "timestamp_ntz"),
        Field("order_delivered_carrier_date", "timestamp_ntz"),
        Field("order_delivered_customer_date", "timestamp_ntz"),
        Field("order_estimated_delivery_date", "timestamp_ntz"),
    ),
)

ORDER_ITEMS = Dataset(
    "order_items",
    key=("order_id", "order_item_id"),
    fields=(
        Field("order_id", max_length=MAX_ID_LENGTH, required=True),
        Field("order_item_id", "int", required=True),
        Field("product_id", max_length=MAX_ID_LENGTH, required=True, parent="products"),
        Field("seller_id", max_length=MAX_ID_LENGTH, parent="sellers"),
        Field("shipping_limit_date", "timestamp_ntz"),
        Field("price", AMOUNT_TYPE),
        Field("freight_value", AMOUNT_TYPE),
    ),
    counters=("order_item_id",),
)

CUSTOMERS = Dataset(
    "customers",
    key=("customer_id",),
    fields=(
        Field("customer_id", max_length=MAX_ID_LENGTH, required=True),
        Field("customer_unique_id", max_length=MAX_ID_LENGTH),
        Field("customer_zip_code_prefix", max_length=10),
        Field("customer_city", max_length=100),
        Field("customer_state", max_length=5),
    ),
)

# "lenght" is how the source system spells it.
PRODUCTS = Dataset(
    "products",
    key=("product_id",),
    fields=(
        Field("product_id", max_length=MAX_ID_LENGTH, required=True),
        Field("product_category_name", max_length=100),
        Field("product_name_lenght", "int"),
        Field("product_description_lenght", "int"),
        Field("product_photos_qty", "int"),
        Field("product_weight_g", AMOUNT_TYPE),
        Field("product_length_cm", AMOUNT_TYPE),
        Field("product_height_cm", AMOUNT_TYPE),
        Field("product_width_cm", AMOUNT_TYPE),
    ),
)

SELLERS = Dataset(
    "sellers",
    key=("seller_id",),
    fields=(
        Field("seller_id", max_length=MAX_ID_LENGTH, required=True),
        Field("seller_zip_code_prefix", max_length=10),
        Field("seller_city", max_length=100),
        Field("seller_state", max_length=5),
    ),
)

ORDER_PAYMENTS = Dataset(
    "order_payments",
    key=("order_id", "payment_sequential"),
    fields=(
        Field("order_id", max_length=MAX_ID_LENGTH, required=True),
        Field("payment_sequential", "int", required=True),
        Field("payment_type", max_length=30),
        Field("payment_installments", "int"),
        Field("payment_value", AMOUNT_TYPE),
    ),
    counters=("payment_sequential", "payment_installments"),
)

DATASETS = {
    dataset.name: dataset
    for dataset in (ORDERS, ORDER_ITEMS, CUSTOMERS, PRODUCTS, SELLERS, ORDER_PAYMENTS)
}
