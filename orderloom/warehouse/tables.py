"""Table definitions and constraints for the star schema."""

from dataclasses import dataclass

from orderloom.datasets import (
    AMOUNT_TYPE,
    MAX_ID_LENGTH,
    ORDER_TOTAL_TYPE,
    Dataset,
    Field,
)
from orderloom.storage.store import Table


@dataclass(frozen=True)
class Dimension:
    """A dimension that maps ``<entity>_id`` to a stable integer surrogate key, ``<entity>_key``.

    Facts keep the natural key as ``source_<entity>_id``, so null keys can be backfilled from
    late-arriving rows. A ``dated`` dimension has ``valid_from``, ``valid_to`` and ``is_current``.
    """

    entity: str
    dated: bool = True

    @property
    def table(self) -> Table:
        return Table("warehouse", f"dim_{self.entity}s", (self.id,))

    @property
    def id(self) -> str:
        return f"{self.entity}_id"

    @property
    def key(self) -> str:
        return f"{self.entity}_key"

    @property
    def source_id(self) -> str:
        return f"source_{self.entity}_id"


CUSTOMER = Dimension("customer")
PRODUCT = Dimension("product")
SELLER = Dimension("seller", dated=False)

DIM_DATE = Table("warehouse", "dim_date", ("date_key",))
FACT_ORDERS = Table(
    "warehouse", "fact_orders", ("order_id",), partition_by="order_month"
)
# Items usually arrive before their order, so partition by shipping month instead of order month.
FACT_ORDER_ITEMS = Table(
    "warehouse",
    "fact_order_items",
    ("order_id", "order_item_id"),
    partition_by="shipping_month",
    cluster_by="order_id",
)
STAR_TABLES = (
    CUSTOMER.table,
    PRODUCT.table,
    SELLER.table,
    DIM_DATE,
    FACT_ORDERS,
    FACT_ORDER_ITEMS,
)

CUSTOMER_HISTORY = Table(
    "warehouse", "dim_customers_history", ("customer_id", "version_no")
)


def _key(name: str) -> Field:
    return Field(name, "bigint", required=True)


def _id(name: str) -> Field:
    return Field(name, max_length=MAX_ID_LENGTH, required=True)


def _foreign_key(name: str, parent: Table) -> Field:
    return Field(name, "bigint", parent=parent.name)


_ADDRESS = (
    Field("zip_code_prefix", max_length=10),
    Field("city", max_length=100),
    Field("state", max_length=5),
)
# Each table's first field is its primary key. The other required fields form one unique key.
_CONSTRAINED_FIELDS = {
    CUSTOMER.table: (
        _key(CUSTOMER.key),
        _id(CUSTOMER.id),
        Field("customer_unique_id", max_length=MAX_ID_LENGTH),
        *_ADDRESS,
    ),
    PRODUCT.table: (
        _key(PRODUCT.key),
        _id(PRODUCT.id),
        Field("category_name", max_length=100),
    ),
    SELLER.table: (_key(SELLER.key), _id(SELLER.id), *_ADDRESS),
    DIM_DATE: (
        Field("date_key", "int", required=True),
        Field("full_date", "date", required=True),
    ),
    FACT_ORDERS: (
        _key("order_key"),
        _id("order_id"),
        Field("order_status", max_length=20),
        _foreign_key(CUSTOMER.key, CUSTOMER.table),
        _foreign_key("order_date_key", DIM_DATE),
        _foreign_key("delivery_date_key", DIM_DATE),
        *(
            Field(f"total_{name}", ORDER_TOTAL_TYPE)
            for name in ("revenue", "freight", "order_value")
        ),
    ),
    FACT_ORDER_ITEMS: (
        _key("item_key"),
        _id("order_id"),
        Field("order_item_id", "int", required=True),
        _foreign_key(PRODUCT.key, PRODUCT.table),
        _foreign_key(SELLER.key, SELLER.table),
        *(
            Field(name, AMOUNT_TYPE)
            for name in ("price", "freight_value", "total_value")
        ),
    ),
}
# Constraints a relational copy would enforce. Loads here do not truncate over-length strings.
STAR_CONSTRAINTS = {
    table.name: Dataset(
        table.name,
        (fields[0].name,),
        fields,
        other_keys=(tuple(field.name for field in fields[1:] if field.required),),
    )
    for table, fields in _CONSTRAINED_FIELDS.items()
}
