"""Star schema interface for reports, backed by stored tables or lazily derived views."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.cleaning.cleaners import clean_dataset
from orderloom.operators.dedup import Dedup, keep_first
from orderloom.operators.joins import lookup
from orderloom.operators.numbering import Numbering
from orderloom.runtime import materialize, run_concurrently
from orderloom.sources.extracts import Extracts
from orderloom.storage.loading import collect_distinct_dates, in_partitions
from orderloom.storage.store import Table, TableStore
from orderloom.warehouse import rows, tables
from orderloom.warehouse.tables import CUSTOMER, PRODUCT, SELLER


class Star(ABC):
    """The six warehouse tables and the joins shared across reports.

    A customer, product or seller is *known* when its key matches a dimension row. ``orders`` is a
    potentially cheaper version of the order fact for callers that do not need item totals.
    """

    dim_customers: DataFrame
    dim_products: DataFrame
    dim_sellers: DataFrame
    dim_date: DataFrame
    fact_orders: DataFrame
    fact_order_items: DataFrame
    orders: DataFrame

    @abstractmethod
    def blank_unknown_customers(self, orders: DataFrame) -> DataFrame:
        """Ensure ``customer_key`` is null for customers missing from the dimension."""

    @abstractmethod
    def with_orders(self, orders: DataFrame) -> "Star":
        """Return a star restricted to ``orders``. Items of other orders may be pruned."""

    def in_months(self, months: Collection[date | None]) -> "Star":
        """Return a star restricted to orders purchased in the given months."""
        return self.with_orders(
            self.orders.where(in_partitions(tables.FACT_ORDERS, months))
        )

    @property
    def order_identity(self) -> str:
        """The narrowest column that uniquely identifies a row of ``orders``."""
        return "order_key" if "order_key" in self.orders.columns else "order_id"

    def dated_orders(self, status: str | None = None) -> DataFrame:
        """Return orders that have a purchase date, optionally filtered by status."""
        orders = self.orders.where(F.isnotnull("order_date")).drop(
            "row_no", "loaded_at"
        )
        return orders.where(F.col("order_status") == status) if status else orders

    def dated_items(self, status: str | None = None) -> DataFrame:
        """Join items to orders that have a purchase date, optionally filtered by status."""
        return lookup(self.fact_order_items, self.dated_orders(status), "order_id")

    def with_product(self, items: DataFrame, how: str = "inner") -> DataFrame:
        products = self.dim_products.select(
            "product_key", "product_id", *rows.PRODUCT_ATTRIBUTES
        )
        return lookup(items, products, "product_key", how)

    def with_product_numbers(self, items: DataFrame, numbering: Numbering) -> DataFrame:
        """Return items of known products, with ``product_id`` encoded as a number."""
        products = self.dim_products.select("product_key", "product_id")
        return lookup(items, numbering.encode(products, "product_id"), "product_key")

    def with_seller(self, items: DataFrame, how: str = "inner") -> DataFrame:
        sellers = self.dim_sellers.selectExpr(
            "seller_key", "seller_id", "state as seller_state"
        )
        return lookup(items, sellers, "seller_key", how)

    def with_customer(self, orders: DataFrame, how: str = "inner") -> DataFrame:
        customers = self.dim_customers.selectExpr(
            "customer_key",
            "customer_id",
            "customer_unique_id",
            "state as customer_state",
        )
        return lookup(orders, customers, "customer_key", how)

    def delivered_sales(self) -> DataFrame:
        """Return items of known products in delivered orders that have a purchase date."""
        return self.with_product(self.dated_items("delivered"))


class StoredStar(Star):
    """A star backed by a table store. Each table's version is pinned on first access."""

    def __init__(self, store: TableStore):
        self.store = store
        self._versions: dict[Table, int] = {}

    dim_customers = cached_property(lambda self: self._read(CUSTOMER.table))
    dim_products = cached_property(lambda self: self._read(PRODUCT.table))
    dim_sellers = cached_property(lambda self: self._read(SELLER.table))
    dim_date = cached_property(lambda self: self._read(tables.DIM_DATE))
    fact_orders = cached_property(lambda self: self._read(tables.FACT_ORDERS))
    fact_order_items = cached_property(lambda self: self._read(tables.FACT_ORDER_ITEMS))
    orders = property(lambda self: self.fact_orders)

    def version_of(self, table: Table) -> int:
        """Return the version number at which this star reads ``table``."""
        if not self._versions.get(table):
            self._versions[table] = self.store.version(table).number
        return self._versions[table]

    def blank_unknown_customers(self, orders: DataFrame) -> DataFrame:
        return orders

    def with_orders(self, orders: DataFrame) -> "StoredStar":
        return _PrunedStoredStar(self, orders)

    def _read(self, table: Table) -> DataFrame:
        return self.store.read(table, self.version_of(table))


class _PrunedStoredStar(StoredStar):
    def __init__(self, parent: StoredStar, orders: DataFrame):
        super().__init__(parent.store)
        self._versions = parent._versions
        self.fact_orders = orders

    @cached_property
    def fact_order_items(self) -> DataFrame:
        """The item fact, skipping month partitions that hold no items of the selected orders."""
        shipping_months = collect_distinct_dates(
            rows.item_months(self.fact_orders), "shipping_month"
        )
        items = self._read(tables.FACT_ORDER_ITEMS)
        return items.where(
            in_partitions(tables.FACT_ORDER_ITEMS, [None, *shipping_months])
        )


class DerivedStar(Star):
    """A star made of lazy views over the staged datasets, for one-off queries.

    Source ids replace the integer surrogate keys, so nothing is written and a query reads only the
    datasets and columns it uses. ``load_staged`` returns a cleaned dataset by name, and ``dedup``
    is the deduplication operator that keeps each item's first row.
    """

    def __init__(
        self,
        load_staged: Callable[[str], DataFrame],
        holidays: DataFrame | None = None,
        dedup: Dedup = keep_first,
    ):
        self._staged = load_staged
        self._holidays = holidays
        self._dedup = dedup

    @cached_property
    def dim_customers(self) -> DataFrame:
        customers = rows.build_customer_rows(self._staged("customers"))
        return customers.withColumn(CUSTOMER.key, F.col(CUSTOMER.id))

    @cached_property
    def dim_products(self) -> DataFrame:
        products = rows.build_product_rows(self._staged("products"))
        return products.withColumn(PRODUCT.key, F.col(PRODUCT.id))

    @cached_property
    def dim_sellers(self) -> DataFrame:
        return rows.build_seller_rows(self._staged("sellers")).withColumn(
            SELLER.key, F.col(SELLER.id)
        )

    @cached_property
    def dim_date(self) -> DataFrame:
        return rows.build_calendar_rows(
            rows.select_order_dates(self.orders), self._holidays
        )

    @cached_property
    def orders(self) -> DataFrame:
        orders = rows.build_order_rows(self._staged("orders"))
        return orders.withColumn(CUSTOMER.key, F.col(CUSTOMER.source_id))

    @cached_property
    def fact_orders(self) -> DataFrame:
        return rows.with_item_totals(self.orders, self.fact_order_items)

    @cached_property
    def fact_order_items(self) -> DataFrame:
        return _build_keyed_items(self._staged("order_items"), self._dedup)

    def blank_unknown_customers(self, orders: DataFrame) -> DataFrame:
        customers = self.dim_customers.select(CUSTOMER.key, CUSTOMER.id)
        joined = lookup(orders, customers, CUSTOMER.key, "left")
        return joined.drop(CUSTOMER.key).withColumnRenamed(CUSTOMER.id, CUSTOMER.key)

    def with_orders(self, orders: DataFrame) -> "DerivedStar":
        """Return a star with ``orders`` materialized and items filtered to them before dedup."""
        star = DerivedStar(self._staged, self._holidays)
        star.orders, star.dim_date = materialize(orders), self.dim_date
        order_ids = star.orders.select("order_id")
        items = lookup(self._staged("order_items"), order_ids, "order_id", "left_semi")
        star.fact_order_items = _build_keyed_items(items, keep_first)
        return star

    def materialized(self) -> "DerivedStar":
        """Return a copy with orders and items materialized, for queries that reuse them."""
        star = DerivedStar(self._staged, self._holidays)
        orders = self.orders.withColumn("order_key", F.monotonically_increasing_id())
        star.orders, star.fact_order_items = run_concurrently(
            self.orders.sparkSession,
            lambda: materialize(orders),
            lambda: materialize(self.fact_order_items),
        )
        return star


def build_star_from_extracts(
    spark: SparkSession,
    data_dir: str,
    holidays: DataFrame | None = None,
    dedup: Dedup = keep_first,
) -> DerivedStar:
    """Derive the star schema directly from an extract directory."""
    extracts = Extracts(spark, data_dir)
    return DerivedStar(
        lambda name: clean_dataset(name, extracts[name]), holidays, dedup
    )


def _build_keyed_items(items: DataFrame, dedup: Dedup) -> DataFrame:
    key_columns = {
        dimension.key: F.col(dimension.source_id) for dimension in (PRODUCT, SELLER)
    }
    return rows.build_item_rows(items, dedup).withColumns(key_columns)
