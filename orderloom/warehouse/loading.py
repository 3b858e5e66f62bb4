"""Full loads of the star schema, using the write-audit-publish pattern."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.times import timestamp_ntz_literal
from orderloom.operators.dedup import keep_first_sparse
from orderloom.operators.frames import existing_columns
from orderloom.operators.merge import merge_rows
from orderloom.runtime import run_concurrently
from orderloom.storage.filing import arrange_with_lookups
from orderloom.storage.loading import quarantine_table, upsert_partitions
from orderloom.storage.store import Draft, Table, TableStore
from orderloom.warehouse import rows
from orderloom.warehouse.keys import (
    lookup_dimension_key,
    assign_surrogate_keys,
    highest_key,
    validate_keys,
)
from orderloom.warehouse.tables import (
    CUSTOMER,
    DIM_DATE,
    FACT_ORDER_ITEMS,
    FACT_ORDERS,
    PRODUCT,
    SELLER,
    STAR_TABLES,
    Dimension,
)

WAREHOUSE_DATASETS = ("orders", "order_items", "customers", "products", "sellers")
INVALID_ITEMS = quarantine_table(FACT_ORDER_ITEMS.name)
TOTALLED_ORDERS = Table("control", "totalled_orders", FACT_ORDERS.key)
# Each fact table's surrogate key and the dimensions it references.
_FACT_KEYS = {
    FACT_ORDERS: ("order_key", (CUSTOMER,)),
    FACT_ORDER_ITEMS: ("item_key", (PRODUCT, SELLER)),
}


@dataclass(frozen=True)
class Warehouse:
    """Loads the star schema in ``store`` from staged datasets, stamping rows with ``run_time``.

    Each load returns the number of rows written.
    """

    store: TableStore
    run_time: datetime

    def load_all(
        self, staged: Mapping[str, DataFrame], holidays: DataFrame | None = None
    ) -> dict[str, int]:
        """Load all six tables in dependency order. A restarted run resumes where it stopped."""
        orders = rows.build_order_rows(staged["orders"])
        order_id_months = rows.select_order_ids_and_month(staged["orders"])
        spark, row_counts = self.store.spark, {}

        def load_once(
            table: Table, load_fn: Callable[..., int], *inputs: DataFrame | None
        ) -> None:
            row_counts[table] = self.store.once(table, lambda: load_fn(*inputs))

        def load_items_and_dimensions() -> None:
            run_concurrently(
                spark,
                lambda: load_once(
                    PRODUCT.table, self.load_products, staged["products"]
                ),
                lambda: load_once(SELLER.table, self.load_sellers, staged["sellers"]),
            )
            load_once(FACT_ORDER_ITEMS, self.load_items, staged["order_items"])

        run_concurrently(
            spark,
            load_items_and_dimensions,
            lambda: load_once(CUSTOMER.table, self.load_customers, staged["customers"]),
        )
        items = self.store.read(FACT_ORDER_ITEMS)
        load_once(
            FACT_ORDERS, self.load_orders, orders, items, holidays, order_id_months
        )
        row_counts[DIM_DATE] = self.store.version(DIM_DATE).rows_written
        return {table.name: row_counts[table] for table in STAR_TABLES}

    def load_customers(self, customers: DataFrame) -> int:
        return self.load_dimension(CUSTOMER, rows.build_customer_rows(customers))

    def load_products(self, products: DataFrame) -> int:
        return self.load_dimension(PRODUCT, rows.build_product_rows(products))

    def load_sellers(self, sellers: DataFrame) -> int:
        return self.load_dimension(SELLER, rows.build_seller_rows(sellers))

    def load_dimension(self, dimension: Dimension, members: DataFrame) -> int:
        """Upsert members (SCD Type 1). Surrogate keys are preserved and no rows are deleted."""
        existing = self.store.find(dimension.table)
        if existing is not None:
            members = merge_rows(existing, members, [dimension.id])
        draft = self.store.draft(dimension.table, self._completed(dimension, members))
        return draft.replace(**validate_keys(draft, dimension.key, parents={}))

    def extend_dimension(self, dimension: Dimension, members: DataFrame) -> int:
        """Append members that are known to be new, avoiding a rewrite of existing rows."""
        draft = self.store.draft(dimension.table, self._completed(dimension, members))
        return draft.append(**validate_keys(draft, dimension.key, parents={}))

    def load_calendar(self, days: DataFrame, holidays: DataFrame | None = None) -> int:
        """Rebuild the date dimension to span ``days``. Keep existing holidays if none are given."""
        return self._draft_calendar(days, holidays).replace()

    def load_items(self, items: DataFrame) -> int:
        """Overwrite the item fact from cleaned items and quarantine invalid rows."""
        facts = rows.build_item_rows(items, keep_first_sparse)
        item_id_months = rows.select_item_ids_and_month(items)

        def write_items_draft() -> Draft:
            partitioned = self._filed(FACT_ORDER_ITEMS, facts, item_id_months)
            return self._draft_fact(
                FACT_ORDER_ITEMS, rows.with_item_measures(partitioned)
            )

        draft, _ = run_concurrently(
            self.store.spark,
            write_items_draft,
            lambda: self.store.replace(INVALID_ITEMS, rows.find_invalid_items(items)),
        )
        return draft.replace(**self._validate_fact(draft))

    def load_orders(
        self,
        orders: DataFrame,
        items: DataFrame,
        holidays: DataFrame | None = None,
        outline: DataFrame | None = None,
    ) -> int:
        """Overwrite the order fact and calendar from ``build_order_rows`` and item fact rows.

        The calendar spans the dates of the written fact, so every date key has a matching row.
        Pass ``select_order_ids_and_month`` output as ``outline`` to avoid recomputing ``orders``
        for their ids and months. A run with an id checkpoints the orders with their totals, so that
        a retry resumes from there.
        """
        facts = rows.with_item_totals(orders, items)
        if self.store.run_id:
            facts = outline = self._kept_for_restart(facts)
        partitioned = self._filed(
            FACT_ORDERS, facts, orders if outline is None else outline
        )
        # Recompute the measures after the shuffle so that they do not have to be shuffled.
        draft = self._draft_fact(FACT_ORDERS, rows.with_delivery_measures(partitioned))
        calendar_draft, metadata = run_concurrently(
            self.store.spark,
            lambda: self._draft_calendar(rows.select_order_dates(draft.rows), holidays),
            lambda: self._validate_fact(draft),
        )
        calendar_draft.replace()
        return draft.replace(**metadata)

    def upsert_facts(self, table: Table, facts: DataFrame) -> DataFrame:
        """Assign keys to new and changed fact rows, then validate, upsert and return them."""
        key, dimensions = _FACT_KEYS[table]
        max_key = highest_key(self.store, table, key)
        keyed_facts = assign_surrogate_keys(
            self._with_keys(facts, *dimensions), key, max_key
        )
        return upsert_partitions(self.store, table, keyed_facts, self._validate_fact)

    def _validate_fact(self, draft: Draft) -> dict:
        """Raise unless the draft has unique, non-null keys and satisfies referential integrity."""
        key, dimensions = _FACT_KEYS[draft.table]
        existing_dims = (
            dimension for dimension in dimensions if self.store.exists(dimension.table)
        )
        return validate_keys(
            draft,
            key,
            {
                dim.key: self.store.read(dim.table).select(dim.key)
                for dim in existing_dims
            },
        )

    def _with_keys(self, facts: DataFrame, *dimensions: Dimension) -> DataFrame:
        """Add dimension keys and the load timestamp to fact rows."""
        for dimension in dimensions:
            facts = lookup_dimension_key(
                facts, dimension, self.store.find(dimension.table)
            )
        return facts.withColumn("loaded_at", timestamp_ntz_literal(self.run_time))

    def _completed(self, dimension: Dimension, members: DataFrame) -> DataFrame:
        """Fill in missing surrogate keys and, for a dated dimension, the validity columns."""
        if dimension.dated:
            valid_from = F.coalesce(
                *existing_columns(members, ["valid_from"]),
                timestamp_ntz_literal(self.run_time),
            )
            members = members.withColumns(
                {
                    "valid_from": valid_from,
                    "valid_to": timestamp_ntz_literal(None),
                    "is_current": F.lit(True),
                }
            )
        max_key = highest_key(self.store, dimension.table, dimension.key)
        return assign_surrogate_keys(members, dimension.key, max_key)

    def _draft_calendar(self, days: DataFrame, holidays: DataFrame | None) -> Draft:
        if holidays is None and self.store.exists(DIM_DATE):
            existing_holidays = self.store.read(DIM_DATE).where("is_holiday")
            holidays = existing_holidays.selectExpr("full_date as holiday_date")
        return self.store.draft(DIM_DATE, rows.build_calendar_rows(days, holidays))

    def _kept_for_restart(self, orders: DataFrame) -> DataFrame:
        """Checkpoint orders with totals once per run and order fact version, and read them back."""
        next_version = self.store.version(FACT_ORDERS).number + 1
        store = self.store.for_run(f"{self.store.run_id} for version {next_version}")
        store.once(TOTALLED_ORDERS, lambda: store.replace(TOTALLED_ORDERS, orders))
        return store.read(TOTALLED_ORDERS)

    def _filed(self, table: Table, facts: DataFrame, outline: DataFrame) -> DataFrame:
        """Partition facts for writing, adding dimension keys and any existing surrogate keys."""
        (key, dimensions), lookups = _FACT_KEYS[table], {}
        for dim in dimensions:
            facts = lookup_dimension_key(facts, dim, None)
            if (members := self.store.find(dim.table)) is not None:
                lookups[(dim.source_id,)] = members.selectExpr(
                    f"{dim.id} {dim.source_id}", dim.key
                )
        if (existing := self.store.find(table)) is not None:
            lookups[table.key] = existing.select(*table.key, key)
        return self._with_keys(arrange_with_lookups(table, facts, lookups, outline))

    def _draft_fact(self, table: Table, facts: DataFrame) -> Draft:
        key = _FACT_KEYS[table][0]
        return self.store.draft(
            table,
            assign_surrogate_keys(facts, key, highest_key(self.store, table, key)),
        )
