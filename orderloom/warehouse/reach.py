"""Look up the stored facts for a set of orders without scanning the full history.

Each order row records the month partitions of its items. A small control table tracks the remaining
unresolved references: items whose order has not arrived, and orders whose customer has not arrived.
Only the order fact's id column is scanned in full, because any id may reappear.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.frames import union_all
from orderloom.operators.joins import lookup
from orderloom.operators.sieve import Sieve
from orderloom.runtime import materialize
from orderloom.storage.loading import collect_distinct_dates, in_partitions, with_origin
from orderloom.storage.store import Table, TableStore
from orderloom.warehouse import rows
from orderloom.warehouse.tables import CUSTOMER, FACT_ORDER_ITEMS, FACT_ORDERS

UNRESOLVED_REFERENCES = Table("control", "loose_ends")


class ChangeScope:
    """The fact rows that a change to a set of orders can affect.

    ``orders`` holds the stored order rows before the change. Rows include their source partition.
    """

    def __init__(self, store: TableStore, changed_orders: DataFrame):
        self._store = store
        self._loose_ends = loose_ends(store)
        self._item_version = store.version(FACT_ORDER_ITEMS).number
        self._ids = materialize(changed_orders.select("order_id").distinct())
        order_months = collect_distinct_dates(
            self._within(store.read(FACT_ORDERS)), "order_month"
        )
        self.orders = materialize(self._read(FACT_ORDERS, order_months))
        item_partitions = union_all(
            [rows.item_months(self.orders), self._within(self._loose_ends)]
        )
        self._shipped = collect_distinct_dates(item_partitions, "shipping_month")

    def items(self) -> DataFrame:
        """Return the currently stored items in scope, whether or not their order has arrived."""
        changed_months = self._store.changed_partitions(
            FACT_ORDER_ITEMS, self._item_version
        )
        return self._read(FACT_ORDER_ITEMS, [None, *self._shipped, *changed_months])

    def settle(self, orders: DataFrame) -> None:
        """Update the unresolved references, given the order rows written by the change."""
        unaffected = lookup(self._loose_ends, self._ids, "order_id", "left_anti")
        _publish(
            self._store,
            unaffected.unionByName(_find_unresolved_references(orders, self.items())),
        )

    def _read(self, table: Table, months: list) -> DataFrame:
        facts = self._store.read(table).where(in_partitions(table, months))
        return with_origin(table, self._within(facts))

    def _within(self, facts: DataFrame) -> DataFrame:
        candidates = Sieve.of(self._ids, ["order_id"]).candidates(facts)
        return lookup(candidates, self._ids, "order_id", "left_semi")


def loose_ends(store: TableStore) -> DataFrame:
    """Return unresolved references: ``order_id`` with ``source_customer_id`` or ``shipping_month``.

    They are recomputed if another job or an interrupted run has since written to the fact tables.
    """
    if store.version(UNRESOLVED_REFERENCES).notes.get(
        "fact_versions"
    ) != _fact_versions(store):
        _publish(
            store,
            _find_unresolved_references(
                store.read(FACT_ORDERS), store.read(FACT_ORDER_ITEMS)
            ),
        )
    return store.read(UNRESOLVED_REFERENCES)


def _find_unresolved_references(orders: DataFrame, items: DataFrame) -> DataFrame:
    month = F.col("shipping_month")
    month_range = F.col(rows.ITEM_MONTHS)
    untracked_item_months = (
        items.where(month.isNotNull())
        .select("order_id", month)
        .distinct()
        .join(orders.select("order_id", month_range), "order_id", "left")
        .where(~month.between(month_range[0], month_range[1]).eqNullSafe(True))
        .drop(rows.ITEM_MONTHS)
    )
    orders_missing_customer = orders.where(F.isnull(CUSTOMER.key)).select(
        "order_id", CUSTOMER.source_id
    )
    return union_all([orders_missing_customer, untracked_item_months])


def _publish(store: TableStore, unresolved: DataFrame) -> None:
    store.replace(
        UNRESOLVED_REFERENCES, unresolved, fact_versions=_fact_versions(store)
    )


def _fact_versions(store: TableStore) -> list[int]:
    return [store.version(table).number for table in (FACT_ORDERS, FACT_ORDER_ITEMS)]
