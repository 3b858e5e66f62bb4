"""Incremental merges of new rows and updates into a loaded warehouse.

New rows are appended, and only fact month partitions that contain an updated row are rewritten.
Every merge is idempotent, so a run that fails between two merges can simply be restarted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.cleaning.cleaners import clean_orders
from orderloom.datasets import ORDERS, ROW_NUMBER_COLUMN
from orderloom.operators.dedup import keep_last
from orderloom.operators.frames import existing_columns, align_schema, union_all
from orderloom.operators.joins import lookup
from orderloom.operators.merge import merge_rows, get_superseding_rows
from orderloom.operators.sieve import Sieve
from orderloom.runtime import checkpoint, materialize, run_concurrently
from orderloom.storage.loading import (
    ORIGIN,
    collect_distinct_dates,
    in_partitions,
    with_origin,
)
from orderloom.storage.store import TableStore
from orderloom.warehouse import rows
from orderloom.warehouse.loading import INVALID_ITEMS, Warehouse
from orderloom.warehouse.reach import ChangeScope, loose_ends
from orderloom.warehouse.tables import (
    CUSTOMER,
    DIM_DATE,
    FACT_ORDER_ITEMS,
    FACT_ORDERS,
    PRODUCT,
    SELLER,
    Dimension,
)


def clean_order_updates(updates: DataFrame) -> DataFrame:
    """Clean the order change feed, keeping ``update_id`` and the order columns it supplies."""
    cleaned = clean_orders(updates)
    return cleaned.select("update_id", *existing_columns(cleaned, ORDERS.columns))


def merge_customers(warehouse: Warehouse, customers: DataFrame) -> None:
    """Upsert incoming customers. An existing row is overwritten only by a lower ``row_no``."""
    existing = warehouse.store.read(CUSTOMER.table)
    incoming = _align_row_no_type(rows.build_customer_rows(customers), existing)
    candidates = Sieve.of(incoming, [CUSTOMER.id]).candidates(existing)
    upserts = checkpoint(
        get_superseding_rows(
            candidates,
            incoming,
            [CUSTOMER.id],
            ROW_NUMBER_COLUMN,
            lowest_wins=True,
            carry=[CUSTOMER.key],
        )
    )
    insert_only = upserts.where(F.isnotnull(CUSTOMER.key)).isEmpty()
    load = warehouse.extend_dimension if insert_only else warehouse.load_dimension
    load(CUSTOMER, upserts.drop(CUSTOMER.key))


def get_change_scope(
    warehouse: Warehouse, orders: DataFrame, items: DataFrame
) -> ChangeScope:
    """Return the scope of orders affected by incoming rows or by late-arriving customers."""
    unresolved = loose_ends(warehouse.store)
    sources = (orders, items, _filter_resolvable_facts(warehouse, unresolved, CUSTOMER))
    return ChangeScope(
        warehouse.store, union_all(source.select("order_id") for source in sources)
    )


def merge_items(warehouse: Warehouse, scope: ChangeScope, items: DataFrame) -> None:
    """Upsert incoming cleaned items. An existing row is overwritten only by a lower ``row_no``."""
    store = warehouse.store
    key = FACT_ORDER_ITEMS.key
    existing = scope.items()
    upserts = get_superseding_rows(
        existing,
        _align_row_no_type(rows.build_item_rows(items), existing),
        key,
        ROW_NUMBER_COLUMN,
        lowest_wins=True,
        carry=["item_key", ORIGIN],
    )
    run_concurrently(
        store.spark,
        lambda: warehouse.upsert_facts(FACT_ORDER_ITEMS, upserts),
        lambda: _quarantine_items(store, items),
    )


def repair_item_keys(warehouse: Warehouse) -> None:
    """Backfill null product and seller keys from late-arriving dimension rows."""
    existing = with_origin(FACT_ORDER_ITEMS, warehouse.store.read(FACT_ORDER_ITEMS))
    repairable = union_all(
        _filter_resolvable_facts(
            warehouse, existing.where(F.isnull(dimension.key)), dimension
        )
        for dimension in (PRODUCT, SELLER)
    )
    # Finding the months scans only the key columns; full rows are read from those partitions only.
    if months := collect_distinct_dates(repairable, FACT_ORDER_ITEMS.partition_by):
        items_to_repair = repairable.where(
            in_partitions(FACT_ORDER_ITEMS, months)
        ).distinct()
        warehouse.upsert_facts(FACT_ORDER_ITEMS, items_to_repair)


def merge_orders(
    warehouse: Warehouse,
    scope: ChangeScope,
    orders: DataFrame,
    holidays: DataFrame | None = None,
) -> None:
    """Upsert incoming cleaned orders and update those with late-arriving items or customers.

    Customers and items must be merged first. The date dimension is rebuilt to span the result.
    """
    incoming = _align_row_no_type(rows.build_order_rows(orders), scope.orders)
    upserts = get_superseding_rows(
        scope.orders, incoming, ORDERS.key, ROW_NUMBER_COLUMN, lowest_wins=True
    )
    _upsert_orders(
        warehouse, scope, merge_rows(scope.orders, upserts, ORDERS.key), holidays
    )


def apply_order_updates(warehouse: Warehouse, updates: DataFrame) -> None:
    """Apply a change feed to the order fact, using the highest ``update_id`` for each order.

    Updated orders get a null ``row_no``, so later extract rows cannot overwrite them.
    """
    change_feed = clean_order_updates(updates)
    scope = ChangeScope(warehouse.store, change_feed)
    latest_updates = (
        keep_last(change_feed, ORDERS.key, "update_id")
        .drop("update_id")
        .withColumnRenamed(CUSTOMER.id, CUSTOMER.source_id)
        .withColumn(
            ROW_NUMBER_COLUMN,
            F.lit(None).cast(scope.orders.schema[ROW_NUMBER_COLUMN].dataType),
        )
    )
    updated_orders = rows.with_delivery_measures(
        merge_rows(scope.orders, latest_updates, ORDERS.key)
    )
    _upsert_orders(warehouse, scope, updated_orders, holidays=None)


def _filter_resolvable_facts(
    warehouse: Warehouse, facts: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return the fact rows whose source id now exists in ``dimension``."""
    members = warehouse.store.read(dimension.table)
    source_ids = members.select(F.col(dimension.id).alias(dimension.source_id))
    return lookup(facts, source_ids, dimension.source_id)


def _align_row_no_type(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Cast ``row_no`` to the stored type, which is wider if derived from CSV row positions."""
    return incoming.withColumn(
        ROW_NUMBER_COLUMN,
        F.col(ROW_NUMBER_COLUMN).cast(existing.schema[ROW_NUMBER_COLUMN].dataType),
    )


def _quarantine_items(store: TableStore, items: DataFrame) -> None:
    """Append invalid items that an earlier load or attempt has not already quarantined."""
    quarantined = store.read(INVALID_ITEMS)
    store.append(
        INVALID_ITEMS,
        align_schema(rows.find_invalid_items(items), quarantined).subtract(quarantined),
    )


def _upsert_orders(
    warehouse: Warehouse,
    scope: ChangeScope,
    orders: DataFrame,
    holidays: DataFrame | None,
) -> None:
    """Upsert orders, publishing the calendar first so that a retry still detects removed dates."""
    orders = materialize(orders.drop(*rows.ITEM_TOTALS, rows.ITEM_MONTHS))
    warehouse.load_calendar(
        _get_calendar_span_days(warehouse.store, scope.orders, orders), holidays
    )
    scope.settle(
        warehouse.upsert_facts(
            FACT_ORDERS, rows.with_item_totals(orders, scope.items())
        )
    )


def _get_calendar_span_days(
    store: TableStore, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Return days spanning the order fact's date range once ``after`` replaces ``before``.

    Other orders are scanned only if the change removes the calendar's first or last date.
    """
    calendar = store.read(DIM_DATE).selectExpr("full_date as day")
    new_dates = rows.select_order_dates(after)
    old_dates = rows.select_order_dates(before).withColumn("taken", F.lit(True))
    days = union_all([calendar, old_dates, new_dates.withColumn("taken", F.lit(False))])
    removal_flags = days.groupBy("day").agg(F.bool_and("taken").alias("taken"))
    if not any(
        removal_flags.agg(F.min_by("taken", "day"), F.max_by("taken", "day")).first()
    ):
        return calendar.union(new_dates)
    unaffected_orders = store.read(FACT_ORDERS).join(before, "order_id", "left_anti")
    return rows.select_order_dates(unaffected_orders).union(new_dates)
