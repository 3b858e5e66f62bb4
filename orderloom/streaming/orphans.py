"""Streaming detection of orphan items, whose order does not land within the match window.

A stream-stream join would keep all rows of one order id in one task's state, and join each of its
items to every duplicate of the order. Instead, both sides are buffered in tables partitioned by
landing date. Each item partition is evaluated once, after the order stream passes its match window,
and whole partitions are evicted. Buffered rows are never rewritten, and are read only by batches in
which an item partition expires.
"""

import math
from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.cleaning.cleaners import clean_order_items, clean_orders
from orderloom.datasets import LANDED_AT, ROW_NUMBER_COLUMN
from orderloom.functions.times import day_of, hours_interval, to_event_time
from orderloom.operators.frames import union_all
from orderloom.operators.joins import lookup
from orderloom.storage.loading import (
    collect_distinct_dates,
    in_partitions,
    read_partitions,
)
from orderloom.storage.store import Table, TableStore
from orderloom.streaming.job import StreamJob, append_once

PENDING_ITEMS = Table("live", "waiting_items", partition_by="landed_date")
PENDING_ORDERS = Table("live", "waiting_orders", partition_by="landed_date")
ORPHAN_ITEMS = Table("live", "orphan_items", (ROW_NUMBER_COLUMN,))
MATCH_WINDOW_HOURS = 720


def orphan_item_watch(
    raw_items: DataFrame, raw_orders: DataFrame, window_hours: int = MATCH_WINDOW_HOURS
) -> StreamJob:
    """Report each day's orphan items once the order stream has passed their match window.

    Each stream must arrive in ``landed_at`` order; one may lag behind the other by any amount.
    """
    window = timedelta(days=math.ceil(window_hours / 24))

    def process_batch(store: TableStore, batch_df: DataFrame) -> None:
        items, orders = (
            _JoinSide(store, table, batch_df)
            for table in (PENDING_ITEMS, PENDING_ORDERS)
        )
        expired_days = {
            day
            for day in items.days
            if day + window < max(orders.days, default=date.min)
        }
        candidate_days = {
            day
            for day in orders.days
            if expired_days
            and min(expired_days) - window <= day <= max(expired_days) + window
        }
        _append_orphan_items(
            store,
            unmatched_items(
                items.on(expired_days), orders.on(candidate_days), window_hours
            ),
        )
        items.keep_all_but(expired_days)
        oldest_pending_day = min(
            items.days - expired_days, default=max(items.days, default=date.min)
        )
        orders.keep_all_but(
            {day for day in orders.days if day + window < oldest_pending_day}
        )

    streams_by_table = {
        PENDING_ITEMS: clean_order_items(raw_items),
        PENDING_ORDERS: clean_orders(raw_orders),
    }
    events = union_all(
        df.select(
            F.lit(table.name).alias("side"), ROW_NUMBER_COLUMN, "order_id", LANDED_AT
        )
        for table, df in streams_by_table.items()
    )
    events_with_date = events.withColumn("landed_date", day_of(LANDED_AT))
    return StreamJob("orphan_item_watch", events_with_date, process_batch)


def stop_waiting(store: TableStore, window_hours: int = MATCH_WINDOW_HOURS) -> None:
    """Flush all pending items and report the orphans. Call this after both streams have ended."""
    store = store.for_run(f"stop_waiting-{store.version(PENDING_ITEMS).number}")
    items = store.read(PENDING_ITEMS)
    _append_orphan_items(
        store, unmatched_items(items, store.read(PENDING_ORDERS), window_hours)
    )
    store.replace(PENDING_ITEMS, items.where(F.lit(False)))


def unmatched_items(
    items: DataFrame, orders: DataFrame, window_hours: int
) -> DataFrame:
    """Return items with no matching order row landing within ``window_hours`` before or after.

    Timestamps are bucketed by that duration. An order in the item's own bucket always matches, so
    only the latest in the previous bucket and the earliest in the next need a range check.
    """
    time_bucket = F.floor(
        F.unix_seconds(to_event_time(LANDED_AT)) / (window_hours * 3600)
    )
    landed_at = F.col(LANDED_AT)
    offset = F.col("shift")
    window = hours_interval(window_hours)
    order_buckets = (
        orders.withColumn("shift", F.explode(F.lit([-1, 0, 1])))
        .groupBy("order_id", (time_bucket + offset).alias("period"))
        .agg(
            F.bool_or(offset == 0).alias("during"),
            F.max(F.when(offset == 1, landed_at)).alias("latest_before"),
            F.min(F.when(offset == -1, landed_at)).alias("earliest_after"),
        )
    )
    is_matched = (
        F.col("during")
        | (F.col("latest_before") >= landed_at - window)
        | (F.col("earliest_after") <= landed_at + window)
    )
    candidates = lookup(
        items.withColumn("period", time_bucket),
        order_buckets,
        ["order_id", "period"],
        "left",
    )
    return candidates.where(~is_matched.eqNullSafe(True)).select(*items.columns)


class _JoinSide:
    """One side of the join: a stream's buffered rows plus its rows in the current batch."""

    def __init__(self, store: TableStore, table: Table, batch_df: DataFrame):
        self._store, self._table = store, table
        self._new = batch_df.where(F.col("side") == table.name).drop("side")
        self.days = {
            *store.partitions(table),
            *collect_distinct_dates(self._new, table.partition_by),
        }

    def on(self, days: Collection[date]) -> DataFrame:
        buffered = read_partitions(self._store, self._table, days, like=self._new)
        return buffered.unionByName(self._new.where(in_partitions(self._table, days)))

    def keep_all_but(self, expired_days: Collection[date]) -> None:
        if not self._store.finished(self._table):
            retained = self._table.arrange(
                self._new.where(~in_partitions(self._table, expired_days))
            )
            self._store.draft(self._table, retained).replace_partitions(expired_days)


def _append_orphan_items(store: TableStore, items: DataFrame) -> int:
    return append_once(
        store, ORPHAN_ITEMS, items.select(ROW_NUMBER_COLUMN, "order_id", LANDED_AT)
    )
