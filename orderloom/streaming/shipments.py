"""Alerts for orders that were shipped but neither delivered nor canceled in time.

An arbitrarily late event may raise or retract an alert. Order milestones are therefore stored in
weekly partitions, and each batch re-evaluates its orders from the partitions that contain them.
Orders not resolved by their deadline are tracked as monitored shipments, and an alert is active
once the stream's maximum event time passes that deadline.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.text import tidy
from orderloom.functions.times import (
    day_of,
    hours_interval,
    timestamp_ntz_literal,
    week_start,
)
from orderloom.operators.joins import lookup, filter_by_batch_keys
from orderloom.storage.loading import read_partitions
from orderloom.storage.store import Table, TableStore
from orderloom.streaming.job import StreamJob, append_once

MILESTONES = Table("live", "shipment_milestones", partition_by="week")
MONITORED_SHIPMENTS = Table(
    "live", "watched_shipments", ("order_id",), partition_by="week"
)
DEADLINE_HOURS = 336


def stalled_shipment_watch(
    updates: DataFrame, deadline_hours: int = DEADLINE_HOURS
) -> StreamJob:
    """Update the monitored shipments and record the maximum event time in the commit metadata."""

    def process_batch(
        store: TableStore, batch_df: DataFrame, weeks: list[date]
    ) -> None:
        milestones = batch_df.where(F.isnotnull("order_id"))
        append_once(store, MILESTONES, milestones.distinct())
        history = read_partitions(store, MILESTONES, weeks, like=milestones)
        unresolved = _find_shipments_unresolved_by_deadline(
            filter_by_batch_keys(history, batch_df, ["order_id"]), deadline_hours
        )
        monitored = unresolved.withColumn("week", week_start(day_of("shipped_at")))
        unchanged = read_partitions(
            store, MONITORED_SHIPMENTS, weeks, like=monitored
        ).join(milestones.select("order_id").distinct(), "order_id", "left_anti")
        batch_max_time = batch_df.agg(F.max("changed_at")).first()[0] or datetime.min
        max_event_time = max(
            batch_max_time.isoformat(),
            store.version(MONITORED_SHIPMENTS).notes.get("reached", ""),
        )
        draft = store.draft(
            MONITORED_SHIPMENTS,
            MONITORED_SHIPMENTS.arrange(unchanged.unionByName(monitored)),
        )
        draft.replace_partitions(weeks, reached=max_event_time)

    status = tidy("order_status")
    is_milestone = status.isin("shipped", "delivered", "canceled")
    events = updates.select(
        F.when(is_milestone, F.col("order_id")).alias("order_id"),
        (status == "shipped").alias("is_shipment"),
        "changed_at",
        week_start(day_of("changed_at")).alias("week"),
    )
    return StreamJob.tracking_dates(
        "stalled_shipment_watch", events, "order_id", "week", process_batch
    )


def read_alerts(store: TableStore) -> DataFrame:
    """Return active alerts. ``resolved_at`` is set if the order was resolved after its deadline."""
    version = store.version(MONITORED_SHIPMENTS)
    is_overdue = F.col("deadline") < timestamp_ntz_literal(
        datetime.fromisoformat(version.notes["reached"])
    )
    return (
        store.find(MONITORED_SHIPMENTS, version.number).where(is_overdue).drop("week")
    )


def _find_shipments_unresolved_by_deadline(
    milestones: DataFrame, deadline_hours: int
) -> DataFrame:
    shipments = (
        milestones.where("is_shipment")
        .groupBy("order_id")
        .agg(F.min("changed_at").alias("shipped_at"))
    )
    is_resolution = ~F.col("is_shipment") & (F.col("changed_at") >= F.col("shipped_at"))
    deadline = F.col("shipped_at") + hours_interval(deadline_hours)
    return (
        lookup(milestones, shipments, "order_id")
        .groupBy("order_id", "shipped_at", deadline.alias("deadline"))
        .agg(F.min(F.when(is_resolution, F.col("changed_at"))).alias("resolved_at"))
        .where("resolved_at is null or resolved_at > deadline")
    )
