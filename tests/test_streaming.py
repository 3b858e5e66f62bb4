"""Tests for streaming jobs, replaying micro-batches to simulate crash recovery."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from orderloom.sources import landed
from orderloom.storage.store import Draft, TableStore
from orderloom.streaming import ingest, orphans, queries, shipments, totals
from orderloom.streaming.job import StreamJob
from tests import plain_csv
from tests.shop import item, order, raw_dataset, raw_datasets, build_star
from tests.support import assert_same_rows, frame, sorted_rows

START = datetime(2024, 3, 1)
UPDATES_SCHEMA = (
    "update_id long, order_id string, customer_id string, order_status string, "
    "order_purchase_timestamp string, changed_at timestamp_ntz, sent_at timestamp_ntz"
)


def at(hours: float) -> datetime:
    return START + timedelta(hours=hours)


def update(
    update_id: int,
    order_id: str,
    status: str,
    changed: float,
    sent: float | None = None,
) -> tuple:
    return (
        update_id,
        order_id,
        "x",
        status,
        f"2024-0{update_id % 3 + 1}-01",
        at(changed),
        at(sent or changed),
    )


class StreamSourceDirectory:
    """A directory used as a Parquet streaming source."""

    def __init__(self, path: Path, like: DataFrame):
        path.mkdir()
        self._folder = str(path)
        self.stream = like.sparkSession.readStream.schema(like.schema).parquet(
            self._folder
        )

    def put(self, df: DataFrame) -> None:
        df.write.parquet(self._folder, mode="append")


def run_twice(job: StreamJob, store: TableStore) -> None:
    """Fail after the batch is applied but before the checkpoint commit, then restart."""

    def apply_and_crash(batch_store: TableStore, batch_df: DataFrame) -> None:
        job.apply_batch(batch_store, batch_df)
        raise InterruptedError("made-up crash")

    with pytest.raises(StreamingQueryException, match="made-up crash"):
        StreamJob(job.name, job.stream, apply_and_crash, job.output_mode).run(store)
    job.run(store)


@pytest.fixture
def feed(spark, store, tmp_path):
    """Return a function that runs the job built by ``make_job`` on a batch of order updates."""
    source = StreamSourceDirectory(
        tmp_path / "updates", frame(spark, UPDATES_SCHEMA, [])
    )

    def process_batch(make_job, *messages: tuple, run=run_twice) -> None:
        source.put(frame(spark, UPDATES_SCHEMA, list(messages)))
        run(make_job(source.stream), store)

    return process_batch


def test_order_files_are_ingested_once(spark, store, medium_dir):
    expected, quarantined_count = [], 0
    for row in pq.read_table(f"{medium_dir}/landed_files.parquet").to_pylist():
        if row["dataset"] == "orders":
            file = plain_csv.read_file("orders", row["content"])
            quarantined_count += file.malformed + (file.status != "read")
            expected += [
                (row["file_id"], record_no, record["order_id"], record["customer_id"])
                for record_no, record in file.good.items()
                if record["order_id"] and record.get("customer_id")
            ]
    staged_df = queries.stream_csv_ingest(spark, medium_dir, store.root, slices=2)
    assert_same_rows(
        staged_df.select("file_id", "record_no", "order_id", "customer_id"), expected
    )
    assert store.read(landed.QUARANTINE).count() == quarantined_count


def test_upsert_ignores_stale_and_duplicate_messages(store, feed):
    feed(
        ingest.order_upsert, update(5, "a", "Shipped", 5), update(1, "b", "created", 1)
    )
    feed(
        ingest.order_upsert,
        update(4, "a", "approved", 9),
        *[update(6, "b", None, 0)] * 2,
    )
    current_df = store.read(ingest.CURRENT_ORDERS).select(
        "order_id", "update_id", "order_status"
    )
    assert sorted_rows(current_df) == [("a", 5, "shipped"), ("b", 6, None)]


def test_status_counts_deduplicate_across_batches(store, feed):
    on_time = update(1, "a", "NEW", 0.5, sent=24.5)
    late = update(2, "b", "new ", 0.25, sent=900)
    feed(totals.status_counts, on_time, on_time)
    feed(totals.status_counts, on_time, late)
    assert sorted_rows(totals.read_status_counts(store)) == [(START, "new", 1, 1)]


def test_message_sixty_days_late_is_counted_once(store, feed):
    for update_id in (1, 2):
        feed(
            totals.status_counts, update(update_id, "a", "new", 1440), run=StreamJob.run
        )
    for _ in range(2):
        feed(totals.status_counts, update(3, "a", "new", 0))
    counts = sorted_rows(totals.read_status_counts(store))
    assert counts == [(at(0), "new", 1, 0), (at(1440), "new", 2, 0)]


def test_null_id_monitor_counts_order_sixty_days_late_once(spark, store, tmp_path):
    source = StreamSourceDirectory(
        tmp_path / "orders", raw_dataset(spark, "orders", [])
    )
    for hour, run in ((1440, StreamJob.run), (1441, StreamJob.run), (0, run_twice)):
        source.put(
            raw_dataset(spark, "orders", [order("a", None, None, landed_at=at(hour))])
        )
        run(totals.null_id_monitor(source.stream), store)
    windows = sorted_rows(store.read(totals.NULL_ID_WINDOWS))
    assert [window[1] for window in windows] == [1] * 4 + [2] * 4


@pytest.mark.parametrize(
    ("job", "own_dates"),
    [
        (ingest.order_upsert, {"2024-02-01"}),
        (totals.status_counts, {"2024-02-26", "2024-03-01"}),
        (shipments.stalled_shipment_watch, {"2024-02-26"}),
    ],
)
def test_batch_scans_only_affected_partitions(feed, monkeypatch, job, own_dates):
    history = [update(3 * n, f"old{n}", "shipped", -9000 - n) for n in range(1, 200)]
    feed(job, *history, update(1, "a", "shipped", 0), run=StreamJob.run)
    scanned_folders = []
    original_scan = TableStore.scan

    def recording_scan(store, table, schema, folders):
        scanned_folders.extend(folders)
        return original_scan(store, table, schema, folders)

    monkeypatch.setattr(TableStore, "scan", recording_scan)
    feed(job, update(4, "a", "delivered", 1), run=StreamJob.run)
    assert {folder[-10:] for folder in scanned_folders} == own_dates


def test_pre_epoch_timestamps_are_counted(store, feed):
    offset_hours = -100 * 365 * 24
    feed(totals.status_counts, update(1, "a", "new", offset_hours), run=StreamJob.run)
    assert sorted_rows(totals.read_status_counts(store)) == [
        (at(offset_hours), "new", 1, 0)
    ]


def test_alert_fires_as_event_time_advances_and_late_message_retracts_it(store, feed):
    make_job = shipments.stalled_shipment_watch
    feed(
        make_job,
        update(1, "a", "shipped", 0),
        update(2, "b", "shipped", 0),
        update(3, "z", "new", 336),
    )
    assert shipments.read_alerts(store).isEmpty()
    feed(make_job, update(4, None, "new", 337))
    assert shipments.read_alerts(store).count() == 2
    feed(make_job, update(5, "a", "delivered", 336), update(6, "b", "canceled", -1))
    assert sorted_rows(shipments.read_alerts(store)) == [("b", at(0), at(336), None)]


def test_order_is_counted_once_after_crash_between_state_and_report_writes(
    spark, store, tmp_path, monkeypatch
):
    raw = raw_datasets(
        spark,
        order_items=[item("a", 1, "p", "s", "10", "2"), item("b", 1, "p", "s", "5")],
    )
    source = StreamSourceDirectory(tmp_path / "orders", raw["orders"])
    job = totals.daily_revenue(
        source.stream, totals.item_totals(build_star(raw).fact_order_items)
    )
    source.put(
        raw_dataset(
            spark, "orders", [order("a", "x", "2024-01-05"), order("c", "x", None)]
        )
    )
    run_twice(job, store)

    later_orders = [
        order(order_id, "x", "2024-01-05", "canceled", row_no=9) for order_id in "abc"
    ]
    source.put(raw_dataset(spark, "orders", later_orders))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.delattr(Draft, "replace_partitions")
        job.run(store)
    job.run(store)
    assert sorted_rows(totals.read_daily_revenue(store)) == [
        (date(2024, 1, 5), 2, 1, 1, 17, 2, 15)
    ]


def test_unmatched_items_stay_pending_until_join_window_expires(spark, store, tmp_path):
    empty_datasets = raw_datasets(spark)
    item_source, order_source = (
        StreamSourceDirectory(tmp_path / name, empty_datasets[name])
        for name in ("order_items", "orders")
    )
    job = orphans.orphan_item_watch(item_source.stream, order_source.stream)

    def process_batch(
        item_hours: dict[str, float], order_hours: dict[str, float]
    ) -> list[str]:
        new_items = [
            item(order_id, 1, "p", "s", "1", landed_at=at(hour))
            for order_id, hour in item_hours.items()
        ]
        new_orders = [
            order(order_id, "x", None, landed_at=at(hour))
            for order_id, hour in order_hours.items()
        ]
        item_source.put(raw_dataset(spark, "order_items", new_items))
        order_source.put(raw_dataset(spark, "orders", new_orders))
        run_twice(job, store)
        return sorted(
            row.order_id for row in store.read(orphans.ORPHAN_ITEMS).collect()
        )

    assert (
        process_batch({"on_time": 0, "too_late": 0}, {"early": 1, "too_early": 0.5})
        == []
    )
    assert process_batch({}, {"on_time": 720, "too_late": 720.5, "next_day": 744}) == [
        "too_late"
    ]
    assert process_batch({"early": 721, "too_early": 721, "last": 3000}, {}) == [
        "too_late"
    ]
    assert process_batch({}, {"recent": 2990}) == ["too_early", "too_late"]
    assert sorted_rows(store.read(orphans.PENDING_ITEMS).select("order_id")) == [
        ("last",)
    ]
    assert sorted_rows(store.read(orphans.PENDING_ORDERS).select("order_id")) == [
        ("recent",)
    ]
    orphans.stop_waiting(store)
    assert store.read(orphans.ORPHAN_ITEMS).count() == 3
