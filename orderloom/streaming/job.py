"""Checkpointing and exactly-once micro-batch writes shared by all streaming jobs.

After a crash Spark replays the last batch. Each batch therefore writes under its own run id, so a
retry can skip the tables that the batch has already committed to.

No job uses a watermark, so late data is never dropped.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.runtime import checkpoint, session_settings, get_shuffle_partitions
from orderloom.storage.loading import collect_distinct_dates
from orderloom.storage.store import Table, TableStore

# Keep state on disk rather than on the executor heap, and checkpoint only each batch's changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the handler that writes each micro-batch to the table store."""

    name: str
    stream: DataFrame
    apply_batch: Callable[[TableStore, DataFrame], object]
    output_mode: str = "append"

    @classmethod
    def tracking_dates(
        cls,
        name: str,
        stream: DataFrame,
        key_col: str,
        date_col: str,
        process_batch: Callable[[TableStore, DataFrame, list[date | None]], object],
    ) -> "StreamJob":
        """Create a job whose handler also receives every date seen so far for the batch's keys.

        Spark's state store tracks the ``date_col`` values of each non-null key. A job that
        partitions by that column can then find a key's earlier rows without a full table scan.
        """
        dates_by_key = (
            stream.where(F.isnotnull(key_col))
            .groupBy(key_col)
            .agg(F.collect_set(F.struct(date_col)))
        )
        combined = stream.unionByName(
            dates_by_key.toDF(key_col, "_dates"), allowMissingColumns=True
        )

        def process_batch_with_dates(store: TableStore, batch_df: DataFrame) -> None:
            batch_df = checkpoint(batch_df)
            dates = collect_distinct_dates(batch_df, F.inline("_dates"))
            process_batch(store, batch_df.where("_dates is null").drop("_dates"), dates)

        return cls(name, combined, process_batch_with_dates, "update")

    def start(
        self, store: TableStore, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query, resuming from the job's checkpoint in ``store``.

        With a ``trigger_interval``, such as '1 minute', the job keeps running. Otherwise it
        processes all available data and stops.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.apply_batch(store.for_run(f"{self.name}-{batch_id}"), batch_df)

        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.stream.writeStream.foreachBatch(process_batch)
            .outputMode(self.output_mode)
            .option("checkpointLocation", f"{store.root}/_checkpoints/{self.name}")
            .trigger(**trigger)
        )
        shuffle_settings = {
            "spark.sql.shuffle.partitions": str(get_shuffle_partitions(store.spark))
        }
        with session_settings(store.spark, _STATE_SETTINGS | shuffle_settings):
            return writer.start()

    def run(self, store: TableStore, trigger_interval: str | None = None) -> None:
        """Start the job and block until it terminates."""
        query = self.start(store, trigger_interval)
        try:
            query.awaitTermination()
        finally:
            query.stop()


def append_once(store: TableStore, table: Table, df: DataFrame) -> int:
    """Append ``df`` idempotently, skipping the write if this batch has already committed it."""
    return store.once(table, lambda: store.append(table, df))
