"""Backfill a streaming job from archived tables.

History is replayed in slices of roughly equal size, oldest first, so the job's state evolves as it
would on a live stream. The job stops after each slice and resumes from its checkpoint.
"""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.times import timestamp_ntz_literal
from orderloom.operators.frames import union_all
from orderloom.runtime import new_work_folder, run_concurrently
from orderloom.storage.files import FileSystem
from orderloom.storage.store import TableStore
from orderloom.streaming.job import StreamJob

SLICES = 3


def replay(
    store: TableStore,
    job_factory: Callable[..., StreamJob],
    archives: Sequence[DataFrame],
    order_by: str,
    slices: int = SLICES,
) -> None:
    """Run ``job_factory(*streams)`` with one stream per archive, replayed in ``order_by`` order."""
    spark = store.spark
    work_folder = new_work_folder(store.spark)
    slice_expr = _slice_number(archives, order_by, slices)
    sources = [
        _ReplaySource(archive, f"{work_folder}/{index}")
        for index, archive in enumerate(archives)
    ]
    run_concurrently(
        spark, *(lambda source=source: source.cut(slice_expr) for source in sources)
    )
    job = job_factory(*(source.stream() for source in sources))
    for slice_index in range(slices):
        for source in sources:
            source.deliver(slice_index)
        job.run(store)


class _ReplaySource:
    """A file source that replays an archive by moving one slice at a time into its input folder."""

    def __init__(self, archive: DataFrame, folder: str):
        self._archive = archive
        self._files = FileSystem(archive.sparkSession, folder)
        self._slices = f"{folder}/slices"
        self._inbox = f"{folder}/inbox"

    def cut(self, slice_expr: Column) -> None:
        self._archive.withColumn("slice", slice_expr).write.parquet(
            self._slices, partitionBy="slice"
        )
        self._files.make_folder(self._inbox)
        if not any(
            name.startswith("slice=") for name in self._files.names_in(self._slices)
        ):
            # An empty archive must still trigger one batch, so that the job creates its tables.
            self._archive.write.parquet(f"{self._slices}/slice=0")

    def stream(self) -> DataFrame:
        reader = self._archive.sparkSession.readStream.schema(self._archive.schema)
        return reader.option("recursiveFileLookup", True).parquet(self._inbox)

    def deliver(self, slice_index: int) -> None:
        slice_path = f"{self._slices}/slice={slice_index}"
        if self._files.exists(slice_path):
            self._files.move(slice_path, f"{self._inbox}/{slice_index}")


def _slice_number(archives: Sequence[DataFrame], order_by: str, slices: int) -> Column:
    """Assign a zero-based slice index using approximate quantiles. Equal values share a slice."""
    values = union_all(archive.select(order_by) for archive in archives)
    probabilities = [slice_index / slices for slice_index in range(slices)]
    quantiles = (
        values.agg(F.percentile_approx(order_by, probabilities, 100)).first()[0] or []
    )
    bounds = [
        timestamp_ntz_literal(value) if isinstance(value, datetime) else F.lit(value)
        for value in quantiles[1:]
    ]
    return sum(((F.col(order_by) > bound).cast("int") for bound in bounds), F.lit(0))
