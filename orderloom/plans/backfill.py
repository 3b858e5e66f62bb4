"""Warehouse backfill from landed CSV files."""

from pyspark.sql import DataFrame

from orderloom.plans.batch import RunOptions, RunResult, run_batch
from orderloom.runtime import run_concurrently
from orderloom.sources.landed import LandedExtract
from orderloom.storage.store import TableStore


def run_backfill(
    store: TableStore,
    files: DataFrame,
    holidays: DataFrame | None = None,
    options: RunOptions | None = None,
) -> RunResult:
    """Run the batch job on the valid records in landed files, and quarantine the rest.

    Deduplication keeps the record from the earliest file, so redelivering a file is idempotent.
    """
    extract = LandedExtract.of(files)
    result, _ = run_concurrently(
        store.spark,
        lambda: run_batch(store, extract.dataset, holidays, options),
        lambda: extract.quarantine(store),
    )
    return result
