"""Execution helpers for corpus operators: ship code to executors and stage intermediate results."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from contextvars import ContextVar
from pathlib import Path
from weakref import WeakKeyDictionary, WeakSet

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.text_batches import iter_slices
from orderloom.runtime import new_work_folder, session_settings
from orderloom.storage.files import FileSystem

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "2m"
_PACKAGE = Path(__file__).resolve().parents[1]
_staged_folders = WeakKeyDictionary()
_step_folders: ContextVar[list[str]] = ContextVar("step_folders")
_contexts_with_package = WeakSet()


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which Spark deletes a write's shuffle files as soon as it completes."""
    return session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def stage(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, so they survive executor loss.

    Upstream shuffle files are deleted, so a multi-step job only needs disk for its largest step.
    """
    spark = rows.sparkSession
    folder = new_work_folder(spark)
    _step_folders.get([]).append(folder)
    with eager_shuffle_cleanup(spark):
        rows.write.parquet(folder, compression="zstd")
    staged_df = spark.read.schema(rows.schema).parquet(folder)
    _staged_folders[staged_df] = folder
    return staged_df


def stage_step(step: Callable[..., DataFrame], *args) -> DataFrame:
    """Run ``step``, stage its result, and delete the intermediate folders it staged."""
    folders = []
    token = _step_folders.set(folders)
    try:
        df = step(*args)
    finally:
        _step_folders.reset(token)
    staged_df = stage(df)
    for folder in folders:
        FileSystem(df.sparkSession, folder).remove(folder)
    return staged_df


def delete_staged(*staged_dfs: DataFrame) -> None:
    """Delete the folders ``stage`` wrote for these DataFrames, which must not be read again."""
    for df in staged_dfs:
        folder = _staged_folders.pop(df)
        FileSystem(df.sparkSession, folder).remove(folder)


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so they don't need it installed."""
    sc = spark.sparkContext
    if sc in _contexts_with_package or not _PACKAGE.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in _PACKAGE.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(_PACKAGE.parent)), module.read_bytes()
            )
    path = f"{new_work_folder(spark)}/{_PACKAGE.name}-{uuid.uuid4().hex}.zip"
    fs = FileSystem(spark, path)
    fs.create(path, buffer.getvalue())
    sc.addPyFile(fs.qualified(path))
    _contexts_with_package.add(sc)


def configure_text_udfs(spark: SparkSession) -> None:
    """Ship the package and set a small Arrow batch size unless the session already sets one.

    Every task holds several off-heap copies of a batch, in both the JVM and Python.
    """
    ship_package(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def map_texts(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    text: Column,
) -> Column:
    """Apply ``func`` to a text column in slices of about 1 MB, without splitting any text.

    ``func`` receives a binary array of valid UTF-8, with nulls replaced by empty values. It is
    broadcast, so its size must be bounded, and anything it caches persists across tasks.
    """
    configure_text_udfs(spark)
    broadcast_func = spark.sparkContext.broadcast(func)

    @F.arrow_udf(result_type)
    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(broadcast_func.value, iter_slices(batch))

    return map_batches(to_utf8_bytes(text))


def to_utf8_bytes(text: Column) -> Column:
    """Encode text as UTF-8, treating null as empty and replacing invalid sequences with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit(""))).cast("binary")
