"""Spark session setup, the shared working directory and concurrent job execution."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import RLock

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Above 2000 shuffle partitions Spark records only average block sizes, which hides key skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
}
# Spark's default codec only encodes repeats, so it cannot compress IDs and other random text.
PARQUET_CODEC = "zstd"
_SETTINGS_LOCK = RLock()


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a session, leaving cluster size and shuffle partitions to ``spark-submit``."""
    builder = SparkSession.builder.appName("orderloom")
    if master:
        builder = builder.master(master)
    return builder.config(map=SESSION_SETTINGS | (settings or {})).getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="orderloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_work_folder(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/orderloom-{uuid.uuid4().hex}"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffles AQE cannot resize: as configured, or one per core."""
    configured = spark.conf.get("spark.sql.shuffle.partitions", None)
    return int(configured or spark.sparkContext.defaultParallelism)


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    with _SETTINGS_LOCK:
        previous_settings = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the data survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Like ``checkpoint``, but write Parquet so readers can prune columns and partitions."""
    spark = rows.sparkSession
    work_dir = new_work_folder(spark)
    rows.write.parquet(work_dir, partitionBy=partition_by, compression=PARQUET_CODEC)
    return spark.read.schema(rows.schema).parquet(work_dir)


def run_concurrently(spark: SparkSession, *jobs: Callable) -> list:
    """Run independent jobs concurrently so small jobs can use cores that large jobs leave idle.

    Results are returned in job order. The first error is raised after all jobs have finished.
    """
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def run_for_each(spark: SparkSession, job: Callable, names: Iterable[str]) -> dict:
    """Run ``job(name)`` concurrently for each name and return the results keyed by name."""
    names = list(names)
    results = run_concurrently(spark, *(lambda name=name: job(name) for name in names))
    return dict(zip(names, results))


def describe_error(error: Exception) -> str:
    """Return a one-line error message for a status table, without the JVM stack trace."""
    cause = getattr(error, "java_exception", None)
    message = (
        cause.toString() if cause is not None else f"{type(error).__name__}: {error}"
    )
    return message.strip().splitlines()[0]
