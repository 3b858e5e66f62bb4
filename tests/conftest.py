"""Shared fixtures for the Spark session and extract directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from orderloom.runtime import build_session
from orderloom.storage.store import TableStore
from tests.rough_data import write_empty_copy, write_dirty_copy


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a session in a time zone with daylight saving time, which must not affect results."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.ui.retainedExecutions": "10",
            # Skip checksum files, which cost more than the data itself across many small jobs.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            # The test data is too small to benefit from the optimizing (C2) JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def rough_dir(small_dir, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("rough")
    write_dirty_copy(small_dir, data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(small_dir, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    write_empty_copy(small_dir, data_dir)
    return str(data_dir)


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture
def settings(spark) -> Iterator:
    """Yield a function that overrides the Spark config for the duration of one test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_partitions(settings) -> None:
    """Spread small data across many shuffle partitions to simulate a large dataset."""
    settings(
        {
            "spark.sql.shuffle.partitions": "13",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
