"""Tests for cluster execution helpers, including staging and recovery from shuffle loss."""

import threading
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark import SparkFiles

from orderloom.llm.execution import (
    delete_staged,
    configure_text_udfs,
    stage,
    stage_step,
    ship_package,
)
from orderloom.llm.jaccard import JaccardJoin
from orderloom.llm.packing import pack_documents
from orderloom.runtime import materialize, shared_folder
from tests.llm import corpus
from tests.llm.test_jaccard import brute_force_groups, generate_near_duplicates
from tests.support import assert_same_rows


@contextmanager
def losing_shuffles(spark, times: int, every_seconds: float) -> Iterator[None]:
    """Simulate executor loss by periodically unregistering all shuffle outputs."""
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    stop_event = threading.Event()
    executor_id = spark.sparkContext._jsc.sc().env().executorId()

    def drop_shuffle_outputs() -> None:
        for _ in range(times):
            if not stop_event.wait(every_seconds):
                tracker.removeOutputsOnExecutor(executor_id)

    thread = threading.Thread(target=drop_shuffle_outputs)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


def test_shuffle_loss_does_not_change_results(spark):
    texts = generate_near_duplicates(5000)
    join = JaccardJoin()
    docs = stage(corpus.documents(spark, texts))
    expected = pack_documents(docs, end_id=1).collect()
    with losing_shuffles(spark, times=4, every_seconds=4):
        assert_same_rows(
            join.groups(docs).drop("blob"), brute_force_groups(texts, join)
        )
    with losing_shuffles(spark, times=2, every_seconds=1):
        assert_same_rows(pack_documents(docs, end_id=1), expected)


def test_stage_writes_to_shared_folder_and_releases_shuffle(spark):
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    for write, keeps_shuffle in ((materialize, True), (stage, False)):
        shuffle_id = spark.sparkContext._jsc.sc().newShuffleId() + 1
        written_df = write(spark.range(1000).repartition(3))
        assert all(shared_folder(spark) in uri for uri in written_df.inputFiles())
        assert bool(tracker.getNumAvailableOutputs(shuffle_id)) == keeps_shuffle


def test_only_staged_results_can_be_deleted(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/given")
    input_df = spark.read.parquet(f"{tmp_path}/given")
    staged_df = stage(input_df)
    delete_staged(staged_df)
    assert not any(Path(urlparse(uri).path).exists() for uri in staged_df.inputFiles())
    with pytest.raises(KeyError):
        delete_staged(input_df)
    assert input_df.count() == 3


def test_stage_step_deletes_only_intermediate_files(spark):
    input_df = stage(spark.range(3))
    intermediate_files = []

    def double_ids(df):
        intermediate_df = stage(df.selectExpr("id * 2 as id"))
        intermediate_files.extend(intermediate_df.inputFiles())
        return intermediate_df

    result = stage_step(double_ids, input_df)
    assert intermediate_files and not any(
        Path(urlparse(uri).path).exists() for uri in intermediate_files
    )
    assert_same_rows(result, [(0,), (2,), (4,)])
    assert_same_rows(input_df, [(0,), (1,), (2,)])


def test_arrow_batch_size_is_reduced_unless_already_configured(spark, settings):
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    settings({conf_key: "32m"})
    configure_text_udfs(spark)
    assert spark.conf.get(conf_key) == "32m"
    spark.conf.unset(conf_key)
    configure_text_udfs(spark)
    assert spark.conf.get(conf_key) == "2m"


def test_package_is_shipped_to_executors_once(spark):
    for _ in range(2):
        ship_package(spark)
    [archive] = Path(SparkFiles.getRootDirectory()).glob("orderloom-*.zip")
    assert "orderloom/llm/packing.py" in zipfile.ZipFile(archive).namelist()
