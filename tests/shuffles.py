"""Helpers for measuring a job's shuffle size on synthetic e-commerce data."""

import uuid
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import SparkSession

from orderloom.runtime import session_settings
from tests.shop import customer, item, order, product, raw_datasets, seller

ORDERS = 4000
ITEMS = 3 * ORDERS


def measure_shuffle_bytes(spark: SparkSession, job: Callable) -> int:
    """Return the shuffle bytes ``job`` writes, with auto-broadcast off to simulate large tables."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id))
    stage_ids = {
        stage_id
        for job_info in job_infos
        for stage_id in job_info.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return sum(
        status_store.lastStageAttempt(stage_id).shuffleWriteBytes()
        for stage_id in stage_ids
    )


def long_id(entity: str, index: int) -> str:
    return uuid.uuid5(uuid.NAMESPACE_OID, f"{entity} {index}").hex


def write_sample_extracts(spark: SparkSession, output_dir: Path) -> None:
    """Write extracts with three items per order and high-entropy IDs that resist compression."""

    def make_order_item(index: int) -> dict:
        product_index = int(long_id("choice", index), 16) % 300
        foreign_keys = long_id("product", product_index), long_id(
            "seller", product_index % 100
        )
        return item(long_id("order", index // 3), index % 3, *foreign_keys, "9.90")

    def make_customer_id(index: int) -> str:
        return long_id("account", index % 1000)

    datasets = raw_datasets(
        spark,
        orders=[
            order(long_id("order", i), make_customer_id(i), "2024-01-05")
            for i in range(ORDERS)
        ],
        order_items=list(map(make_order_item, range(ITEMS))),
        customers=[
            customer(make_customer_id(i), long_id("person", i)) for i in range(1000)
        ],
        products=[product(long_id("product", i)) for i in range(300)],
        sellers=[seller(long_id("seller", i)) for i in range(100)],
    )
    for name, df in datasets.items():
        df.coalesce(1).write.parquet(f"{output_dir}/raw_{name}.parquet")
