"""Scalability tests for query plans, skew handling and the location of intermediate data."""

import re

import pytest
from pyspark.sql import functions as F

from orderloom import runtime
from orderloom.cli import discover_queries
from orderloom.defaults import AS_OF, RUN_TIME
from orderloom.operators.joins import lookup
from orderloom.operators.ordered import OrderedRows
from orderloom.reports import standard
from orderloom.warehouse.loading import Warehouse
from orderloom.warehouse.star import build_star_from_extracts
from tests.shop import build_star
from tests.support import executed_plan


@pytest.fixture
def as_if_large(settings):
    """Disable auto-broadcast and lower AQE thresholds so small tables are planned as large ones."""
    settings(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        }
    )


def hot_key(remainder: int = 0):
    """Return a skewed key column with 2,000 values, one of which covers a third of the rows."""
    return F.when(F.col("id") % 3 == remainder, 0).otherwise(
        F.pmod(F.hash("id"), F.lit(2000))
    )


def test_lookup_triggers_skew_join_when_plain_join_does_not(spark, as_if_large):
    df = spark.range(150_000, numPartitions=8).withColumn("key", hot_key())
    max_ids_df = df.groupBy("key").agg(F.max("id").alias("highest"))
    join_plan, lookup_plan = (
        executed_plan(
            joined_df.groupBy("key").agg(F.sum(F.col("highest") - F.col("id")))
        )
        for joined_df in (df.join(max_ids_df, "key"), lookup(df, max_ids_df, "key"))
    )
    assert "skew=true" in lookup_plan and "skew=true" not in join_plan


def test_report_handles_skew_on_order_and_product_join_keys(spark, as_if_large):
    ids_df = spark.range(2000).selectExpr("id as row_no", "string(id) as id")
    raw = {
        "order_items": spark.range(150_000, numPartitions=8).select(
            F.col("id").alias("row_no"),
            hot_key(0).cast("string").alias("order_id"),
            F.col("id").cast("int").alias("order_item_id"),
            hot_key(1).cast("string").alias("product_id"),
            F.col("id").cast("string").alias("price"),
            F.lit("1").alias("freight_value"),
        ),
        "orders": ids_df.selectExpr(
            "row_no",
            "id as order_id",
            "id as customer_id",
            "'delivered' as order_status",
            "'2024-01-01' as order_purchase_timestamp",
        ),
        "products": ids_df.selectExpr(
            "row_no", "id as product_id", "'toys' as product_category_name"
        ),
    }
    report_df = standard.category_performance(build_star(raw))
    assert executed_plan(report_df).count("skew=true") == 2
    assert report_df.collect()[0].units_sold == 150_000


def test_skewed_group_is_split_across_range_partitions(spark, as_if_large):
    df = spark.range(60_000, numPartitions=8).withColumn("key", hot_key())
    task_counts_df = (
        OrderedRows.of(df, ["key"], ["id"]).rows.groupBy(F.spark_partition_id()).count()
    )
    assert max(row["count"] for row in task_counts_df.collect()) < 6000


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_dir, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = executed_plan(
        standard.category_performance(build_star_from_extracts(spark, small_dir))
    )
    assert "PushedFilters: [IsNotNull(order_id), IsNotNull(product_id)]" in plan
    column_counts = [
        schema.count(":") for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]
    assert sorted(column_counts) == [3, 5, 6]


def test_items_outside_lookback_window_are_filtered_before_deduplication(
    spark, small_dir
):
    report_df = standard.daily_revenue(
        build_star_from_extracts(spark, small_dir), AS_OF, RUN_TIME
    )
    plan_nodes = re.findall(
        r"partial_min_by\(price|LeftSemi|raw_order_items", executed_plan(report_df)
    )
    assert list(dict.fromkeys(plan_nodes)) == [
        "partial_min_by(price",
        "LeftSemi",
        "raw_order_items",
    ]


def test_load_reads_orders_once_and_validates_in_one_scan(
    spark, store, small_dir, settings
):
    settings({"spark.sql.ui.explainMode": "formatted"})
    status_store = spark._jsparkSession.sharedState().statusStore()
    star = build_star_from_extracts(spark, small_dir)
    Warehouse(store, RUN_TIME).load_orders(star.orders, star.fact_order_items)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = status_store.executionsList()
    plans = [
        executions.apply(i).physicalPlanDescription() for i in range(executions.size())
    ]
    scans = [re.findall(r"Location: .*", plan) for plan in plans[-3:]]
    assert sorted(map(len, scans)) == [1, 1, 2]
    assert sum("raw_orders" in scan for plan_scans in scans for scan in plan_scans) == 1


def test_top_products_applies_window_group_limit_before_shuffle(spark, small_dir):
    plan = executed_plan(
        discover_queries()["top_products_per_category"](spark, small_dir)
    )
    assert re.search(r"WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize(
    "name",
    [
        "csv_read_customers",
        "category_revenue_trend",
        "product_abc_classes",
        "open_order_backlog",
    ],
)
def test_plans_have_no_python_udfs_or_cross_joins(spark, small_dir, name):
    plan = executed_plan(discover_queries()[name](spark, small_dir))
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    with runtime.session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with runtime.session_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            written_files = runtime.materialize(spark.range(3)).inputFiles()
    assert written_files and all(str(tmp_path) in path for path in written_files)
    assert str(tmp_path) not in runtime.shared_folder(spark)
