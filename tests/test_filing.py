"""Test that ``arrange_with_lookups`` matches left joins and keeps file sizes bounded."""

import pytest
from pyspark.sql import functions as F

from orderloom.storage.filing import arrange_with_lookups
from orderloom.storage.store import Table
from tests.support import assert_same_rows

LINES = Table(
    "warehouse", "lines", ("basket", "line"), partition_by="month", cluster_by="basket"
)


@pytest.fixture
def lines(spark):
    """Skewed line items: half share one basket and article. Some have a null month or article."""
    return spark.range(40_000, numPartitions=2).selectExpr(
        "string(if(id < 20000, 0, id div 4)) as basket",
        "int(id) as line",
        "if(id % 9 = 0, null, make_date(2024, 1 + int(id div 30000), 1)) as month",
        "if(id % 11 = 0, null, string(if(id < 20000, 0, id % 70))) as article",
    )


@pytest.mark.parametrize("hashes_collide", [False, True])
def test_lookups_match_left_joins(spark, lines, monkeypatch, hashes_collide):
    if hashes_collide:
        monkeypatch.setattr(F, "xxhash64", lambda *columns: F.hash(*columns) % 3)
    articles_df = spark.range(50).selectExpr(
        "string(nullif(id, 7)) as article", "id as article_key"
    )
    existing_df = lines.where("line % 5 = 0").selectExpr(
        "basket", "bigint(line) line", "-line line_key"
    )
    input_df = lines.where("line % 13 = 0")
    arranged_df = arrange_with_lookups(
        LINES,
        input_df,
        {("article",): articles_df, LINES.key: existing_df},
        lines,
        rows_per_file=5000,
    )
    joined_df = input_df.join(articles_df, "article", "left").join(
        existing_df, list(LINES.key), "left"
    )
    assert_same_rows(
        arranged_df, joined_df.select(*input_df.columns, "article_key", "line_key")
    )


def test_skewed_basket_is_split_across_single_month_files(spark, lines):
    articles_df = spark.range(50).selectExpr(
        "string(id) as article", "id as article_key"
    )
    arranged_df = arrange_with_lookups(
        LINES, lines, {("article",): articles_df}, lines, rows_per_file=4000
    )
    task_counts_df = (
        arranged_df.withColumn("task", F.spark_partition_id())
        .groupBy("task", "month")
        .count()
    )
    file_stats = task_counts_df.collect()
    assert len({row.task for row in file_stats}) == len(file_stats)
    assert max(row["count"] for row in file_stats) < 8000
