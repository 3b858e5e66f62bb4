"""Tests for data quality thresholds, the daily quality gate and profiling error bounds."""

from collections import Counter
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from orderloom.quality import gate, profiling, queries
from tests.support import frame, sorted_rows


def ids(spark, *values):
    return frame(spark, "id string", [(value,) for value in values])


def verdict(result_df):
    return tuple(result_df.select("bad_rows", "bad_pct", "passed").first())


def test_quarantined_day_is_published_after_correction(spark, store):
    schema = (
        "row_no long, order_id string, customer_id string, order_status string, "
        "order_purchase_timestamp string, landed_at timestamp_ntz"
    )
    valid_row = (1, "a", "x", "NEW", "2024-01-01", datetime(2024, 1, 1, 23))
    invalid_row = (2, "b", None, "NEW", "2024-01-02", datetime(2024, 1, 2))
    gate.apply_order_quality_gate(store, frame(spark, schema, [valid_row, invalid_row]))
    assert sorted_rows(store.read(gate.QUARANTINED_ORDERS)) == [
        (*invalid_row, date(2024, 1, 2))
    ]

    gate.apply_order_quality_gate(
        store, frame(spark, schema, [(2, "b", "y", *invalid_row[3:])])
    )
    assert store.read(gate.QUARANTINED_ORDERS).isEmpty()
    published_df = store.read(gate.PUBLISHED_ORDERS).select("order_id", "order_status")
    assert sorted_rows(published_df) == [("a", "new"), ("b", "new")]


@pytest.mark.parametrize("folder", ["rough_dir", "large_dir", "empty_dir"])
def test_column_profile_matches_exact_stats_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    profile = queries.approx_column_profile(spark, data_dir).collect()
    assert len(profile) == 35
    for (
        dataset,
        col_name,
        non_null_count,
        min_length,
        max_length,
        approx_distinct,
    ) in profile:
        column = pq.read_table(f"{data_dir}/raw_{dataset}.parquet", columns=[col_name])[
            col_name
        ]
        values = column.drop_null().to_pylist()
        lengths = [len(value) for value in values]
        assert (non_null_count, min_length, max_length) == (
            len(values),
            min(lengths, default=None),
            max(lengths, default=None),
        )
        assert approx_distinct == pytest.approx(len(set(values)), rel=0.05, abs=2)


def test_dominant_ids_include_all_heavy_hitters_and_exclude_rare_values(
    spark, large_dir
):
    heavy_hitters = queries.approx_dominant_ids(spark, large_dir).collect()
    for dataset, col_names in queries.MONITORED_ID_COLUMNS.items():
        for col_name in col_names:
            column = pq.read_table(
                f"{large_dir}/raw_{dataset}.parquet", columns=[col_name]
            )[col_name]
            counts = Counter(column.drop_null().to_pylist())
            non_null_count = counts.total()
            reported = {
                row.key_value: row
                for row in heavy_hitters
                if row.key_column == col_name
            }
            assert {
                value
                for value, count in counts.items()
                if count >= non_null_count / 100
            } <= set(reported)
            for value, row in reported.items():
                assert (
                    counts[value] >= non_null_count / 200
                    and row.column_rows == non_null_count
                )
                assert abs(row.estimated_rows - counts[value]) <= non_null_count / 200


def test_finds_value_exactly_at_frequency_threshold_among_rare_values(spark):
    value = F.when(F.col("id") % 100 == 0, "hot").otherwise(F.col("id").cast("string"))
    df = spark.range(200_000, numPartitions=9).select(value.alias("id"))
    frequent_df = profiling.find_frequent_values(
        df.union(ids(spark, *[None] * 5000)), ["id"]
    )
    assert sorted_rows(frequent_df.select("key_value", "column_rows")) == [
        ("hot", 200_000)
    ]
