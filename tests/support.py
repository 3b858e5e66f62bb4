"""Helpers for building small inputs and comparing results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderloom.definitions import build_sql

EXTRACT_TABLES = (
    "raw_orders",
    "raw_order_items",
    "raw_order_payments",
    "raw_customers",
    "raw_products",
    "raw_products_next",
    "raw_sellers",
    "order_updates",
    "customer_updates",
    "landed_files",
    "holidays",
)


def frame(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from rows via Arrow, which is much faster than using Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def sorted_rows(rows) -> list[tuple]:
    """Convert a DataFrame or an iterable of rows to sorted tuples, with nulls first."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def open_duckdb(
    data_dir: str | Path, landed_before: str | None = None
) -> duckdb.DuckDBPyConnection:
    """Open DuckDB with a view per extract table, optionally applying a ``landed_at`` cutoff."""
    connection = duckdb.connect()
    for name in EXTRACT_TABLES:
        table = connection.read_parquet(f"{data_dir}/{name}.parquet")
        if landed_before and "landed_at" in table.columns:
            table = table.filter(f"landed_at < '{landed_before}'")
        table.create_view(name)
    return connection


def assert_same_rows(actual, expected) -> None:
    """Assert that two multisets of rows are equal, comparing floats with a small tolerance."""
    actual = sorted_rows(actual)
    expected = sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_same_value, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected), (len(actual), len(expected))


def assert_matches_reference_sql(
    result_df: DataFrame, connection: duckdb.DuckDBPyConnection, name: str
) -> None:
    """Assert that a result matches its reference SQL, which may omit only surrogate keys."""
    expected = connection.sql(build_sql(name))
    extra_columns = [
        column for column in result_df.columns if column not in expected.columns
    ]
    assert all(column.endswith("_key") for column in extra_columns), extra_columns
    actual_df = result_df.drop(*extra_columns)
    assert actual_df.columns == expected.columns, (actual_df.columns, expected.columns)
    assert_same_rows(actual_df, expected.fetchall())


def executed_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _same_value(actual, expected) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
