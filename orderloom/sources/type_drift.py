"""Infer column types from text and detect type drift between files of the same dataset."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.numbers import to_number
from orderloom.functions.text import matches, null_if_marker
from orderloom.operators.dedup import keep_first
from orderloom.operators.joins import lookup
from orderloom.runtime import checkpoint
from orderloom.sources.landed import READ

# Ordered from narrowest to widest. A column takes the widest type among its values.
TYPES = ("empty", "integer", "number", "text")
_INTEGER_PATTERN = r"[+-]?[0-9]{1,18}"


def type_rank(value: Column) -> Column:
    """Return the index in ``TYPES`` of the narrowest type that can represent ``value``."""
    return (
        F.when(value.isNull(), 0)
        .when(matches(value, _INTEGER_PATTERN), 1)
        .when(to_number(value).isNotNull(), 2)
        .otherwise(3)
    )


def file_column_types(parsed_df: DataFrame) -> DataFrame:
    """Return the null count and inferred type for each landed file and column name."""
    is_record = F.col("record_no") > 0
    # Include the file-level row so that header-only files still list their columns.
    column_names = F.when(
        (F.col("status") == READ) & ~F.col("malformed"), F.col("header")
    )
    cells_df = parsed_df.select(
        "*", F.posexplode(column_names).alias("slot", "column_name")
    ).withColumn("cell", null_if_marker(F.get("fields", "slot")))
    key_columns = ["file_id", "column_name", "dataset"]
    column_stats_df = cells_df.groupBy(*key_columns, "slot").agg(
        F.count_if(is_record & F.isnull("cell")).alias("null_cells"),
        F.get(F.lit(list(TYPES)), F.max(type_rank(F.col("cell")))).alias(
            "inferred_type"
        ),
    )
    return keep_first(column_stats_df, key_columns, "slot").drop("slot")


def flag_type_drift(column_types_df: DataFrame) -> DataFrame:
    """Add each column's most common type within its dataset and flag files that differ from it."""
    column_types_df = checkpoint(column_types_df)
    has_type = F.col("inferred_type") != "empty"
    most_common_df = (
        column_types_df.where(has_type)
        .groupBy("dataset", "column_name")
        .agg(F.mode("inferred_type", deterministic=True).alias("usual_type"))
    )
    return lookup(
        column_types_df, most_common_df, ["dataset", "column_name"], "left"
    ).select(
        *column_types_df.columns,
        "usual_type",
        (has_type & (F.col("inferred_type") != F.col("usual_type"))).alias("drifted"),
    )
