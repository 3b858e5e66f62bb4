"""Exact order statistics. Spark's built-ins collect a group's distinct values in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import lookup
from orderloom.operators.ordered import OrderedRows


def value_ranks(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Return rank statistics for each distinct non-null value in each group.

    ``copies`` is the value's frequency, ``below`` is the number of rows with a lower value, and
    ``rows`` is the group's non-null row count.
    """
    counts = (
        df.where(F.isnotnull(value_col))
        .groupBy(*group_cols, value_col)
        .agg(F.count("*").alias("copies"))
    )
    ordered = OrderedRows.of(counts, group_cols, [value_col])
    group_sizes = ordered.rows.groupBy(*group_cols).agg(F.sum("copies").alias("rows"))
    return lookup(
        ordered.sum_before(below=F.col("copies")).rows, group_sizes, list(group_cols)
    )


def exact_medians(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's non-null count (``rows``) and exact ``median``.

    For an even count, the median is the mean of the two middle values.
    """

    def get_value_at(position: Column) -> Column:
        return F.max(F.when(F.col("below") <= position, F.col(value_col)))

    lower = F.expr("(rows - 1) div 2")
    upper = F.expr("rows div 2")
    return (
        value_ranks(df, group_cols, value_col)
        .groupBy(*group_cols, "rows")
        .agg(((get_value_at(lower) + get_value_at(upper)) / 2).alias("median"))
    )
