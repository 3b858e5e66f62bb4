"""Single-pass column profiling with fixed-size sketches. Only the sketches are shuffled."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.frames import column, explode_records

# 2^14 registers give a standard error below 1 percent, in 8 KB.
HLL_LOG_REGISTERS = 14


def profile_text_columns(df: DataFrame) -> DataFrame:
    """Return each string column's non-null count, length range and approximate distinct count."""

    def profile_column(name: str) -> dict:
        value = column(name)
        # The sketch ignores empty strings, so hash each value first.
        value_hash = F.when(value.isNotNull(), F.xxhash64(value))
        sketch = F.hll_sketch_agg(value_hash, HLL_LOG_REGISTERS)
        return {
            "column_name": F.lit(name),
            "filled_rows": F.count(value),
            "min_length": F.min(F.length(value)),
            "max_length": F.max(F.length(value)),
            "distinct_estimate": F.hll_sketch_estimate(sketch),
        }

    return df.select(
        explode_records(
            profile_column(name) for name, dtype in df.dtypes if dtype == "string"
        )
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], share: float = 0.01
) -> DataFrame:
    """Return values found in at least ``share`` of a column's non-null rows, with estimated counts.

    The frequent-items sketch is sized to keep its error below ``share / 8``. The reporting
    threshold is ``0.75 * share``, so every value at or above ``share`` is included and every value
    below ``share / 2`` is excluded.
    """
    k = math.ceil(2 / share)
    max_tracked = math.ceil(32 / share)

    def summarize_column(name: str) -> dict:
        top_k = F.call_function(
            "approx_top_k", column(name), F.lit(k), F.lit(max_tracked)
        )
        return {
            "key_column": F.lit(name),
            "top": top_k,
            "column_rows": F.count(column(name)),
        }

    candidates = df.select(explode_records(map(summarize_column, columns))).select(
        "key_column",
        F.inline("top").alias("key_value", "estimated_rows"),
        "column_rows",
    )
    return candidates.where(
        F.isnotnull("key_value")
        & (F.col("estimated_rows") >= F.col("column_rows") * share * 0.75)
    )
