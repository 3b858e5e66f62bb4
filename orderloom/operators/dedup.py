"""Deduplication by key with an explicit ordering column.

The operators are aggregates, so partial aggregation removes duplicates within each partition before
the shuffle, and Spark prunes columns that are unused downstream. Null keys compare as equal.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.frames import quoted
from orderloom.operators.sieve import Sieve

Dedup = Callable[[DataFrame, Sequence[str], str], DataFrame]


def keep_first(rows: DataFrame, key: Sequence[str], order_by: str) -> DataFrame:
    """Return the row with the lowest ``order_by`` for each key. Tied rows must be identical."""
    return _deduplicate(rows, key, order_by, "min_by")


def keep_first_sparse(rows: DataFrame, key: Sequence[str], order_by: str) -> DataFrame:
    """Apply ``keep_first`` to wide rows that are cheap to rescan and have few duplicate keys.

    Key hashes are shuffled first, so full rows are shuffled only for possible duplicates.
    """
    duplicate_filter = Sieve.of_repeats(rows, key)
    return keep_first(duplicate_filter.candidates(rows), key, order_by).unionByName(
        duplicate_filter.others(rows)
    )


def keep_last(rows: DataFrame, key: Sequence[str], order_by: str) -> DataFrame:
    """Return the row with the highest ``order_by`` for each key. Tied rows must be identical."""
    return _deduplicate(rows, key, order_by, "max_by")


def _deduplicate(
    rows: DataFrame, key: Sequence[str], order_by: str, agg_func: str
) -> DataFrame:
    value_cols = [quoted(name) for name in rows.columns if name not in key]
    agg_exprs = [
        F.expr(f"{agg_func}({name}, {quoted(order_by)}) as {name}")
        for name in value_cols
    ]
    return rows.groupBy(*key).agg(*agg_exprs) if agg_exprs else rows.distinct()
