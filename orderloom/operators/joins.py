"""Joins for potentially skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.frames import unique_column_name


def lookup(
    rows: DataFrame, lookup_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup table with unique keys, allowing Spark to split hot keys.

    No join hints are used, so Spark broadcasts a side only if it is small enough. Otherwise
    adaptive query execution (AQE) splits skewed partitions of ``rows`` and replicates the matching
    lookup rows. This requires that both sides come directly from a shuffle and that nothing
    downstream relies on the join's partitioning, so an adjacent ``groupBy`` on the same key would
    disable it. Adding the key's hash to the join keys forces a dedicated shuffle in every plan.
    A 16-bit hash still speeds up the join's sort and adds little to the shuffle size.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    hash_col = unique_column_name("_key_hash", rows, lookup_df)
    key_hash = F.shiftrightunsigned(F.xxhash64(*join_keys), 48)
    return (
        rows.withColumn(hash_col, key_hash)
        .join(lookup_df.withColumn(hash_col, key_hash), [hash_col, *join_keys], how)
        .drop(hash_col)
    )


def filter_by_batch_keys(
    target: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Filter a large table to the keys in ``batch``, ahead of an outer join with that batch.

    Spark can broadcast a small batch for this semi join and only scan the table. A direct outer
    join would shuffle the entire table.
    """
    return lookup(target, batch.select(*key).distinct(), list(key), "left_semi")


def filter_by_keys_with_pushdown(
    target: DataFrame, batch: DataFrame, key: str, max_keys: int = 1000
) -> DataFrame:
    """Filter a Parquet table sorted by ``key`` to the keys in ``batch``.

    Up to ``max_keys`` keys are pushed down to the scan, which reads only pages that may contain
    them. Larger batches fall back to ``filter_by_batch_keys``.
    """
    keys = batch.select(key).take(max_keys + 1)
    if len(keys) > max_keys:
        return filter_by_batch_keys(target, batch, [key])
    return target.where(F.col(key).isin([row[0] for row in keys]))


def flag_unmatched(
    rows: DataFrame, parents: DataFrame, on: str, flag_col: str
) -> DataFrame:
    """Flag rows whose ``on`` key is null or missing from ``parents``. Parent keys may repeat."""
    parent_keys = parents.select(on).distinct().withColumn(flag_col, F.lit(False))
    return lookup(rows, parent_keys, on, "left").withColumn(
        flag_col, F.isnull(flag_col)
    )
