"""Upserts as DataFrame expressions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.frames import column


def merge_rows(target: DataFrame, source: DataFrame, key: Sequence[str]) -> DataFrame:
    """Upsert ``source`` into ``target``, inserting new keys and updating existing ones.

    Source nulls overwrite target values, columns missing from the source keep their target values,
    and no rows are deleted. Null keys never match. The source must have one row per key; see
    ``keep_last``.
    """
    value_cols = [
        name
        for name in dict.fromkeys(target.columns + source.columns)
        if name not in key
    ]
    old, new = F.col("_old"), F.col("_new")

    def merge_column(name: str) -> Column:
        if name not in source.columns:
            return old[name]
        if name not in target.columns:
            return new[name]
        return F.when(new.isNull(), old[name]).otherwise(new[name])

    columns = {name: merge_column(name) for name in value_cols}
    return (
        _full_outer_join(target, source, key).withColumns(columns).drop("_old", "_new")
    )


def label_changes(
    target: DataFrame, source: DataFrame, key: Sequence[str], missing: str = "absent"
) -> DataFrame:
    """Label each key with the ``change`` a merge would make: 'inserted', 'updated' or 'unchanged'.

    Keys found only in the target get the label passed as ``missing``. Null values compare as equal.
    """
    old, new = F.col("_old"), F.col("_new")
    change = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), missing)
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    joined = _full_outer_join(target.select(*map(column, source.columns)), source, key)
    return joined.select(*key, change.alias("change"))


def get_superseding_rows(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    order_by: str,
    lowest_wins: bool,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return source rows that are new or supersede the matching target row on ``order_by``.

    The ``carry`` columns are copied from the target row being replaced.
    """
    existing = target.select(*key, *carry, F.struct(order_by).alias("_held"))
    source_order = F.col(order_by)
    target_order = F.col("_held")[order_by]
    supersedes = (
        source_order < target_order if lowest_wins else source_order > target_order
    )
    return (
        source.join(existing, list(key), "left")
        .where(F.isnull("_held") | supersedes)
        .drop("_held")
    )


def _full_outer_join(
    target: DataFrame, source: DataFrame, key: Sequence[str]
) -> DataFrame:
    old = target.select(*key, F.struct("*").alias("_old"))
    new = source.select(*key, F.struct("*").alias("_new"))
    return new.join(old, list(key), "full")
