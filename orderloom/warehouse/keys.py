"""Surrogate key assignment, lookup and pre-publish validation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.frames import explode_records, union_all
from orderloom.operators.joins import lookup
from orderloom.operators.sieve import bit_at
from orderloom.storage.store import Draft, Table, TableStore
from orderloom.warehouse.tables import Dimension


class IntegrityError(RuntimeError):
    """Raised when rows about to be published violate a table constraint."""


def highest_key(store: TableStore, table: Table, key: str) -> int:
    """Return the highest assigned ``key``, or 0. Scan the table only after an unvalidated write."""
    version = store.version(table)
    if version.notes.get("validated_version", 0) == version.number:
        return version.notes.get("highest_key", 0)
    return store.read(table).agg(F.max(key)).first()[0] or 0


def assign_surrogate_keys(df: DataFrame, key: str, highest: int) -> DataFrame:
    """Assign a surrogate key above ``highest`` to each row whose ``key`` is null or missing.

    Each task uses its own id range, which avoids a sort and an extra pass but leaves gaps. Keys are
    nondeterministic: a retried task may assign different ones, though only one attempt is kept.
    Do not shuffle before the write or checkpoint, and read the keys back from that output.
    """
    new_key = F.monotonically_increasing_id() + (highest + 1)
    key_value = F.coalesce(key, new_key) if key in df.columns else new_key
    return df.select(
        key_value.alias(key), *(name for name in df.columns if name != key)
    )


def lookup_dimension_key(
    facts: DataFrame, dimension: Dimension, members: DataFrame | None
) -> DataFrame:
    """Look up a dimension's key by the fact's source id. Unmatched rows get a null key."""
    if members is None:
        return facts.withColumn(dimension.key, F.lit(None).cast("bigint"))
    keys = members.select(F.col(dimension.id).alias(dimension.source_id), dimension.key)
    return lookup(facts.drop(dimension.key), keys, dimension.source_id, "left")


def validate_keys(draft: Draft, key: str, parents: Mapping[str, DataFrame]) -> dict:
    """Raise unless ``key`` and the natural key are unique and non-null, and foreign keys are valid.

    ``parents`` maps each foreign key to a single-column DataFrame that must contain its non-null
    values. All key columns are unpivoted so that validation takes one scan and one shuffle. Integer
    keys are shuffled as bitmaps, 64 consecutive values per row. The natural key is shuffled as a
    hash, and its actual values are compared only if a hash repeats or a component is null.
    Returns the metadata to publish with the draft, which ``highest_key`` later reads.
    """
    df, natural_key = draft.rows, draft.table.key
    natural_key_label = ", ".join(natural_key)
    key_exprs = {
        natural_key_label: F.when(~_has_null(natural_key), F.xxhash64(*natural_key))
    }
    key_exprs |= {name: F.col(name).cast("bigint") for name in (key, *parents)}
    entries = (
        {"checked": F.lit(name), "number": expr} for name, expr in key_exprs.items()
    )
    key_dfs = [df.select(explode_records(entries))]
    key_dfs += [
        parent.toDF("number").selectExpr(
            f"'{name}' as checked", "number", "true as is_parent"
        )
        for name, parent in parents.items()
    ]
    bit, is_draft_row = bit_at(F.col("number").bitwiseAND(63)), F.lit(True)
    if parents:
        is_draft_row = F.isnull("is_parent")
    draft_bits, parent_bits = (
        F.zeroifnull(F.bit_or(F.when(condition, bit)))
        for condition in (is_draft_row, ~is_draft_row)
    )
    orphan_count = F.bit_count(draft_bits.bitwiseAND(F.bitwise_not(parent_bits)))
    null_or_duplicate_count = F.count("*") - F.bit_count(draft_bits)
    bucket_stats = (
        union_all(key_dfs)
        .groupBy("checked", F.shiftright("number", 6))
        .agg(
            F.when(F.col("checked").isin(list(parents)), orphan_count)
            .otherwise(null_or_duplicate_count)
            .alias("bad"),
            F.max(F.when(F.col("checked") == key, F.col("number"))).alias("highest"),
        )
    )
    results = (
        bucket_stats.groupBy("checked").agg(F.sum("bad"), F.max("highest")).collect()
    )
    violation_counts = {name: count for name, count, _ in results}
    for name, columns in {natural_key_label: natural_key, key: (key,)}.items():
        if violation_counts.get(name):
            violation_counts[name] = _count_null_or_duplicate_keys(df, columns)
    errors = [
        f"{count} {'unknown' if name in parents else 'null or repeated'} values of {name}"
        for name, count in violation_counts.items()
        if count
    ]
    if errors:
        raise IntegrityError(f"{draft.table} was not published: {'; '.join(errors)}")
    draft_max_keys = [max_key for name, _, max_key in results if name == key]
    return {
        "validated_version": draft.base.number + 1,
        "highest_key": max(
            [highest_key(draft.store, draft.table, key), *draft_max_keys]
        ),
    }


def _has_null(key_columns: Sequence[str]) -> Column:
    return F.expr(" or ".join(f"{name} is null" for name in key_columns))


def _count_null_or_duplicate_keys(df: DataFrame, key_columns: Sequence[str]) -> int:
    """Count the distinct keys that contain a null or occur more than once."""
    return (
        df.groupBy(*key_columns)
        .count()
        .where((F.col("count") > 1) | _has_null(key_columns))
        .count()
    )
