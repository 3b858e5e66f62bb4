"""Validate datasets against their declared SQL-style key, length and precision constraints."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.datasets import AMOUNT_TYPE, DATASETS, Dataset, Field
from orderloom.functions.numbers import to_amount, total
from orderloom.operators.frames import explode_records, union_all
from orderloom.operators.joins import flag_unmatched
from orderloom.operators.sieve import Sieve


def check_constraints(
    datasets: Mapping[str, DataFrame], schemas: Mapping[str, Dataset] = DATASETS
) -> DataFrame:
    """Count constraint violations per dataset and rule. A row counts once per violated rule.

    The rules are 'not_null', 'unique', 'length', 'number_size' and 'foreign_key'. As in SQL, a
    null foreign key is valid and keys containing a null are never duplicates. 'unique' sums the
    duplicate rows, excluding first occurrences, across all of a dataset's keys.
    """
    counts = union_all(
        _count_violations(schemas[name], datasets, schemas)
        for name in schemas
        if name in datasets
    )
    return counts.drop("total_rows")


def check_primary_keys(
    datasets: Mapping[str, DataFrame], schemas: Mapping[str, Dataset]
) -> DataFrame:
    """Count violations of the rules that apply to each primary key, along with ``total_rows``."""

    def check_dataset(dataset: Dataset) -> DataFrame:
        fields = tuple(field for field in dataset.fields if field.name in dataset.key)
        rules = ["not_null", "unique"]
        rules += ["length" for field in fields if field.max_length]
        rules += ["foreign_key" for field in fields if field.parent]
        counts = _count_violations(
            Dataset(dataset.name, dataset.key, fields), datasets, schemas
        )
        return counts.where(F.col("rule").isin(rules))

    return union_all(
        check_dataset(schemas[name]) for name in schemas if name in datasets
    )


def _count_violations(
    dataset: Dataset, datasets: Mapping[str, DataFrame], schemas: Mapping[str, Dataset]
) -> DataFrame:
    """Count violations of all five rules, shuffling only unique and foreign keys, not full rows."""
    df = datasets[dataset.name]
    fields = [field for field in dataset.fields if field.name in df.columns]
    violations = {
        "not_null": _any(F.isnull(field.name) for field in fields if field.required),
        "length": _any(
            F.length(field.name) > field.max_length
            for field in fields
            if field.max_length
        ),
        "number_size": _any(
            _overflows_type(field) for field in fields if "decimal" in field.type
        ),
    }
    agg_exprs = [
        F.count_if(condition).alias(rule) for rule, condition in violations.items()
    ]
    counts = [
        df.agg(F.count("*").alias("rows"), *agg_exprs).withColumn(
            "foreign_key", F.lit(0)
        )
    ]
    counts += [
        _count_duplicate_keys(df, key) for key in (dataset.key, *dataset.other_keys)
    ]
    if foreign_keys := [field for field in fields if field.parent in datasets]:
        counts.append(
            _count_foreign_key_violations(df, foreign_keys, datasets, schemas)
        )
    return union_all(counts).select(
        explode_records(
            {
                "dataset": F.lit(dataset.name),
                "rule": F.lit(rule),
                "total_rows": total("rows", "bigint"),
                "violations": total(rule, "bigint"),
                "passed": total(rule, "bigint") == 0,
            }
            for rule in (*violations, "foreign_key", "unique")
        )
    )


def _count_duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Count duplicate rows per key. String keys are shuffled only if their hash repeats."""
    keys_df = df.select(*key_cols).where(~_any(map(F.isnull, key_cols)))
    if any(data_type == "string" for _, data_type in keys_df.dtypes):
        keys_df = Sieve.of_repeats(keys_df, key_cols).candidates(keys_df)
    return (
        keys_df.groupBy(*key_cols)
        .agg((F.count("*") - 1).alias("unique"))
        .select("unique")
    )


def _count_foreign_key_violations(
    df: DataFrame,
    foreign_keys: Sequence[Field],
    datasets: Mapping[str, DataFrame],
    schemas: Mapping[str, Dataset],
) -> DataFrame:
    """Count rows with at least one non-null foreign key that has no matching parent row."""
    counts = df.groupBy(*(fk.name for fk in foreign_keys)).agg(
        F.count("*").alias("foreign_key")
    )
    for fk in foreign_keys:
        parent_df = datasets[fk.parent]
        if fk.name not in parent_df.columns:
            parent_df = parent_df.withColumnRenamed(schemas[fk.parent].key[0], fk.name)
        counts = flag_unmatched(counts, parent_df, fk.name, f"_unknown_{fk.name}")
    is_orphan = _any(
        F.isnotnull(fk.name) & F.col(f"_unknown_{fk.name}") for fk in foreign_keys
    )
    return counts.where(is_orphan).select("foreign_key")


def _overflows_type(field: Field) -> Column:
    if field.type == AMOUNT_TYPE:
        return to_amount(field.name, unreadable=0).isNull()
    return F.isnotnull(field.name) & F.col(field.name).try_cast(field.type).isNull()


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))
