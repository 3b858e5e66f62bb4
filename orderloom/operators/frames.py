"""Small helpers for shaping and combining DataFrames."""

import json
from collections.abc import Iterable
from functools import reduce
from threading import Thread

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_METRICS_WAIT_SECONDS = 15


def quoted(name: str) -> str:
    """Quote a column name for Spark SQL. Names from file headers may contain dots."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name."""
    return F.col(quoted(name))


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Append underscores to ``name`` until it matches no column in ``dfs``, ignoring case."""
    existing_names = {col_name.lower() for df in dfs for col_name in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def integer_array(values: Iterable[int]) -> Column:
    """Build a constant, non-empty integer array. ``lit`` would add a plan node per element."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<int>")


def normalize_columns(df: DataFrame) -> DataFrame:
    """Lower-case and strip the column names."""
    names = [name.strip().lower() for name in df.columns]
    return df if names == df.columns else df.toDF(*names)


def existing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the ``names`` that are columns of ``df``."""
    return [name for name in names if name in df.columns]


def add_missing_columns(
    df: DataFrame, names: Iterable[str], data_type: str
) -> DataFrame:
    """Add any ``names`` missing from ``df`` as null columns of ``data_type``."""
    missing_cols = {
        name: F.lit(None).cast(data_type) for name in names if name not in df.columns
    }
    return df.withColumns(missing_cols) if missing_cols else df


def align_schema(df: DataFrame, reference: DataFrame) -> DataFrame:
    """``rows`` with exactly the columns and types of ``model``; those that it lacks are null."""
    filled = add_missing_columns(df, reference.columns, "void")
    return filled.select(
        *(column(name).cast(data_type) for name, data_type in reference.dtypes)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def explode_records(records: Iterable[dict[str, Column]]) -> Column:
    """Return a ``select`` expression that explodes each input row into one row per record."""
    structs = [
        F.struct(*(value.alias(name) for name, value in record.items()))
        for record in records
    ]
    return F.inline(F.array(*structs))


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can recognize and eliminate."""
    nulls = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*nulls).where(F.lit(False))


def status_frame(spark: SparkSession, records: list[dict], schema: str) -> DataFrame:
    """Create a DataFrame from a few status records without starting Python workers."""
    parsed = F.from_json(
        F.lit(json.dumps(records, default=str)), f"array<struct<{schema}>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


class RowCounter:
    """Counts rows, or sums their ``weight``, while another action reads ``self.rows``.

    This saves a scan but is exact only in a job's final stage: earlier stages double-count when
    recomputed after executor loss. If a shuffle follows, the count runs as a separate action.
    """

    def __init__(
        self, df: DataFrame, weight: str | None = None, shuffle_follows: bool = False
    ):
        self._source = df
        self._total = F.expr(f"coalesce(sum({weight or 1}), 0) as rows")
        self._observation = None if shuffle_follows else Observation()
        self.rows = (
            df if shuffle_follows else df.observe(self._observation, self._total)
        )

    def result(self) -> int:
        """Return the count. Call only after an action on ``self.rows`` has succeeded."""
        metrics = {}
        if self._observation is not None:
            # Use a timeout: Observation.get blocks forever if Spark drops the metrics event.
            metrics_thread = Thread(
                target=lambda: metrics.update(self._observation.get), daemon=True
            )
            metrics_thread.start()
            metrics_thread.join(_METRICS_WAIT_SECONDS)
        return metrics["rows"] if metrics else self._source.agg(self._total).first()[0]
