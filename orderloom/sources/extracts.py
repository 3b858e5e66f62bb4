"""Read Parquet extracts: ``raw_<dataset>.parquet``, change feeds and the holiday list."""

from collections.abc import Iterator, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.datasets import DATASETS, LANDED_AT, ROW_NUMBER_COLUMN
from orderloom.functions.times import timestamp_ntz_literal
from orderloom.operators.frames import empty_frame, normalize_columns


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or directory) and normalize its column names."""
    return normalize_columns(spark.read.parquet(f"{data_dir}/{name}.parquet"))


class Extracts(Mapping):
    """The six raw datasets keyed by name, each loaded lazily on first access."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            table_name = f"raw_{DATASETS[name].name}"
            self._opened[name] = read_table(self._spark, self._data_dir, table_name)
        return self._opened[name]

    def __contains__(self, name: object) -> bool:
        return name in DATASETS

    def __iter__(self) -> Iterator[str]:
        return iter(DATASETS)

    def __len__(self) -> int:
        return len(DATASETS)


def with_late_rows(df: DataFrame, late_df: DataFrame) -> DataFrame:
    """Union an extract with late-arriving rows, renumbering ``row_no`` so they sort last on ties."""
    row_no = F.col(ROW_NUMBER_COLUMN).cast("decimal(19,0)") * 2
    return df.withColumn(ROW_NUMBER_COLUMN, row_no).unionByName(
        late_df.withColumn(ROW_NUMBER_COLUMN, row_no + 1)
    )


def landed_before(df: DataFrame, cutoff: datetime | None) -> DataFrame:
    """Return the rows that landed before ``cutoff``, or all rows if it is ``None``."""
    return (
        df
        if cutoff is None
        else df.where(F.col(LANDED_AT) < timestamp_ntz_literal(cutoff))
    )


def empty_dataset(spark: SparkSession, name: str) -> DataFrame:
    """Return an empty DataFrame with the raw dataset's declared schema."""
    dataset = DATASETS[name]
    schema = StructType().add(ROW_NUMBER_COLUMN, "long")
    for column in dataset.columns:
        schema.add(column, "integer" if column in dataset.counters else "string")
    return empty_frame(spark, schema)
