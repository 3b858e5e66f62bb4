"""Predefined queries over the ``landed_files`` table in an extract directory."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.sources.extracts import read_table
from orderloom.sources.landed import (
    LandedExtract,
    summarize_files,
    dataset_rows,
    parse_files,
    find_duplicate_files,
)
from orderloom.sources.type_drift import file_column_types, flag_type_drift
from orderloom.storage.store import TableStore


def extract_csv_files(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store valid records from landed files, quarantine the rest and return a per-file summary."""
    extract = LandedExtract.of(read_table(spark, data_dir, "landed_files"))
    extract.store_all(TableStore.at(spark, target))
    return summarize_files(extract.parsed)


def csv_read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw records from landed customer files, regardless of column order."""
    return dataset_rows(
        parse_files(read_table(spark, data_dir, "landed_files")), "customers"
    )


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each landed file's column types and flag drift from the most common type."""
    parsed_df = parse_files(read_table(spark, data_dir, "landed_files"))
    return flag_type_drift(file_column_types(parsed_df))


def resent_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find redelivered landed files, which account for many duplicate rows in staging."""
    return find_duplicate_files(read_table(spark, data_dir, "landed_files"))
