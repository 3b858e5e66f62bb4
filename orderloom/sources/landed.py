"""Parse many small CSV files, each with its own header, column order and errors.

Spark's CSV reader applies one header to all files, so it cannot read these. Instead, each file is
loaded as one row (``file_id``, ``dataset``, ``content``) and parsed with built-in string functions,
without Python UDFs. An error in one file affects only that file's rows.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.datasets import DATASETS, ROW_NUMBER_COLUMN
from orderloom.functions.numbers import to_integer
from orderloom.functions.text import null_if_marker, tidy
from orderloom.operators.joins import lookup
from orderloom.runtime import (
    checkpoint,
    materialize,
    run_concurrently,
    get_shuffle_partitions,
)
from orderloom.sources.csv_files import place_number
from orderloom.sources.csv_records import FIELD, QUOTED, RECORD
from orderloom.storage.loading import quarantine_table
from orderloom.storage.store import Table, TableStore

READ = "read"
QUARANTINE = quarantine_table("landed_records")
_FILE_COLUMNS = ("file_id", "dataset", "status", "header")
_CHUNK_RECORDS = 1000


def read_landing_folder(
    spark: SparkSession, landing_dir: str, as_stream: bool = False
) -> DataFrame:
    """Read files laid out as ``<landing_dir>/<file_id>/<dataset>.csv``, one row per file.

    ``file_id`` is null if the name of the file's directory is not numeric.
    """
    reader = spark.readStream if as_stream else spark.read
    schema = "path string, modificationTime timestamp, length long, content binary"
    files_df = reader.format("binaryFile").schema(schema).load(f"{landing_dir}/*/*.csv")
    return files_df.select(
        F.regexp_extract("path", r"/(\d+)/[^/]+\z", 1)
        .try_cast("bigint")
        .alias("file_id"),
        F.regexp_extract("path", r"/([^/]+)\.csv\z", 1).alias("dataset"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("content"),
    )


def parse_files(files_df: DataFrame) -> DataFrame:
    """Parse each file into one row per record, plus a file-level row with ``record_no`` 0.

    ``status`` applies to the whole file: 'ignored' for an undeclared dataset, 'no_file_id' if it
    has no ID to order by, 'unreadable' if it has no records or ends inside quotes, 'no_key' if the
    header lacks the dataset's first column, and 'read' otherwise.

    Only 'read' files produce records. A record is ``malformed`` if it has more ``fields`` than
    the ``header``. ``text`` retains the raw input of malformed records and invalid files.
    """
    is_record = F.col("record_no") > 0
    needs_raw_text = F.col("malformed") | (F.col("status") != READ)
    return (
        _distribute_records(_split_into_records(files_df))
        .withColumn("fields", F.when(is_record, _split_fields(F.col("text"))))
        .withColumn("malformed", is_record & (F.size("fields") > F.size("header")))
        .withColumn("text", F.when(needs_raw_text, F.col("text")))
    )


def dataset_rows(parsed_df: DataFrame, name: str) -> DataFrame:
    """Return a dataset's valid records, mapping fields to its declared columns by header name."""
    dataset = DATASETS[name]
    field_exprs = [
        f"get(fields, int(array_position(header, '{column}')) - 1) as {column}"
        for column in dataset.columns
    ]
    # Separate projections look up each field only once, keeping the generated code small and fast.
    return (
        parsed_df.where((F.col("dataset") == name) & _is_valid_record())
        .selectExpr("file_id", "record_no", *field_exprs)
        .withColumns(
            {column: null_if_marker(F.col(column)) for column in dataset.columns}
        )
        .withColumns({column: to_integer(column) for column in dataset.counters})
    )


def get_quarantine_records(parsed_df: DataFrame) -> DataFrame:
    """Return malformed records and invalid files (``record_no`` 0) with raw text and a reason."""
    is_invalid_file = F.col("status").isin("no_file_id", "unreadable", "no_key")
    reason = F.when(is_invalid_file, F.col("status")).otherwise("too_many_fields")
    return parsed_df.where(is_invalid_file | F.col("malformed")).select(
        "file_id", "dataset", "record_no", reason.alias("reason"), "text"
    )


def summarize_files(parsed_df: DataFrame) -> DataFrame:
    """Return each file's status and, if it was read, its record and column mismatch counts."""
    header = F.when(F.col("record_no") == 0, F.col("header"))
    counts = {
        "good_rows": F.count_if(_is_valid_record()),
        "malformed_rows": F.count_if("malformed"),
        "missing_columns": F.max(
            F.array_size(F.array_except(_declared_columns(), header))
        ),
        "extra_columns": F.max(
            F.array_size(F.array_except(header, _declared_columns()))
        ),
    }
    return parsed_df.groupBy("file_id", "dataset", "status").agg(
        *(
            F.when(F.col("status") == READ, count).alias(name)
            for name, count in counts.items()
        )
    )


def find_duplicate_files(files_df: DataFrame) -> DataFrame:
    """Find exact duplicates of earlier files in the same dataset. Only digests are shuffled."""
    digests_df = files_df.where(F.length("content") > 0).select(
        "file_id", "dataset", F.sha2("content", 256).alias("digest")
    )
    digests_df = checkpoint(digests_df)
    dedup_keys = ["dataset", "digest"]
    originals_df = digests_df.groupBy(*dedup_keys).agg(
        F.min("file_id").alias("first_file_id")
    )
    duplicates_df = lookup(digests_df, originals_df, dedup_keys).where(
        "file_id > first_file_id"
    )
    return duplicates_df.select("file_id", "dataset", "first_file_id")


@dataclass(frozen=True)
class LandedExtract:
    """Landed files, parsed once and materialized by dataset for reuse in downstream steps."""

    parsed: DataFrame

    @classmethod
    def of(cls, files_df: DataFrame) -> "LandedExtract":
        partition = F.when(F.col("status") == READ, F.col("dataset")).otherwise(
            "unread"
        )
        return cls(
            materialize(parse_files(files_df).withColumn("folder", partition), "folder")
        )

    def dataset(self, name: str) -> DataFrame:
        """Return the raw dataset, with ``row_no`` ordered by file ID and then record number."""
        df = dataset_rows(self.parsed.where(F.col("folder") == name), name)
        return df.withColumn(
            ROW_NUMBER_COLUMN, place_number(F.col("file_id"), F.col("record_no"))
        )

    def quarantine(self, store: TableStore) -> int:
        return store.replace(QUARANTINE, get_quarantine_records(self.parsed))

    def store_all(self, store: TableStore) -> None:
        """Write one ``landed`` table per dataset and quarantine invalid records and files."""
        write_jobs = [
            lambda name=name: store.replace(Table("landed", name), self.dataset(name))
            for name in DATASETS
        ]
        run_concurrently(store.spark, *write_jobs, lambda: self.quarantine(store))


def _split_into_records(files_df: DataFrame) -> DataFrame:
    """Validate files and split them into ``records``, header first. Invalid files are not split."""
    is_declared = F.col("dataset").isin(*DATASETS)
    lines = F.when(is_declared, F.regexp_extract_all("content", F.lit(RECORD), 1))
    is_complete = (F.try_element_at("lines", F.lit(-1)) == "") & (
        F.get("lines", 0) != ""
    )
    status = (
        F.when(~is_declared, "ignored")
        .when(F.isnull("file_id"), "no_file_id")
        .when(~F.coalesce(is_complete, F.lit(False)), "unreadable")
        .when(~F.array_contains("header", _declared_columns()[0]), "no_key")
        .otherwise(READ)
    )
    raw_content = F.array(F.when(is_declared, F.col("content")))
    records = F.when(F.col("status") == READ, F.array_remove("lines", "")).otherwise(
        raw_content
    )
    return (
        files_df.withColumn("lines", lines)
        .withColumn("header", F.transform(_split_fields(F.get("lines", 0)), tidy))
        .withColumn("status", status)
        .select(*_FILE_COLUMNS, records.alias("records"))
    )


def _distribute_records(files_df: DataFrame) -> DataFrame:
    """Explode to one row per record, repartitioning by chunk to spread large files across tasks."""
    offsets = F.sequence(F.lit(0), F.size("records") - 1, F.lit(_CHUNK_RECORDS))
    chunks = F.transform(
        offsets, lambda offset: F.slice("records", offset + 1, _CHUNK_RECORDS)
    )
    record_no = F.col("chunk_no").cast("bigint") * _CHUNK_RECORDS + F.col("place")
    return (
        files_df.select(*_FILE_COLUMNS, F.posexplode(chunks).alias("chunk_no", "chunk"))
        .repartition(
            get_shuffle_partitions(files_df.sparkSession), "file_id", "chunk_no"
        )
        .select(
            *_FILE_COLUMNS, "chunk_no", F.posexplode("chunk").alias("place", "text")
        )
        .select(*_FILE_COLUMNS, record_no.alias("record_no"), "text")
    )


def _is_valid_record() -> Column:
    return (F.col("record_no") > 0) & ~F.col("malformed")


def _declared_columns() -> Column:
    """Return the declared column names for each row's dataset."""
    dataset_names = F.lit(list(DATASETS))
    columns = F.lit([",".join(dataset.columns) for dataset in DATASETS.values()])
    return F.split(
        F.try_element_at(F.map_from_arrays(dataset_names, columns), F.col("dataset")),
        ",",
    )


def _split_fields(record: Column) -> Column:
    """Split a record into unquoted fields, with a fast path for the common case of no quotes."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({FIELD})"), 1)
    return F.when(record.contains('"'), F.transform(fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def _unquote(field: Column) -> Column:
    quoted_pattern = rf'\A"({QUOTED})"'
    unescaped = F.replace(
        F.regexp_extract(field, quoted_pattern, 1), F.lit('""'), F.lit('"')
    )
    suffix = F.regexp_replace(field, quoted_pattern, "")
    return F.when(field.startswith('"'), F.concat(unescaped, suffix)).otherwise(field)
