"""Versioned Parquet tables with atomic commits, so readers never see a partial write.

Spark cannot overwrite a folder that it is reading, and a failed overwrite loses the old rows. So
every write goes to a new ``load=...`` folder and is committed by a small version file that lists
the table's data folders::

    <root>/<layer>/<table>/load=3f9c.../[order_month=2024-01-01/]part-....parquet
    <root>/<layer>/<table>/_versions/0000000002.json

A write is invisible until its version file exists, so it can be validated first or abandoned.
This module never deletes data; ``maintenance`` identifies what a retention job can remove. Each
table supports one writer at a time.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable
from contextlib import AbstractContextManager, nullcontext
from dataclasses import asdict, dataclass, field
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderloom.operators.frames import RowCounter, empty_frame, quoted
from orderloom.runtime import PARQUET_CODEC, new_work_folder, session_settings
from orderloom.storage.files import FileSystem

LOAD_PREFIX = "load="
_MANY_FOLDERS = 100
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class MissingTableError(LookupError):
    """Raised when reading a table that has no committed version."""


@dataclass(frozen=True)
class Table:
    """A table definition, with optional key columns and date partition column.

    Rows are sorted by ``cluster_by`` within each partition's files, so that the column compresses
    well both on disk and when a reader shuffles by it.
    """

    layer: str
    name: str
    key: tuple[str, ...] = ()
    partition_by: str | None = None
    cluster_by: str | None = None

    def __str__(self) -> str:
        return f"{self.layer}.{self.name}"

    def folder_name(self, partition: date | None) -> str:
        return f"{self.partition_by}={partition or _NULL_PARTITION}"

    def arrange(self, df: DataFrame) -> DataFrame:
        """Rebalance by partition for well-sized files; large partitions are split across tasks."""
        return df.hint("rebalance", self.partition_by) if self.partition_by else df


@dataclass(frozen=True)
class Version:
    """A committed table snapshot. ``notes`` holds small metadata values committed with it."""

    number: int = 0
    run_id: str | None = None
    rows_written: int = 0
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    notes: dict = field(default_factory=dict)


class TableStore:
    """Manages the tables under a root folder. Each version records its writer's ``run_id``."""

    def __init__(self, spark: SparkSession, root: str, run_id: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.run_id = run_id
        self.files = FileSystem(spark, root)

    @classmethod
    def at(cls, spark: SparkSession, root: str | None = None) -> "TableStore":
        """Open the store at ``root``, or create an empty one in the cluster's shared folder."""
        return cls(spark, root or new_work_folder(spark))

    def for_run(self, run_id: str | None) -> "TableStore":
        """Return a store on the same root that tags commits with ``run_id``, to detect retries."""
        return type(self)(self.spark, self.root, run_id)

    def finished(self, table: Table) -> Version | None:
        """Return the table's current version if this run committed it, otherwise None."""
        if self.run_id is None:
            return None
        version = self.version(table)
        return version if version.run_id == self.run_id else None

    def once(self, table: Table, write_fn: Callable[[], int]) -> int:
        """Write unless this run has already committed. Return the rows written in either case."""
        version = self.finished(table)
        return version.rows_written if version else write_fn()

    def location(self, table: Table) -> str:
        return f"{self.root}/{table.layer}/{table.name}"

    def version(self, table: Table, version_number: int | None = None) -> Version:
        """Return a table version (the latest by default), or version 0 if the table is missing."""
        if version_number is None:
            version_number = self._latest_number(table)
        if not version_number:
            return Version()
        return Version(
            **json.loads(self.files.read_text(self.version_file(table, version_number)))
        )

    def version_file(self, table: Table, version_number: int) -> str:
        return f"{self.location(table)}/_versions/{version_number:010d}.json"

    def exists(self, table: Table) -> bool:
        return self.version(table).number > 0

    def find(self, table: Table, version_number: int | None = None) -> DataFrame | None:
        """Read a snapshot of the latest or given version. Return None if the table is missing."""
        version = self.version(table, version_number)
        if not version.number:
            return None
        return self.scan(table, StructType.fromJson(version.schema), version.folders)

    def read(self, table: Table, version_number: int | None = None) -> DataFrame:
        """Like ``find``, but raise ``MissingTableError`` if the table does not exist."""
        df = self.find(table, version_number)
        if df is None:
            raise MissingTableError(f"table {table} does not exist under {self.root}")
        return df

    def read_or_empty(self, table: Table, like: DataFrame) -> DataFrame:
        """Read the table or, if missing, return an empty DataFrame with the schema of ``like``."""
        df = self.find(table)
        return self.scan(table, like.schema, []) if df is None else df

    def scan(self, table: Table, schema: StructType, folders: list[str]) -> DataFrame:
        """Read the given data folders of a table."""
        if not folders:
            return empty_frame(self.spark, schema)
        location = self.location(table)
        reader = self.spark.read.schema(schema).option("basePath", location)
        with self._listing(folders):
            df = reader.parquet(*(f"{location}/{folder}" for folder in folders))
        return df.selectExpr(*map(quoted, schema.names))

    def draft(self, table: Table, df: DataFrame) -> "Draft":
        """Stage ``df`` in a new load folder without committing it."""
        base_version = self.version(table)
        load_folder = f"{LOAD_PREFIX}v{base_version.number + 1}-{uuid.uuid4().hex[:12]}"
        path = f"{self.location(table)}/{load_folder}"
        if table.cluster_by:
            df = df.sortWithinPartitions(
                *filter(None, [table.partition_by, table.cluster_by])
            )
        counter = RowCounter(df)
        counter.rows.write.parquet(
            path, partitionBy=table.partition_by, compression=PARQUET_CODEC
        )
        folders = [load_folder]
        if table.partition_by:
            folders = [
                f"{load_folder}/{name}"
                for name in self.files.names_in(path)
                if "=" in name
            ]
        return Draft(self, table, base_version, df.schema, folders, counter.result())

    def replace(self, table: Table, df: DataFrame, **notes) -> int:
        """Overwrite the table with ``df`` and return the number of rows written."""
        return self.draft(table, table.arrange(df)).replace(**notes)

    def append(self, table: Table, df: DataFrame, **notes) -> int:
        """Append ``df`` to the table and return the number of rows written."""
        return self.draft(table, table.arrange(df)).append(**notes)

    def partitions(self, table: Table) -> list[date]:
        """Return the sorted partition dates of a partitioned table."""
        return _partition_dates(self.version(table).folders)

    def changed_partitions(self, table: Table, since: int) -> list[date]:
        """Return partition dates appended to, overwritten or dropped after version ``since``."""
        previous = self.version(table, since)
        current = self.version(table)
        return _partition_dates(set(previous.folders) ^ set(current.folders))

    def _latest_number(self, table: Table) -> int:
        def is_missing(version_number: int) -> bool:
            return not self.files.exists(self.version_file(table, version_number))

        # Version numbers are contiguous, so an exponential search finds the latest in a few
        # lookups, even for a long-running stream.
        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _listing(self, folders: list[str]) -> AbstractContextManager:
        """Cap large file listings at one task per core; Spark would start one per folder."""
        if len(folders) < _MANY_FOLDERS:
            return nullcontext()
        config_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
        cores = self.spark.sparkContext.defaultParallelism
        return session_settings(self.spark, {config_key: str(cores)})


@dataclass
class Draft:
    """A staged, uncommitted write. Each commit method returns the number of rows written."""

    store: TableStore
    table: Table
    base: Version
    schema: StructType
    folders: list[str]
    row_count: int

    @cached_property
    def rows(self) -> DataFrame:
        return self.store.scan(self.table, self.schema, self.folders)

    def replace(self, **notes) -> int:
        """Commit the staged rows as a full table overwrite."""
        return self._publish([], notes)

    def append(self, **notes) -> int:
        """Commit the staged rows as an append."""
        return self._publish(self.base.folders, notes)

    def replace_partitions(self, partitions: Iterable[date | None], **notes) -> int:
        """Commit the staged rows, overwriting the given partitions and appending to any others."""
        overwritten = set(map(self.table.folder_name, partitions))
        retained_folders = [
            folder
            for folder in self.base.folders
            if folder.split("/")[-1] not in overwritten
        ]
        return self._publish(retained_folders, notes)

    def _publish(self, retained_folders: list[str], notes: dict) -> int:
        schema = self.schema.jsonValue()
        if retained_folders and _column_types(schema) != _column_types(
            self.base.schema
        ):
            raise ValueError(
                f"the new rows do not have the columns and types of {self.table}"
            )
        version = Version(
            number=self.base.number + 1,
            run_id=self.store.run_id,
            rows_written=self.row_count,
            schema=schema,
            folders=retained_folders + self.folders,
            notes=self.base.notes | notes,
        )
        path = self.store.version_file(self.table, version.number)
        self.store.files.create_text(path, json.dumps(asdict(version)))
        return self.row_count


def _partition_dates(folders: Iterable[str]) -> list[date]:
    values = {folder.rsplit("=", 1)[1] for folder in folders}
    return sorted(map(date.fromisoformat, values - {_NULL_PARTITION}))


def _column_types(schema: dict) -> dict[str, str]:
    return {
        column.name: column.dataType.simpleString()
        for column in StructType.fromJson(schema)
    }
