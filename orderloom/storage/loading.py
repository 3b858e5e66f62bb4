"""Table loading: write modes, the staging layer and upserts."""

import logging
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.datasets import DATASETS
from orderloom.operators.frames import RowCounter, align_schema
from orderloom.operators.joins import filter_by_batch_keys
from orderloom.operators.merge import merge_rows
from orderloom.operators.sieve import Sieve
from orderloom.runtime import checkpoint, describe_error, materialize, run_for_each
from orderloom.storage.store import Draft, Table, TableStore

log = logging.getLogger(__name__)

SUCCESS = "success"
FAILED = "failed"
WRITE_MODES = ("append", "replace", "fail")
ORIGIN = "_origin"
_TAKEN = "_taken"
_VERSIONS_PER_COMPACTION = 8


class TableExistsError(RuntimeError):
    """Raised when a load in 'fail' mode targets an existing table."""


@dataclass(frozen=True)
class Outcome:
    """The result of a job step whose failure must not stop the other steps."""

    status: str
    rows: int = 0
    error: str | None = None

    @classmethod
    def failure(cls, step: str, error: Exception, status: str = FAILED) -> "Outcome":
        message = describe_error(error)
        log.error("%s: %s", step, message)
        return cls(status, error=message)

    @property
    def succeeded(self) -> bool:
        return self.status == SUCCESS


def require_success(outcomes: Mapping[str, Outcome]) -> None:
    """Raise ``RuntimeError`` if any step failed, for callers that depend on every step."""
    errors = [
        f"{name}: {outcome.error}"
        for name, outcome in outcomes.items()
        if not outcome.succeeded
    ]
    if errors:
        raise RuntimeError("; ".join(errors))


def staging_table(dataset: str) -> Table:
    return Table("raw", dataset, DATASETS[dataset].key)


def quarantine_table(name: str) -> Table:
    return Table("quarantine", name)


def load_table(
    store: TableStore, table: Table, df: DataFrame, mode: str = "append"
) -> int:
    """Write ``df`` and return its row count. A missing table is created in any mode.

    If the table exists, 'append' adds the rows, 'replace' overwrites it and 'fail' raises.
    Empty input neither creates nor changes a table, so an empty extract cannot erase stored data.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {WRITE_MODES}, not {mode!r}")
    if mode == "fail" and store.exists(table):
        if df.isEmpty():
            return 0
        raise TableExistsError(f"table {table} already exists")
    return publish_unless_empty(store.draft(table, table.arrange(df)), mode)


def publish_unless_empty(draft: Draft, mode: str, **notes) -> int:
    if not draft.row_count:
        log.warning("no rows for %s; the table stays as it is", draft.table)
        return 0
    return draft.append(**notes) if mode == "append" else draft.replace(**notes)


def try_load(
    store: TableStore, table: Table, df: DataFrame, mode: str = "append"
) -> Outcome:
    """Call ``load_table``, returning a failed outcome instead of raising on error."""
    try:
        return Outcome(SUCCESS, load_table(store, table, df, mode))
    except Exception as error:
        return Outcome.failure(f"load of {table}", error)


def load_staging(
    store: TableStore, datasets: Mapping[str, DataFrame]
) -> dict[str, Outcome]:
    """Replace the staging table of each declared dataset. One failure does not stop the rest."""
    return run_for_each(
        store.spark,
        lambda name: try_load(store, staging_table(name), datasets[name], "replace"),
        (name for name in DATASETS if name in datasets),
    )


def upsert(
    store: TableStore,
    table: Table,
    source_df: DataFrame,
    order_by: str | None = None,
    one_per_key: bool = False,
    **notes,
) -> int:
    """Atomically merge ``source_df`` into the table on its key and return the source row count.

    Columns are merged as in ``merge_rows``. Source rows are deduplicated by key, keeping the row
    with the highest ``order_by`` (a column that is not stored), or else the last in input order.
    Set ``one_per_key`` to skip that shuffle if the source is already unique on the key.

    An unpartitioned table is fully rewritten. For a partitioned table, only partitions containing
    a source key are rewritten.
    """
    target_df = store.find(table)
    deduped_df = source_df.withColumn(_TAKEN, F.lit(1))
    if not one_per_key:
        deduped_df = _get_latest_per_key(source_df, table, order_by)
    if target_df is not None and table.partition_by:
        counter = RowCounter(deduped_df, weight=_TAKEN)
        latest_df = materialize(counter.rows.drop(_TAKEN))
        if table.partition_by in table.key and set(target_df.dtypes) == set(
            latest_df.dtypes
        ):
            _overwrite_rows(store, table, latest_df, **notes)
        else:
            matched_df = with_origin(
                table, filter_by_batch_keys(target_df, latest_df, table.key)
            )
            upsert_partitions(
                store, table, merge_rows(matched_df, latest_df, table.key), **notes
            )
    else:
        merged_df = (
            deduped_df
            if target_df is None
            else merge_rows(target_df, deduped_df, table.key)
        )
        counter = RowCounter(table.arrange(merged_df), weight=_TAKEN)
        store.draft(table, counter.rows.drop(_TAKEN)).replace(**notes)
    source_count = counter.result()
    log.info("merged %s rows into %s", source_count, table)
    return source_count


def upsert_partitions(
    store: TableStore,
    table: Table,
    changes_df: DataFrame,
    validate: Callable[[Draft], dict] | None = None,
    **notes,
) -> DataFrame:
    """Upsert full rows, one per key, and return them. Rows may move between partitions.

    New rows are appended, and only partitions containing a replaced row are rewritten. If
    ``changes_df`` already has the ``ORIGIN`` of the rows it replaces (see ``with_origin``), the
    partition lookup is skipped. ``validate`` receives the written draft and either raises or
    returns additional commit metadata to merge into ``notes``.
    """
    key_columns = list(table.key)
    if ORIGIN not in changes_df.columns:
        target_df = with_origin(table, store.read_or_empty(table, like=changes_df))
        changes_df = changes_df.join(
            target_df.select(*key_columns, ORIGIN), key_columns, "left"
        )
    changes_df = checkpoint(changes_df)
    origins = collect_distinct_dates(changes_df, ORIGIN)
    if origins or notes or not store.exists(table):
        affected_partitions = [origin[0] for origin in origins if origin is not None]
        existing_df = read_partitions(
            store, table, affected_partitions, like=changes_df.drop(ORIGIN)
        )
        compact = (
            not affected_partitions
            or store.version(table).number % _VERSIONS_PER_COMPACTION == 0
        )
        draft = store.draft(
            table, _apply_changes(table, existing_df, changes_df.drop(ORIGIN), compact)
        )
        if validate:
            notes |= validate(draft)
        draft.replace_partitions(affected_partitions, **notes)
    return changes_df.drop(ORIGIN)


def read_partitions(
    store: TableStore,
    table: Table,
    partitions: Collection[date | None],
    like: DataFrame,
) -> DataFrame:
    """Read the given partitions without listing other directories. The table need not exist."""
    version = store.version(table)
    partition_names = set(map(table.folder_name, partitions))
    paths = [path for path in version.folders if path.split("/")[-1] in partition_names]
    schema = StructType.fromJson(version.schema) if version.number else like.schema
    return store.scan(table, schema, paths)


def collect_distinct_dates(df: DataFrame, date_column: Column | str) -> list:
    """Collect the distinct values of a date column. Cardinality stays low at any data volume."""
    return [row[0] for row in df.select(date_column).distinct().collect()]


def with_origin(table: Table, target_df: DataFrame) -> DataFrame:
    """Tag each stored row with its partition, using a struct to tell null values from no match."""
    return target_df.withColumn(ORIGIN, F.struct(table.partition_by))


def in_partitions(table: Table, partitions: Collection[date | None]) -> Column:
    """Build a predicate on the given partitions that enables partition pruning."""
    partition_column = F.col(table.partition_by)
    predicate = partition_column.isin([day.isoformat() for day in partitions if day])
    return predicate | partition_column.isNull() if None in partitions else predicate


def _overwrite_rows(store: TableStore, table: Table, df: DataFrame, **notes) -> None:
    """Upsert full rows whose key includes the partition column, avoiding a partition lookup."""
    partitions = collect_distinct_dates(df, table.partition_by)
    if partitions or notes:
        existing_df = read_partitions(store, table, partitions, like=df)
        draft = store.draft(table, _apply_changes(table, existing_df, df, compact=True))
        draft.replace_partitions(partitions, **notes)


def _apply_changes(
    table: Table, existing_df: DataFrame, changes_df: DataFrame, compact: bool
) -> DataFrame:
    """Upsert ``changes_df`` into the existing partition data and return it ready to write.

    Unchanged rows are already partitioned, so they are copied without a shuffle. This adds a few
    files to each partition until a ``compact`` write repartitions all of its rows.
    """
    key_columns = list(table.key)
    if compact:
        unchanged_df = existing_df.join(changes_df, key_columns, "left_anti").select(
            *existing_df.columns
        )
        return table.arrange(unchanged_df.unionByName(changes_df))
    key_filter = Sieve.of(align_schema(changes_df, existing_df), key_columns)
    merged_df = _apply_changes(
        table, key_filter.candidates(existing_df), changes_df, compact=True
    )
    return key_filter.others(existing_df).unionByName(merged_df)


def _get_latest_per_key(
    source_df: DataFrame, table: Table, order_by: str | None
) -> DataFrame:
    """Return the latest row and source row count for each key.

    Rows with a null key are deduplicated only against identical rows.
    """
    has_null_key = F.expr(" or ".join(f"{name} is null" for name in table.key))
    sort_key = F.col(order_by) if order_by else F.monotonically_increasing_id()
    return (
        source_df.select(
            *table.key, F.struct("*").alias("_row"), sort_key.alias("_turn")
        )
        .groupBy(*table.key, F.when(has_null_key, F.col("_row")))
        .agg(F.max_by("_row", "_turn").alias("_last"), F.count("*").alias(_TAKEN))
        .select("_last.*", _TAKEN)
        .drop(order_by or "_turn")
    )
