"""Tests for table storage: write modes, upserts, read visibility, and the database sink."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from orderloom.storage import loading
from orderloom.storage.store import MissingTableError, Table
from tests.support import frame, sorted_rows

UNPARTITIONED_TABLE = Table("test", "things", ("id",))
MONTHLY_TABLE = Table("test", "monthly", ("id",), partition_by="month")
JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))


def things(spark, *rows):
    return frame(spark, "id int, name string", list(rows))


def monthly(spark, *rows):
    return frame(spark, "id int, month date", list(rows))


def test_write_modes(spark, store):
    assert (
        loading.load_table(store, UNPARTITIONED_TABLE, things(spark, (1, "a")), "fail")
        == 1
    )
    assert (
        loading.load_table(
            store, UNPARTITIONED_TABLE, things(spark, (1, "a"), (2, "b"))
        )
        == 2
    )
    with pytest.raises(loading.TableExistsError):
        loading.load_table(store, UNPARTITIONED_TABLE, things(spark, (3, "c")), "fail")
    assert sorted_rows(store.read(UNPARTITIONED_TABLE)) == [
        (1, "a"),
        (1, "a"),
        (2, "b"),
    ]
    loading.load_table(store, UNPARTITIONED_TABLE, things(spark, (4, "d")), "replace")
    assert sorted_rows(store.read(UNPARTITIONED_TABLE)) == [(4, "d")]


@pytest.mark.parametrize("mode", loading.WRITE_MODES)
def test_empty_input_does_not_create_or_truncate_table(spark, store, mode):
    assert loading.load_table(store, UNPARTITIONED_TABLE, things(spark), mode) == 0
    with pytest.raises(MissingTableError):
        store.read(UNPARTITIONED_TABLE)
    store.replace(UNPARTITIONED_TABLE, things(spark, (1, "a")))
    assert loading.load_table(store, UNPARTITIONED_TABLE, things(spark), mode) == 0
    assert store.read(UNPARTITIONED_TABLE).count() == 1


def test_rejects_concurrent_write_and_schema_mismatch(spark, store):
    first_draft, second_draft = (
        store.draft(UNPARTITIONED_TABLE, things(spark, (1, name))) for name in "ab"
    )
    first_draft.replace()
    with pytest.raises(FileExistsError):
        second_draft.replace()
    with pytest.raises(ValueError, match="columns and types"):
        store.append(UNPARTITIONED_TABLE, monthly(spark, (1, MARCH)))
    assert sorted_rows(store.read(UNPARTITIONED_TABLE)) == [(1, "a")]


def test_writes_are_idempotent_per_run_id(spark, store):
    for run_id in ("monday", "monday", "tuesday"):
        run_store = store.for_run(run_id)
        assert (
            run_store.once(
                UNPARTITIONED_TABLE,
                lambda run_store=run_store: run_store.append(
                    UNPARTITIONED_TABLE, things(spark, (1, run_store.run_id))
                ),
            )
            == 1
        )
    assert sorted_rows(store.read(UNPARTITIONED_TABLE)) == [
        (1, "monday"),
        (1, "tuesday"),
    ]


def test_staging_skips_unknown_datasets_and_continues_after_table_failure(spark, store):
    store.files.create_text(
        store.location(loading.staging_table("orders")), "a file in the way"
    )
    df = things(spark, (1, "a"))
    results = loading.load_staging(store, {"orders": df, "sellers": df, "reviews": df})
    assert {name: (result.status, result.rows) for name, result in results.items()} == {
        "orders": ("failed", 0),
        "sellers": ("success", 1),
    }
    assert results["orders"].error


def test_upsert_overwrites_only_supplied_columns(spark, store):
    existing_rows = [
        (1, "a", "keep"),
        (2, "b", "keep"),
        (3, "c", "keep"),
        (None, "n", "keep"),
    ]
    store.replace(
        UNPARTITIONED_TABLE,
        frame(spark, "id int, name string, note string", existing_rows),
    )
    source_df = frame(
        spark,
        "id int, name string, seq int",
        [
            (1, "last", 9),
            (1, "first", 1),
            (2, None, 2),
            (4, "d", 3),
            (None, "x", 4),
            (None, "y", 5),
        ],
    )
    assert loading.upsert(store, UNPARTITIONED_TABLE, source_df, order_by="seq") == 6
    assert sorted_rows(store.read(UNPARTITIONED_TABLE)) == [
        (None, "n", "keep"),
        (None, "x", None),
        (None, "y", None),
        (1, "last", "keep"),
        (2, None, "keep"),
        (3, "c", "keep"),
        (4, "d", None),
    ]


def test_upsert_deduplicates_source_keys_without_order_by(spark, store):
    store.replace(UNPARTITIONED_TABLE, things(spark, (1, "stored")))
    for _ in range(2):
        assert (
            loading.upsert(
                store, UNPARTITIONED_TABLE, things(spark, (1, "z"), (1, "last"))
            )
            == 2
        )
        assert sorted_rows(store.read(UNPARTITIONED_TABLE)) == [(1, "last")]


def test_upsert_rewrites_only_partitions_with_matching_keys(spark, store):
    existing_df = monthly(spark, (1, JANUARY), (2, FEBRUARY), (3, FEBRUARY))
    store.replace(MONTHLY_TABLE, existing_df.withColumn("note", F.lit("keep")))
    january_files = {
        path for path in store.read(MONTHLY_TABLE).inputFiles() if str(JANUARY) in path
    }
    assert (
        loading.upsert(
            store, MONTHLY_TABLE, monthly(spark, (2, None), (2, MARCH), (4, JANUARY))
        )
        == 3
    )
    assert sorted_rows(store.read(MONTHLY_TABLE)) == [
        (1, JANUARY, "keep"),
        (2, MARCH, "keep"),
        (3, FEBRUARY, "keep"),
        (4, JANUARY, None),
    ]
    assert january_files and january_files <= set(
        store.read(MONTHLY_TABLE).inputFiles()
    )


def test_key_only_upsert_inserts_only_missing_keys(spark, store):
    store.replace(UNPARTITIONED_TABLE, things(spark, (1, "a")))
    for _ in range(2):
        loading.upsert(store, UNPARTITIONED_TABLE, frame(spark, "id int", [(1,), (2,)]))
    assert sorted_rows(store.read(UNPARTITIONED_TABLE)) == [(1, "a"), (2, None)]


def test_upsert_moves_rows_between_partitions_and_preserves_unaffected_files(
    spark, store
):
    store.replace(
        MONTHLY_TABLE, monthly(spark, (1, JANUARY), (2, FEBRUARY), (3, None), (4, None))
    )
    january_files = {
        path for path in store.read(MONTHLY_TABLE).inputFiles() if str(JANUARY) in path
    }
    loading.upsert_partitions(
        store, MONTHLY_TABLE, monthly(spark, (2, MARCH), (3, MARCH), (5, MARCH))
    )
    loading.upsert_partitions(store, MONTHLY_TABLE, monthly(spark))
    assert sorted_rows(store.read(MONTHLY_TABLE)) == [
        (1, JANUARY),
        (2, MARCH),
        (3, MARCH),
        (4, None),
        (5, MARCH),
    ]
    assert store.partitions(MONTHLY_TABLE) == [JANUARY, MARCH]
    assert january_files and january_files <= set(
        store.read(MONTHLY_TABLE).inputFiles()
    )
