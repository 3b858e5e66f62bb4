"""End-to-end CLI tests, from CSV files on disk to exit codes. All file contents are synthetic."""

from datetime import date
from pathlib import Path

import pytest

from orderloom.cli import main, discover_queries
from orderloom.reports.refresh import CATEGORY_PERFORMANCE, DAILY_REVENUE
from orderloom.storage.loading import quarantine_table, staging_table
from orderloom.storage.store import MissingTableError, Table
from orderloom.streaming.totals import NULL_ID_WINDOWS
from orderloom.warehouse.tables import CUSTOMER
from tests.shop import order, raw_dataset
from tests.support import frame, sorted_rows

FILES = {
    "orders": (
        "Order_ID,customer_id,order_status,order_purchase_timestamp\n"
        "a,x,Delivered,2024-05-06 10:00:00\n"
        "a,x,canceled,2024-05-07 10:00:00\n"
        "b,x,delivered,2024-05-06 11:00:00,one field too many\n"
    ),
    "order_items": "order_id,order_item_id,product_id,seller_id,price,freight_value\na,1,p,s,8,2\n",
    "customers": (
        "customer_id,customer_unique_id,customer_zip_code_prefix\nx,NA,1\nx,u,0123\nx,v,9\n"
    ),
    "products": "product_id,product_category_name\np, Toys\n",
    "sellers": "seller_id,seller_zip_code_prefix\ns,1\n",
}


def test_run_loads_csv_files_and_report_refreshes_afterwards(store, tmp_path):
    for name, content in FILES.items():
        (tmp_path / f"{name}.csv").write_text(content)
    target_args = ["--target", store.root]
    assert (
        main(["run", "--data-dir", str(tmp_path), "--batch-size", "5", *target_args])
        == 0
    )
    assert sorted_rows(
        store.read(CUSTOMER.table).select("customer_unique_id", "zip_code_prefix")
    ) == [("u", "00123")]
    assert sorted_rows(
        store.read(CATEGORY_PERFORMANCE).select("category_name", "gross_revenue")
    ) == [("toys", 10)]
    assert store.read(quarantine_table("malformed_orders")).first().order_id == "b"
    assert store.read(DAILY_REVENUE).isEmpty()

    assert main(["report", "daily_revenue", "--as-of", "2024-05-31", *target_args]) == 0
    assert store.read(DAILY_REVENUE).first().net_revenue == 8
    assert main(["report", "unheard_of", *target_args]) == 1


def test_run_without_sources_exits_with_error(store, tmp_path):
    assert (
        main(
            [
                "run",
                "--data-dir",
                str(tmp_path),
                "--target",
                store.root,
                "--skip-quality",
            ]
        )
        == 1
    )


def test_stream_ingests_only_new_files(store, tmp_path):
    for file_id in ("1", "2"):
        (tmp_path / "landing" / file_id).mkdir(parents=True)
        for name in ("orders", "sellers"):
            (tmp_path / "landing" / file_id / f"{name}.csv").write_text(FILES[name])
        assert (
            main(
                [
                    "stream",
                    "order_files",
                    str(tmp_path / "landing"),
                    "--target",
                    store.root,
                ]
            )
            == 0
        )
    staged_df = store.read(staging_table("orders")).select("file_id", "record_no")
    assert sorted_rows(staged_df) == [(1, 1), (1, 2), (2, 1), (2, 2)]


def test_stream_reads_parquet_files(spark, store, tmp_path):
    raw_dataset(spark, "orders", [order("a", None, None)]).write.parquet(
        str(tmp_path / "in")
    )
    assert (
        main(["stream", "null_ids", str(tmp_path / "in"), "--target", store.root]) == 0
    )
    assert store.read(NULL_ID_WINDOWS).where("alert").count() == 4


def test_maintain_preserves_partitions_and_lists_obsolete_dirs_without_deleting(
    spark, store, capsys
):
    populated_table, empty_table = (
        Table("live", name, partition_by="month") for name in ("filled", "empty")
    )
    df = frame(spark, "id int, month date", [(1, date(2024, 5, 1))])
    for _ in range(2):
        store.append(populated_table, df)
    store.append(empty_table, df.limit(0))
    assert (
        main(
            [
                "maintain",
                "live.filled",
                "live.empty",
                "--compact",
                "--target",
                store.root,
            ]
        )
        == 0
    )
    obsolete_dirs = capsys.readouterr().out.splitlines()
    assert len(obsolete_dirs) == 3 and all(
        Path(path).exists() for path in obsolete_dirs
    )
    (compacted_file,) = store.read(populated_table).inputFiles()
    assert "month=2024-05-01" in compacted_file and not any(
        path in compacted_file for path in obsolete_dirs
    )
    assert (
        store.read(populated_table).count() == 2 and store.partitions(empty_table) == []
    )
    with pytest.raises(MissingTableError):
        main(["maintain", "unheard_of", "--target", store.root])


def test_queries_can_be_listed_and_run(spark, small_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(discover_queries())
    output_dir = str(tmp_path / "out")
    assert (
        main(
            [
                "query",
                "order_time_profile",
                "--data-dir",
                small_dir,
                "--output",
                output_dir,
            ]
        )
        == 0
    )
    assert spark.read.parquet(output_dir).count() == 168
    with pytest.raises(SystemExit):
        main(["query", "unheard_of", "--data-dir", small_dir])
