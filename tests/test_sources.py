"""Tests for reading CSV extracts and landed files. All data, valid or malformed, is synthetic."""

import csv
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from orderloom.datasets import CUSTOMERS, DATASETS
from orderloom.sources import landed, queries
from orderloom.storage.store import Table
from tests import plain_csv
from tests.support import assert_same_rows, sorted_rows

BOM = "\N{BYTE ORDER MARK}"
HEADERS = (
    "customer_id,customer_city\n",
    f'{BOM}" Customer_City ",extra,CUSTOMER_ID,customer_id\r\n',
    " \t\n\r\ncustomer_id\n",
    "customer_id,,",
    "customer_city\n",
    "",
)
CSV_FRAGMENTS = (
    "a",
    "é",
    "7",
    "1.5",
    " 8",
    "NA",
    ",",
    ",",
    '"',
    '""',
    '"x,\n"',
    "\n",
    "\n",
    "\r\n",
    "\r",
    " ",
    "\\",
    BOM,
)


@pytest.fixture(scope="module")
def landed_dir(medium_dir, tmp_path_factory) -> str:
    """Write the sample landed files plus fuzzed files that exercise CSV special characters."""
    rng = random.Random(3)
    contents = [
        None,
        "",
        BOM,
        "\n\n",
        'customer_id\n"' + "long," * 200_000 + '"\n' + "b\n" * 5000,
    ]
    contents += [
        rng.choice(HEADERS) + "".join(rng.choices(CSV_FRAGMENTS, k=rng.randrange(14)))
        for _ in range(3000)
    ]
    table = pq.read_table(f"{medium_dir}/landed_files.parquet")
    extra_files = [
        {"file_id": -index, "dataset": "customers", "content": content}
        for index, content in enumerate(contents)
    ]
    directory = tmp_path_factory.mktemp("landed")
    combined_table = pa.Table.from_pylist(table.to_pylist() + extra_files, table.schema)
    pq.write_table(combined_table, directory / "landed_files.parquet")
    return str(directory)


@pytest.fixture(scope="module")
def plain_files(landed_dir) -> list[tuple[int, str, plain_csv.ParsedFile]]:
    return [
        (
            row["file_id"],
            row["dataset"],
            plain_csv.read_file(row["dataset"], row["content"]),
        )
        for row in pq.read_table(f"{landed_dir}/landed_files.parquet").to_pylist()
    ]


def test_extract_reports_status_and_counts_for_every_file(
    spark, store, landed_dir, plain_files
):
    expected = []
    for file_id, dataset, file in plain_files:
        counts = [None] * 4
        if file.status == "read":
            schema_cols = set(DATASETS[dataset].columns)
            header_cols = set(file.header)
            counts = [
                len(file.good),
                file.malformed,
                len(schema_cols - header_cols),
                len(header_cols - schema_cols),
            ]
        expected.append((file_id, dataset, file.status, *counts))
    assert_same_rows(queries.extract_csv_files(spark, landed_dir, store.root), expected)

    for name in DATASETS:
        valid_count = sum(
            len(file.good) for _, dataset, file in plain_files if dataset == name
        )
        assert store.read(Table("landed", name)).count() == valid_count
    status_counts = Counter(file.status for *_, file in plain_files)
    assert dict(store.read(landed.QUARANTINE).groupBy("reason").count().collect()) == {
        "too_many_fields": sum(file.malformed for *_, file in plain_files),
        "unreadable": status_counts["unreadable"],
        "no_key": status_counts["no_key"],
    }


def test_values_are_read_exactly_as_written(spark, landed_dir, plain_files):
    expected = [
        (file_id, record_no, *map(record.get, CUSTOMERS.columns))
        for file_id, dataset, file in plain_files
        for record_no, record in file.good.items()
        if dataset == "customers"
    ]
    assert_same_rows(queries.csv_read_customers(spark, landed_dir), expected)


def test_types_are_inferred_per_file_and_compared_per_dataset(
    spark, landed_dir, plain_files
):
    columns, type_counts = [], defaultdict(Counter)
    for file_id, dataset, file in plain_files:
        for name in set(file.header):
            values = [record[name] for record in file.good.values()]
            dtype = plain_csv.column_type(values)
            columns.append((file_id, name, dataset, values.count(None), dtype))
            type_counts[dataset, name].update({dtype} - {"empty"})
    expected = []
    for file_id, name, dataset, null_count, dtype in columns:
        counts = type_counts[dataset, name]
        dominant_type = max(sorted(counts), key=counts.get, default=None)
        expected.append(
            (
                file_id,
                name,
                dataset,
                null_count,
                dtype,
                dominant_type,
                dtype not in ("empty", dominant_type),
            )
        )
    assert_same_rows(queries.csv_infer_schema(spark, landed_dir), expected)


def test_read_landing_folder_returns_one_row_per_file(spark, tmp_path):
    (tmp_path / "12").mkdir()
    (tmp_path / "12" / "sellers.csv").write_bytes(b"seller_id\r\n\xff\n")
    assert sorted_rows(landed.read_landing_folder(spark, str(tmp_path))) == [
        (12, "sellers", "seller_id\r\n\N{REPLACEMENT CHARACTER}\n")
    ]


def test_file_is_quarantined_when_directory_name_is_not_a_valid_id(spark, tmp_path):
    for dir_name in ("1", "retry", "9" * 30):
        (tmp_path / dir_name).mkdir()
        (tmp_path / dir_name / "sellers.csv").write_text(f"seller_id\n{dir_name}\n")
    parsed = landed.parse_files(landed.read_landing_folder(spark, str(tmp_path)))
    assert sorted_rows(landed.dataset_rows(parsed, "sellers").select("seller_id")) == [
        ("1",)
    ]
    assert (
        sorted_rows(landed.get_quarantine_records(parsed).select("reason"))
        == [("no_file_id",)] * 2
    )
