"""Helpers for writing dirty copies of an extract directory. All corrupted values are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import EXTRACT_TABLES

NO_BREAK = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
NUMBERS = (
    *(
        "19.995",
        "-19.995",
        "0",
        "-0.001",
        "1.",
        ".5",
        "+7",
        "1e2",
        "25E-3",
        f"{NO_BREAK}3.5\n",
    ),
    *(
        "99999999.99",
        "99999999.995",
        "1e30",
        "1e999",
        "NaN",
        "Infinity",
        "0x10",
        "1d",
        "",
        "1 2",
    ),
)
TIMES = (
    *(
        "2024-03-10 02:30:00",
        "2024-11-03T01:30:00.123456",
        "2024-12-31",
        " 2024-10-02 00:00:00\t",
    ),
    *(
        "2024-02-30",
        "2024-05-05 24:00:00",
        "2024-05-05 10:00",
        "2024-05-05 10:00:00Z",
        "1677-12-31",
    ),
    *("2262-01-01", "2024-05-05 10:00:00.1234567", "2024-5-5", ""),
)
LABELS = (
    "",
    " ",
    f"{WIDE_SPACE}DELIVERED\r\n",
    "Canceled",
    "SHIPPED ",
    'a "b", c\nd',
    "É" * 120,
)
COUNTERS = (0, -1, 1, 2, 25)
# Skip columns the extracts guarantee are non-null, and file contents, which are tested separately.
PRESERVED_COLUMNS = ("row_no", "landed_at", "update_id", "changed_at", "sent_at")
PRESERVED_TABLES = ("landed_files", "holidays")


def write_dirty_copy(source_dir: str, target_dir: Path, seed: int = 7) -> None:
    """Copy the tables in random row order, injecting nulls, edge-case values and duplicate IDs."""
    rng = random.Random(seed)
    for name in EXTRACT_TABLES:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = table.to_pylist()
        if name not in PRESERVED_TABLES:
            key_column = table.column_names[0]
            corrupted_by_key = {
                row[key_column]: _corrupt_row(row, rows, table.schema, rng)
                for row in rows
            }
            rows = [corrupted_by_key[row[key_column]] for row in rows]
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )


def write_empty_copy(source_dir: str, target_dir: Path) -> None:
    for name in EXTRACT_TABLES:
        schema = pq.read_schema(f"{source_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), target_dir / f"{name}.parquet")


def _corrupt_row(
    row: dict, table_rows: list[dict], schema: pa.Schema, rng: random.Random
) -> dict:
    corrupted = dict(row)
    for column in schema:
        if column.name not in PRESERVED_COLUMNS and rng.random() < 0.08:
            corrupted[column.name] = (
                _pick_edge_case_value(column, table_rows, rng)
                if rng.random() < 0.75
                else None
            )
    return corrupted


def _pick_edge_case_value(column: pa.Field, table_rows: list[dict], rng: random.Random):
    if pa.types.is_integer(column.type):
        return rng.choice(COUNTERS)
    if column.name.endswith("_id"):
        return rng.choice(table_rows[:20])[column.name]
    if column.name.endswith(("_date", "_at", "_timestamp")):
        return rng.choice(TIMES)
    if column.name.endswith(
        ("_status", "_type", "_name", "_city", "_state", "_prefix")
    ):
        return rng.choice(LABELS)
    return rng.choice(NUMBERS)
