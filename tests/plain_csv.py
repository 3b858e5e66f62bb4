"""A slow, character-by-character parser for landed CSV files, used to verify the Spark reader."""

import math
import re
from dataclasses import dataclass, field

from orderloom.datasets import DATASETS
from orderloom.functions.text import NULL_MARKERS, WHITE_SPACE


@dataclass
class ParsedFile:
    status: str
    header: list[str] = field(default_factory=list)
    good: dict[int, dict] = field(default_factory=dict)
    malformed: int = 0


def read_file(dataset: str, content: str | None) -> ParsedFile:
    """Return a file's status and its valid records by record number, with null markers as None."""
    if dataset not in DATASETS:
        return ParsedFile("ignored")
    records = split_records((content or "").removeprefix("\N{BYTE ORDER MARK}"))
    if not records:
        return ParsedFile("unreadable")
    header = [name.strip(WHITE_SPACE).lower() for name in records[0]]
    if DATASETS[dataset].columns[0] not in header:
        return ParsedFile("no_key")
    result = ParsedFile("read", header)
    for record_no, fields in enumerate(records[1:], start=1):
        if len(fields) > len(header):
            result.malformed += 1
            continue
        cells = [None if cell in NULL_MARKERS else cell for cell in fields] + [
            None
        ] * len(header)
        result.good[record_no] = {name: cells[header.index(name)] for name in header}
    return result


def split_records(text: str) -> list[list[str]] | None:
    """Split CSV text into records, or return None if a quoted field is unterminated."""
    records, fields, value = [], [], ""
    pos = 0
    line_start = 0
    field_start = 0
    in_quotes = False
    while pos < len(text) or (pos == len(text) and not in_quotes):
        char, step = text[pos : pos + 1], 1
        if in_quotes and text.startswith('""', pos):
            value, step = value + '"', 2
        elif char == '"' and (in_quotes or pos == field_start):
            in_quotes = not in_quotes
        elif in_quotes:
            value += char
        elif char in (",", "\n", "") or text.startswith("\r\n", pos):
            step = 2 if char == "\r" else 1
            fields = [*fields, value]
            value = ""
            field_start = pos + step
            if char != ",":
                if text[line_start:pos].strip(" \t"):
                    records.append(fields)
                fields, line_start = [], pos + step
        else:
            value += char
        pos += step
    return None if in_quotes else records


def number(cell: str | None) -> float | None:
    text = (cell or "").strip(WHITE_SPACE)
    if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
        return float(text) if math.isfinite(float(text)) else None
    return None


def column_type(cells: list[str | None]) -> str:
    non_null_cells = [cell.strip(WHITE_SPACE) for cell in cells if cell is not None]
    if not non_null_cells:
        return "empty"
    if all(re.fullmatch(r"[+-]?[0-9]{1,18}", cell) for cell in non_null_cells):
        return "integer"
    return (
        "number" if all(number(cell) is not None for cell in non_null_cells) else "text"
    )
