"""DuckDB reference SQL for each query with an exact result, used to validate the Spark jobs.

Each definition lives in ``<package>/sql/<name>.sql``, next to the code it describes. It references
extract tables and, optionally, other definitions by name. Definitions are meant for small datasets
and favor clarity over performance.
"""

import re
from functools import cache
from pathlib import Path

# Macros that definitions invoke as @name(column, ...).
_SQL_MACROS = {
    "tidy": "lower(@strip({0}))",
    "amount": "CASE WHEN @number({0}) IS NOT NULL THEN TRY_CAST(@strip({0}) AS DECIMAL(10, 2)) END",
    "number": (
        r"CASE WHEN regexp_full_match(@strip({0}), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
        " AND isfinite(TRY_CAST(@strip({0}) AS DOUBLE)) THEN TRY_CAST(@strip({0}) AS DOUBLE) END"
    ),
    "timestamp": (
        "CASE WHEN regexp_full_match(@strip({0}),"
        r" '\d{{4}}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,6}})?)?')"
        " AND left(@strip({0}), 4) BETWEEN '1678' AND '2261'"
        " THEN TRY_CAST(@strip({0}) AS TIMESTAMP) END"
    ),
    "strip": r"regexp_replace({0}, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')",
    "zip": "CASE WHEN length({0}) < 5 THEN lpad({0}, 5, '0') ELSE {0} END",
    "month": "CAST(date_trunc('month', {0}) AS DATE)",
    "total": "CAST(coalesce(sum({0}), 0) AS DECIMAL(18, 2))",
    "rounded_quotient": "(sign({0}) * ((2 * abs({0}::HUGEINT) + {1}) // nullif(2 * {1}, 0)))",
    "percent": "round_even(10000 * {0} / nullif({1}, 0), 0) / 100",
}


def build_sql(name: str) -> str:
    """Build a standalone query for ``name``, with dependencies as CTEs and macros expanded."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_sql_files()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    query = f"WITH {ctes}\nSELECT * FROM {name}"
    for macro_name, template in _SQL_MACROS.items():
        query = re.sub(
            rf"@{macro_name}\(([\w., ]+)\)",
            lambda match, template=template: template.format(*match[1].split(", ")),
            query,
        )
    return query


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text()
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    tables = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _load_sql_files()[name])
    dependencies = [
        dep
        for table in tables
        if table in _load_sql_files()
        for dep in _resolve_dependencies(table)
    ]
    return list(dict.fromkeys([*dependencies, name]))
