"""Run user-supplied Spark SQL against the stored tables."""

import re

from pyspark.sql import DataFrame

from orderloom.cleaning.stage import read_staged
from orderloom.datasets import DATASETS
from orderloom.runtime import checkpoint
from orderloom.storage.files import FileSystem
from orderloom.storage.loading import SUCCESS, Outcome
from orderloom.storage.store import Table, TableStore
from orderloom.warehouse.tables import STAR_TABLES

# Also match string literals and comments so that table names inside them are skipped.
_TABLE_NAME = re.compile(
    r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|--[^\n]*|/\*.*?\*/"""
    r"|(?<![\w.`])`?(?P<layer>raw|warehouse|metrics)`?\.`?(?P<name>\w+)`?",
    re.IGNORECASE | re.DOTALL,
)


def run_sql_file(store: TableStore, path: str) -> DataFrame:
    """Run the query in a SQL file and checkpoint the result to the shared directory.

    The query can reference any stored table as ``raw.<name>``, ``warehouse.<name>`` or
    ``metrics.<name>``, and star schema tables by their unqualified names too. It runs as a
    subquery, so it is read-only and does not modify the session or the catalog.
    """
    sql_text = FileSystem(store.spark, path).read_text(path).strip().rstrip(";")
    tokens = set(re.findall(r"\w+", sql_text.lower()))
    cte_names = set(
        re.findall(r"(\w+)`?\s*(?:\([^()]*\))?\s*\bas\s*\(", sql_text.lower())
    )
    tables_by_alias = {
        table.name: table for table in STAR_TABLES if table.name in tokens
    }

    def bind_table_alias(match: re.Match) -> str:
        table = match["layer"] and Table(match["layer"].lower(), match["name"].lower())
        if not (table and _is_queryable(store, table)):
            return match[0]
        is_available = table.name not in cte_names and str(
            tables_by_alias.get(table.name, table)
        ) == str(table)
        alias = table.name if is_available else f"{table.layer}__{table.name}"
        tables_by_alias[alias] = table
        return alias

    query = (
        _TABLE_NAME.sub(bind_table_alias, sql_text)
        .replace("{", "{{")
        .replace("}", "}}")
    )
    table_dfs = {
        alias: (
            store.read(table) if store.exists(table) else read_staged(store, table.name)
        )
        for alias, table in tables_by_alias.items()
        if _is_queryable(store, table)
    }
    ctes = [
        *(f"{alias} AS (FROM {{{alias}}})" for alias in table_dfs),
        f"result AS (\n{query}\n)",
    ]
    statement = f"WITH {', '.join(ctes)} SELECT * FROM result"
    return checkpoint(
        store.spark.sql(statement if table_dfs else statement.format(), **table_dfs)
    )


def try_run_sql_file(store: TableStore, path: str) -> tuple[Outcome, DataFrame | None]:
    """Call ``run_sql_file``, returning a failed outcome for a missing file or SQL error."""
    try:
        result_df = run_sql_file(store, path)
    except Exception as error:
        return Outcome.failure(f"query {path}", error), None
    return Outcome(SUCCESS, result_df.count()), result_df


def _is_queryable(store: TableStore, table: Table) -> bool:
    return (table.layer == "raw" and table.name in DATASETS) or store.exists(table)
