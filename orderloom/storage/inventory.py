"""Control totals for reconciling stored tables across runs or layers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.numbers import TOTAL_TYPE
from orderloom.operators.frames import existing_columns, status_frame, union_all
from orderloom.storage.store import Table, TableStore

_MONEY_COLUMNS = ("total_value", "total_revenue", "gross_revenue", "cohort_revenue")


def summarize_tables(store: TableStore, tables: Sequence[Table]) -> DataFrame:
    """Return each stored table's ``row_count`` and the sum of its revenue column as ``amount``."""
    table_dfs = {table: df for table in tables if (df := store.find(table)) is not None}
    # An uncounted placeholder row per table keeps empty and missing tables in the result.
    placeholders_df = status_frame(
        store.spark,
        [{"layer": table.layer, "name": table.name} for table in tables],
        f"layer string, name string, counted boolean, amount {TOTAL_TYPE}",
    )
    amount_dfs = [
        df.select(
            F.lit(table.layer).alias("layer"),
            F.lit(table.name).alias("name"),
            F.lit(True).alias("counted"),
            *(
                F.col(name).alias("amount")
                for name in existing_columns(df, _MONEY_COLUMNS)[:1]
            ),
        )
        for table, df in table_dfs.items()
    ]
    return (
        union_all([placeholders_df, *amount_dfs])
        .groupBy("layer", "name")
        .agg(
            F.count("counted").alias("row_count"),
            F.sum("amount").try_cast(TOTAL_TYPE).alias("amount"),
        )
    )
