"""Expected table contents after a full batch run, according to the reference SQL."""

from duckdb import DuckDBPyConnection

MONEY_COLUMNS = {"total_value", "total_revenue", "gross_revenue", "cohort_revenue"}
