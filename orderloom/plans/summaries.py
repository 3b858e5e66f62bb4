"""Batch run summaries as DataFrames for storage or dashboards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.frames import status_frame
from orderloom.plans.batch import ALL_TABLES, RunResult
from orderloom.storage.inventory import summarize_tables
from orderloom.storage.loading import FAILED, SUCCESS, Outcome
from orderloom.storage.store import TableStore

_LAYER_OF_STAGE = {"load": "raw", "warehouse": "warehouse", "report": "metrics"}


def run_statuses(spark: SparkSession, result: RunResult) -> DataFrame:
    """Return the status of each step that can fail independently, plus the overall run status."""
    run_outcome = (
        Outcome(SUCCESS) if result.success else Outcome(FAILED, error=result.error)
    )
    stages = {
        "extract": result.extract,
        "quality": (
            {"suite": Outcome("skipped")}
            if result.checks is None
            else _get_quality_outcomes(result)
        ),
        "load": result.load,
        "report": result.report,
        "database": result.database,
        "run": {"result": run_outcome},
    }
    schema = "stage string, name string, status string, row_count long, error string"
    return status_frame(spark, _build_status_records(stages), schema)


def run_totals(store: TableStore, result: RunResult) -> DataFrame:
    """Return row counts and monetary totals by stage and name.

    Totals for stored tables are read back from the store.
    """
    stages = {
        "extract": result.extract,
        "quality": _get_quality_outcomes(result),
        "load": result.load,
        "warehouse": result.warehouse,
        "report": result.report,
    }
    schema = "stage string, layer string, name string, status string, row_count long"
    steps = status_frame(store.spark, _build_status_records(stages), schema)
    table_totals = summarize_tables(store, ALL_TABLES).withColumnRenamed(
        "row_count", "rows_stored"
    )
    return steps.join(table_totals, ["layer", "name"], "left").select(
        "stage",
        "name",
        F.coalesce("rows_stored", "row_count").alias("row_count"),
        "amount",
        (F.col("status") == SUCCESS).alias("ok"),
    )


def _get_quality_outcomes(result: RunResult) -> dict[str, Outcome]:
    return {
        check.dataset: (
            Outcome(SUCCESS, check.total_rows)
            if check.dataset_passed
            else Outcome(FAILED, check.total_rows, "failed a quality check")
        )
        for check in result.checks or []
    }


def _build_status_records(stages: dict[str, dict[str, Outcome]]) -> list[dict]:
    return [
        {
            "stage": stage,
            "layer": _LAYER_OF_STAGE.get(stage),
            "name": name,
            "status": outcome.status,
            "row_count": outcome.rows,
            "error": outcome.error,
        }
        for stage, outcomes in stages.items()
        for name, outcome in outcomes.items()
    ]
