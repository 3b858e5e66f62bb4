"""Data quality gate that publishes or quarantines each daily order extract."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.cleaning.cleaners import clean_orders
from orderloom.datasets import LANDED_AT, ROW_NUMBER_COLUMN
from orderloom.functions.numbers import within_percent
from orderloom.functions.times import day_of, to_timestamp
from orderloom.operators.frames import column
from orderloom.quality.checks import NULL_THRESHOLD_PCT
from orderloom.runtime import checkpoint, run_concurrently, get_shuffle_partitions
from orderloom.storage.store import Table, TableStore

PUBLISHED_ORDERS = Table("published", "orders", partition_by="landed_date")
QUARANTINED_ORDERS = Table("held", "orders", partition_by="landed_date")


def evaluate_daily_quality(
    raw_orders: DataFrame, threshold_pct: float = NULL_THRESHOLD_PCT
) -> DataFrame:
    """Count violations per landing date and check that each rate is within the threshold."""
    violations = {
        "null_order_ids": F.isnull("order_id"),
        "null_customer_ids": F.isnull("customer_id"),
        "bad_purchase_times": to_timestamp("order_purchase_timestamp").isNull(),
    }
    daily_counts = raw_orders.groupBy(day_of(LANDED_AT).alias("landed_date")).agg(
        F.count("*").alias("total_rows"),
        *(F.count_if(condition).alias(name) for name, condition in violations.items()),
    )
    return daily_counts.withColumn(
        "passed",
        within_percent(F.greatest(*violations), F.col("total_rows"), threshold_pct),
    )


def apply_order_quality_gate(
    store: TableStore, raw_orders: DataFrame, threshold_pct: float = NULL_THRESHOLD_PCT
) -> DataFrame:
    """Clean and publish passing days, quarantine failing days as is, and return daily results.

    Reprocessing a day overwrites its partition in both tables; other partitions are untouched.
    """
    # One row per calendar day, so the results are safe to broadcast and collect at any data size.
    quality_df = checkpoint(evaluate_daily_quality(raw_orders, threshold_pct))
    daily_counts = dict(quality_df.select("landed_date", "total_rows").collect())
    # A small day is written by one task as one file; a large day is salted in proportion to size.
    num_partitions = get_shuffle_partitions(store.spark)
    num_salts = F.ceil(
        F.col("total_rows") * num_partitions / max(sum(daily_counts.values()), 1)
    )
    flagged_df = raw_orders.withColumn("landed_date", day_of(LANDED_AT)).join(
        F.broadcast(
            quality_df.select("landed_date", "passed", num_salts.alias("shares"))
        ),
        "landed_date",
    )

    def write_partitions(table: Table, df: DataFrame, count_col: str) -> DataFrame:
        salt = F.pmod(F.xxhash64(ROW_NUMBER_COLUMN), F.col("shares"))
        data_cols = df.drop("landed_date", "passed", "shares").columns
        repartitioned_df = df.repartition(num_partitions, "landed_date", salt).select(
            *map(column, data_cols), "landed_date"
        )
        store.draft(table, repartitioned_df).replace_partitions(daily_counts)
        return (
            store.read(table).groupBy("landed_date").agg(F.count("*").alias(count_col))
        )

    published_counts, quarantined_counts = run_concurrently(
        store.spark,
        lambda: write_partitions(
            PUBLISHED_ORDERS, clean_orders(flagged_df.where("passed")), "published_rows"
        ),
        lambda: write_partitions(
            QUARANTINED_ORDERS, flagged_df.where("not passed"), "held_rows"
        ),
    )
    return (
        quality_df.join(published_counts, "landed_date", "left")
        .join(quarantined_counts, "landed_date", "left")
        .fillna(0, ["published_rows", "held_rows"])
    )
