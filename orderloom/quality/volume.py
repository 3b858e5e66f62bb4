"""Detect days on which a feed's row count is far below or above its baseline.

The other checks validate rows that arrived; this one also detects missing data.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.datasets import LANDED_AT
from orderloom.functions.text import first_matching_label
from orderloom.functions.times import day_of, timestamp_ntz_literal

BASELINE_WEEKS = 8
MIN_WEEKS = 4


def detect_volume_anomalies(
    df: DataFrame, as_of: date | None, factor: float = 2.0, z_threshold: float = 3.0
) -> DataFrame:
    """Compare each landing date's row count with the median for that weekday in preceding weeks.

    Days without rows are included through ``as_of``, so a stopped feed is flagged as low until its
    baseline drops to zero. The ``verdict`` is 'low' or 'high' when the count is more than
    ``factor`` times below or above the baseline, 'new' with too little history, and else 'normal'.

    The deviation must also be statistically significant. The square root of a Poisson count has a
    standard deviation of about 0.5 at any volume; its absolute z-score must exceed ``z_threshold``.
    """
    daily_counts = df.groupBy(day_of(LANDED_AT).alias("landed_date")).count()
    start = F.min("landed_date")
    end = timestamp_ntz_literal(as_of).cast("date")
    date_spine = daily_counts.select(
        F.explode(F.when(start <= end, F.sequence(start, end)))
    )
    # One row per calendar day, so this window is small at any data size.
    weekday_window = Window.partitionBy(F.weekday("landed_date")).orderBy("landed_date")
    lookback = weekday_window.rowsBetween(-BASELINE_WEEKS, -1)
    row_count = F.col("row_count")
    baseline = F.col("usual_rows")
    median = F.when(
        F.count(row_count).over(lookback) >= MIN_WEEKS,
        F.percentile(row_count, 0.5).over(lookback),
    )
    is_significant = 2 * F.abs(F.sqrt(row_count) - F.sqrt(baseline)) > z_threshold
    label_conditions = {
        "new": baseline.isNull(),
        "low": is_significant & (row_count * factor < baseline),
        "high": is_significant & (row_count > baseline * factor),
    }
    return (
        date_spine.toDF("landed_date")
        .join(daily_counts, "landed_date", "left")
        .select("landed_date", F.zeroifnull("count").alias("row_count"))
        .withColumn("usual_rows", median)
        .withColumn(
            "verdict", first_matching_label(label_conditions, otherwise="normal")
        )
    )
