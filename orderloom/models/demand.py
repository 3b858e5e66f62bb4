"""Forecast daily unit sales per category.

Daily sales per category are too noisy to estimate seasonality, so the forecast is top-down: the
recent level of total demand, times a weekday or holiday factor, times the category's recent share.
The level and factors are medians, so promotional spikes do not carry over into regular weeks.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.runtime import checkpoint
from orderloom.warehouse.rows import build_calendar_rows
from orderloom.warehouse.star import Star

LEVEL_DAYS = 42
SHARE_HALF_LIFE_DAYS = 120
_HOLIDAY_DAY_TYPE = 7


def forecast_categories(
    star: Star, holidays: DataFrame | None, history_end: date, horizon_days: int = 28
) -> DataFrame:
    """Return forecast and actual units per category and day after ``history_end``."""
    forecast_end = history_end + timedelta(days=horizon_days)
    daily_sales = checkpoint(
        star.with_product(star.dated_items())
        .where(F.col("order_date") <= forecast_end.isoformat())
        .groupBy("category_name", F.col("order_date").alias("day"))
        .agg(F.count("*").alias("units"))
        .withColumn("age", F.datediff(F.lit(history_end.isoformat()), "day"))
    )
    history = daily_sales.where("age >= 0")
    date_bounds = history.select(
        F.explode(F.array(F.min("day"), F.lit(forecast_end))).alias("day")
    )
    total_forecast = _forecast_total_demand(
        history, build_calendar_rows(date_bounds, holidays), history_end
    )

    decayed_units = F.sum(
        F.col("units") * F.pow(0.5, F.col("age") / SHARE_HALF_LIFE_DAYS)
    )
    category_shares = (
        history.groupBy("category_name")
        .agg(decayed_units.alias("weight"))
        .withColumns(
            {
                "share": F.try_divide("weight", history.agg(decayed_units).scalar()),
                "horizon": total_forecast.agg(
                    F.collect_list(F.struct("day", "shop_units"))
                ).scalar(),
            }
        )
    )
    return (
        category_shares.select("category_name", "share", F.inline("horizon"))
        .join(daily_sales, ["category_name", "day"], "left")
        .select(
            "category_name",
            F.col("day").alias("forecast_date"),
            F.zeroifnull("units").alias("actual_units"),
            F.zeroifnull(F.col("shop_units") * F.col("share")).alias("forecast_units"),
        )
    )


def _forecast_total_demand(
    history: DataFrame, calendar: DataFrame, history_end: date
) -> DataFrame:
    """Forecast ``shop_units`` for each future ``day``. The windows process only one row per date."""
    days = calendar.select(
        F.col("full_date").alias("day"),
        F.datediff(F.lit(history_end.isoformat()), "full_date").alias("age"),
        F.when(F.col("is_holiday"), _HOLIDAY_DAY_TYPE)
        .otherwise(F.col("day_of_week"))
        .alias("kind"),
    )
    daily_totals = history.groupBy("day").agg(F.sum("units").alias("units"))
    moving_avg = F.avg("units").over(Window.orderBy("day").rowsBetween(-14, 13))
    seasonal_factor = F.median("relative").over(Window.partitionBy("kind"))
    recent_adjusted_units = F.when(
        F.col("age") < LEVEL_DAYS, F.try_divide("units", "factor")
    )
    return (
        days.join(daily_totals, "day", "left")
        .withColumn("units", F.when(F.col("age") >= 0, F.zeroifnull("units")))
        .withColumn("relative", F.try_divide("units", moving_avg))
        .withColumn("factor", F.coalesce(seasonal_factor, F.lit(1.0)))
        .withColumn(
            "shop_units",
            F.median(recent_adjusted_units).over(Window.partitionBy())
            * F.col("factor"),
        )
        .where("age < 0")
    )
