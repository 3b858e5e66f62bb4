"""Entry points that train and apply models on an extract directory.

Models with a cutoff train only on earlier data and return predictions alongside actual outcomes,
so that their accuracy can be evaluated.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.analytics.customers import compute_rfm_measures
from orderloom.cleaning.cleaners import clean_products
from orderloom.defaults import AS_OF
from orderloom.models import (
    categories,
    customers,
    delivery,
    demand,
    freight,
    recommendations,
)
from orderloom.operators.dedup import keep_first_sparse
from orderloom.runtime import checkpoint, new_work_folder
from orderloom.sources.extracts import Extracts, read_table
from orderloom.warehouse.star import build_star_from_extracts

DELIVERY_CUTOFF = date(2024, 7, 1)
PURCHASE_CUTOFF = date(2024, 10, 1)
DEMAND_HISTORY_END = date(2024, 12, 1)


def late_delivery_risk(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DELIVERY_CUTOFF,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict late delivery risk at purchase time for each order placed on or after ``cutoff``.

    The new directory ``model_dir`` stores ``model``, for ``LogisticRegressionModel.load``, and
    ``sellers``, the seller stats that ``delivery.build_purchase_features`` needs for new orders.
    """
    model_dir = model_dir or new_work_folder(spark)
    outcome_filter = "is_delivered_on_time is not null"
    orders = _load_delivery_features(spark, data_dir, outcome_filter, cutoff, model_dir)
    model = delivery.fit_late_risk(orders, cutoff, f"{model_dir}/model")
    scored = delivery.score_late_risk(
        model, orders.where(F.col("order_date") >= cutoff.isoformat())
    )
    return scored.selectExpr("order_id", "not is_delivered_on_time as is_late", "risk")


def delivery_days_estimate(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DELIVERY_CUTOFF,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict days to delivery at purchase time for each order placed on or after ``cutoff``.

    The new directory ``model_dir`` stores ``model``, for ``LinearRegressionModel.load``, and
    ``sellers``, the seller stats that ``delivery.build_purchase_features`` needs for new orders.
    """
    model_dir = model_dir or new_work_folder(spark)
    outcome_filter = "delivery_days >= 0"
    orders = _load_delivery_features(spark, data_dir, outcome_filter, cutoff, model_dir)
    model = delivery.fit_delivery_days(orders, cutoff, f"{model_dir}/model")
    holdout = orders.where(F.col("order_date") >= cutoff.isoformat())
    scored = delivery.score_delivery_days(model, holdout)
    return scored.select("order_id", "delivery_days", "predicted_days")


def freight_cost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each item's freight with an estimate from its size and route to detect overcharging."""
    items = checkpoint(freight.charged_items(build_star_from_extracts(spark, data_dir)))
    expected = (
        freight.FreightModel.fit(items).expected_freight().alias("expected_freight")
    )
    return items.select(
        "order_id", "order_item_id", "cross_state", "freight_value", expected
    )


def product_category_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest product categories from numeric features to impute 'unknown' and detect mislabeling."""
    return categories.suggest_categories(
        clean_products(Extracts(spark, data_dir)["products"])
    )


def customer_segments(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return customers.segment_customers(
        compute_rfm_measures(build_star_from_extracts(spark, data_dir), as_of)
    )


def repeat_purchase_propensity(
    spark: SparkSession, data_dir: str, cutoff: date = PURCHASE_CUTOFF
) -> DataFrame:
    """Predict each existing customer's probability of ordering again within 90 days from ``cutoff``."""
    return customers.predict_repeat_purchase(
        build_star_from_extracts(spark, data_dir), cutoff
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = PURCHASE_CUTOFF, count: int = 10
) -> DataFrame:
    """Recommend ``count`` products each customer has not bought, based on all customers' purchases."""
    star = build_star_from_extracts(spark, data_dir, dedup=keep_first_sparse)
    return recommendations.recommend_before(star, cutoff, count)


def category_demand_forecast(
    spark: SparkSession, data_dir: str, history_end: date = DEMAND_HISTORY_END
) -> DataFrame:
    """Return forecast and actual daily units per category over a four-week horizon."""
    holidays = read_table(spark, data_dir, "holidays")
    return demand.forecast_categories(
        build_star_from_extracts(spark, data_dir), holidays, history_end
    )


def _load_delivery_features(
    spark: SparkSession,
    data_dir: str,
    outcome_filter: str,
    cutoff: date,
    model_dir: str,
) -> DataFrame:
    star = build_star_from_extracts(spark, data_dir).materialized()
    stats_path = f"{model_dir}/sellers"
    delivery.compute_seller_stats(star, cutoff).write.parquet(stats_path)
    delivered = star.orders.where(
        "order_status = 'delivered' and order_date is not null"
    )
    seller_stats = spark.read.parquet(stats_path)
    return checkpoint(
        delivery.build_purchase_features(
            star, delivered.where(outcome_filter), seller_stats
        )
    )
