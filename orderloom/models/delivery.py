"""Predict delivery duration and late delivery risk at purchase time."""

import math
from datetime import date

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import HashingTF, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.models.linear import fit_classifier, fit_regressor, with_probability
from orderloom.operators.joins import lookup
from orderloom.warehouse.star import Star

TYPICAL_DAYS = 14
# States and routes use feature hashing, so the feature count does not grow with sales volume.
_STATE_HASH_BUCKETS = 2**13
# Each numeric feature is encoded as its logarithm plus an indicator per bin edge. This allows
# nonlinear effects and handles arbitrarily large values.
_FEATURE_BIN_EDGES = {
    "promised_days": range(2, 62, 2),
    "items": (2, 4, 8, 16),
    "routes": (2, 3, 4),
    "heaviest_g": (250, 750, 1750, 3750, 7750, 15750),
}
# Seller performance metrics, evaluated per delivered order.
_SELLER_METRICS = {
    "days": "log1p(delivery_days)",
    "late": "double(is_delivered_on_time is false)",
    "handover": "log1p(greatest(datediff(date(order_delivered_carrier_date), order_date), 0))",
}
# Pseudo-count of average orders, which shrinks low-volume sellers toward the overall mean.
_SHRINKAGE = 5
_OUTCOME_COLUMNS = (
    "order_date",
    "delivery_date",
    "delivery_days",
    "is_delivered_on_time",
)


def compute_seller_stats(star: Star, cutoff: date) -> DataFrame:
    """Return per-seller counts, metric totals and overall means of orders delivered before ``cutoff``."""
    orders = star.orders.withColumn("cutoff", F.lit(cutoff.isoformat()).cast("date"))
    delivered = orders.where(_is_in_seller_history())
    means = delivered.agg(
        *(F.avg(F.expr(metric)) for metric in _SELLER_METRICS.values())
    ).first()
    order_sellers = (
        star.with_seller(star.fact_order_items)
        .select("order_id", "seller_id")
        .distinct()
    )
    return (
        lookup(order_sellers, delivered, "order_id")
        .groupBy("seller_id", "cutoff")
        .agg(
            F.count("*").alias("orders"),
            *(
                F.sum(F.expr(metric)).alias(f"total_{name}")
                for name, metric in _SELLER_METRICS.items()
            ),
            *(
                F.lit(mean or 0.0).alias(f"usual_{name}")
                for name, mean in zip(_SELLER_METRICS, means)
            ),
        )
    )


def build_purchase_features(
    star: Star, orders: DataFrame, seller_stats: DataFrame
) -> DataFrame:
    """Build a ``features`` vector for a subset of ``star.orders`` from purchase-time data only.

    Sellers are encoded with ``compute_seller_stats`` output, so the vector size is independent of
    the seller count. Outcome columns are kept for training and evaluation, but are never features.
    """
    order_items = star.with_product(
        star.with_seller(star.fact_order_items, "left"), "left"
    )
    shipments = order_items.groupBy("order_id", "seller_id", "seller_state").agg(
        F.count("*").alias("items"), F.max("weight_g").alias("heaviest_g")
    )
    order_stats = (
        lookup(lookup(shipments, seller_stats, "seller_id", "left"), orders, "order_id")
        .groupBy("order_id")
        .agg(
            F.sum("items").alias("items"),
            F.max("heaviest_g").alias("heaviest_g"),
            F.collect_set(_hash_state("seller_state")).alias("origins"),
            *(
                F.max(_leave_one_out_deviation(name)).alias(f"worst_{name}")
                for name in _SELLER_METRICS
            ),
        )
    )
    destination = _hash_state("customer_state")
    routes = F.transform("origins", lambda origin: F.hash(origin, destination))
    numeric_exprs = [f"worst_{name}" for name in _SELLER_METRICS] + ["crosses_border"]
    numeric_exprs += [f"weekofyear(order_date) = {week}" for week in range(1, 54)]
    for name, bin_edges in _FEATURE_BIN_EDGES.items():
        numeric_exprs += [
            f"log1p(greatest({name}, 0)) / 4",
            *(f"{name} >= {edge}" for edge in bin_edges),
        ]
    numeric_sql = ", ".join(f"coalesce(double({expr}), 0)" for expr in numeric_exprs)
    features = (
        star.with_customer(orders.join(order_stats, "order_id", "left"), "left")
        .withColumn("promised_days", F.datediff("estimated_date", "order_date"))
        .withColumn("routes", F.array_size("origins"))
        .withColumn("crosses_border", F.col("origins") != F.array(destination))
        .withColumn(
            "places", F.array_append(F.coalesce(routes, F.array()), destination)
        )
        .withColumn("numbers", array_to_vector(F.expr(f"array({numeric_sql})")))
    )
    for transformer in (
        HashingTF(
            inputCol="places",
            outputCol="hashed",
            numFeatures=_STATE_HASH_BUCKETS,
            binary=True,
        ),
        VectorSizeHint(
            inputCol="numbers", size=len(numeric_exprs), handleInvalid="optimistic"
        ),
        VectorAssembler(inputCols=["numbers", "hashed"], outputCol="features"),
    ):
        features = transformer.transform(features)
    metadata = {"ml_attr": {"num_attrs": len(numeric_exprs) + _STATE_HASH_BUCKETS}}
    return features.select("order_id", *_OUTCOME_COLUMNS, "features").withMetadata(
        "features", metadata
    )


def fit_late_risk(
    orders: DataFrame, cutoff: date, model_dir: str | None = None
) -> LogisticRegressionModel:
    """Fit a late delivery classifier on orders delivered before ``cutoff``."""
    training_orders = _filter_delivered_before(orders, cutoff).where(
        F.isnotnull("is_delivered_on_time")
    )
    return fit_classifier(
        training_orders.withColumn("label", ~F.col("is_delivered_on_time")), model_dir
    )


def score_late_risk(model: LogisticRegressionModel, orders: DataFrame) -> DataFrame:
    return with_probability(model, orders, "risk")


def fit_delivery_days(
    orders: DataFrame, cutoff: date, model_dir: str | None = None
) -> LinearRegressionModel:
    """Fit a regressor on log delivery days, which targets the median rather than the long tail."""
    training_orders = _filter_delivered_before(orders, cutoff).where(
        "delivery_days >= 0"
    )
    examples = training_orders.withColumn("label", F.log1p("delivery_days"))
    return fit_regressor(examples, math.log1p(TYPICAL_DAYS), model_dir)


def score_delivery_days(model: LinearRegressionModel, orders: DataFrame) -> DataFrame:
    days = F.greatest(F.expm1("prediction"), F.lit(0.0))
    return model.transform(orders).select(*orders.columns, days.alias("predicted_days"))


def _filter_delivered_before(orders: DataFrame, cutoff: date) -> DataFrame:
    return orders.where(F.greatest("order_date", "delivery_date") < cutoff.isoformat())


def _is_in_seller_history() -> Column:
    return F.expr(
        "order_status = 'delivered' and delivery_days >= 0 and delivery_date < cutoff"
    )


def _leave_one_out_deviation(name: str) -> Column:
    """Return a seller's smoothed deviation from the mean, excluding this order to avoid leakage."""
    other_order_count = F.col("orders") - F.when(_is_in_seller_history(), 1).otherwise(
        0
    )
    total = F.col(f"total_{name}") - F.when(
        _is_in_seller_history(), F.expr(_SELLER_METRICS[name])
    ).otherwise(0)
    return F.round(
        (total - other_order_count * F.col(f"usual_{name}"))
        / (other_order_count + _SHRINKAGE),
        6,
    )


def _hash_state(state_column: str) -> Column:
    return F.pmod(F.hash(state_column), F.lit(_STATE_HASH_BUCKETS))
