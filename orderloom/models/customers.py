"""Customer segmentation and repeat purchase prediction."""

from datetime import date, timedelta

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.analytics.customers import PERSON_KEY
from orderloom.models.linear import (
    fit_classifier,
    coalesce_for_training,
    with_probability,
)
from orderloom.runtime import checkpoint
from orderloom.warehouse.star import Star

HORIZON_DAYS = 90


def segment_customers(
    rfm_measures: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Add a k-means ``segment`` to ``compute_rfm_measures`` output, using standardized log values."""
    customers = checkpoint(rfm_measures)
    log_features = [
        F.log1p(F.greatest(name, F.lit(0)))
        for name in ("recency_days", "frequency", "monetary")
    ]
    moments = (
        F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in log_features
    )
    count, *stats = customers.agg(F.count("*"), *moments).first()
    if not any(stddev for _, stddev in stats):
        return customers.withColumn("segment", F.lit(0))
    scaled = [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(log_features, stats)
        if stddev
    ]
    features = customers.withColumn("features", array_to_vector(F.array(*scaled)))
    kmeans = KMeans(
        k=num_segments, seed=seed, maxIter=50, tol=0.005, predictionCol="segment"
    )
    return (
        kmeans.fit(coalesce_for_training(features, count))
        .transform(features)
        .drop("features")
    )


def predict_repeat_purchase(
    star: Star, cutoff: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Predict each existing customer's probability of ordering within ``horizon_days`` from ``cutoff``.

    The model is trained on a snapshot one horizon earlier, whose labels are known by the cutoff.
    """
    training_cutoff = cutoff - timedelta(days=horizon_days)
    snapshots = checkpoint(
        _build_snapshots(star, [training_cutoff, cutoff], horizon_days)
    )
    training_snapshot, scoring_snapshot = (
        snapshots.where(F.col("snapshot") == day.isoformat())
        for day in (training_cutoff, cutoff)
    )
    model = fit_classifier(
        training_snapshot.withColumnRenamed("ordered_again", "label")
    )
    scored = with_probability(model, scoring_snapshot, "propensity")
    return scored.select(PERSON_KEY, "past_orders", "ordered_again", "propensity")


def _build_snapshots(
    star: Star, snapshot_dates: list[date], horizon_days: int
) -> DataFrame:
    """Build prior-order ``features`` and a repeat purchase label per customer and snapshot date."""
    orders = star.with_customer(star.orders.where(F.isnotnull("order_date")))
    age_days = F.datediff("snapshot", "order_date")
    past_age = F.when(age_days > 0, age_days / horizon_days)
    feature_exprs = {
        "log_orders": F.log1p(F.count(past_age)),
        "is_repeat_buyer": (F.count(past_age) > 1).cast("double"),
        "recency": F.min(past_age),
        "log_recency": F.log(F.min(past_age)),
        "log_tenure": F.log(F.max(past_age)),
        "log_recent_orders": F.log1p(F.sum(F.exp(-past_age))),
    }
    snapshots = (
        orders.withColumn(
            "snapshot", F.explode(F.lit([day.isoformat() for day in snapshot_dates]))
        )
        .groupBy(PERSON_KEY, "snapshot")
        .agg(
            F.count(past_age).alias("past_orders"),
            F.bool_or(age_days.between(1 - horizon_days, 0)).alias("ordered_again"),
            *(expr.alias(name) for name, expr in feature_exprs.items()),
        )
        .where("past_orders > 0")
    )
    assembler = VectorAssembler(inputCols=list(feature_exprs), outputCol="features")
    return assembler.transform(snapshots).drop(*feature_exprs)
