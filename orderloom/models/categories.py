"""Suggest product categories using Gaussian naive Bayes on log-transformed numeric features.

Predictions are out-of-fold to avoid label leakage: products are hashed into folds by ID, and each
fold is scored by a model trained on the other folds. All models are fitted in one aggregation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.cleaning.cleaners import UNKNOWN_CATEGORY
from orderloom.datasets import AMOUNT_TYPE, PRODUCTS
from orderloom.operators.joins import lookup
from orderloom.runtime import checkpoint, get_shuffle_partitions

FEATURE_COLUMNS = PRODUCTS.columns_of_type("int", AMOUNT_TYPE)
FOLDS = 5
MIN_LABELLED = 10
# Each category's prior is one pseudo-observation at the overall median, with this variance.
_PRIOR_VARIANCE = 0.5
# Interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349


def suggest_categories(products: DataFrame) -> DataFrame:
    """Return the most likely category and its probability for each cleaned product with an ID."""
    features = checkpoint(
        products.where(F.isnotnull("product_id")).select(
            "product_id",
            F.col("product_category_name").alias("category_name"),
            F.pmod(F.xxhash64("product_id"), F.lit(FOLDS)).alias("fold"),
            *(F.log(name).alias(name) for name in FEATURE_COLUMNS),
        )
    )
    labelled = features.where(~F.col("category_name").isin(UNKNOWN_CATEGORY, ""))
    models = checkpoint(_fit(labelled.where(F.lit(labelled.count() >= MIN_LABELLED))))
    # The fold is a low-cardinality join key, so salt it and replicate its model for each salt.
    num_salts = get_shuffle_partitions(products.sparkSession)
    salted_features = features.withColumn(
        "share", F.pmod(F.hash("product_id"), F.lit(num_salts))
    )
    replicated_models = models.withColumn(
        "share", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    # Tracking the best category by numeric ID keeps this a code-generated hash aggregate, which
    # reduces each product's likelihoods to one row as they are computed.
    predictions = (
        salted_features.join(replicated_models, ["fold", "share"], "left")
        .withColumn("likelihood", _likelihood())
        .groupBy("product_id", "category_name")
        .agg(
            F.max_by("candidate_no", "likelihood").alias("candidate_no"),
            (F.max("likelihood") / F.sum("likelihood")).alias("confidence"),
        )
    )
    category_names = models.select("candidate_no", "suggested_category")
    return lookup(predictions, category_names, "candidate_no", "left").select(
        "product_id", "category_name", "suggested_category", "confidence"
    )


def _fit(labelled: DataFrame) -> DataFrame:
    """For each fold, estimate category sizes and feature means and variances from the other folds."""
    other_folds = F.array_remove(
        F.sequence(F.lit(0), F.lit(FOLDS - 1)), F.col("fold").cast("int")
    )
    training = labelled.withColumn("fold", F.explode(other_folds))
    overall_medians = training.groupBy("fold").agg(
        *(
            F.percentile_approx(name, 0.5).alias(f"all_{name}")
            for name in FEATURE_COLUMNS
        )
    )
    # Quartiles keep the estimates robust to arbitrarily large outliers from data entry errors.
    feature_stats = [
        F.struct(
            F.count(name).alias("n"),
            F.percentile_approx(name, [0.25, 0.5, 0.75]).alias("at"),
        ).alias(name)
        for name in FEATURE_COLUMNS
    ]
    category_stats = training.groupBy("fold", "category_name").agg(
        F.count("*").alias("size"), *feature_stats
    )

    def shrink_toward_prior(name: str) -> Column:
        count = F.col(f"{name}.n")
        q1, median, q3 = (
            F.zeroifnull(F.col(f"{name}.at")[index]) for index in range(3)
        )
        mean = (median * count + F.zeroifnull(f"all_{name}")) / (count + 1)
        variance = (((q3 - q1) / _IQR_PER_STDDEV) ** 2 * count + _PRIOR_VARIANCE) / (
            count + 1
        )
        return F.struct(mean.alias("mean"), variance.alias("variance")).alias(
            f"usual_{name}"
        )

    return category_stats.join(overall_medians, "fold").select(
        "fold",
        F.monotonically_increasing_id().alias("candidate_no"),
        F.col("category_name").alias("suggested_category"),
        "size",
        *map(shrink_toward_prior, FEATURE_COLUMNS),
    )


def _likelihood() -> Column:
    """Return a category's unnormalized posterior for a product, ignoring null features."""
    log_likelihood = F.log("size")
    for name in FEATURE_COLUMNS:
        mean = F.col(f"usual_{name}.mean")
        variance = F.col(f"usual_{name}.variance")
        deviation = F.col(name) - mean
        # Cap at five standard deviations, beyond which a value is likely a data entry error.
        penalty = F.least(deviation * deviation / variance, F.lit(25.0)) + F.log(
            variance
        )
        log_likelihood -= F.when(F.isnotnull(name), penalty / 2).otherwise(0)
    return F.exp(log_likelihood)
