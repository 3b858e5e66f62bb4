"""L2-regularized linear models on a ``features`` vector and a ``label``.

Each fit includes two neutral pseudo-observations as a prior. They are negligible given enough data,
but yield a usable model even when the training set is empty or has a single label value. The model
is saved to the new directory ``model_dir``, or under ``spark.checkpoint.dir`` by default.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.runtime import new_work_folder

# Regularization strength as an equivalent example count. Limits the effect of rare sellers or routes.
L2_PENALTY = 5.0
_EXAMPLES_PER_TASK = 25_000
_SOLVER_PARAMS = {"standardization": False, "maxIter": 40, "tol": 1e-4}


def fit_classifier(
    examples: DataFrame, model_dir: str | None = None
) -> LogisticRegressionModel:
    """Fit a logistic regression on a binary label, with a prior probability of 0.5."""
    training, reg_param = _build_training_set(examples, (0.0, 1.0))
    model_dir = model_dir or new_work_folder(examples.sparkSession)
    LogisticRegression(regParam=reg_param, **_SOLVER_PARAMS).fit(training).save(
        model_dir
    )
    # Reload the model to drop its training summary, which cannot be serialized for tasks.
    return LogisticRegressionModel.load(model_dir)


def fit_regressor(
    examples: DataFrame, prior_mean: float, model_dir: str | None = None
) -> LinearRegressionModel:
    """Fit a linear regression, with a label prior centered on ``prior_mean``."""
    training, reg_param = _build_training_set(
        examples, (prior_mean - 1, prior_mean + 1)
    )
    model = LinearRegression(regParam=reg_param, solver="l-bfgs", **_SOLVER_PARAMS).fit(
        training
    )
    model.save(model_dir or new_work_folder(examples.sparkSession))
    return model


def with_probability(
    model: LogisticRegressionModel, df: DataFrame, output_column: str
) -> DataFrame:
    """Add the positive-class probability as ``output_column``."""
    return model.transform(df).select(
        *df.columns, vector_to_array("probability")[1].alias(output_column)
    )


def coalesce_for_training(examples: DataFrame, row_count: int) -> DataFrame:
    """Coalesce small partitions, since the solver incurs per-task overhead on every iteration."""
    return examples.coalesce(row_count // _EXAMPLES_PER_TASK + 1)


def _build_training_set(
    examples: DataFrame, prior_labels: Sequence[float]
) -> tuple[DataFrame, float]:
    """Return the examples with pseudo-observations appended, and the per-example L2 penalty."""
    num_features = examples.schema["features"].metadata["ml_attr"]["num_attrs"]
    prior = examples.sparkSession.range(1, numPartitions=1).select(
        array_to_vector(F.array_repeat(F.lit(0.0), num_features)),
        F.explode(F.lit(list(prior_labels))),
    )
    training = examples.select("features", F.col("label").cast("double")).union(prior)
    row_count = training.count()
    return coalesce_for_training(training, row_count), L2_PENALTY / row_count
