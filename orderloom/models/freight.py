"""Estimate freight cost from weight, volume and whether the shipment crosses a state border."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import lookup
from orderloom.warehouse.star import Star

MAX_WEIGHT_G = 40_000
REGRESSION_TERMS = ("weight_g", "volume_cm3", "cross_state")


def charged_items(star: Star) -> DataFrame:
    """Return items with a freight charge, valid weight and volume, and both states present."""
    customer_states = star.with_customer(star.orders).select(
        "order_id", "customer_state"
    )
    items = star.with_seller(
        star.with_product(star.fact_order_items.where("freight_value > 0"))
    )
    return (
        lookup(items, customer_states, "order_id")
        .where(f"weight_g > 0 and weight_g <= {MAX_WEIGHT_G} and volume_cm3 > 0")
        .dropna(subset=["seller_state", "customer_state"])
        .withColumn("cross_state", F.col("seller_state") != F.col("customer_state"))
        .select("order_id", "order_item_id", *REGRESSION_TERMS, "freight_value")
    )


@dataclass(frozen=True)
class FreightModel:
    intercept: float
    slopes: tuple[float, ...]

    @classmethod
    def fit(cls, items: DataFrame) -> "FreightModel":
        """Fit ordinary least squares from means and covariances computed in a single pass.

        The pseudo-inverse gives correct fitted values even if terms are constant or collinear,
        where Spark ML's solver would fall back on an approximation.
        """
        columns = [
            F.col(name).cast("double") for name in (*REGRESSION_TERMS, "freight_value")
        ]
        means, covariances = items.agg(
            F.array(*map(F.avg, columns)),
            F.array(*(F.array(*(F.covar_pop(a, b) for b in columns)) for a in columns)),
        ).first()
        if means[0] is None:
            return cls(0.0, (0.0,) * len(REGRESSION_TERMS))
        means = np.array(means)
        covariances = np.array(covariances)
        # Scale to unit variance so that terms of very different magnitude do not appear collinear.
        stddevs = np.sqrt(covariances.diagonal()[:-1])
        stddevs[stddevs == 0] = 1.0
        correlations = covariances[:-1, :-1] / np.outer(stddevs, stddevs)
        inverse = np.linalg.pinv(correlations, rcond=1e-12, hermitian=True)
        slopes = inverse @ (covariances[:-1, -1] / stddevs) / stddevs
        return cls(float(means[-1] - slopes @ means[:-1]), tuple(slopes.tolist()))

    def expected_freight(self) -> Column:
        terms = (
            F.col(name).cast("double") * slope
            for name, slope in zip(REGRESSION_TERMS, self.slopes)
        )
        return sum(terms, F.lit(self.intercept))
