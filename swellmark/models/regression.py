"""Least absolute deviations linear regression, which is robust to spikes in sensor data."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The fit has converged when an iteration reduces the total absolute error by less than this fraction.
CONVERGENCE_TOLERANCE = 0.002


def fit_median_regression(
    samples: DataFrame, features: Sequence[str], target: str, tolerance: float
) -> Column | None:
    """Regress ``target`` on ``features`` with an intercept; return the prediction column, or None for empty input.

    Runs iteratively reweighted least squares (IRLS) until convergence. Each iteration is one aggregation
    that collects only the normal equations and total error. Errors below ``tolerance`` get equal weight.
    """
    terms = ["1D", *features]
    sums_sql = ", ".join(
        f"sum(weight * {row} * {column})"
        for row in terms
        for column in [*terms, target]
    )
    prediction, error_history = F.lit(0.0), []
    while True:
        error = F.abs(F.col(target) - prediction)
        weighted = samples.withColumn("weight", 1 / F.greatest(error, F.lit(tolerance)))
        normal_equations, total_error = weighted.select(
            F.expr(f"array({sums_sql})"), F.sum(error)
        ).first()
        if total_error is None:
            return None
        # Skip the convergence check for the initial zero prediction and the first update.
        if (
            len(error_history) >= 2
            and not total_error < (1 - CONVERGENCE_TOLERANCE) * error_history[-1]
        ):
            return prediction
        error_history.append(total_error)
        augmented_matrix = np.reshape(normal_equations, (len(terms), -1))
        coefficients = np.linalg.lstsq(
            augmented_matrix[:, :-1], augmented_matrix[:, -1], rcond=None
        )[0]
        prediction = sum(
            F.expr(term) * float(coefficient)
            for term, coefficient in zip(terms, coefficients)
        )
