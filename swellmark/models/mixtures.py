"""Fit a two-component Gaussian mixture to each series.

Expectation-maximization (EM) needs dozens of iterations, so it runs on a fine-grained histogram of the
standardized values. The histogram size grows at most with the cube root of the series length. The
log-likelihood gain is then evaluated on the unbinned values.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swellmark.operators.frequencies import describe_counts
from swellmark.operators.partitioning import skew_aware_join
from swellmark.operators.reading_profiles import count_value_frequencies
from swellmark.operators.readings import SERIES_KEYS
from swellmark.workspace import materialize

MIN_VALUES = 30
# Minimum component stddev and histogram bin width, both in standard deviations of the series.
MIN_COMPONENT_WIDTH = 0.01
BIN_WIDTH = 0.005
# EM stops when no initialization improves its log-likelihood by this much. The minimum component
# width bounds the likelihood, which guarantees termination.
CONVERGENCE_TOLERANCE = 1e-4
FIT_SCHEMA = "low_weight double, low_centre double, low_width double, high_centre double, high_width double"


def fit_mixtures(values: DataFrame) -> DataFrame:
    """Fit a mixture to each non-constant series with at least ``MIN_VALUES`` values.

    ``gain`` is the mean log-likelihood improvement over a single Gaussian.
    """
    counts = materialize(count_value_frequencies(values, SERIES_KEYS))
    n_rows, n_values, mean, stddev, z = map(
        F.col, ["n_rows", "n_values", "mean", "stddev", "z"]
    )
    moments = materialize(
        describe_counts(counts, SERIES_KEYS, F.sum(n_rows).alias("n_values"))
        .where((n_values >= MIN_VALUES) & (stddev > 0))
        .select(
            *SERIES_KEYS,
            n_values,
            mean,
            (stddev * F.sqrt(1 - 1 / n_values)).alias("stddev"),
        )
    )

    def standardize_values(series_stats: DataFrame) -> DataFrame:
        return skew_aware_join(
            counts, series_stats, SERIES_KEYS, "num_value"
        ).withColumn("z", (F.col("num_value") - mean) / stddev)

    bin_sums = F.array(F.sum(n_rows), F.sum(n_rows * z), F.sum(n_rows * z * z))
    fits = materialize(
        standardize_values(moments)
        .groupBy(*SERIES_KEYS, F.ceil(z / BIN_WIDTH).alias("bin"))
        .agg(bin_sums.alias("sums"))
        .groupBy(*SERIES_KEYS)
        .agg(
            F.flatten(F.sort_array(F.collect_list(F.struct("bin", "sums"))).sums).alias(
                "histogram"
            )
        )
        .withColumn("fit", F.pandas_udf(_fit_histograms, FIT_SCHEMA)("histogram"))
        .select(*SERIES_KEYS, "fit.*")
        .join(moments, SERIES_KEYS)
    )
    gains = (
        standardize_values(fits)
        .groupBy(*SERIES_KEYS)
        .agg((F.sum(n_rows * _log_likelihood_ratio(z)) / F.sum(n_rows)).alias("gain"))
    )

    def to_original_units(component: str) -> list[Column]:
        z_mean = F.col(f"{component}_centre")
        z_stddev = F.col(f"{component}_width")
        return [
            (mean + stddev * z_mean).alias(f"{component}_mean"),
            (stddev * z_stddev).alias(f"{component}_stddev"),
        ]

    return fits.join(gains, SERIES_KEYS).select(
        *moments.columns,
        "low_weight",
        *to_original_units("low"),
        *to_original_units("high"),
        "gain",
    )


def _log_likelihood_ratio(z: Column) -> Column:
    def log_density(component: str, weight: Column) -> Column:
        stddev = F.col(f"{component}_width")
        return (
            F.log(weight / stddev)
            - ((z - F.col(f"{component}_centre")) / stddev) ** 2 / 2
        )

    low = log_density("low", F.col("low_weight"))
    high = log_density("high", 1 - F.col("low_weight"))
    return (
        F.greatest(low, high)
        + F.zeroifnull(F.log1p(F.exp(-F.abs(low - high))))
        + z * z / 2
    )


def _fit_histograms(histograms: pd.Series) -> pd.DataFrame:
    return pd.DataFrame(
        [_fit_bins(histogram.reshape(-1, 3)) for histogram in histograms]
    )


def _fit_bins(bins: np.ndarray) -> list[float]:
    """Run EM from several initializations at once and return the fit with the highest likelihood.

    Each bin holds a count, a sum and a sum of squares. Array axes are (initialization, component, bin).
    """
    normalized_sums = bins / bins[:, 0].sum()
    bin_weights = normalized_sums[:, 0]
    bin_moments = normalized_sums.T / bin_weights
    z = bin_moments[1]
    # Initializations: single Gaussian, split at the mean, centre vs. tails, and modal bin vs. the rest.
    initial_assignments = np.array(
        [
            np.full(len(z), 0.5),
            z <= 0,
            np.abs(z) <= 2,
            bin_weights == bin_weights.max(),
        ],
        float,
    )
    responsibilities = np.stack(
        [initial_assignments, 1 - initial_assignments], axis=1
    ).clip(1e-100, 1)
    log_likelihood = np.full(len(initial_assignments), -np.inf)
    improvement = np.inf
    while improvement >= CONVERGENCE_TOLERANCE:
        weight, weighted_sum, weighted_sum_sq = np.moveaxis(
            responsibilities @ normalized_sums, -1, 0
        )
        mean = weighted_sum / weight
        variance = np.maximum(
            weighted_sum_sq / weight - mean**2, MIN_COMPONENT_WIDTH**2
        )
        constant = np.log(weight) - np.log(variance) / 2 - mean**2 / (2 * variance)
        log_density = (
            np.stack([constant, mean / variance, -1 / (2 * variance)], axis=-1)
            @ bin_moments
        )
        log_mixture = np.logaddexp(log_density[:, 0], log_density[:, 1])
        responsibilities = np.exp(log_density - log_mixture[:, None]).clip(1e-100, 1)
        log_likelihood, prev_log_likelihood = log_mixture @ bin_weights, log_likelihood
        improvement = (log_likelihood - prev_log_likelihood).max()
    best = log_likelihood.argmax()
    low, high = mean[best].argsort()
    stddev = np.sqrt(variance[best])
    return [
        min(weight[best, low], 1.0),
        mean[best, low],
        stddev[low],
        mean[best, high],
        stddev[high],
    ]
