"""Detect faulty readings with a classifier trained on historical quality flags."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swellmark.operators.partitioning import spread
from swellmark.operators.readings import QC_GOOD, READING_KEYS, SERIES_MONTH_KEYS
from swellmark.workspace import materialize

FEATURES = ["spike", "wide_spike", "repeats", "stuck"]
# Jumps are measured in multiples of the typical step, clipped to [1, MAX_JUMP] and log-scaled.
MAX_JUMP = 50.0


def score_faults(
    values: DataFrame, train_cutoff_ts: int, n_tasks: int | None = None
) -> DataFrame:
    """Train on flags before ``train_cutoff_ts`` and predict each remaining reading's probability of being flagged.

    Features are dimensionless and derived only from the values, so one logistic regression covers all fields.
    """
    samples = materialize(
        _with_features(spread(values, SERIES_MONTH_KEYS, n_tasks))
        .filter(F.col("qc") >= QC_GOOD)
        .select(*READING_KEYS, (F.col("qc") > QC_GOOD).alias("flagged"), *FEATURES)
    )
    is_train = F.col("ts") < train_cutoff_ts
    return samples.filter(~is_train).select(
        *READING_KEYS, "flagged", _fit(samples.filter(is_train)).alias("score")
    )


def _with_features(values: DataFrame) -> DataFrame:
    month_window = Window.partitionBy(*SERIES_MONTH_KEYS)
    offsets = {"before": 1, "after": -1, "two_before": 2, "two_after": -2}
    abs_diffs = {
        name: F.abs(
            F.col("value") - F.lag("value", offset).over(month_window.orderBy("ts"))
        )
        for name, offset in offsets.items()
    }

    def spike_score(lag_diff_col: str, lead_diff_col: str) -> Column:
        ratio = F.zeroifnull(
            F.try_divide(F.least(lag_diff_col, lead_diff_col), "usual_step")
        )
        return F.log(F.least(F.greatest(ratio, F.lit(1.0)), F.lit(MAX_JUMP))) ** 2

    n_repeats = sum(F.when(F.col(name) == 0, 1.0).otherwise(0.0) for name in abs_diffs)
    return (
        values.withColumns(abs_diffs)
        .withColumns(
            {
                # Average the square roots so that spikes do not dominate the scale estimate.
                "usual_step": F.avg(F.sqrt("before")).over(month_window) ** 2,
                "change_rate": F.zeroifnull(
                    F.avg(F.signum("before")).over(month_window)
                ),
                "repeats": n_repeats,
            }
        )
        .withColumns(
            {
                "spike": spike_score("before", "after"),
                "wide_spike": spike_score("two_before", "two_after"),
                "stuck": F.col("repeats") ** 2 * F.col("change_rate"),
            }
        )
    )


def _fit(samples: DataFrame) -> Column:
    """Fit a logistic regression and return its probability expression, or 0.5 if either class is missing."""
    # Bin the features and weight each bin by its row count, to keep iterations cheap without dropping samples.
    binned_features = [(F.rint(F.col(name) * 4) / 4).alias(name) for name in FEATURES]
    bin_counts = materialize(
        samples.groupBy(
            F.col("flagged").cast("double").alias("label"), *binned_features
        ).count()
    )
    if bin_counts.select(F.min("label") < F.max("label")).first()[0] is not True:
        return F.lit(0.5)
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        bin_counts
    )
    model = LogisticRegression(weightCol="count", regParam=1e-4, tol=1e-5).fit(vectors)
    logit = sum(
        (
            F.col(name) * float(weight)
            for name, weight in zip(FEATURES, model.coefficients)
        ),
        model.intercept,
    )
    return 1 / (1 + F.exp(-logit))
