"""Fit a first-order autoregressive model, AR(1), to each hourly series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swellmark.functions.statistics import ROUNDING_TOLERANCE, span
from swellmark.functions.times import HOUR
from swellmark.operators.readings import SERIES_KEYS

MIN_PAIRS = 3


def lag_hours(
    column: str, hours: int = 1, within: Sequence[str] = tuple(SERIES_KEYS)
) -> Column:
    """Lag ``column`` by ``hours`` in an hourly series, returning null if any hour in that interval is missing."""
    window = Window.partitionBy(*within).orderBy("hour_ts")
    is_contiguous = (
        F.col("hour_ts") - F.lag("hour_ts", hours).over(window) == hours * HOUR
    )
    return F.when(is_contiguous, F.lag(column, hours).over(window))


def fit_persistence(hourly: DataFrame) -> DataFrame:
    """Fit AR(1) by least squares and return each series' slope, intercept and residual standard deviation."""
    x = F.col("previous")
    y = F.col("value")
    series_window = Window.partitionBy(*SERIES_KEYS)
    residual = y - F.col("intercept") - F.col("slope") * x
    return (
        hourly.withColumn("previous", lag_hours("value"))
        .filter(x.isNotNull())
        .withColumn(
            "slope",
            F.try_divide(
                F.covar_pop(x, y).over(series_window), F.var_pop(x).over(series_window)
            ),
        )
        .withColumn("intercept", F.avg(y - F.col("slope") * x).over(series_window))
        .groupBy(*SERIES_KEYS)
        .agg(
            F.count("*").alias("n_pairs"),
            F.min("slope").alias("slope"),
            F.min("intercept").alias("intercept"),
            F.sqrt(F.try_divide(F.sum(residual**2), F.count("*") - 2)).alias(
                "residual_stddev"
            ),
            span(x).alias("span"),
        )
        .filter((F.col("n_pairs") >= MIN_PAIRS) & (F.col("span") > ROUNDING_TOLERANCE))
        .drop("span")
    )
