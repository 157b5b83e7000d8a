"""Exact statistics and distribution tests on the values of current readings."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swellmark.functions.fields import quantity_of
from swellmark.functions.statistics import normal_cdf, pearson
from swellmark.functions.times import explode_periods, month_label, truncate_to_month
from swellmark.operators.frequencies import describe_counts
from swellmark.operators.partitioning import spread
from swellmark.operators.readings import (
    SERIES_KEYS,
    SERIES_MONTH_KEYS,
    current_readings,
    format_year_month,
)
from swellmark.workspace import materialize

CLIP_SIGMAS = 3.0
CLIP_PASSES = 10
CLIPPED_SCHEMA = """
    n_values bigint, n_left bigint, n_rounds int, mean double, stddev double, min_value double, max_value double"""


def compute_monthly_profiles(readings: DataFrame) -> DataFrame:
    """Profile each series by month. Lag-1 autocorrelation excludes pairs that contain an invalid reading."""
    month_window = Window.partitionBy(*SERIES_MONTH_KEYS)
    keys = [*SERIES_MONTH_KEYS, "autocorr"]
    lagged = readings.withColumn(
        "previous", F.lag("value").over(month_window.orderBy("ts"))
    )
    with_autocorr = lagged.withColumn(
        "autocorr", pearson(F.col("value"), F.col("previous"), window=month_window)
    )
    profiles = describe_counts(
        count_value_frequencies(with_autocorr, keys),
        keys,
        *_count_aggregates(),
        sort_limit=None,
    )
    return format_year_month(
        profiles.select(*SERIES_MONTH_KEYS, *_statistic_columns(), "autocorr")
    )


def compute_fleet_profiles(deliveries: DataFrame) -> DataFrame:
    """Profile each quantity across all stations and sensors: per month, per year and overall."""
    keys = ["quantity", "period"]

    def explode_by_period(df: DataFrame) -> DataFrame:
        with_quantity = df.withColumn("quantity", quantity_of(F.col("field_name")))
        return with_quantity.withColumn(
            "period", explode_periods(month_label(F.col("month")))
        )

    # Pre-aggregate by month so that only the counts are replicated for the longer periods.
    monthly_counts = count_value_frequencies(
        current_readings(deliveries), ["field_name", "month"]
    )
    counts = materialize(
        explode_by_period(monthly_counts)
        .groupBy(*keys, "num_value")
        .agg(F.sum("n_rows").alias("n_rows"))
    )
    series_months = deliveries.select(
        *SERIES_KEYS, truncate_to_month(F.col("ts")).alias("month")
    ).distinct()
    station_counts = (
        explode_by_period(series_months)
        .groupBy(*keys)
        .agg(F.count_distinct("station").alias("n_stations"))
    )
    return (
        describe_counts(counts, keys, *_count_aggregates())
        .join(station_counts, keys)
        .select(*keys, "n_stations", *_statistic_columns())
    )


def compute_series_medians(values: DataFrame) -> DataFrame:
    """Compute the exact ``median`` and ``low_median`` over the full history of each series."""
    return describe_counts(
        materialize(count_value_frequencies(values, SERIES_KEYS)), SERIES_KEYS
    ).select(*SERIES_KEYS, "median", "low_median")


def compute_ks_distance_to_normal(values: DataFrame) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance to a fitted normal distribution, per series and month."""
    cumulative_window = Window.partitionBy(*SERIES_MONTH_KEYS).orderBy("num_value")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    value = F.col("num_value")
    n_rows = F.col("n_rows")
    n_values = F.col("n_values")
    deviation = value - F.col("mean")
    expected_cdf = F.col("expected")
    cumulative_count = F.col("at_or_below")
    cdf_steps = (
        count_value_frequencies(
            values.repartition(*SERIES_MONTH_KEYS), SERIES_MONTH_KEYS
        )
        .withColumns(
            {
                "n_values": F.sum(n_rows).over(full_window),
                "mean": F.sum(n_rows * value).over(full_window)
                / F.sum(n_rows).over(full_window),
                "at_or_below": F.sum(n_rows).over(cumulative_window),
            }
        )
        .where(n_rows < n_values)
        .withColumn(
            "stddev",
            F.sqrt(F.sum(n_rows * deviation**2).over(full_window) / (n_values - 1)),
        )
        .withColumn("z", F.try_divide(deviation, "stddev"))
        .withColumn("expected", normal_cdf(F.col("z")))
    )
    distance = F.greatest(
        cumulative_count / n_values - expected_cdf,
        expected_cdf - (cumulative_count - n_rows) / n_values,
    )
    monthly_groups = cdf_steps.groupBy(*SERIES_MONTH_KEYS, "n_values", "mean", "stddev")
    return format_year_month(monthly_groups.agg(F.max(distance).alias("ks_distance")))


def compute_monthly_drift(values: DataFrame) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance to the previous calendar month, per series and month."""
    cumulative_window = Window.partitionBy(*SERIES_MONTH_KEYS).orderBy("num_value")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    current_count, previous_count = (
        F.when(F.col("months_back") == offset, F.col("n_rows")).otherwise(0)
        for offset in (0, 1)
    )

    def empirical_cdf(count: Column) -> Column:
        return F.try_divide(
            F.sum(count).over(cumulative_window), F.sum(count).over(full_window)
        )

    def weighted_mean(count: Column) -> Column:
        return F.try_divide(F.sum(count * F.col("num_value")), F.sum(count))

    return format_year_month(
        count_value_frequencies(values, SERIES_MONTH_KEYS)
        .withColumn("months_back", F.explode(F.lit([0, 1])))
        .withColumn("month", F.add_months("month", "months_back"))
        .withColumn(
            "distance",
            F.abs(empirical_cdf(current_count) - empirical_cdf(previous_count)),
        )
        .groupBy(*SERIES_MONTH_KEYS)
        .agg(
            F.sum(current_count).alias("n_values"),
            F.sum(previous_count).alias("n_previous"),
            weighted_mean(current_count).alias("mean"),
            weighted_mean(previous_count).alias("previous_mean"),
            F.max("distance").alias("ks_distance"),
        )
        .where(F.col("ks_distance").isNotNull())
    )


def compute_sigma_clipped_stats(
    values: DataFrame,
    sigmas: float = CLIP_SIGMAS,
    max_passes: int = CLIP_PASSES,
    n_tasks: int | None = None,
) -> DataFrame:
    """Compute statistics per series and month after iteratively dropping values beyond ``sigmas`` standard deviations.

    A pandas UDF lets each month stop as soon as a pass drops nothing, which chained Spark stages could not do.
    """

    @F.pandas_udf(CLIPPED_SCHEMA)
    def sigma_clip_udf(batch: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [_sigma_clip(month_values, sigmas, max_passes) for month_values in batch]
        )

    monthly_values = (
        spread(values, SERIES_MONTH_KEYS, n_tasks)
        .groupBy(*SERIES_MONTH_KEYS)
        .agg(F.collect_list("value").alias("values"))
    )
    return format_year_month(
        monthly_values.withColumn("clipped", sigma_clip_udf("values")).select(
            *SERIES_MONTH_KEYS, "clipped.*"
        )
    )


def count_value_frequencies(readings: DataFrame, keys: list[str]) -> DataFrame:
    """Build a frequency table of ``value`` for each group."""
    return readings.groupBy(*keys, F.col("value").alias("num_value")).agg(
        F.count("*").alias("n_rows")
    )


def _sigma_clip(values: np.ndarray, sigmas: float, max_passes: int) -> tuple:
    inliers, n_passes = np.sort(values), 0
    while n_passes < max_passes and inliers[0] < inliers[-1]:
        within_bounds = np.abs(inliers - inliers.mean()) <= sigmas * inliers.std(ddof=1)
        if within_bounds.all():
            break
        inliers = inliers[within_bounds]
        n_passes = n_passes + 1
    stddev = (inliers - inliers[0]).std(ddof=1) if len(inliers) > 1 else None
    return (
        len(values),
        len(inliers),
        n_passes,
        inliers.mean(),
        stddev,
        inliers[0],
        inliers[-1],
    )


def _count_aggregates() -> list[Column]:
    return [
        F.sum("n_rows").alias("num_values"),
        F.sum(F.when(F.col("num_value").isNull(), F.col("n_rows")).otherwise(0)).alias(
            "num_nulls"
        ),
        F.count("num_value").alias("num_unique"),
    ]


def _statistic_columns() -> list[Column | str]:
    min_value, max_value, mode_value = (
        F.col(f"{name}_num").alias(f"{name}_value") for name in ("min", "max", "mode")
    )
    return [
        "num_values",
        "num_nulls",
        "num_unique",
        min_value,
        max_value,
        "mean",
        "stddev",
        "median",
        mode_value,
    ]
