"""Time series analysis of valid readings: resampling, interpolation, periodicity and autocorrelation."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swellmark.functions.fields import is_direction
from swellmark.functions.geometry import vector_to_direction
from swellmark.functions.statistics import ROUNDING_TOLERANCE, pearson, span
from swellmark.functions.times import HOUR, floor_to_interval, hour_of_day, utc_date
from swellmark.operators.partitioning import spread
from swellmark.operators.readings import SERIES_KEYS, SERIES_DAY_KEYS, with_day

# Sampling intervals supported by synthesis, in hours.
FREQUENCIES = (1, 2, 4, 6, 8, 12, 24)
# Half a day, the principal lunar tide, a day and a week, in seconds.
CYCLE_PERIODS = (43_200, 44_712, 86_400, 604_800)
MAX_LAG_HOURS = 24


def resample(
    values: DataFrame,
    frequencies: Sequence[int] = FREQUENCIES,
    n_tasks: int | None = None,
) -> DataFrame:
    """Aggregate each series into time buckets at each frequency. Directions are averaged as unit vectors.

    Buckets are rolled up from hourly aggregates within the partition holding each series and day. Input from
    ``current_readings(by_day=True)`` keeps its partitioning; other input is repartitioned across ``n_tasks`` tasks.
    """
    if any(hours < 1 or 24 % hours for hours in frequencies):
        raise ValueError("Every frequency must divide the day into whole buckets.")
    partitioned = (
        values
        if "day" in values.columns
        else spread(with_day(values), SERIES_DAY_KEYS, n_tasks)
    )
    is_circular = is_direction(F.col("field_name"))
    angle = F.when(is_circular, F.radians("value"))
    hourly = partitioned.groupBy(
        *SERIES_DAY_KEYS, floor_to_interval(F.col("ts"), HOUR).alias("hour_ts")
    ).agg(
        F.count("*").alias("n_values"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.sum("value").alias("total"),
        F.sum(F.sin(angle)).alias("east"),
        F.sum(F.cos(angle)).alias("north"),
    )
    buckets = hourly.withColumn(
        "freq_hours", F.explode(F.lit(list(frequencies)))
    ).withColumn(
        "bucket_ts", floor_to_interval(F.col("hour_ts"), F.col("freq_hours") * HOUR)
    )
    if list(frequencies) != [1]:
        buckets = buckets.groupBy(*SERIES_DAY_KEYS, "freq_hours", "bucket_ts").agg(
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            *[
                F.sum(name).alias(name)
                for name in ("n_values", "total", "east", "north")
            ],
        )
    n = F.col("n_values")
    mean = F.when(
        is_circular, vector_to_direction(F.col("east") / n, F.col("north") / n)
    ).otherwise(F.col("total") / n)
    return buckets.select(
        *SERIES_KEYS,
        "freq_hours",
        "bucket_ts",
        n,
        "min_value",
        "max_value",
        mean.alias("mean"),
    )


def interpolate_missing_hours(hourly: DataFrame) -> DataFrame:
    """Fill missing hours between each series' first and last hour by linear interpolation."""
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("hour_ts")
    start_ts = F.col("hour_ts")
    value = F.col("value")
    grid_ts = F.col("grid_ts")
    slope = (F.col("next_value") - value) / (F.col("next_ts") - start_ts)
    return (
        hourly.withColumns(
            {
                "next_ts": F.coalesce(
                    F.lead(start_ts).over(series_window), start_ts + HOUR
                ),
                "next_value": F.coalesce(F.lead(value).over(series_window), value),
            }
        )
        .withColumn(
            "grid_ts",
            F.explode(F.sequence(start_ts, F.col("next_ts") - HOUR, F.lit(HOUR))),
        )
        .select(
            *SERIES_KEYS,
            grid_ts.alias("hour_ts"),
            F.when(grid_ts == start_ts, F.col("n_values"))
            .otherwise(0)
            .alias("n_values"),
            (value + slope * (grid_ts - start_ts)).alias("hour_value"),
        )
    )


def compute_autocorrelations(
    hourly: DataFrame, max_lag: int = MAX_LAG_HOURS
) -> DataFrame:
    """Compute the autocorrelation of each series at lags of 1 to ``max_lag`` hours."""
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("hour_ts")
    # Hours may be missing, so a lag of k hours is an offset of at most k rows.
    lagged_points = F.array(
        *[
            F.lag("point", offset).over(series_window)
            for offset in range(1, max_lag + 1)
        ]
    )
    return (
        hourly.withColumn("point", F.struct("hour_ts", "value"))
        .withColumn("earlier", lagged_points)
        .select(
            *SERIES_KEYS,
            "hour_ts",
            "value",
            F.inline("earlier").alias("earlier_ts", "earlier_value"),
        )
        .withColumn(
            "lag_hours", ((F.col("hour_ts") - F.col("earlier_ts")) / HOUR).cast("int")
        )
        .filter(F.col("lag_hours") <= max_lag)
        .groupBy(*SERIES_KEYS, "lag_hours")
        .agg(
            F.count("*").alias("n_pairs"),
            pearson(F.col("value"), F.col("earlier_value"), ROUNDING_TOLERANCE).alias(
                "autocorr"
            ),
        )
    )


def compute_hour_of_day_profile(values: DataFrame) -> DataFrame:
    """Compute each series' mean and standard deviation by calendar month and hour of day, across all years."""
    date = utc_date(F.col("ts"))
    return values.groupBy(
        *SERIES_KEYS,
        F.month(date).alias("month_of_year"),
        hour_of_day(F.col("ts")).alias("hour_of_day"),
    ).agg(
        F.count("*").alias("n_values"),
        F.count_distinct(date).alias("n_days"),
        F.avg("value").alias("mean"),
        F.stddev("value").alias("stddev"),
    )


def compute_fourier_amplitudes(
    values: DataFrame, periods: Sequence[int] = CYCLE_PERIODS
) -> DataFrame:
    """Compute the Fourier amplitude at each period for every non-constant series, without resampling.

    The Fourier sums are plain aggregates, so a series may have any length and be irregularly sampled.
    """
    value, n = F.col("value"), F.count("*")
    amplitudes = []
    for period in periods:
        phase = F.pmod("ts", F.lit(period)) * (math.tau / period)
        components = [F.covar_pop(value, trig_fn(phase)) for trig_fn in (F.cos, F.sin)]
        amplitudes.append(
            F.struct(
                F.lit(period).alias("period_s"),
                (2 * F.hypot(*components)).alias("amplitude"),
            )
        )
    return (
        values.groupBy(*SERIES_KEYS)
        .agg(
            n.alias("n_values"),
            (span(value) > 0).alias("varies"),
            F.array(*amplitudes).alias("cycles"),
        )
        .filter("varies")
        .select(*SERIES_KEYS, "n_values", F.inline("cycles"))
        .select(*SERIES_KEYS, "period_s", "n_values", "amplitude")
    )
