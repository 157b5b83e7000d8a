"""Data quality checks on current readings: QC flags, outages, stuck values and outliers."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from swellmark.functions.statistics import most_frequent
from swellmark.functions.times import DAY, HOUR, floor_to_interval
from swellmark.functions.values import INTEGER_FILL, unwrap_bytes
from swellmark.operators.ordered import with_lag
from swellmark.operators.readings import (
    QC_GOOD,
    QC_NOT_REPORTED,
    READING_KEYS,
    SERIES_KEYS,
    SERIES_MONTH_KEYS,
    format_year_month,
)

OUTAGE_SECONDS = 2 * HOUR
MIN_STUCK_READINGS = 6
OUTLIER_SIGMAS = 4.0
MIN_OUTLIER_HISTORY = 6


def summarize_flags(readings: DataFrame) -> DataFrame:
    """Count readings by flag category per series and month, including flags that contradict the value."""
    qc = F.col("qc")
    is_valid = F.col("value").isNotNull()
    conditions = {
        "n_readings": F.lit(True),
        "n_good": qc == QC_GOOD,
        "n_flagged": qc > QC_GOOD,
        "n_unreported": qc == QC_NOT_REPORTED,
        "n_unknown": qc.isNull() | ((qc < QC_GOOD) & (qc != QC_NOT_REPORTED)),
        "n_released": F.col("release_flag") == 1,
        "n_contradictory": F.when(is_valid, qc == QC_NOT_REPORTED).otherwise(
            qc == QC_GOOD
        ),
    }
    top_detail = unwrap_bytes(most_frequent(F.col("detail"), F.col("n_flagged")))
    return format_year_month(
        readings.groupBy(
            *SERIES_MONTH_KEYS,
            F.when(conditions["n_flagged"], F.col("detail_qc")).alias("detail"),
        )
        .agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            ]
        )
        .groupBy(*SERIES_MONTH_KEYS)
        .agg(
            *[F.sum(name).alias(name) for name in conditions],
            top_detail.alias("top_detail"),
        )
    )


def count_transitions(readings: DataFrame) -> DataFrame:
    """Compute ``qc`` flag transition counts and probabilities per field, across all stations."""
    flags = readings.select(
        *READING_KEYS,
        floor_to_interval(F.col("ts"), DAY).alias("day"),
        F.coalesce("qc", F.lit(INTEGER_FILL)).alias("to_qc"),
    )
    n_outgoing = F.sum("n_transitions").over(
        Window.partitionBy("field_name", "from_qc")
    )
    return (
        with_lag(flags, SERIES_KEYS, "day", "ts", "to_qc")
        .filter(F.col("previous").isNotNull())
        .groupBy("field_name", F.col("previous").alias("from_qc"), "to_qc")
        .agg(
            F.count("*").alias("n_transitions"),
            F.count_distinct("station").alias("n_stations"),
        )
        .withColumn("probability", F.col("n_transitions") / n_outgoing)
    )


def find_outages(
    readings: DataFrame, threshold_seconds: int = OUTAGE_SECONDS
) -> DataFrame:
    """Find gaps longer than ``threshold_seconds`` between consecutive valid readings, and flag station-wide ones.

    No such gap fits inside a time bucket of ``threshold_seconds``, so each series is pre-aggregated by bucket.
    """
    ts = F.col("ts")
    is_valid = F.col("value").isNotNull()
    buckets = readings.groupBy(
        *SERIES_KEYS, floor_to_interval(ts, threshold_seconds).alias("slot")
    ).agg(
        F.min(ts).alias("first_ts"),
        F.max(ts).alias("last_ts"),
        F.min(F.when(is_valid, ts)).alias("first_valid"),
        F.max(F.when(is_valid, ts)).alias("last_valid"),
    )
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("slot")
    invalid_by_bucket = readings.filter(~is_valid).groupBy(
        *SERIES_KEYS, floor_to_interval(ts, threshold_seconds).alias("slot")
    )
    invalid_timestamps = F.coalesce("invalid", F.array())

    def count_invalid_before(ts_column: str) -> Column:
        n_later_in_bucket = F.size(
            F.filter(
                invalid_timestamps, lambda invalid_ts: invalid_ts > F.col(ts_column)
            )
        )
        return F.col("n_invalid_so_far") - n_later_in_bucket

    outages = (
        buckets.join(
            invalid_by_bucket.agg(F.collect_list(ts).alias("invalid")),
            [*SERIES_KEYS, "slot"],
            "left",
        )
        .withColumn(
            "n_invalid_so_far", F.sum(F.size(invalid_timestamps)).over(series_window)
        )
        .filter(F.col("first_valid").isNotNull())
        .select(
            *SERIES_KEYS,
            F.lag("last_valid").over(series_window).alias("last_valid_ts"),
            F.col("first_valid").alias("next_valid_ts"),
            (F.col("first_valid") - F.lag("last_valid").over(series_window)).alias(
                "gap_seconds"
            ),
            (
                count_invalid_before("first_valid")
                - F.lag(count_invalid_before("last_valid")).over(series_window)
            ).alias("n_invalid"),
        )
        .filter(F.col("gap_seconds") > threshold_seconds)
    )
    # An outage is station-wide if and only if its endpoints are consecutive timestamps for the station.
    station_gaps = (
        buckets.groupBy("station", "slot")
        .agg(
            F.min("first_ts").alias("next_valid_ts"), F.max("last_ts").alias("last_ts")
        )
        .withColumn(
            "last_valid_ts",
            F.lag("last_ts").over(Window.partitionBy("station").orderBy("slot")),
        )
        .filter(F.col("next_valid_ts") - F.col("last_valid_ts") > threshold_seconds)
    )
    return outages.join(
        station_gaps, ["station", "last_valid_ts", "next_valid_ts"], "left"
    ).select(*outages.columns, F.col("slot").isNotNull().alias("station_silent"))


def find_stuck_runs(
    readings: DataFrame, min_readings: int = MIN_STUCK_READINGS
) -> DataFrame:
    """Find runs of at least ``min_readings`` consecutive readings with the same valid value.

    Runs are detected per day; only the first and last run of each day can continue across midnight.
    """
    segments = readings.select(
        *SERIES_KEYS,
        floor_to_interval(F.col("ts"), DAY).alias("day"),
        F.col("ts").alias("first_ts"),
        F.col("ts").alias("last_ts"),
        F.lit(1).alias("n_readings"),
        F.col("value").alias("stuck_value"),
        F.when(F.col("qc") > QC_GOOD, 1).otherwise(0).alias("n_flagged"),
    )
    is_stuck = F.col("stuck_value").isNotNull() & (F.col("n_readings") >= min_readings)
    run_no = F.col("run_no")
    is_interior_run = (run_no > 1) & (
        run_no < F.max(run_no).over(Window.partitionBy(*SERIES_KEYS, "day"))
    )
    # Runs at day boundaries share one window partition per series (null lane) so they can be merged.
    # Interior runs are already complete, so each gets its own partition and passes through unchanged.
    candidates = (
        _merge_runs(segments, "day", may_continue=F.lit(True))
        .withColumn("lane", F.when(is_interior_run, F.col("first_ts")))
        .filter(F.col("lane").isNull() | is_stuck)
    )
    return (
        _merge_runs(candidates, "lane", may_continue=run_no == 1)
        .filter(is_stuck)
        .drop("lane", "run_no")
    )


def find_outliers(
    values: DataFrame,
    sigmas: float = OUTLIER_SIGMAS,
    min_history: int = MIN_OUTLIER_HISTORY,
) -> DataFrame:
    """Find readings more than ``sigmas`` standard deviations from their trailing 24-hour mean."""
    z_score = F.try_divide(F.col("value") - F.col("history_mean"), "history_stddev")
    return (
        with_trailing_24h_stats(values.select(*READING_KEYS, "value", "qc"))
        .withColumn("z_score", z_score)
        .filter((F.col("n_history") >= min_history) & (F.abs("z_score") > sigmas))
        .withColumnRenamed("value", "raw_value")
    )


def with_trailing_24h_stats(values: DataFrame) -> DataFrame:
    """Add ``n_history``, ``history_mean`` and ``history_stddev`` over the 24 hours before each reading.

    Spark recomputes a sliding window frame for every row, which is quadratic for a station that
    reports every second. Instead, the 24 hours are split into two expanding frames, the end of the
    previous day and the start of the current day, and their moments are pooled.
    """
    day_window = Window.partitionBy("day", *SERIES_KEYS)
    time_of_day = F.col("time_of_day")
    is_current_day = F.col("days_back") == 0
    moments = {
        "today": _window_moments(
            is_current_day,
            day_window.orderBy(time_of_day).rangeBetween(Window.unboundedPreceding, -1),
        ),
        "yesterday": _window_moments(
            ~is_current_day, day_window.orderBy(time_of_day.desc())
        ),
    }
    today = F.col("today")
    yesterday = F.col("yesterday")
    n = today.n + yesterday.n
    mean_delta = today.mean - yesterday.mean
    sum_of_squares = (
        today.squares
        + yesterday.squares
        + F.try_divide(mean_delta**2 * today.n * yesterday.n, n)
    )
    has_variance = F.least(today.low, yesterday.low) < F.greatest(
        today.high, yesterday.high
    )
    return (
        values.withColumn("days_back", F.explode(F.lit([0, 1])))
        .withColumns(
            {
                "day": F.floor(F.col("ts") / DAY) + F.col("days_back"),
                "time_of_day": F.pmod("ts", F.lit(DAY)),
            }
        )
        .withColumns(moments)
        .filter(is_current_day)
        .select(
            *values.columns,
            n.alias("n_history"),
            F.try_divide(today.n * today.mean + yesterday.n * yesterday.mean, n).alias(
                "history_mean"
            ),
            F.when(has_variance, F.sqrt(F.try_divide(sum_of_squares, n - 1)))
            .otherwise(0.0)
            .alias("history_stddev"),
        )
    )


def _window_moments(condition: Column, window: WindowSpec) -> Column:
    value = F.when(condition, F.col("value"))
    n = F.count(value).over(window)
    return F.struct(
        n.alias("n"),
        F.zeroifnull(F.avg(value).over(window)).alias("mean"),
        F.zeroifnull(n * F.var_pop(value).over(window)).alias("squares"),
        F.min(value).over(window).alias("low"),
        F.max(value).over(window).alias("high"),
    )


def _merge_runs(
    segments: DataFrame, partition_column: str, may_continue: Column
) -> DataFrame:
    """Merge consecutive equal-valued segments in each partition where ``may_continue``; ``run_no`` starts at 1."""
    window = Window.partitionBy(partition_column, *SERIES_KEYS).orderBy("first_ts")
    continues_run = may_continue & (
        F.col("stuck_value") == F.lag("stuck_value").over(window)
    )
    return (
        segments.withColumn("starts_run", F.when(continues_run, 0).otherwise(1))
        .withColumn("run_no", F.sum("starts_run").over(window))
        .groupBy(*SERIES_KEYS, partition_column, "run_no")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("n_readings").alias("n_readings"),
            F.min("stuck_value").alias("stuck_value"),
            F.sum("n_flagged").alias("n_flagged"),
        )
    )
