"""Batch jobs on the long-format readings table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swellmark.operators import (
    export,
    quality,
    reading_profiles,
    sensors,
    series,
    sketches,
)
from swellmark.operators.correlation import correlate_fields
from swellmark.operators.partitioning import tasks_for_rows
from swellmark.operators.readings import (
    current_readings,
    compute_hourly_means,
    valid_readings,
)
from swellmark.sources.reading_store import ReadingStore
from swellmark.sources.tables import read_table
from swellmark.sources.text_files import write_lines
from swellmark.workspace import materialize, resolve_output_dir

INITIAL_LOAD_END = datetime(2021, 1, 1)


def upsert_readings(
    spark: SparkSession,
    data_dir: str,
    *,
    output_root: str | None = None,
    first_load_end: datetime = INITIAL_LOAD_END
) -> DataFrame:
    """Load rows received before ``first_load_end`` (UTC) into ``current_readings``, then upsert the rest."""
    store = ReadingStore(resolve_output_dir(spark, output_root))
    deliveries = _read_deliveries(spark, data_dir)
    is_initial_load = F.col("received_at") < F.lit(first_load_end.isoformat()).cast(
        "timestamp_ntz"
    )
    store.merge(deliveries.filter(is_initial_load))
    store.merge(deliveries.filter(~is_initial_load))
    return store.read()


def export_station_months(
    spark: SparkSession, data_dir: str, *, output_root: str | None = None
) -> DataFrame:
    """Write the current readings as one wide CSV file per station and month, and return the exported rows."""
    wide_df = materialize(
        export.pivot_readings(
            _load_current_readings(spark, data_dir), _task_count(spark, data_dir)
        )
    )
    write_lines(
        export.to_csv_lines(wide_df),
        resolve_output_dir(spark, output_root),
        n_tasks=_task_count(spark, data_dir),
    )
    return wide_df.drop("columns")


def profile_station_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every field per station and month directly from the readings."""
    return reading_profiles.compute_monthly_profiles(
        _load_current_readings(spark, data_dir)
    )


def fleet_profile_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each quantity across all stations and sensors, with monthly, yearly and overall rollups."""
    return reading_profiles.compute_fleet_profiles(_read_deliveries(spark, data_dir))


def sigma_clipped_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sigma-clipped monthly means and standard deviations, robust to spikes and undeclared fill values."""
    return reading_profiles.compute_sigma_clipped_stats(
        _load_valid_readings(spark, data_dir), n_tasks=_task_count(spark, data_dir)
    )


def normal_fit_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each month's Kolmogorov-Smirnov distance to the normal distribution used for synthesis."""
    return reading_profiles.compute_ks_distance_to_normal(
        _load_valid_readings(spark, data_dir)
    )


def month_to_month_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month distribution drift for each series."""
    return reading_profiles.compute_monthly_drift(_load_valid_readings(spark, data_dir))


def resample_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample readings to every frequency that synthesis supports, for comparison with synthetic data."""
    buckets_per_hour = sum(1 / hours for hours in series.FREQUENCIES)
    return series.resample(
        _load_valid_readings(spark, data_dir),
        n_tasks=_task_count(spark, data_dir, buckets_per_hour),
    )


def regular_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate every series onto a regular hourly grid."""
    return series.interpolate_missing_hours(_load_hourly_means(spark, data_dir))


def autocorrelation_by_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation of each series at lags of 1 to 24 hours."""
    return series.compute_autocorrelations(_load_hourly_means(spark, data_dir))


def field_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise field correlations per station, to show the dependencies that independent sampling loses."""
    return correlate_fields(_load_hourly_means(spark, data_dir))


def daily_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' typical value and spread by calendar month and hour of day."""
    return series.compute_hour_of_day_profile(_load_valid_readings(spark, data_dir))


def cycle_amplitudes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute semidiurnal, tidal, daily and weekly Fourier amplitudes over each full series."""
    return series.compute_fourier_amplitudes(_load_valid_readings(spark, data_dir))


def quality_flag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise quality flags per series and month, and count those inconsistent with the value."""
    return quality.summarize_flags(_load_current_readings(spark, data_dir))


def flag_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between consecutive quality flags, to show whether faults occur in runs."""
    return quality.count_transitions(_load_current_readings(spark, data_dir))


def sensor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals with no valid value, distinguishing sensor faults from station-wide outages."""
    return quality.find_outages(_load_current_readings(spark, data_dir))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive identical values for each sensor."""
    return quality.find_stuck_runs(_load_current_readings(spark, data_dir))


def rolling_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that pass the fill-value checks but are outliers against the sensor's trailing one-day window."""
    return quality.find_outliers(_load_valid_readings(spark, data_dir))


def twin_sensor_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each backup sensor with the station's primary sensor for the same quantity."""
    return sensors.compute_backup_agreement(_load_valid_readings(spark, data_dir))


def best_sensor_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate a station's redundant sensors into one series per quantity."""
    return sensors.select_best_sensor(_load_valid_readings(spark, data_dir))


def align_waves_with_wind(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each wave reading to the latest wind reading, since wave sensors sample on their own schedule."""
    return sensors.asof_join_waves_with_wind(_load_valid_readings(spark, data_dir))


def approx_field_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quantiles of every field per month across all stations."""
    return sketches.estimate_quantiles(_load_valid_readings(spark, data_dir))


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each field's cardinality, to distinguish categorical fields from continuous ones."""
    return sketches.estimate_distinct(_read_deliveries(spark, data_dir))


def frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each field's most frequent raw values, to detect undeclared fill values."""
    return sketches.find_heavy_hitters(_read_deliveries(spark, data_dir))


def _read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "readings")


def _task_count(spark: SparkSession, data_dir: str, growth_factor: float = 1) -> int:
    return tasks_for_rows(_read_deliveries(spark, data_dir), growth_factor)


def _load_current_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_readings(_read_deliveries(spark, data_dir))


def _load_valid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_readings(_read_deliveries(spark, data_dir))


def _load_hourly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_hourly_means(_load_valid_readings(spark, data_dir))
