"""Streaming aggregations. Each micro-batch recomputes the affected groups, so corrections retract earlier values."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swellmark.functions.statistics import clip
from swellmark.functions.times import DAY, HOUR, floor_to_interval, utc_time
from swellmark.operators.readings import (
    QC_GOOD,
    SERIES_KEYS,
    SERIES_MONTH_KEYS,
    STATION_DAY_KEYS,
    current_readings,
)
from swellmark.sources.parquet_table import ParquetTable
from swellmark.sources.tables import SCHEMAS, stream_table
from swellmark.streaming.batches import (
    CALENDAR_SCHEMA,
    DeliveryLog,
    append_deduplicated,
    process_available,
    with_date_partitions,
)
from swellmark.workspace import resolve_output_dir

STATION_MONTH_KEYS = ["station", "month"]
HOUR_SCHEMA = """
    station string, field_name string, hour_ts bigint, n_readings bigint, n_valid bigint,
    min_value double, max_value double, mean double, day string"""
STATISTICS_SCHEMA = """
    num_values bigint, num_nulls bigint, n_good bigint,
    min_value double, max_value double, mean double, stddev double"""
PROFILE_SCHEMA = f"""
    station string, field_name string, year_month string, {STATISTICS_SCHEMA},
    days array<struct<day string, {STATISTICS_SCHEMA}>>, month string"""


def stream_hourly_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    output_root: str | None = None,
    files_per_batch: int | None = None,
    max_delay_seconds: int = DAY,
) -> DataFrame:
    """Maintain hourly statistics per sensor in ``hours`` and route late-arriving rows to ``late_rows``."""
    output_dir = resolve_output_dir(spark, output_root) / "hourly_summary"
    delivery_log = DeliveryLog(output_dir)
    hourly_table = ParquetTable(output_dir / "hours", HOUR_SCHEMA, "day")
    late_rows_table = ParquetTable(
        output_dir / "late_rows", f"{SCHEMAS['readings']}, {CALENDAR_SCHEMA}", "month"
    )
    is_late = F.col("received_at") > utc_time(F.col("ts") + max_delay_seconds)
    hour_ts = floor_to_interval(F.col("ts"), HOUR).alias("hour_ts")

    def upsert_hourly_stats(batch_df: DataFrame, _batch_id: int) -> None:
        append_deduplicated(late_rows_table, batch_df.filter(is_late))
        with delivery_log.record(batch_df.filter(~is_late)) as (
            affected_days_df,
            deliveries_df,
        ):
            count_aggs = [
                F.count("*").alias("n_readings"),
                F.count("value").alias("n_valid"),
            ]
            summary_df = (
                current_readings(deliveries_df)
                .groupBy(*SERIES_KEYS, hour_ts)
                .agg(*count_aggs, *_min_max_mean_aggregates())
            )
            hourly_table.merge(
                with_date_partitions(summary_df, "hour_ts")
                .drop("month")
                .hint("rebalance", "day"),
                STATION_DAY_KEYS,
                affected_days_df,
            )

    process_available(
        stream_table(spark, data_dir, "readings", files_per_batch),
        output_dir,
        upsert_hourly_stats,
    )
    return hourly_table.read().drop("day")


def stream_running_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    output_root: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update each series' monthly profile in ``profiles`` as readings and corrections arrive.

    Each profile row also stores its daily statistics, so a micro-batch rereads only the affected days.
    """
    output_dir = resolve_output_dir(spark, output_root) / "running_profile"
    delivery_log = DeliveryLog(output_dir, "qc")
    profiles_table = ParquetTable(output_dir / "profiles", PROFILE_SCHEMA, "month")

    def upsert_profiles(batch_df: DataFrame, _batch_id: int) -> None:
        with delivery_log.record(batch_df) as (affected_days_df, deliveries_df):
            unchanged_days_df = (
                profiles_table.read_near(affected_days_df)
                .join(affected_days_df, STATION_MONTH_KEYS, "left_semi")
                .select(*SERIES_MONTH_KEYS, F.inline("days"))
                .join(affected_days_df, STATION_DAY_KEYS, "left_anti")
            )
            profiles_table.merge(
                _roll_up_daily_stats(
                    _compute_daily_stats(deliveries_df).unionByName(unchanged_days_df)
                ),
                STATION_MONTH_KEYS,
                affected_days_df,
            )

    readings_df = stream_table(spark, data_dir, "readings", files_per_batch)
    process_available(
        readings_df.drop("detail_qc", "release_flag", "received_at"),
        output_dir,
        upsert_profiles,
    )
    return profiles_table.read().drop("days", "month")


def _min_max_mean_aggregates() -> list[Column]:
    return [
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean"),
    ]


def _compute_daily_stats(deliveries_df: DataFrame) -> DataFrame:
    grouped_by_day = current_readings(deliveries_df).groupBy(
        *SERIES_KEYS, floor_to_interval(F.col("ts"), DAY).alias("day_ts")
    )
    daily_stats_df = grouped_by_day.agg(
        F.count("*").alias("num_values"),
        F.count_if(F.col("value").isNull()).alias("num_nulls"),
        F.count_if(F.col("qc") == QC_GOOD).alias("n_good"),
        *_min_max_mean_aggregates(),
        F.stddev("value").alias("stddev"),
    )
    return with_date_partitions(daily_stats_df, "day_ts").drop("day_ts")


def _roll_up_daily_stats(daily_stats_df: DataFrame) -> DataFrame:
    month_window = Window.partitionBy(*SERIES_MONTH_KEYS)
    n_valid = F.col("num_values") - F.col("num_nulls")
    mean = F.col("mean")
    min_value = F.min("min_value")
    max_value = F.max("max_value")
    sum_of_squares = F.sum(
        (n_valid - 1) * F.zeroifnull("stddev") ** 2
        + n_valid * (mean - F.col("month_mean")) ** 2
    )
    # The standard deviation never exceeds the range, so clipping makes it exactly 0 for a constant month.
    stddev = clip(
        F.sqrt(F.try_divide(sum_of_squares, F.sum(n_valid) - 1)),
        0.0,
        max_value - min_value,
    )
    day_struct = F.struct(
        *[
            column
            for column in daily_stats_df.columns
            if column not in SERIES_MONTH_KEYS
        ]
    )
    return (
        daily_stats_df.withColumn(
            "month_mean",
            F.try_divide(
                F.sum(n_valid * mean).over(month_window),
                F.sum(n_valid).over(month_window),
            ),
        )
        .groupBy(*SERIES_MONTH_KEYS)
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("num_values", "num_nulls", "n_good")
            ],
            min_value.alias("min_value"),
            max_value.alias("max_value"),
            F.min("month_mean").alias("mean"),
            stddev.alias("stddev"),
            F.collect_list(day_struct).alias("days"),
        )
        .withColumn("year_month", F.col("month"))
    )
