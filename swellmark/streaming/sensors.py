"""Streaming jobs for latest sensor values and differences between redundant sensors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swellmark.functions.values import valid_or_null
from swellmark.operators.readings import (
    READING_KEYS,
    SERIES_KEYS,
    STATION_DAY_KEYS,
    valid_readings,
)
from swellmark.operators.sensors import MEASUREMENT_KEYS, pair_backup_with_primary
from swellmark.sources.parquet_table import ParquetTable
from swellmark.sources.tables import stream_table
from swellmark.streaming.batches import (
    DeliveryLog,
    process_available,
    station_bucket,
    with_date_partitions,
)
from swellmark.workspace import materialize, resolve_output_dir

LATEST_SCHEMA = """
    station string, field_name string, ts bigint, reading_id bigint, clean_value double, qc int,
    first_ts bigint, bucket string"""
PAIR_SCHEMA = """
    station string, quantity string, ts bigint,
    first_sensor double, second_sensor double, difference double, day string"""


def stream_latest_values(
    spark: SparkSession,
    data_dir: str,
    *,
    output_root: str | None = None,
    files_per_batch: int | None = None,
    n_buckets: int | None = None,
) -> DataFrame:
    """Upsert each sensor's latest reading into ``latest``. Streaming state holds one row per sensor.

    Each micro-batch rewrites only its stations' buckets. Large buckets are split across write tasks.
    """
    output_dir = resolve_output_dir(spark, output_root) / "latest_values"
    latest_table = ParquetTable(output_dir / "latest", LATEST_SCHEMA, "bucket")
    reading = F.struct(
        "ts", "reading_id", valid_or_null(F.col("raw_value")).alias("clean_value"), "qc"
    )
    latest_df = (
        stream_table(spark, data_dir, "readings", files_per_batch)
        .groupBy(*SERIES_KEYS)
        .agg(F.max(reading).alias("newest"), F.min("ts").alias("first_ts"))
        .select(
            *SERIES_KEYS,
            "newest.*",
            "first_ts",
            station_bucket(latest_table.location, n_buckets).alias("bucket"),
        )
    )

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        updates_df = materialize(batch_df)
        latest_table.merge(
            updates_df.hint("rebalance", "bucket"), SERIES_KEYS, updates_df
        )

    process_available(latest_df, output_dir, upsert_batch, output_mode="update")
    return latest_table.read().drop("bucket")


def stream_twin_differences(
    spark: SparkSession,
    data_dir: str,
    *,
    output_root: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each backup sensor's difference from its primary in ``pairs``, regardless of arrival order."""
    output_dir = resolve_output_dir(spark, output_root) / "twin_differences"
    delivery_log = DeliveryLog(output_dir)
    pairs_table = ParquetTable(output_dir / "pairs", PAIR_SCHEMA, "day")
    field_name = F.col("field_name")

    def upsert_pairs(batch_df: DataFrame, _batch_id: int) -> None:
        with delivery_log.record(batch_df) as (affected_days_df, deliveries_df):
            paired_df = pair_backup_with_primary(
                valid_readings(deliveries_df)
            ).withColumnsRenamed(
                {"first_value": "first_sensor", "value": "second_sensor"}
            )
            updates_df = with_date_partitions(paired_df).select(
                *MEASUREMENT_KEYS, "first_sensor", "second_sensor", "difference", "day"
            )
            pairs_table.merge(
                updates_df.hint("rebalance", "day"), STATION_DAY_KEYS, affected_days_df
            )

    readings_df = stream_table(spark, data_dir, "readings", files_per_batch).filter(
        field_name.endswith(".1") | field_name.endswith(".2")
    )
    process_available(
        readings_df.select("reading_id", *READING_KEYS, "raw_value"),
        output_dir,
        upsert_pairs,
    )
    return pairs_table.read().drop("day")
