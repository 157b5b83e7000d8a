"""Streaming ingestion and alerting jobs for readings, with deduplicated appends."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swellmark.functions.paths import PROFILE
from swellmark.functions.times import epoch_seconds, utc_date
from swellmark.functions.values import is_valid, valid_or_null
from swellmark.operators.ordered import top_n_per_group
from swellmark.operators.partitioning import skew_aware_join
from swellmark.operators.readings import READING_KEYS, SERIES_KEYS
from swellmark.operators.stored_profiles import normal_parameters
from swellmark.sources.parquet_table import ParquetTable
from swellmark.sources.tables import read_table, stream_table
from swellmark.streaming.batches import (
    CALENDAR_SCHEMA,
    append_deduplicated,
    process_available,
)
from swellmark.workspace import cached, materialize, resolve_output_dir

DELIVERY_SCHEMA = "reading_id bigint, station string, field_name string, ts bigint"
INTAKE_SCHEMA = (
    f"{DELIVERY_SCHEMA}, clean_value double, delay_seconds bigint, {CALENDAR_SCHEMA}"
)
ALERT_SCHEMA = f"{DELIVERY_SCHEMA}, raw_value double, profile_path string, z_score double, {CALENDAR_SCHEMA}"
BASELINE_KEYS = [*SERIES_KEYS, "month_of_year"]


def stream_ingest_readings(
    spark: SparkSession,
    data_dir: str,
    *,
    output_root: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest each delivery exactly once into ``accepted``, or ``quarantine`` if received before its event time."""
    root = resolve_output_dir(spark, output_root) / "ingest"
    accepted, quarantine = (
        ParquetTable(root / name, INTAKE_SCHEMA, "month")
        for name in ("accepted", "quarantine")
    )
    deliveries = stream_table(spark, data_dir, "readings", files_per_batch).select(
        "reading_id",
        *READING_KEYS,
        valid_or_null(F.col("raw_value")).alias("clean_value"),
        (epoch_seconds(F.col("received_at")) - F.col("ts")).alias("delay_seconds"),
    )

    def ingest_batch(batch: DataFrame, _batch_id: int) -> None:
        is_future_dated = F.col("delay_seconds") < 0
        append_deduplicated(accepted, batch.filter(~is_future_dated))
        append_deduplicated(quarantine, batch.filter(is_future_dated))

    process_available(deliveries, root, ingest_batch)
    accepted_df = accepted.read().withColumn("destination", F.lit("accepted"))
    return accepted_df.unionByName(
        quarantine.read().withColumn("destination", F.lit("quarantine"))
    ).drop("day", "month")


def stream_profile_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_root: str | None = None,
    files_per_batch: int | None = None,
    sigmas: float = 3.0,
) -> DataFrame:
    """Append readings whose absolute z-score exceeds ``sigmas`` to ``alerts``.

    The baseline is the station's stored profile for the same field and calendar month.
    """
    root = resolve_output_dir(spark, output_root) / "profile_alerts"
    alerts = ParquetTable(root / "alerts", ALERT_SCHEMA, "month")
    baselines = materialize(
        _select_latest_baselines(read_table(spark, data_dir, "stored_profiles"))
    )
    valid_df = (
        stream_table(spark, data_dir, "readings", files_per_batch)
        .filter(is_valid(F.col("raw_value")))
        .select(
            "reading_id",
            *READING_KEYS,
            "raw_value",
            F.month(utc_date(F.col("ts"))).alias("month_of_year"),
        )
    )

    def write_alerts(batch: DataFrame, _batch_id: int) -> None:
        z_score = ((F.col("raw_value") - F.col("mean")) / F.col("stddev")).alias(
            "z_score"
        )
        matched_df = skew_aware_join(batch, baselines, BASELINE_KEYS, "reading_id")
        scored_df = matched_df.select(
            "reading_id", *READING_KEYS, "raw_value", "profile_path", z_score
        )
        with cached(scored_df.filter(F.abs("z_score") > sigmas)) as outliers:
            append_deduplicated(alerts, outliers)

    process_available(valid_df, root, write_alerts)
    return alerts.read().drop("day", "month")


def _select_latest_baselines(profiles: DataFrame) -> DataFrame:
    """Return the latest valid stored profile, by year, for each series and calendar month."""
    path = PROFILE.parse()
    mean, stddev = normal_parameters()
    parsed_df = profiles.withColumns(
        {
            "station": path.station,
            "month_of_year": path.month,
            "mean": mean,
            "stddev": stddev,
        }
    )
    valid_df = parsed_df.filter(F.col("station").isNotNull() & (F.col("stddev") > 0))
    latest_df = top_n_per_group(
        valid_df, BASELINE_KEYS, [path.year.desc(), "file_path"]
    )
    return latest_df.select(
        *BASELINE_KEYS, F.col("file_path").alias("profile_path"), "mean", "stddev"
    )
