"""Streaming gap-based sessionization of each station's readings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swellmark.functions.times import floor_to_interval, month_label, utc_date
from swellmark.operators.quality import OUTAGE_SECONDS
from swellmark.operators.readings import READING_KEYS
from swellmark.sources.parquet_table import ParquetTable
from swellmark.sources.tables import stream_table
from swellmark.streaming.batches import (
    CALENDAR_SCHEMA,
    process_available,
    with_date_partitions,
)
from swellmark.workspace import cached, materialize, resolve_output_dir

PARTIAL_SESSION_COLUMNS = ["station", "first_ts", "last_ts", "n_times", "fields"]
SESSION_SCHEMA = """
    station string, first_ts bigint, last_ts bigint, n_times bigint, fields array<string>,
    batch_id bigint, month string"""


def stream_reporting_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    output_root: str | None = None,
    files_per_batch: int | None = None,
    max_gap_seconds: int = OUTAGE_SECONDS,
) -> DataFrame:
    """Maintain each station's reporting sessions in ``sessions``, merging them when late data fills a gap.

    Sessions are partitioned by end month, and each micro-batch rewrites only the partitions of sessions it
    could affect. Only timestamps not already in ``times`` are counted. Sessions are written first and tagged
    with the batch ID, so a replayed batch skips the stations it has already updated.
    """
    output_dir = resolve_output_dir(spark, output_root) / "reporting_sessions"
    times_table = ParquetTable(
        output_dir / "times", f"station string, ts bigint, {CALENDAR_SCHEMA}", "month"
    )
    sessions_table = ParquetTable(output_dir / "sessions", SESSION_SCHEMA, "month")

    def upsert_sessions(batch_df: DataFrame, batch_id: int) -> None:
        new_times_df = times_table.unseen(
            with_date_partitions(batch_df.select("station", "ts").distinct()),
            ["station", "ts"],
            "day",
        )
        with cached(new_times_df), cached(
            _build_partial_sessions(batch_df, new_times_df, max_gap_seconds)
        ) as partial_sessions_df:
            first_month = partial_sessions_df.select(
                month_label(utc_date(F.min("first_ts") - max_gap_seconds))
            ).first()[0]
            recent_df = sessions_table.read().filter(
                F.col("month") >= F.lit(first_month)
            )
            pending_df = partial_sessions_df.join(
                recent_df.filter(F.col("batch_id") >= batch_id), "station", "left_anti"
            )
            affected_df = _filter_sessions_within_gap(
                recent_df, pending_df, max_gap_seconds
            )
            merged_df = _merge_partial_sessions(
                affected_df.select(PARTIAL_SESSION_COLUMNS).unionByName(pending_df),
                max_gap_seconds,
            )
            metadata_columns = {
                "batch_id": F.lit(batch_id).cast("bigint"),
                "month": month_label(utc_date(F.col("last_ts"))),
            }
            merged_df = materialize(merged_df.withColumns(metadata_columns))
            sessions_table.merge(
                merged_df, ["station", "first_ts"], affected_df.unionByName(merged_df)
            )
            times_table.append(new_times_df.sortWithinPartitions("month", "day"))

    process_available(
        stream_table(spark, data_dir, "readings", files_per_batch).select(READING_KEYS),
        output_dir,
        upsert_sessions,
    )
    return sessions_table.read().select(
        "station", "first_ts", "last_ts", "n_times", F.size("fields").alias("n_fields")
    )


def _build_partial_sessions(
    batch_df: DataFrame, new_times_df: DataFrame, max_gap: int
) -> DataFrame:
    """Aggregate a batch into tumbling windows of ``max_gap`` seconds, each belonging to a single session."""
    window_start = floor_to_interval(F.col("ts"), max_gap).alias("slot")
    return (
        batch_df.groupBy("station", window_start, "field_name")
        .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
        .groupBy("station", "slot")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.collect_list("field_name").alias("fields"),
        )
        .join(
            new_times_df.groupBy("station", window_start).count(),
            ["station", "slot"],
            "left",
        )
        .withColumn("n_times", F.zeroifnull("count"))
        .select(PARTIAL_SESSION_COLUMNS)
    )


def _filter_sessions_within_gap(
    sessions_df: DataFrame, partial_sessions_df: DataFrame, max_gap: int
) -> DataFrame:
    """Return sessions within ``max_gap`` seconds of the time range of their station's partial sessions."""
    time_ranges_df = partial_sessions_df.groupBy("station").agg(
        F.min("first_ts").alias("begin"), F.max("last_ts").alias("end")
    )
    is_within_gap = (F.col("last_ts") >= F.col("begin") - max_gap) & (
        F.col("first_ts") <= F.col("end") + max_gap
    )
    return (
        sessions_df.join(time_ranges_df, "station")
        .filter(is_within_gap)
        .drop("begin", "end")
    )


def _merge_partial_sessions(partial_sessions_df: DataFrame, max_gap: int) -> DataFrame:
    station_window = Window.partitionBy("station").orderBy("first_ts")
    max_previous_end = F.max("last_ts").over(
        station_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_sessions_df.withColumn(
            "opens",
            F.when(F.col("first_ts") - max_previous_end <= max_gap, 0).otherwise(1),
        )
        .withColumn("session_no", F.sum("opens").over(station_window))
        .groupBy("station", "session_no")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("n_times").alias("n_times"),
            F.array_distinct(F.flatten(F.collect_set(F.sort_array("fields")))).alias(
                "fields"
            ),
        )
        .select(PARTIAL_SESSION_COLUMNS)
    )
