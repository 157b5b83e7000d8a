"""Deduplication of deliveries into current readings, and transformations shared by other operators.

A *series* is one field of one station. It has at most one current reading per second, so its row count
per day or month is bounded regardless of data skew. A full series is unbounded, so it is sorted in a
single task only after being aggregated to one or two rows per hour or day.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swellmark.functions.times import (
    DAY,
    HOUR,
    floor_to_interval,
    month_label,
    truncate_to_month,
)
from swellmark.functions.values import is_valid, valid_or_null
from swellmark.operators.partitioning import tasks_for_rows

SERIES_KEYS = ["station", "field_name"]
READING_KEYS = [*SERIES_KEYS, "ts"]
SERIES_DAY_KEYS = [*SERIES_KEYS, "day"]
SERIES_MONTH_KEYS = [*SERIES_KEYS, "month"]
STATION_DAY_KEYS = ["station", "day"]
FLAG_COLUMNS = ["qc", "detail_qc", "release_flag"]

# Values of the qc flag; positive ones mark a suspect or failed reading.
QC_GOOD = 0
QC_NOT_REPORTED = -9


def current_readings(deliveries: DataFrame, *, by_day: bool = False) -> DataFrame:
    """Deduplicate deliveries by series and timestamp, keeping the highest id. ``value`` is null if invalid.

    Duplicate keys are rare, so map-side aggregation would hold an entire input split in memory for little
    gain. Rows are repartitioned into fixed-size partitions first. With ``by_day``, the result also has a
    ``day`` column and is partitioned by series and day, so grouping on those keys needs no further shuffle.
    """
    df, partition_keys = (
        (with_day(deliveries), SERIES_DAY_KEYS)
        if by_day
        else (deliveries, READING_KEYS)
    )
    return (
        df.repartition(tasks_for_rows(deliveries), *partition_keys)
        .groupBy([*READING_KEYS, "day"] if by_day else READING_KEYS)
        .agg(
            F.max("reading_id").alias("reading_id"),
            *_latest_value_aggregates("raw_value", *FLAG_COLUMNS)
        )
        .withColumns(
            {
                "value": valid_or_null(F.col("raw_value")),
                "month": truncate_to_month(F.col("ts")),
            }
        )
    )


def valid_readings(deliveries: DataFrame) -> DataFrame:
    """Return the current readings that have a valid measurement."""
    return current_readings(deliveries).filter(is_valid(F.col("raw_value")))


def get_qc_passed_readings(deliveries: DataFrame) -> DataFrame:
    """Return the valid readings that also passed quality control."""
    return valid_readings(deliveries).filter(F.col("qc") == QC_GOOD)


def with_day(readings: DataFrame) -> DataFrame:
    """Add ``day``, the start of the UTC day. An existing ``day`` column is left as is to preserve partitioning."""
    return (
        readings
        if "day" in readings.columns
        else readings.withColumn("day", floor_to_interval(F.col("ts"), DAY))
    )


def filter_by_fields(deliveries: DataFrame, *field_names: str) -> DataFrame:
    """Keep only the rows for the given fields."""
    return deliveries.filter(F.col("field_name").isin(*field_names))


def pivot_fields(values: DataFrame, keys: list[str], **fields: str) -> DataFrame:
    """Pivot ``value`` to one row per ``keys``. ``fields`` maps output column names to field names."""
    field_name = F.col("field_name")
    value = F.col("value")
    columns = [
        F.max(F.when(field_name == field, value)).alias(name)
        for name, field in fields.items()
    ]
    return filter_by_fields(values, *fields.values()).groupBy(*keys).agg(*columns)


def compute_hourly_means(values: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Compute the count, mean (as ``value``) and ``extra_aggregates`` per series and non-empty UTC hour."""
    hourly_groups = values.groupBy(
        *SERIES_KEYS, floor_to_interval(F.col("ts"), HOUR).alias("hour_ts")
    )
    return hourly_groups.agg(
        F.count("*").alias("n_values"), F.avg("value").alias("value"), *extra_aggregates
    )


def format_year_month(df: DataFrame) -> DataFrame:
    """Replace the ``month`` date column with a ``year_month`` string, preserving column order."""
    return df.withColumn("month", month_label(F.col("month"))).withColumnRenamed(
        "month", "year_month"
    )


def to_revisions(deliveries: DataFrame) -> DataFrame:
    """Convert deliveries to the schema of the current readings table, without deduplicating."""
    clean_value = valid_or_null(F.col("raw_value")).alias("clean_value")
    return deliveries.select(
        *READING_KEYS,
        "reading_id",
        clean_value,
        *FLAG_COLUMNS,
        F.lit(False).alias("corrected")
    )


def deduplicate_revisions(revisions: DataFrame) -> DataFrame:
    """Keep the latest revision per key. The result is independent of row order, batching and duplicate rows."""
    is_corrected = F.bool_or("corrected") | (F.min("reading_id") != F.max("reading_id"))
    return revisions.groupBy(*READING_KEYS).agg(
        F.max("reading_id").alias("reading_id"),
        *_latest_value_aggregates("clean_value", *FLAG_COLUMNS),
        is_corrected.alias("corrected")
    )


def _latest_value_aggregates(*columns: str) -> list[Column]:
    # One aggregate per column allows column pruning, so Spark reads and shuffles only the columns a job uses.
    return [F.max_by(column, "reading_id").alias(column) for column in columns]
