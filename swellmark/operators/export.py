"""Export long-format readings as wide CSV files, one per station and month, each with its own columns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swellmark.functions.fields import TIME_FIELDS
from swellmark.functions.paths import OBSERVATION
from swellmark.functions.times import (
    DAY,
    datetime_text,
    floor_to_interval,
    month_label,
    truncate_to_month,
)
from swellmark.functions.values import csv_cell, csv_line
from swellmark.operators.partitioning import spread
from swellmark.operators.readings import STATION_DAY_KEYS
from swellmark.workspace import materialize


def pivot_readings(readings: DataFrame, n_tasks: int | None = None) -> DataFrame:
    """Pivot to one row per station and timestamp, with ``cells`` aligned to the station-month's ``columns``.

    The pivot is partitioned by station and day to limit skew, so a high-volume station can use up to
    one task per day. A small lookup table provides each day's line offset and its month's columns.
    """
    values_by_field = F.map_from_entries(
        F.collect_list(F.struct("field_name", "value"))
    )
    partitioned_readings = spread(
        readings.withColumn("day", floor_to_interval(F.col("ts"), DAY)),
        STATION_DAY_KEYS,
        n_tasks,
    )
    lines = materialize(
        partitioned_readings.groupBy("ts", *STATION_DAY_KEYS).agg(
            values_by_field.alias("values")
        )
    )
    field_names = F.array_distinct(
        F.flatten(F.collect_set(F.sort_array(F.map_keys("values"))))
    )

    running_window = Window.partitionBy(
        "station", truncate_to_month(F.col("day"))
    ).orderBy("day")
    month_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    day_lookup = (
        lines.groupBy(*STATION_DAY_KEYS)
        .agg(field_names.alias("names"), F.count("*").alias("n_lines"))
        .select(
            *STATION_DAY_KEYS,
            month_label(truncate_to_month(F.col("day"))).alias("year_month"),
            F.sort_array(
                F.array_distinct(F.flatten(F.collect_set("names").over(month_window)))
            ).alias("columns"),
            (1 + F.sum("n_lines").over(running_window) - F.col("n_lines")).alias(
                "lines_before"
            ),
        )
    )
    daily_row_number = F.row_number().over(
        Window.partitionBy(*STATION_DAY_KEYS).orderBy("ts")
    )
    numbered_lines = spread(lines, STATION_DAY_KEYS, n_tasks).withColumn(
        "place", daily_row_number
    )
    return numbered_lines.join(
        day_lookup.hint("shuffle_hash"), STATION_DAY_KEYS
    ).select(
        "station",
        "ts",
        "year_month",
        (F.col("lines_before") + F.col("place")).alias("line_no"),
        datetime_text(F.col("ts")).alias("datetime_text"),
        F.size("columns").alias("n_columns"),
        F.transform("columns", lambda name: F.try_element_at("values", name)).alias(
            "cells"
        ),
        "columns",
    )


def to_csv_lines(wide_rows: DataFrame) -> DataFrame:
    """Format wide rows as CSV lines, including headers, for ``<yyyy>/<mm>/csv/<station>_<yyyymm>.csv``."""
    ts = F.col("ts").cast("string")
    line_no = F.col("line_no")
    year = F.substring_index("year_month", "-", 1)
    month = F.substring_index("year_month", "-", -1)
    path = F.format_string(
        f"%1$s/%2$s/{OBSERVATION.lead}%3$s_%1$s%2$s.csv",
        year,
        month,
        F.url_encode("station"),
    )
    header = csv_line(
        F.lit("ts"),
        F.concat(F.lit(list(TIME_FIELDS[:2])), F.transform("columns", csv_cell)),
    )
    line = csv_line(
        ts, F.concat(F.array("datetime_text", ts), F.col("cells").cast("array<string>"))
    )
    header_and_line = F.posexplode(F.array(F.when(line_no == 2, header), line)).alias(
        "step", "line_text"
    )
    return (
        wide_rows.select(path.alias("file_path"), line_no, header_and_line)
        .filter(F.col("line_text").isNotNull())
        .select(
            "file_path", (line_no + F.col("step") - 1).alias("line_no"), "line_text"
        )
    )
