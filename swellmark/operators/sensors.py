"""Operators that combine and compare valid readings across sensors."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swellmark.functions.fields import (
    WAVE_HEIGHT,
    WIND_DIRECTION,
    WIND_SPEED,
    is_direction,
    quantity_of,
    sensor_number,
)
from swellmark.functions.geometry import wrap_angle
from swellmark.functions.times import DAY, HOUR, floor_to_interval
from swellmark.operators.readings import (
    QC_GOOD,
    SERIES_KEYS,
    format_year_month,
    pivot_fields,
)
from swellmark.workspace import materialize

MEASUREMENT_KEYS = ["station", "quantity", "ts"]


def pair_backup_with_primary(values: DataFrame) -> DataFrame:
    """Join backup sensor readings to primary sensor readings on station, quantity and timestamp."""
    sensors = _filter_numbered_sensors(values)
    sensor_no = F.col("sensor_no")
    primary = sensors.filter(sensor_no == 1).select(
        *MEASUREMENT_KEYS, F.col("value").alias("first_value")
    )
    raw_difference = F.col("value") - F.col("first_value")
    difference = F.when(
        F.col("quantity").endswith("_direction"), wrap_angle(raw_difference)
    ).otherwise(raw_difference)
    return (
        sensors.filter(sensor_no > 1)
        .join(primary, MEASUREMENT_KEYS)
        .withColumn("difference", difference)
    )


def compute_backup_agreement(values: DataFrame) -> DataFrame:
    """Compute each backup sensor's monthly bias, RMS and maximum absolute difference from the primary sensor."""
    difference = F.col("difference")
    return format_year_month(
        pair_backup_with_primary(values)
        .groupBy("station", "quantity", "sensor_no", "month")
        .agg(
            F.count("*").alias("n_pairs"),
            *_bias_and_rms_difference(difference),
            F.max(F.abs(difference)).alias("max_difference"),
        )
    )


def compute_neighbour_agreement(hourly: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Compare each series hour by hour with the same field at each of its station's ``neighbours``.

    ``hourly`` has a ``mean`` per series and ``bucket_ts``. It is materialized once as one row per series
    and day, so the joins shuffle and sort daily rather than hourly rows.
    """
    daily = materialize(
        hourly.filter(F.col("bucket_ts").isNotNull())
        .groupBy(*SERIES_KEYS, floor_to_interval(F.col("bucket_ts"), DAY).alias("day"))
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bucket_ts", "mean"))).alias(
                "means"
            )
        )
    )
    # Force a sort-merge join: daily rows compress so well that their on-disk size would trigger a huge broadcast.
    neighbour_daily = daily.withColumnsRenamed(
        {"station": "neighbour", "means": "others"}
    ).hint("merge")
    raw_difference = F.col("mean") - F.col("other")
    difference = F.col("difference")
    return (
        daily.join(neighbours, "station")
        .join(neighbour_daily, ["neighbour", "field_name", "day"])
        .select("*", F.explode("means").alias("bucket_ts", "mean"))
        .withColumn("other", F.try_element_at("others", F.col("bucket_ts")))
        .filter(raw_difference.isNotNull())
        .withColumn(
            "difference",
            F.when(
                is_direction(F.col("field_name")), wrap_angle(raw_difference)
            ).otherwise(raw_difference),
        )
        .groupBy("station", "field_name", "neighbour", "distance_km")
        .agg(F.count("*").alias("n_hours"), *_bias_and_rms_difference(difference))
    )


def select_best_sensor(values: DataFrame) -> DataFrame:
    """Select one QC-passed reading per station, quantity and timestamp: released first, then lowest sensor number."""
    is_unreleased = ~F.col("release_flag").eqNullSafe(1)
    # Sensor numbers have at most nine digits, so a single sort key orders by release status, then sensor number.
    sort_key = F.when(is_unreleased, 10**9).otherwise(0) + F.col("sensor_no")
    return (
        _filter_numbered_sensors(values.filter(F.col("qc") == QC_GOOD))
        .withColumn("preference", sort_key)
        .groupBy(*MEASUREMENT_KEYS)
        .agg(
            F.min_by("sensor_no", "preference").alias("sensor_no"),
            F.min_by("value", "preference").alias("best_value"),
            F.bool_or(~is_unreleased).alias("released"),
            F.count("*").cast("int").alias("n_candidates"),
        )
    )


def asof_join_waves_with_wind(
    values: DataFrame, tolerance_seconds: int = HOUR
) -> DataFrame:
    """Match each wave height to the station's latest wind reading at most ``tolerance_seconds`` earlier.

    The as-of join is a single ordered window pass per station and day. Wind readings from just before
    midnight are replicated into the next day's partition.
    """
    ts = F.col("ts")
    pivoted = pivot_fields(
        values,
        ["station", "ts"],
        wave_height=WAVE_HEIGHT,
        wind_speed=WIND_SPEED,
        wind_direction=WIND_DIRECTION,
    )
    wind = F.when(
        F.col("wind_speed").isNotNull(),
        F.struct(ts.alias("wind_ts"), "wind_speed", "wind_direction"),
    )
    latest_wind = F.last(wind, ignorenulls=True).over(
        Window.partitionBy("day", "station").orderBy(ts)
    )
    return (
        pivoted.withColumn(
            "day",
            F.explode(F.sequence(_epoch_day(ts), _epoch_day(ts + tolerance_seconds))),
        )
        .withColumn("wind", latest_wind)
        .filter(F.col("wave_height").isNotNull() & (F.col("day") == _epoch_day(ts)))
        .withColumn(
            "wind",
            F.when(F.col("wind.wind_ts") >= ts - tolerance_seconds, F.col("wind")),
        )
        .select("station", ts, "wave_height", "wind.*")
    )


def _bias_and_rms_difference(difference: Column) -> list[Column]:
    return [
        F.avg(difference).alias("bias"),
        F.sqrt(F.avg(difference * difference)).alias("rms_difference"),
    ]


def _epoch_day(ts: Column) -> Column:
    return F.floor(ts / DAY)


def _filter_numbered_sensors(values: DataFrame) -> DataFrame:
    field_name = F.col("field_name")
    sensors = values.withColumns(
        {"quantity": quantity_of(field_name), "sensor_no": sensor_number(field_name)}
    )
    return sensors.filter(F.col("sensor_no").isNotNull())
