"""Station home positions and drift, derived from reported coordinates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swellmark.functions.fields import LATITUDE, LONGITUDE
from swellmark.functions.geometry import distance_km
from swellmark.functions.times import DAY, floor_to_interval
from swellmark.operators.partitioning import skew_aware_join
from swellmark.operators.reading_profiles import compute_series_medians
from swellmark.operators.readings import filter_by_fields, pivot_fields
from swellmark.workspace import materialize


def compute_median_positions(readings: DataFrame) -> DataFrame:
    """Compute each station's home ``latitude`` and ``longitude``, using lower medians so both are reported values."""
    medians = compute_series_medians(
        _filter_valid_coordinates(readings)
    ).withColumnRenamed("low_median", "value")
    return materialize(
        pivot_fields(
            medians, ["station"], latitude=LATITUDE, longitude=LONGITUDE
        ).dropna()
    )


def compute_daily_drift(readings: DataFrame) -> DataFrame:
    """Compute the median and maximum distance of position fixes from the home position, per station and day."""
    home_positions = compute_median_positions(readings).toDF(
        "station", "home_latitude", "home_longitude"
    )
    fixes = pivot_fields(
        _filter_valid_coordinates(readings),
        ["station", "ts"],
        latitude=LATITUDE,
        longitude=LONGITUDE,
    ).dropna()
    drift_km = distance_km(
        *map(F.col, ["home_latitude", "home_longitude", "latitude", "longitude"])
    )
    return (
        skew_aware_join(fixes, home_positions, ["station"], "ts")
        .withColumns({"day_ts": floor_to_interval(F.col("ts"), DAY), "km": drift_km})
        .groupBy("station", "day_ts")
        .agg(
            F.count("*").alias("n_fixes"),
            F.min("home_latitude").alias("home_latitude"),
            F.min("home_longitude").alias("home_longitude"),
            F.median("km").alias("median_km"),
            F.max("km").alias("max_km"),
        )
    )


def _filter_valid_coordinates(readings: DataFrame) -> DataFrame:
    max_degrees = F.when(F.col("field_name") == LATITUDE, 90).otherwise(180)
    return filter_by_fields(readings, LATITUDE, LONGITUDE).filter(
        F.abs("value") <= max_degrees
    )
