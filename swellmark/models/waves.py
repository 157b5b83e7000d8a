"""Estimate wave height from wind speed, for hours and stations without a wave sensor."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swellmark.functions.fields import WAVE_HEIGHT, WIND_SPEED
from swellmark.functions.times import HOUR
from swellmark.models.regression import fit_median_regression
from swellmark.operators.readings import compute_hourly_means, pivot_fields
from swellmark.workspace import materialize

# In m/s. An hourly mean above hurricane force is treated as an unflagged spike.
MAX_WIND_SPEED = 35.0
# Waves take hours to build up, so the features include the wind over this many preceding hours.
LOOKBACK_HOURS = 6
RESOLUTION_METRES = 0.05


def estimate_wave_height(good_readings: DataFrame, train_cutoff_ts: int) -> DataFrame:
    """Train on hours before ``train_cutoff_ts`` and estimate wave height for each remaining hour with wind data.

    The features include squared wind speed, because wave height in a fully developed sea scales with it.
    """
    hourly = pivot_fields(
        compute_hourly_means(good_readings),
        ["station", "hour_ts"],
        wind_speed=WIND_SPEED,
        measured_height=WAVE_HEIGHT,
    )
    valid_wind_speed = F.when(
        F.col("wind_speed").between(0, MAX_WIND_SPEED), F.col("wind_speed")
    )
    lookback_window = (
        Window.partitionBy("station")
        .orderBy("hour_ts")
        .rangeBetween(-LOOKBACK_HOURS * HOUR, 0)
    )
    samples = materialize(
        hourly.filter(F.col("wind_speed").isNotNull())
        .withColumn(
            "recent_energy",
            F.zeroifnull(F.avg(valid_wind_speed**2).over(lookback_window)),
        )
        .withColumn("wind", F.coalesce(valid_wind_speed, F.sqrt("recent_energy")))
        .withColumn("energy", F.col("wind") ** 2)
    )
    is_train = F.col("hour_ts") < train_cutoff_ts
    train_samples = samples.filter(is_train & F.col("measured_height").isNotNull())
    predicted_height = fit_median_regression(
        train_samples,
        ["wind", "energy", "recent_energy"],
        "measured_height",
        RESOLUTION_METRES,
    )
    estimate = (
        F.lit(None).cast("double")
        if predicted_height is None
        else F.greatest(predicted_height, F.lit(0.0))
    )
    return samples.filter(~is_train).select(
        *hourly.columns, estimate.alias("estimated_height")
    )
