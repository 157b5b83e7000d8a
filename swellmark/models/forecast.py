"""Forecast air temperature one hour ahead, using a single model for all stations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swellmark.functions.fields import AIR_TEMPERATURE
from swellmark.models.persistence import lag_hours
from swellmark.models.regression import fit_median_regression
from swellmark.operators.readings import compute_hourly_means, filter_by_fields
from swellmark.workspace import materialize

# At sea, a change larger than this within three hours is treated as an unflagged spike.
SPIKE_KELVIN = 2.5
RESOLUTION_KELVIN = 0.05


def forecast_temperature(good_readings: DataFrame, train_cutoff_ts: int) -> DataFrame:
    """Train on hours before ``train_cutoff_ts`` and forecast each remaining hour that has all three hourly lags.

    The target is the change from a baseline (``anchor``): the previous hour's value, or the median of
    the lags if that value is a spike. The features are the offsets of the lags and of the most recent
    reading from the baseline.
    """
    hourly = compute_hourly_means(
        filter_by_fields(good_readings, AIR_TEMPERATURE),
        F.max_by("value", "ts").alias("closing"),
    )
    lags = {f"back_{hours}": lag_hours("value", hours) for hours in (1, 2, 3)}
    previous = F.col("back_1")
    lag_median = F.sort_array(F.array(*lags))[1]
    offsets = {
        f"offset_{name}": F.col(name) - F.col("anchor")
        for name in [*lags, "last_reading"]
    }
    samples = materialize(
        hourly.withColumns({**lags, "last_reading": lag_hours("closing")})
        .filter(F.col("back_3").isNotNull())
        .withColumn(
            "anchor",
            F.when(F.abs(previous - lag_median) > SPIKE_KELVIN, lag_median).otherwise(
                previous
            ),
        )
        .withColumns(
            {
                name: F.when(F.abs(offset) <= SPIKE_KELVIN, offset).otherwise(0.0)
                for name, offset in offsets.items()
            }
        )
        .withColumn("step", F.col("value") - F.col("anchor"))
    )
    is_train = F.col("hour_ts") < train_cutoff_ts
    predicted_change = fit_median_regression(
        samples.filter(is_train), list(offsets), "step", RESOLUTION_KELVIN
    )
    forecast = (
        previous if predicted_change is None else F.col("anchor") + predicted_change
    )
    return samples.filter(~is_train).select(
        "station",
        "hour_ts",
        F.col("value").alias("actual"),
        previous.alias("previous_value"),
        forecast.alias("forecast"),
    )
