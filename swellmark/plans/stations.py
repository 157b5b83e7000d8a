"""Geospatial jobs on station positions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swellmark.functions.fields import LATITUDE, LONGITUDE
from swellmark.operators.neighbours import (
    LINK_KM,
    find_connected_components,
    find_nearest_neighbours,
)
from swellmark.operators.positions import compute_daily_drift, compute_median_positions
from swellmark.operators.readings import current_readings
from swellmark.operators.sensors import compute_neighbour_agreement
from swellmark.operators.series import resample
from swellmark.sources.tables import read_table
from swellmark.workspace import materialize


def nearest_stations(spark: SparkSession, data_dir: str, *, k: int = 3) -> DataFrame:
    """Find each station's ``k`` nearest neighbours, for use in validation or as fallback data."""
    return find_nearest_neighbours(
        compute_median_positions(_load_current_readings(spark, data_dir)), k
    )


def neighbour_agreement(
    spark: SparkSession, data_dir: str, *, k: int = 3, link_km: float = LINK_KM
) -> DataFrame:
    """Compare each sensor with the nearest stations within ``link_km``. No backup sensor is required."""
    readings = _load_current_readings(spark, data_dir, by_day=True)
    neighbours = find_nearest_neighbours(compute_median_positions(readings), k).filter(
        F.col("distance_km") <= link_km
    )
    weather = readings.filter(
        F.col("value").isNotNull() & ~F.col("field_name").isin(LATITUDE, LONGITUDE)
    )
    return compute_neighbour_agreement(resample(weather, [1]), materialize(neighbours))


def station_groups(
    spark: SparkSession, data_dir: str, *, link_km: float = LINK_KM
) -> DataFrame:
    """Group stations into sea areas using connected components, linking stations within ``link_km``."""
    return find_connected_components(
        compute_median_positions(_load_current_readings(spark, data_dir)), link_km
    )


def mooring_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's daily drift from its typical position."""
    return compute_daily_drift(_load_current_readings(spark, data_dir))


def _load_current_readings(
    spark: SparkSession, data_dir: str, *, by_day: bool = False
) -> DataFrame:
    return current_readings(read_table(spark, data_dir, "readings"), by_day=by_day)
