"""Jobs that train models on the readings."""

from pyspark.sql import DataFrame, SparkSession

from swellmark.models.climates import N_CLUSTERS, cluster_climates
from swellmark.models.faults import score_faults
from swellmark.models.forecast import forecast_temperature
from swellmark.models.mixtures import fit_mixtures
from swellmark.models.patterns import principal_components
from swellmark.models.persistence import fit_persistence
from swellmark.models.waves import estimate_wave_height
from swellmark.models.weather import synthesize_weather
from swellmark.operators.partitioning import tasks_for_rows
from swellmark.operators.readings import (
    current_readings,
    get_qc_passed_readings,
    compute_hourly_means,
    valid_readings,
)
from swellmark.sources.tables import read_table

# 2021-01-01 00:00 UTC. Predictive models train on earlier data and score data from this time onward.
TRAINING_CUTOFF_TS = 1_609_459_200


def synthesize_correlated_weather(
    spark: SparkSession, data_dir: str, *, year: int = 2022, seed: int = 0
) -> DataFrame:
    """Generate months of synthetic weather data.

    Preserves autocorrelation, daily cycles, value bounds, flag runs and correlations across fields and stations.
    """
    deliveries = _read_deliveries(spark, data_dir)
    return synthesize_weather(
        current_readings(deliveries, by_day=True),
        year,
        seed,
        tasks_for_rows(deliveries),
    )


def fit_persistence_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a lag-1 autoregressive model to each sensor's hourly means."""
    return fit_persistence(
        compute_hourly_means(get_qc_passed_readings(_read_deliveries(spark, data_dir)))
    )


def fit_value_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a two-component Gaussian mixture per sensor, which gives better samples than a single Gaussian."""
    return fit_mixtures(valid_readings(_read_deliveries(spark, data_dir)))


def weather_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the principal components of the five core fields."""
    return principal_components(
        get_qc_passed_readings(_read_deliveries(spark, data_dir))
    )


def cluster_station_climates(
    spark: SparkSession, data_dir: str, *, n_clusters: int = N_CLUSTERS
) -> DataFrame:
    """Cluster stations by climate and select a representative basis station for each cluster."""
    return cluster_climates(
        valid_readings(_read_deliveries(spark, data_dir)), n_clusters
    )


def forecast_next_hour(
    spark: SparkSession, data_dir: str, *, learn_before: int = TRAINING_CUTOFF_TS
) -> DataFrame:
    """Forecast each station's air temperature one hour ahead."""
    return forecast_temperature(
        get_qc_passed_readings(_read_deliveries(spark, data_dir)), learn_before
    )


def predict_quality_flags(
    spark: SparkSession, data_dir: str, *, learn_before: int = TRAINING_CUTOFF_TS
) -> DataFrame:
    """Train a fault classifier on historical quality flags and score later readings."""
    deliveries = _read_deliveries(spark, data_dir)
    return score_faults(
        valid_readings(deliveries), learn_before, tasks_for_rows(deliveries)
    )


def impute_wave_height(
    spark: SparkSession, data_dir: str, *, learn_before: int = TRAINING_CUTOFF_TS
) -> DataFrame:
    """Estimate wave height from wind readings, including where wave measurements are missing."""
    return estimate_wave_height(
        get_qc_passed_readings(_read_deliveries(spark, data_dir)), learn_before
    )


def _read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "readings")
