"""Test models for holdout accuracy, data leakage and fallback behaviour without training data."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from swellmark.models import climates
from swellmark.models.faults import score_faults
from swellmark.models.forecast import forecast_temperature
from swellmark.models.patterns import CORE_FIELDS, principal_components
from swellmark.models.waves import estimate_wave_height
from swellmark.operators.readings import get_qc_passed_readings, valid_readings
from swellmark.plans import learning
from swellmark.sources.tables import read_table
from swellmark.sql_forms import build_job_sql
from tests.support import (
    NEW_YEAR_TS,
    assert_same_rows,
    connect_duckdb,
    create_df,
    make_reading,
    collect_rows,
)


@pytest.fixture(scope="module")
def sample(test_data):
    return str(test_data / "sf0.01")


@pytest.fixture(scope="module")
def deliveries(spark, data_dir):
    return read_table(spark, data_dir, "readings")


def update_column_where(df, column, value, condition):
    return df.withColumn(
        column, F.when(F.expr(condition), value).otherwise(F.col(column))
    )


def test_forecast_beats_persistence_baseline(spark, sample):
    predictions = learning.forecast_next_hour(spark, sample).toPandas()
    assert len(predictions) > 1000 and np.isfinite(predictions.forecast).all()
    assert (predictions.forecast - predictions.actual).abs().mean() < 0.85 * (
        predictions.previous_value - predictions.actual
    ).abs().mean()


def test_forecast_ignores_data_from_target_hour_onward(deliveries):
    target_hour_ts = NEW_YEAR_TS + 3600

    def collect_forecasts(df):
        predictions_df = forecast_temperature(get_qc_passed_readings(df), NEW_YEAR_TS)
        return collect_rows(
            predictions_df.where(F.col("hour_ts") == target_hour_ts).select(
                "station", "forecast"
            )
        )

    expected = collect_forecasts(deliveries)
    assert expected
    assert_same_rows(
        collect_forecasts(
            update_column_where(
                deliveries,
                "raw_value",
                F.col("raw_value") + 1,
                f"ts >= {target_hour_ts}",
            )
        ),
        expected,
    )


def test_fault_scores_rank_flagged_readings_first(spark, sample):
    predictions = learning.predict_quality_flags(spark, sample).toPandas()
    n_flagged = predictions.flagged.sum()
    n_clean = (~predictions.flagged).sum()
    roc_auc = (
        predictions.score.rank()[predictions.flagged].mean() - (n_flagged + 1) / 2
    ) / n_clean
    assert predictions.score.between(0, 1).all() and roc_auc > 0.85


def test_fault_scores_ignore_holdout_flags(deliveries):
    def collect_scores(df):
        return collect_rows(
            score_faults(valid_readings(df), NEW_YEAR_TS).drop("flagged")
        )

    assert_same_rows(
        collect_scores(
            update_column_where(deliveries, "qc", 2, f"ts >= {NEW_YEAR_TS} and qc = 0")
        ),
        collect_scores(deliveries),
    )


def test_wave_estimates_beat_training_mean_baseline(spark, sample):
    estimates = learning.impute_wave_height(spark, sample).toPandas()
    wave_heights = (
        connect_duckdb(sample)
        .sql(build_job_sql("hourly_values"))
        .df()
        .query("field_name == 'significant_wave_height.1'")
    )
    training_mean = wave_heights[wave_heights.hour_ts < NEW_YEAR_TS].value.mean()
    assert (
        estimates.estimated_height >= 0
    ).all() and estimates.measured_height.isna().any()
    mae = (estimates.estimated_height - estimates.measured_height).abs().mean()
    assert mae < 0.5 * (training_mean - estimates.measured_height).abs().mean()


def test_wave_estimates_ignore_holdout_wave_readings(deliveries):
    def collect_estimates(df):
        return collect_rows(
            estimate_wave_height(get_qc_passed_readings(df), NEW_YEAR_TS).drop(
                "measured_height"
            )
        )

    holdout_wave_filter = f"ts >= {NEW_YEAR_TS} and field_name rlike 'wave|period'"
    assert_same_rows(
        collect_estimates(
            update_column_where(deliveries, "raw_value", 9.0, holdout_wave_filter)
        ),
        collect_estimates(deliveries),
    )


def test_models_fall_back_to_defaults_without_training_data(deliveries):
    cutoff_ts = -(10**9)
    forecasts = forecast_temperature(
        get_qc_passed_readings(deliveries), cutoff_ts
    ).toPandas()
    assert len(forecasts) and (forecasts.forecast == forecasts.previous_value).all()
    assert collect_rows(
        score_faults(valid_readings(deliveries), cutoff_ts).select("score").distinct()
    ) == [(0.5,)]
    heights_df = estimate_wave_height(
        get_qc_passed_readings(deliveries), cutoff_ts
    ).select("estimated_height")
    assert collect_rows(heights_df.distinct()) == [(None,)]


def test_climate_clusters_are_compact_and_converged(spark, sample):
    stations = learning.cluster_station_climates(spark, sample).toPandas()
    features = stations[["wind", "pressure", "temperature"]]
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(stations.cluster_no).mean()
    distances = np.linalg.norm(
        scaled_features.to_numpy()[:, None] - centroids.to_numpy(), axis=-1
    )
    assert list(centroids.index) == list(range(5))
    assert list(distances.argmin(axis=1)) == list(stations.cluster_no)
    np.testing.assert_allclose(stations.distance, distances.min(axis=1), atol=1e-9)
    assert (stations.distance**2).sum() < 0.6 * (scaled_features**2).to_numpy().sum()
    typical_stations = stations[stations.is_typical].sort_values("cluster_no")
    assert list(typical_stations.distance) == list(
        stations.groupby("cluster_no").distance.min()
    )


@pytest.mark.parametrize(
    ("winds", "n_clusters"), [([], 0), ([4.0, 4.0], 1), ([1.0, 1.0, 2.0, 7.0, 7.0], 3)]
)
def test_empty_kmeans_clusters_are_repopulated(spark, monkeypatch, winds, n_clusters):
    monkeypatch.setattr(
        climates,
        "_assign",
        lambda points_df, *_: points_df.withColumn("cluster_no", F.lit(0)),
    )
    rows = [
        make_reading(3 * i + offset, f"S{i}", field, 0, value)
        for i, wind in enumerate(winds)
        for offset, (field, value) in enumerate(
            zip(climates.CLIMATE_FEATURES.values(), (wind, 101_300.1, 290.0))
        )
    ]
    stations = climates.cluster_climates(
        valid_readings(create_df(spark, "readings", rows))
    ).collect()
    assert len(stations) == len(winds) and all(
        station.distance < 1e-9 for station in stations
    )
    assert sorted(
        station.cluster_no for station in stations if station.is_typical
    ) == list(range(n_clusters))


def test_principal_components_are_eigenvectors_of_correlation_matrix(
    spark, data_dir, duck
):
    qc_passed = duck.sql(build_job_sql("valid_readings")).df().query("qc == 0")
    samples = qc_passed.pivot(
        index=["station", "ts"], columns="field_name", values="value"
    )[list(CORE_FIELDS)].dropna()
    result = learning.weather_components(spark, data_dir).toPandas()
    loadings = result.pivot(
        index="field_name", columns="component_no", values="loading"
    ).loc[list(CORE_FIELDS)]
    variances = 5 * result.groupby("component_no").variance_share.first()
    np.testing.assert_allclose(
        loadings * variances @ loadings.T, samples.corr(), atol=1e-9
    )
    np.testing.assert_allclose(loadings.T @ loadings, np.eye(5), atol=1e-9)
    assert (
        variances.is_monotonic_decreasing
        and (loadings.max() == loadings.abs().max()).all()
    )
    assert set(result.n_samples) == {len(samples)}


def test_principal_components_are_empty_when_a_field_is_constant(deliveries):
    constant_gust_df = update_column_where(
        deliveries, "raw_value", 0.1, "field_name = 'wind_gust.1'"
    )
    assert principal_components(get_qc_passed_readings(constant_gust_df)).isEmpty()


def test_gaussian_mixtures_converge_and_report_log_likelihood_gain(
    spark, data_dir, duck
):
    series = (
        duck.sql(build_job_sql("valid_readings"))
        .df()
        .groupby(["station", "field_name"])
        .value
    )
    fits = learning.fit_value_mixtures(spark, data_dir).collect()
    assert len(fits) == ((series.count() >= 30) & (series.nunique() > 1)).sum() > 0
    for fit in fits:
        x = series.get_group((fit.station, fit.field_name)).to_numpy()
        low_logpdf = log_density(x, fit.low_weight, fit.low_mean, fit.low_stddev)
        mixture_logpdf = np.logaddexp(
            low_logpdf,
            log_density(x, 1 - fit.low_weight, fit.high_mean, fit.high_stddev),
        )
        single_gaussian_score = log_density(x, 1, x.mean(), x.std()).mean()
        expected = [x.mean(), x.std(), mixture_logpdf.mean() - single_gaussian_score]
        assert [fit.mean, fit.stddev, fit.gain] == pytest.approx(
            expected, abs=1e-7, rel=1e-7
        )
        assert (
            fit.low_mean <= fit.high_mean
            and min(fit.low_stddev, fit.high_stddev) >= 0.01 * fit.stddev
        )
        baseline_scores = [
            single_gaussian_score,
            refit_mean_log_density(x, 1.0 * (x <= x.mean())),
            refit_mean_log_density(x, np.exp(low_logpdf - mixture_logpdf)),
        ]
        assert mixture_logpdf.mean() >= max(baseline_scores) - 0.005


def log_density(x, weight, mean, stddev):
    return np.log(weight / stddev) - ((x - mean) / stddev) ** 2 / 2


def refit_mean_log_density(x, responsibilities):
    """Fit two Gaussian components from the given responsibilities and return the mean log-density."""
    component_logpdfs = []
    for weights in (responsibilities, 1 - responsibilities):
        mean = np.average(x, weights=weights)
        stddev = max(
            np.sqrt(np.average((x - mean) ** 2, weights=weights)), 0.01 * x.std()
        )
        component_logpdfs.append(log_density(x, weights.mean(), mean, stddev))
    return np.logaddexp(*component_logpdfs).mean()
