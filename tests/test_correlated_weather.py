"""Tests that correlated weather synthesis reproduces the known statistical properties of a month of readings."""

from collections import Counter
from itertools import count

import numpy as np
import pytest

from swellmark.plans.learning import synthesize_correlated_weather
from tests.support import (
    NEW_YEAR_TS,
    assert_same_rows,
    make_reading,
    collect_rows,
    write_table,
)

HOURS = np.arange(744)
DIURNAL_TEMPERATURE = 290 + 2 * np.cos(2 * np.pi * (HOURS - 14) / 24)
# QC flags repeat every 100 hours: one suspect hour followed by four failed hours.
FLAGS = np.resize([1, 2, 2, 2, 2] + [0] * 95, len(HOURS)).tolist()


def autocorrelated_noise(rng):
    noise = rng.normal(size=len(HOURS))
    for hour in HOURS[1:]:
        noise[hour] = 0.8 * noise[hour - 1] + 0.6 * noise[hour]
    return noise


@pytest.fixture(scope="module")
def drawn(spark, tmp_path_factory):
    """Synthesize weather for five stations.

    A and B are neighbours that share a wind signal, while FAR is distant and independent.
    BRIEF has only one day of readings and LONE has a single valid reading.
    """
    rng, ids = np.random.default_rng(0), count()
    regional_signal = autocorrelated_noise(rng)
    rows = [
        make_reading(next(ids), "LONE", "wind_speed.1", NEW_YEAR_TS, 3.0),
        make_reading(next(ids), "LONE", "dead.1", 0, None),
    ]
    rows += [
        make_reading(
            next(ids),
            "BRIEF",
            "air_temperature.1",
            NEW_YEAR_TS + 3600 * h,
            DIURNAL_TEMPERATURE[h],
        )
        for h in range(24)
    ]
    stations = [
        ("A", 10.0, regional_signal),
        ("B", 10.5, regional_signal),
        ("FAR", -40.0, autocorrelated_noise(rng)),
    ]
    for station, latitude, wind_signal in stations:
        wind = np.exp(1.5 + 0.6 * wind_signal + 0.1 * autocorrelated_noise(rng))
        fields = {
            "latitude.1": np.full(len(HOURS), latitude),
            "longitude.1": np.zeros(len(HOURS)),
            "wind_speed.1": wind,
            "wind_gust.1": wind * rng.uniform(1.2, 1.4, len(HOURS)),
            "wind_direction.1": 15 * autocorrelated_noise(rng) % 360,
            "air_temperature.1": np.where(
                HOURS == 50, 999, DIURNAL_TEMPERATURE + autocorrelated_noise(rng)
            ),
        }
        for field, values in fields.items():
            for hour, value in enumerate(values):
                rows.append(
                    make_reading(
                        next(ids),
                        station,
                        field,
                        NEW_YEAR_TS + 3600 * hour,
                        value,
                        qc=FLAGS[hour],
                    )
                )
    data_dir = tmp_path_factory.mktemp("weather")
    write_table(data_dir, "readings", rows)
    return synthesize_correlated_weather(spark, str(data_dir), year=2030).toPandas()


@pytest.fixture(scope="module")
def values(drawn):
    return drawn.pivot(index="ts", columns=["station", "field_name"], values="value")


def test_generates_full_month_for_every_series_with_valid_readings(values):
    assert list(values.index) == list(1_893_456_000 + 3600 * HOURS)
    assert values.shape[1] == 20 and values.notna().all(axis=None)
    assert set(values["LONE", "wind_speed.1"]) == {3.0}


def test_preserves_autocorrelation_and_diurnal_cycle(values):
    assert 0.65 < values["A", "wind_speed.1"].autocorr() < 0.9
    hourly_means = values["A", "air_temperature.1"].groupby(HOURS % 24).mean()
    assert (
        abs(hourly_means.idxmax() - 14) <= 2
        and hourly_means.max() - hourly_means.min() > 3
    )


def test_preserves_diurnal_cycle_from_single_day_of_readings(values):
    hourly_means = values["BRIEF", "air_temperature.1"].groupby(HOURS % 24).mean()
    assert (
        abs(hourly_means.idxmax() - 14) <= 2
        and hourly_means.max() - hourly_means.min() > 3
    )


def test_gusts_exceed_wind_speed_and_outliers_are_ignored(values):
    for station in ("A", "B", "FAR"):
        assert (values[station, "wind_gust.1"] > values[station, "wind_speed.1"]).all()
        assert values[station, "air_temperature.1"].max() < 297


def test_preserves_physical_bounds_and_distribution_shapes(values):
    wind = values["A", "wind_speed.1"]
    direction = values["A", "wind_direction.1"]
    assert wind.min() > 0 and wind.skew() > 0.5
    assert (
        direction.between(0, 60) | direction.between(300, 360, inclusive="left")
    ).all()


def test_preserves_cross_field_and_spatial_correlations(values):
    correlations = values.corr(method="spearman")["A", "wind_speed.1"]
    assert (
        correlations["A", "wind_gust.1"] > 0.9
        and correlations["B", "wind_speed.1"] > 0.8
    )
    assert (
        abs(correlations["FAR", "wind_speed.1"]) < 0.3
        and abs(correlations["A", "air_temperature.1"]) < 0.3
    )


def test_preserves_qc_flag_frequencies_and_autocorrelation(drawn):
    flags = drawn.sort_values(["station", "field_name", "ts"]).qc
    assert 0.03 < (flags > 0).mean() < 0.07 and flags.autocorr() > 0.6
    assert flags[flags > 0].value_counts(normalize=True).to_dict() == pytest.approx(
        {1: 0.2, 2: 0.8}, abs=0.05
    )


def test_generates_only_observed_months_and_is_deterministic(spark, tmp_path, settings):
    rows = [
        make_reading(hour + 10, "A", "a.1", NEW_YEAR_TS + 3600 * hour, float(hour % 3))
        for hour in range(-10, 10)
    ]
    rows += [
        make_reading(hour + 50, "A", "b.1", NEW_YEAR_TS + 3600 * hour, float(hour % 4))
        for hour in range(10)
    ]
    write_table(tmp_path, "readings", rows)
    synthetic_rows = sorted(
        collect_rows(synthesize_correlated_weather(spark, str(tmp_path)))
    )
    assert Counter(field for _, field, *_ in synthetic_rows) == {
        "a.1": 2 * 744,
        "b.1": 744,
    }
    for start in range(3):
        write_table(tmp_path / "split", "readings", rows[::-1][start::3])
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert_same_rows(
        collect_rows(synthesize_correlated_weather(spark, str(tmp_path / "split"))),
        synthetic_rows,
    )
