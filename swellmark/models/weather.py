"""Generate synthetic weather that preserves correlations across time, fields and stations.

The model is a Gaussian copula over hourly values, fitted per station, field and calendar month:

* quantiles map normal scores to values, preserving each field's distribution and physical limits;
* two daily harmonics and an AR(1) process capture the diurnal cycle and autocorrelation;
* a correlation matrix per station captures the dependence between its fields;
* stations in the same sea area share a noise component, weighted by their observed correlation;
* gusts are sampled as a ratio to wind speed, so they exceed it as often as observed gusts do;
* a Markov chain per field, over its observed QC codes, produces runs of consecutive faults.

All parameters are fitted with Spark aggregations. Only the sequential sampling of each station-month,
at most 744 hours, runs in NumPy.
"""

import math
from bisect import bisect
from itertools import accumulate
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swellmark.functions.fields import WIND_GUST, WIND_SPEED, is_direction
from swellmark.functions.geometry import wrap_angle
from swellmark.functions.statistics import clip, normal_quantile, pearson
from swellmark.functions.times import (
    DAY,
    HOUR,
    floor_to_interval,
    hour_of_day,
    month_start_ts,
    rows_in_month,
    utc_date,
)
from swellmark.models.persistence import lag_hours
from swellmark.operators.correlation import correlate_fields
from swellmark.operators.neighbours import find_connected_components
from swellmark.operators.partitioning import (
    broadcast_if_small,
    skew_aware_join,
    tasks_for_rows,
)
from swellmark.operators.positions import compute_median_positions
from swellmark.operators.readings import (
    QC_GOOD,
    SERIES_KEYS,
    SERIES_DAY_KEYS,
    SERIES_MONTH_KEYS,
    with_day,
)
from swellmark.operators.series import resample
from swellmark.workspace import materialize, materialize_bucketed

# Normal scores at which quantiles are stored. The outermost knots map to the minimum and maximum.
KNOTS = np.linspace(-3.4, 3.4, 35)
KNOT_PROBABILITIES = [0.0, *(NormalDist().cdf(knot) for knot in KNOTS[1:-1]), 1.0]
# Hourly values outside the p5-p95 range by more than this multiple of its width are excluded as spikes.
SPIKE_RANGES = 5
DAILY_HARMONICS = (1, 2)
# Each series' diurnal cycle is shrunk towards its field's all-station cycle, weighted as this many hours.
POOLED_CYCLE_HOURS = 48
# Persistence is clipped to [0, MAX_PERSISTENCE]: 1 gives a constant series, and negative values are sampling noise.
MAX_PERSISTENCE = 0.995
# Added to gust and wind speed, in m/s, to keep their ratio finite when there is no wind.
CALM_OFFSET = 1.0
STATION_MONTH = ["station", "month"]
SAMPLE_SCHEMA = "station string, field_name string, start_ts bigint, values array<double>, codes array<int>"


def synthesize_weather(
    readings: DataFrame, year: int, seed: int = 0, n_tasks: int | None = None
) -> DataFrame:
    """Generate hourly ``value`` and ``qc`` in ``year`` for every series and calendar month with good readings.

    Readings are bucketed by series and day, and hourly values by station and month. Each is materialized
    once into ``n_tasks`` buckets, so most downstream steps avoid a shuffle.
    """
    n_tasks = n_tasks or tasks_for_rows(readings)
    readings = materialize_bucketed(
        with_day(readings).select(*SERIES_DAY_KEYS, "ts", "value", "qc"),
        SERIES_DAY_KEYS,
        n_tasks,
    )
    areas = find_connected_components(compute_median_positions(readings)).select(
        "station", F.col("group_name").alias("area")
    )
    hourly = materialize(
        _hourly_anomalies(
            readings.where((F.col("qc") == QC_GOOD) & F.col("value").isNotNull()),
            n_tasks,
        )
        .join(broadcast_if_small(materialize(areas)), "station", "left")
        .withColumn("area", F.coalesce("area", "station"))
    )
    target_year, month = F.lit(year), F.col("month")

    def noise_seed(scope: str) -> Column:
        return F.shiftrightunsigned(
            F.xxhash64(
                F.lit(seed), F.lit(scope), scope, "field_name", target_year, month
            ),
            1,
        )

    models = (
        _fit_series_models(hourly.repartition(n_tasks, *SERIES_KEYS))
        .join(_field_correlations(hourly), SERIES_KEYS, "left")
        .join(_mean_area_correlation(hourly, n_tasks), ["area", "field_name"], "left")
        .join(_count_flag_transitions(readings), "field_name")
        .fillna(0.0)
        .withColumns(
            {
                "start_ts": month_start_ts(target_year, month),
                "n_hours": rows_in_month(target_year, month, F.lit(1), leap_days=True),
                "own_seed": noise_seed("station"),
                "area_seed": noise_seed("area"),
            }
        )
    )
    value = F.col("hour.values")
    return (
        models.groupBy(*STATION_MONTH)
        .applyInPandas(_sample_month, SAMPLE_SCHEMA)
        .select(
            "*", F.posexplode(F.arrays_zip("values", "codes")).alias("step", "hour")
        )
        .select(
            *SERIES_KEYS,
            (F.col("start_ts") + F.col("step") * HOUR).alias("ts"),
            F.when(is_direction(F.col("field_name")), F.pmod(value, F.lit(360.0)))
            .otherwise(value)
            .alias("value"),
            F.col("hour.codes").alias("qc"),
        )
    )


def _hourly_levels(good_readings: DataFrame, n_tasks: int) -> DataFrame:
    """Compute the hourly ``level`` to model.

    This is the angle from ``origin`` for directions, the ratio to the ``relative_to`` wind field for
    gusts that have one, and the hourly mean otherwise.
    """
    month_window = Window.partitionBy(*SERIES_MONTH_KEYS)
    field_name = F.col("field_name")
    gust_prefix, wind_prefix = (
        field.removesuffix("1") for field in (WIND_GUST, WIND_SPEED)
    )
    wind_field = F.when(
        field_name.startswith(gust_prefix),
        F.replace(field_name, F.lit(gust_prefix), F.lit(wind_prefix)),
    )
    hour_window = Window.partitionBy(
        *STATION_MONTH, F.coalesce(wind_field, field_name), "hour_ts"
    )
    gust_ratio = F.try_divide(F.col("mean") + CALM_OFFSET, F.col("wind") + CALM_OFFSET)
    angle = F.radians("mean")
    is_circular = is_direction(field_name)
    # Measure directions from their circular mean to avoid the discontinuity at 0/360 degrees.
    circular_mean = F.degrees(
        F.atan2(
            F.avg(F.sin(angle)).over(month_window),
            F.avg(F.cos(angle)).over(month_window),
        )
    )
    level = F.when(is_circular, wrap_angle(F.col("mean") - F.col("origin"))).when(
        F.col("relative_to").isNotNull(), gust_ratio
    )
    return (
        resample(good_readings, [1])
        .where(F.col("mean").isNotNull())
        .withColumnRenamed("bucket_ts", "hour_ts")
        .withColumn("month", F.month(utc_date(F.col("hour_ts"))))
        .repartition(n_tasks, *STATION_MONTH)
        .withColumn(
            "wind",
            F.max(F.when(field_name.startswith(wind_prefix), F.col("mean"))).over(
                hour_window
            ),
        )
        .withColumn(
            "relative_to", F.when(F.count("wind").over(month_window) > 0, wind_field)
        )
        .withColumn("origin", F.when(is_circular, circular_mean).otherwise(0.0))
        .withColumn("level", level.otherwise(F.col("mean")))
        .where(F.col("level").isNotNull())
        .select(*SERIES_MONTH_KEYS, "hour_ts", "origin", "relative_to", "level")
    )


def _hourly_anomalies(good_readings: DataFrame, n_tasks: int) -> DataFrame:
    """Return hourly levels with spikes removed and the standardized anomaly as ``value``.

    The anomaly is the normal score minus the diurnal cycle.
    """
    month_window = Window.partitionBy(*SERIES_MONTH_KEYS)
    n_hours = F.count("*").over(month_window)
    rank_window = month_window.orderBy("level")
    p5, p95 = F.col("middle")[0], F.col("middle")[1]
    mid_rank = (
        (F.rank().over(rank_window) - 1) / n_hours + F.cume_dist().over(rank_window)
    ) / 2
    normal_scores = materialize_bucketed(
        _hourly_levels(good_readings, n_tasks)
        .withColumn("middle", F.percentile("level", [0.05, 0.95]).over(month_window))
        .where(
            F.col("level").between(
                p5 - SPIKE_RANGES * (p95 - p5), p95 + SPIKE_RANGES * (p95 - p5)
            )
        )
        .withColumn("mid_rank", mid_rank)
        .withColumn("score", normal_quantile(F.col("mid_rank")))
        .drop("middle", "mid_rank"),
        STATION_MONTH,
        n_tasks,
    )
    phase = F.pmod("hour_ts", F.lit(DAY)) * (math.tau / DAY)
    fourier_terms = [
        trig_fn(phase * harmonic)
        for harmonic in DAILY_HARMONICS
        for trig_fn in (F.cos, F.sin)
    ]
    amplitudes = [2 * F.col("score") * term for term in fourier_terms]
    pooled_coefficients = normal_scores.groupBy("field_name").agg(
        F.array(*map(F.avg, amplitudes)).alias("pooled")
    )
    shrunk_coefficients = [
        (F.sum(amplitude).over(month_window) + POOLED_CYCLE_HOURS * F.col("pooled")[i])
        / (n_hours + POOLED_CYCLE_HOURS)
        for i, amplitude in enumerate(amplitudes)
    ]
    return (
        skew_aware_join(
            normal_scores, materialize(pooled_coefficients), ["field_name"], "station"
        )
        .withColumn("cycle", F.array(*shrunk_coefficients))
        .withColumn(
            "anomaly",
            F.col("score")
            - sum(F.col("cycle")[i] * term for i, term in enumerate(fourier_terms)),
        )
        .withColumn("spread", F.stddev_pop("anomaly").over(month_window))
        .withColumn("value", F.zeroifnull(F.try_divide("anomaly", "spread")))
        .drop("pooled", "score", "anomaly")
    )


def _fit_series_models(hourly: DataFrame) -> DataFrame:
    persistence = clip(pearson(F.col("value"), F.col("previous")), 0.0, MAX_PERSISTENCE)
    return (
        hourly.withColumn("previous", lag_hours("value"))
        .groupBy(*SERIES_MONTH_KEYS, "area")
        .agg(
            *[
                F.first(name).alias(name)
                for name in ("origin", "relative_to", "cycle", "spread")
            ],
            F.percentile("level", KNOT_PROBABILITIES).alias("quantiles"),
            persistence.alias("persistence"),
        )
    )


def _field_correlations(hourly: DataFrame) -> DataFrame:
    correlations = correlate_fields(
        hourly.select(*SERIES_KEYS, "hour_ts", "value")
    ).where(F.col("correlation").isNotNull())
    by_field = correlations.groupBy("station", F.col("field_a").alias("field_name"))
    return by_field.agg(
        F.collect_list(F.struct("field_b", "correlation")).alias("links")
    )


def _mean_area_correlation(hourly: DataFrame, n_tasks: int) -> DataFrame:
    """Compute the mean pairwise correlation between stations, per area and field.

    Summing the cross products as ``sum(x)**2 - sum(x**2)`` avoids a self-join.
    """
    value, n = F.col("value"), F.count("*")
    return (
        hourly.withColumn("day", floor_to_interval(F.col("hour_ts"), DAY))
        .repartition(n_tasks, "area", "field_name", "day")
        .groupBy("area", "field_name", "day", "hour_ts")
        .agg(
            (F.sum(value) ** 2 - F.sum(value**2)).alias("products"),
            (n * (n - 1)).alias("n_pairs"),
        )
        .groupBy("area", "field_name")
        .agg(
            clip(F.try_divide(F.sum("products"), F.sum("n_pairs")), 0.0, 1.0).alias(
                "coherence"
            )
        )
    )


def _count_flag_transitions(readings: DataFrame) -> DataFrame:
    """Count hour-to-hour QC code transitions per field, using each hour's first reading. Null flags count as good."""

    def hourly_transitions(df: DataFrame, within: list[str]) -> DataFrame:
        return (
            df.groupBy(
                *SERIES_DAY_KEYS, floor_to_interval(F.col("ts"), HOUR).alias("hour_ts")
            )
            .agg(F.min_by(F.coalesce("qc", F.lit(QC_GOOD)), "ts").alias("code"))
            .withColumn("previous", lag_hours("code", within=within))
        )

    # Only the midnight transition crosses day partitions, so only hours 23 and 0 are shuffled.
    is_midnight = hour_of_day(F.col("hour_ts")).eqNullSafe(0)
    midnight_transitions = hourly_transitions(
        readings.where(hour_of_day(F.col("ts")).isin(23, 0)), SERIES_KEYS
    ).where(is_midnight)
    return (
        hourly_transitions(readings, SERIES_DAY_KEYS)
        .where(~is_midnight)
        .unionByName(midnight_transitions)
        .groupBy("field_name", "code", "previous")
        .count()
        .groupBy("field_name")
        .agg(F.collect_list(F.struct("code", "previous", "count")).alias("flag_steps"))
    )


def _sample_month(models: pd.DataFrame) -> pd.DataFrame:
    models = models.sort_values("field_name", ignore_index=True)
    n_hours = models["n_hours"][0]
    phase = np.arange(n_hours) * (math.tau * HOUR / DAY)
    fourier_terms = np.array(
        [
            trig_fn(phase * harmonic)
            for harmonic in DAILY_HARMONICS
            for trig_fn in (np.cos, np.sin)
        ]
    )
    scores = np.stack(models["cycle"]) @ fourier_terms + models[
        ["spread"]
    ].to_numpy() * _sample_anomalies(models, n_hours)
    values = [
        origin + np.interp(score, KNOTS, quantiles)
        for origin, score, quantiles in zip(
            models["origin"], scores, models["quantiles"]
        )
    ]
    values_by_field = dict(zip(models["field_name"], values))
    for gust_index, wind_field in models["relative_to"].dropna().items():
        values[gust_index] = np.maximum(
            values[gust_index] * (values_by_field[wind_field] + CALM_OFFSET)
            - CALM_OFFSET,
            0,
        )
    codes = [
        _sample_flags(transitions, seed, n_hours)
        for transitions, seed in zip(models["flag_steps"], models["own_seed"])
    ]
    return models[[*SERIES_KEYS, "start_ts"]].assign(values=values, codes=codes)


def _sample_anomalies(models: pd.DataFrame, n_hours: int) -> np.ndarray:
    """Sample correlated AR(1) processes with unit variance, one row per field."""
    index_by_field = {name: index for index, name in enumerate(models["field_name"])}
    correlation = np.eye(len(models))
    for i, field_pairs in models["links"].dropna().items():
        for pair in field_pairs:
            # Correlations are estimated over all months, so the other field may be missing from this month.
            if (j := index_by_field.get(pair["field_b"])) is not None:
                correlation[i, j] = correlation[j, i] = pair["correlation"]

    station_noise, area_noise = (
        np.array(
            [
                np.random.default_rng(seed).standard_normal(n_hours)
                for seed in models[column]
            ]
        )
        for column in ("own_seed", "area_seed")
    )
    coherence = models[["coherence"]].to_numpy()
    persistence = models["persistence"].to_numpy()
    noise = np.sqrt(coherence) * area_noise + np.sqrt(1 - coherence) * station_noise
    anomalies = (
        _covariance_sqrt(correlation * (1 - np.outer(persistence, persistence))) @ noise
    )
    anomalies[:, 0] = _covariance_sqrt(correlation) @ noise[:, 0]
    for hour in range(1, n_hours):
        anomalies[:, hour] += persistence * anomalies[:, hour - 1]
    return anomalies


def _covariance_sqrt(covariance: np.ndarray) -> np.ndarray:
    """Compute the symmetric square root of a covariance matrix.

    Entries estimated from different hours may not form a positive semidefinite matrix, so negative
    eigenvalues are clipped to zero and the rows are rescaled to preserve the variances.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    matrix_sqrt = eigenvectors * np.sqrt(eigenvalues.clip(0)) @ eigenvectors.T
    return (
        matrix_sqrt
        * np.sqrt(covariance.diagonal() / (matrix_sqrt**2).sum(axis=1))[:, None]
    )


def _sample_flags(transitions: np.ndarray, seed: int, n_hours: int) -> list[int]:
    """Sample hourly QC codes from a field's Markov chain.

    The marginal distribution is used for the first hour and after any code with no observed outgoing transition.
    """
    codes = sorted({transition["code"] for transition in transitions})
    counts = np.zeros((len(codes) + 1, len(codes)))
    for transition in transitions:
        counts[-1, codes.index(transition["code"])] += transition["count"]
        if transition["previous"] in codes:
            counts[
                codes.index(transition["previous"]), codes.index(transition["code"])
            ] += transition["count"]
    counts[counts.sum(axis=1) == 0] = counts[-1]
    cdfs = (counts.cumsum(axis=1) / counts.sum(axis=1, keepdims=True)).tolist()
    draws = np.random.default_rng([seed, 1]).random(n_hours).tolist()
    return [
        codes[state]
        for state in accumulate(
            draws, lambda state, draw: bisect(cdfs[state], draw), initial=-1
        )
    ][1:]
