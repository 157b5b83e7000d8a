"""Tests that compare approximate aggregates and goodness-of-fit statistics with brute-force results."""

from statistics import NormalDist

import pandas as pd
import pytest
from pyspark.sql import functions as F

from swellmark.functions.statistics import normal_cdf, normal_quantile
from swellmark.operators.readings import valid_readings
from swellmark.operators.sketches import estimate_distinct, estimate_quantiles
from swellmark.plans.readings import (
    approx_distinct_values,
    approx_field_quantiles,
    normal_fit_distance,
)
from swellmark.sql_forms import build_job_sql
from tests.support import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def values(duck):
    return duck.sql(build_job_sql("valid_readings")).df()


def test_normal_fit_distance_matches_ks_statistic(spark, data_dir, values):
    expected = []
    for key, group in values.groupby(["station", "field_name", "year_month"]).value:
        if group.nunique() > 1:
            n, fitted = len(group), NormalDist(group.mean(), group.std())
            cdf_diffs = [
                abs(fitted.cdf(x) - (rank + offset) / n)
                for rank, x in enumerate(sorted(group))
                for offset in (0, 1)
            ]
            expected.append((*key, n, fitted.mean, fitted.stdev, max(cdf_diffs)))
    assert_same_rows(collect_rows(normal_fit_distance(spark, data_dir)), expected)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, data_dir, values
):
    estimates = approx_field_quantiles(spark, data_dir).toPandas()
    groups = dict(list(values.groupby(["field_name", "year_month"]).value))
    assert len(estimates) == 7 * len(groups)
    for row in estimates.itertuples():
        group = groups[row.field_name, row.year_month]
        rank = row.pct / 100 * len(group)
        tolerance = 0.002 * len(group) + 1
        assert row.n_values == len(group) and (group == row.estimate).any()
        assert (
            (group < row.estimate).sum() - tolerance
            <= rank
            <= (group <= row.estimate).sum() + tolerance
        )


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir, duck):
    deliveries = duck.sql(build_job_sql("deliveries")).df().dropna(subset="value")
    groups = pd.concat([deliveries, deliveries.assign(year_month="all")]).groupby(
        ["field_name", "year_month"]
    )
    estimates = approx_distinct_values(spark, data_dir).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        group = groups.get_group((row.field_name, row.period))
        assert (row.min_value, row.max_value) == (group.value.min(), group.value.max())
        assert row.n_distinct_values == pytest.approx(group.value.nunique(), rel=0.05)
        assert row.n_stations == pytest.approx(group.station.nunique(), rel=0.05)


def test_sketches_stay_accurate_beyond_exact_mode(spark):
    n = 200_000
    columns = [
        "id as reading_id",
        "'A' as station",
        "'a.1' as field_name",
        "id as ts",
        "double(id) as raw_value",
    ]
    deliveries_df = spark.range(n).selectExpr(
        *columns, "0 as qc", "'' as detail_qc", "1 as release_flag"
    )
    for row in estimate_quantiles(valid_readings(deliveries_df)).collect():
        assert row.estimate / n == pytest.approx(row.pct / 100, abs=0.001)
    assert estimate_distinct(deliveries_df).first().n_distinct_values == pytest.approx(
        n, rel=0.03
    )


def test_normal_cdf_and_quantile_match_stdlib(spark):
    z = F.col("id") / 8
    probability = (F.col("id") + 400.5) / 801
    for row in (
        spark.range(-400, 401)
        .select(z, normal_cdf(z), probability, normal_quantile(probability))
        .collect()
    ):
        assert row[1] == pytest.approx(NormalDist().cdf(row[0]), abs=1e-14, rel=0)
        assert row[3] == pytest.approx(NormalDist().inv_cdf(row[2]), abs=5e-4)
