"""Test the physical plan properties that determine job performance at scale."""

import re

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from swellmark.plans import layouts, readings


@pytest.fixture
def plan_of(spark, data_dir, settings, capsys):
    settings("spark.sql.maxMetadataStringLength", "1000")

    def explain(job):
        job(spark, data_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def scans_of(plan_of, monkeypatch):
    """Return a function that lists a table's file scans in the plans for a job's result and all its writes."""
    original_write = DataFrame.write.fget
    monkeypatch.setattr(
        DataFrame, "write", property(lambda df: df.explain() or original_write(df))
    )
    return lambda job, table: re.findall(
        rf"FileScan .*/{table}\.parquet.*", plan_of(job)
    )


@pytest.mark.parametrize(
    ("job", "table", "n_scans"),
    [
        (readings.export_station_months, "readings", 1),
        (layouts.similar_layouts, "field_catalog", 1),
    ],
)
def test_multi_pass_jobs_do_not_rescan_input(scans_of, job, table, n_scans):
    assert len(scans_of(job, table)) == n_scans


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    scan = next(
        line
        for line in plan_of(readings.align_waves_with_wind).splitlines()
        if "FileScan" in line
    )
    assert "PushedFilters: [In(field_name" in scan
    assert scan.endswith(
        "struct<reading_id:bigint,station:string,field_name:string,ts:bigint,raw_value:double>"
    )


@pytest.mark.parametrize(
    "job",
    [
        readings.profile_station_months,
        readings.resample_readings,
        readings.normal_fit_distance,
        readings.rolling_outliers,
        readings.sigma_clipped_profile,
        readings.cycle_amplitudes,
    ],
)
def test_jobs_shuffle_once_to_deduplicate_and_once_to_transform(plan_of, job):
    assert plan_of(job).count("Exchange") == 2
