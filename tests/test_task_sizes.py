"""Test that partition counts scale with input size and large tables avoid unnecessary shuffles and scans."""

import re

import numpy as np
import pytest
from pyspark.sql.classic.dataframe import DataFrame

from swellmark.operators import partitioning
from swellmark.operators.observations import ObservationFiles
from swellmark.operators.sensors import compute_neighbour_agreement
from swellmark.plans import learning, readings
from tests.support import (
    NEW_YEAR_TS,
    make_file_lines,
    create_df,
    make_reading,
    collect_rows,
    make_source_file,
    write_table,
)

OBSERVATION_PATH = "sea/2020/02/csv/NDBC_A_1.csv"
LINES = make_file_lines(
    OBSERVATION_PATH,
    [",x.1,y.1,z.1", *[f"{3600 * n},{n},{n % 3},7" for n in range(49)]],
)
STORED_PROFILES = [
    {"file_path": "wide.csv", "pos": pos, "field_name": f"x.{pos}"}
    for pos in range(1, 28)
]
READINGS = [
    make_reading(n, "A", "x.1", NEW_YEAR_TS + 3600 * n, float(n % 7))
    for n in range(100)
]


@pytest.fixture
def plans_of(spark, tmp_path, settings, monkeypatch, capsys):
    """Return a function that captures the plans for a job's writes and result, on inputs sized for five tasks."""
    write_table(tmp_path, "csv_lines", LINES)
    write_table(tmp_path, "readings", READINGS)
    write_table(
        tmp_path,
        "source_files",
        [make_source_file("loose.nc", list(range(50)), x=[1.0] * 50, y=[2.0] * 50)],
    )
    write_table(
        tmp_path,
        "stored_profiles",
        [{"file_path": "other.csv", "pos": 1, "field_name": "x.1"}],
    )
    write_table(tmp_path, "file_listing", [{"file_path": OBSERVATION_PATH}])
    write_table(
        tmp_path,
        "run_requests",
        [(1, OBSERVATION_PATH, "1", "csv", "s_", "24", "2024", "2")],
    )
    monkeypatch.setattr(partitioning, "core_count", lambda df: 2)
    monkeypatch.setattr(partitioning, "CELLS_PER_TASK", 40)
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 20)
    original_write = DataFrame.write.fget
    monkeypatch.setattr(
        DataFrame, "write", property(lambda df: df.explain() or original_write(df))
    )
    settings("spark.sql.maxMetadataStringLength", "1000")

    def explain(job):
        job(spark, str(tmp_path)).explain()
        return re.sub(r"#\d+L?", "", capsys.readouterr().out)

    return explain


def test_file_selection_uses_broadcast_semi_join(spark, settings, capsys):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    ObservationFiles(
        create_df(spark, "csv_lines", LINES),
        create_df(spark, "file_path string", [(OBSERVATION_PATH,)]),
    ).rows().explain()
    assert re.findall(r"(\w+Join) .*LeftSemi", capsys.readouterr().out) == [
        "BroadcastHashJoin"
    ]


def test_weather_synthesis_scans_readings_once(plans_of):
    assert (
        len(
            re.findall(
                r"FileScan .*/readings\.parquet",
                plans_of(learning.synthesize_correlated_weather),
            )
        )
        == 1
    )


def test_resampling_partition_count_scales_with_output_buckets(plans_of):
    assert "hashpartitioning(station, field_name, day, 11)" in plans_of(
        readings.resample_readings
    )


def test_readings_are_repartitioned_before_aggregation(plans_of):
    plan = plans_of(readings.approx_field_quantiles)
    assert plan.rindex("Aggregate") < plan.index(
        "hashpartitioning(station, field_name, ts, 5)"
    )


def test_export_pivot_and_line_numbering_partitions_scale_with_row_count(plans_of):
    assert (
        plans_of(readings.export_station_months).count(
            "hashpartitioning(station, day, 5), REPARTITION"
        )
        == 2
    )


@pytest.mark.parametrize(
    "job", [readings.sigma_clipped_profile, learning.predict_quality_flags]
)
def test_monthly_series_partitions_scale_with_row_count(plans_of, job):
    assert "hashpartitioning(station, field_name, month, 5)" in plans_of(job)


def test_neighbours_are_joined_by_day_and_compared_by_hour(spark, capsys):
    means = {
        "A": {22: 9.0, 23: 5.0, 24: 7.0, 25: None},
        "B": {23: 2.0, 24: 4.0, 25: 1.0, 26: 1.0},
    }
    rows = [
        (station, "x.1", 3600 * hour, mean)
        for station in means
        for hour, mean in means[station].items()
    ]
    hourly_df = create_df(
        spark, "station string, field_name string, bucket_ts bigint, mean double", rows
    )
    neighbours_df = create_df(
        spark, "station string, neighbour string, distance_km double", [("A", "B", 8.0)]
    )
    agreement_df = compute_neighbour_agreement(hourly_df, neighbours_df)
    agreement_df.explain()
    assert not re.search(r"Join .*bucket_ts", capsys.readouterr().out)
    assert collect_rows(agreement_df) == [("A", "x.1", "B", 8.0, 2, 3.0, 3.0)]


def walk_physical_plan(node, stop_at=None):
    """Yield a physical plan node and its descendants, skipping subtrees whose root is named ``stop_at``."""
    yield node
    for child in map(node.children().apply, range(node.children().size())):
        if child.nodeName() != stop_at:
            yield from walk_physical_plan(child, stop_at)
