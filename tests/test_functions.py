"""Example-based tests for column expressions."""

import math

import pytest
from pyspark.sql import functions as F

from swellmark.functions import paths, times, values
from tests.support import create_df, collect_rows


def test_parses_paths_from_trailing_segments(spark):
    file_paths = [
        "old/2019/a b/2020/01/csv/NDBC_A_1.csv",
        "a/2020/13/csv/A_1.csv",
        "/2020/01/csv/A_1.csv",
    ]
    path = paths.OBSERVATION.parse()
    parsed_df = create_df(
        spark, "file_path string", [(file_path,) for file_path in file_paths]
    ).select(
        path.base, path.year, path.month, path.station, path.sibling(paths.PROFILE)
    )
    profile_path = "old/2019/a b/2020/01/analysis/analysis_NDBC_A_1.csv"
    assert collect_rows(parsed_df) == [
        ("old/2019/a b", 2020, 1, "A", profile_path),
        (None,) * 5,
        (None,) * 5,
    ]


def test_february_has_28_days_unless_leap_days_enabled(spark):
    counts = [
        times.rows_in_month(F.lit(2024), F.lit(2), F.lit(5), leap_days)
        for leap_days in (False, True)
    ]
    assert tuple(spark.range(1).select(*counts).first()) == (134, 139)
