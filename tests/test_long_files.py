"""Test that splitting long files into blocks gives the same results as processing them whole."""

import numpy as np
import pytest
from swellmark.operators.observations import ObservationFiles
from swellmark.sources.tables import read_table
from tests.odd_rows import build_edge_case_tables
from tests.support import connect_duckdb, make_file_lines, create_df, write_table


@pytest.fixture(scope="module")
def odd_lines(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("odd_lines")
    write_table(input_dir, "csv_lines", build_edge_case_tables()["csv_lines"])
    return str(input_dir)


def test_wide_file_with_few_lines_is_classified_as_long(spark):
    lines_df = create_df(
        spark, "csv_lines", make_file_lines("f", [",a.1" * 600, "1", "2"])
    )
    assert ObservationFiles(lines_df, long_file_lines=8).has_long_files
