"""Test jobs on a small archive against hand-calculated results."""

import pytest

from swellmark.jobs import find_jobs
from tests.support import make_file_lines, collect_rows, write_table

FEBRUARY_CSV_DIR = "sea/2020/02/csv/"
A1, A2, ADCP, B, LOOSE = (
    FEBRUARY_CSV_DIR + n
    for n in ("NDBC_A_1.csv", "sim_A_0.csv", "0_adcp_.csv", "NDBC_B_1.csv", "x.csv")
)
PROFILE_PATH_PREFIX = "sea/2020/02/analysis/analysis_"
JAN, FEB, MAR, OTHER = (
    f"sea/2020/{name}_1.nc" for name in ("01/A", "02/A", "03/A", "01/B")
)
TABLES = {
    "file_listing": [
        {"file_path": path}
        for path in (A1, A2, ADCP, B, LOOSE, f"{PROFILE_PATH_PREFIX}NDBC_A_1.csv")
    ],
    "run_requests": [
        (1, A2, " 1 ", "csv", "sim__", "5 Hours", "2024-2023", "3-1-2"),
        (2, "sea/2020/02/csv/unknown.csv", "0", "csv", None, "1", "2024", "1"),
        (3, A1, "five", "", None, "1", "2024", "1"),
        (4, A1, "5", "csv", None, " 2 Hours", "2024", "1"),
        (5, A1, "5", "csv", None, "2", "2024", "1-13"),
    ],
    "csv_lines": make_file_lines(
        "f",
        [
            ",whole.1,wind_direction.1,wild.1,note.1",
            "10,3,-32767,1e35,7",
            "",
            "20,-32767,1.5,-1e6,n/a",
            "cut,1",
            "99,5.0,1.5,nan,-32767",
            "40,1,1.5",
            "50,3,NA,2,x",
        ],
    ),
    "stored_profiles": [
        {"file_path": f"{PROFILE_PATH_PREFIX}{stem}.csv", "pos": 1, "field_name": name}
        for stem, name in [
            ("A_202001", "a.1"),
            ("A_202002", "time.1"),
            ("B_2020021_202002", "a.1"),
            ("C_20200", "a.1"),
        ]
    ],
    "exemplar_fields": [(1, "p.s.a"), (2, "p.s.b"), (3, "p.t.a")],
    "field_catalog": [
        (path, 10 * pos, f"x.{leaf}")
        for path, leaves in {JAN: "aba", FEB: "aba", MAR: "bac", OTHER: "aab"}.items()
        for pos, leaf in enumerate(leaves)
    ],
}
FEB_2023 = (1_675_209_600, 1_675_209_600 + 671 * 3600)


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("worked")
    for name, rows in TABLES.items():
        write_table(input_dir, name, rows)
    return lambda job_name, **options: find_jobs()[job_name](
        spark, str(input_dir), **options
    )


def test_layout_similarity_threshold_is_inclusive(run):
    assert collect_rows(run("similar_layouts", threshold=0.5)) == [
        (JAN, MAR, 2, 0.5, 3, 1)
    ]


def test_leaf_counts_include_exemplar_counts(run):
    counts = [row[1:] for row in collect_rows(run("leaf_counts")) if row[0] == MAR]
    assert sorted(counts) == [
        ("a", 1, 10, 10, 2),
        ("b", 1, 0, 0, 1),
        ("c", 1, 20, 20, 0),
    ]
