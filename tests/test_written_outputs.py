"""Test the files and auxiliary tables written by conversion, load and export jobs."""

import math
from swellmark.plans.readings import export_station_months
from tests.support import NEW_YEAR_TS, make_reading, write_table


def test_each_exported_month_has_its_own_header(spark, tmp_path):
    rows = [
        make_reading(1, "A", "b.1", NEW_YEAR_TS - 1, 1.5),
        make_reading(2, "A", "b.1", NEW_YEAR_TS + 86400, 2.5),
        make_reading(3, "A", "a.1", NEW_YEAR_TS, 3.5),
        make_reading(4, "A", "a.1", NEW_YEAR_TS, -32767.0),
    ]
    write_table(tmp_path, "readings", rows)
    export_station_months(spark, str(tmp_path), output_root=str(tmp_path / "out"))
    assert (tmp_path / "out/2020/12/csv/A_202012.csv").read_text().splitlines() == [
        "ts,datetime.1,time.1,b.1",
        "1609459199,2020-12-31 23:59:59,1609459199,1.5",
    ]
    assert (tmp_path / "out/2021/01/csv/A_202101.csv").read_text().splitlines() == [
        "ts,datetime.1,time.1,a.1,b.1",
        "1609459200,2021-01-01 00:00:00,1609459200,,",
        "1609545600,2021-01-02 00:00:00,1609545600,,2.5",
    ]
