"""Edge-case rows for every input table. All rows, including the corrupted text, are synthetic test data."""

import math
import random
from datetime import datetime
from itertools import count

from tests.support import NEW_YEAR_TS, make_file_lines, make_reading

NAN, INF = math.nan, math.inf
# 02:30 UTC on a day when 02:30 local time falls in the DST gap of the test session's time zone.
DST_GAP_TS = 1_615_689_000


def build_edge_case_tables():
    """Return the edge-case rows to append, keyed by table name."""
    return {
        "readings": _readings(),
        "csv_lines": _csv_lines(),
        "source_files": _source_files(),
        "stored_profiles": _stored_profiles(),
        "field_catalog": _field_catalog(),
        "file_listing": _file_listing(),
        "exemplar_fields": [
            (500, "p.s.Wind_Speed"),
            (700, "bare"),
            (900, "p.s.back`tick"),
        ],
        "run_requests": _run_requests(),
    }


def _readings():
    rng, ids, rows = random.Random(1), count(1), []

    def add_reading(*args, **kwargs):
        rows.append(make_reading(next(ids), *args, **kwargs))

    invalid_values = [None, NAN, INF, -INF, 9.96921e36, -32767.0, -1e6 - 1]
    fields = [
        "wind_direction.1",
        "wind_direction.2",
        "wind_direction.02",
        "wind_direction.10",
        "wind_speed.1",
    ]
    fields += [
        "significant_wave_height.1",
        "no dot",
        ".1",
        ".2",
        "a.b.1",
        "a.b.2",
        "É,\U0001f30a.1",
        "É\uff5e.1",
    ]
    for station in ["ODD1", "odd1", "ÖD/D 2"]:
        for _ in range(1500):
            value = (
                rng.choice(invalid_values)
                if rng.random() < 0.2
                else rng.choice([0.0, -0.0, 180.0, rng.uniform(-9, 370)])
            )
            add_reading(
                station,
                rng.choice(fields),
                NEW_YEAR_TS + 1800 * rng.randint(-100, 100) + rng.choice([0, 0, 0, 1]),
                value,
                qc=rng.choice([0, 0, 0, 0, 1, 2, -9, -32767, None]),
                delay=rng.choice(
                    [60, 60, 60, 0, -0.5, -7200, 86400, 86400.001, 500_000]
                ),
                detail_qc=rng.choice(["b'0'", "b'F'", "b'f'", "f", "b'", "b''", None]),
                release_flag=rng.choice([1, 1, 0, -9, None]),
            )
    for step, value in enumerate(
        [1.0] + [0.1] * 30 + [None] + [0.1] * 6 + [2.0] * 5 + [0.1] * 7 + [99.0]
    ):
        add_reading(
            "STUCK", "slow.1", NEW_YEAR_TS + (step - 20) * 30_000, value, qc=step % 2
        )
        add_reading("STUCK", "fast.1", NEW_YEAR_TS + (step - 34) * 600, value)
    for step in range(40):
        add_reading("STUCK", "constant.1", NEW_YEAR_TS + step * 1100, 0.1)
        add_reading("STUCK", "dead.1", NEW_YEAR_TS + step * 600, None)
        add_reading("STUCK", "heavy_tail.1", NEW_YEAR_TS + step * 60, 3.0**step)
    for ts in (-86_401, -1, 0, 7200, 14_401):
        add_reading("EPOCH", "wind_speed.1", ts, float(ts % 7))
    add_reading("LIMITS", "low.1", DST_GAP_TS, -1e6)
    add_reading("LIMITS", "high.1", DST_GAP_TS, 1e34)

    locations = [
        (10.0, 179.9),
        (10.1, -179.8),
        (89.9, 0.0),
        (89.8, 170.0),
        (95.0, 3.0),
        (5.0, None),
    ]
    locations += [(-60.0, 20.0)] * 6 + [
        (-40.0 + 1.2 * step + 0.003 * step**2, -100.0) for step in range(12)
    ]
    for index, location in enumerate(rng.sample(locations, len(locations))):
        for field, value in zip(["latitude.1", "longitude.1"], location):
            add_reading(f"PLACE{index}", field, NEW_YEAR_TS, value)
    return rows + rng.sample(rows, 200)


def _csv_lines():
    columns = {
        "whole.1": ["1", "2.0", "-32767", "+4", "5e0", "2"],
        "holed.1": ["", "-32767", "NA", "nan", "7", ""],
        "fills.1": ["9.96921e36", "-32767", "-1000000", "-1000001", "inf", "-inf"],
        "wind_direction.1": ["10", "-32600", "-32767", "20", "30", "10"],
        "wind_direction.2": ["10.5", "-32600", "-32767", "20", "-32500", "10"],
        "forms.1": [".5", "5.", "-0", "0", "1E-2", "1e999"],
        "stray.1": ["1", "1.0", " 2", "-32767", "0x1F", "1d"],
        "words.1": ["Infinity", "NaN", "+inf", "\u0663", "\U0001f30a", "\uff5e"],
        "flag_qc.1": ["b'0'", "0", "b'0'", "", "b'", 'say "hi"'],
        "empty.1": [""] * 6,
        "zero.1": ["0"] * 6,
        "tenth.1": ["0.1"] * 6,
        "impulse.1": ["0", "0", "-9", "0", "0", "0"],
        "swing.1": ["1", "-1", "1", "-1", "1", "-1"],
        "": ["1", "2", "3", "4", "5", "6"],
    }
    header = ",".join(["index", *columns, "whole.1"])
    data = [
        ",".join([str(NEW_YEAR_TS + 600 * i), *cells, str(i % 2)])
        for i, cells in enumerate(zip(*columns.values()))
    ]
    malformed_lines = [
        "",
        header,
        data[0] + ",extra",
        "123456789012,1",
        "-5,1",
        " 7,1",
        ",1",
    ]
    cardinality_lines = [",n8.1,n9.1,n10.1,n8_and_null.1"] + [
        f"{60 * i},{i % 8},{i % 9},{i % 10},{i % 9 or ''}" for i in range(25)
    ]
    folder = "odd base/2020/02/csv"
    return [
        *make_file_lines(
            f"{folder}/NDBC_ODD1_202002_D1_v00.csv",
            [header, *data[:3], *malformed_lines, *data[3:]],
            5,
            3,
        ),
        *make_file_lines(f"{folder}/NDBC_ODD1_202002_D2_v00.csv", cardinality_lines),
        *make_file_lines(
            f"{folder}/NDBC_ODD2_202002_D1_v00.csv",
            [",a.1,b.1", "30,1", "20", "20,3,4", "90,5,6", "95,2,1"],
        ),
        *make_file_lines(f"{folder}/NDBC_ODD3_202002_D1_v00.csv", [",a.1", "5,1"]),
        *make_file_lines(f"{folder}/NDBC_ODD4_202002_D1_v00.csv", [",a.1"]),
        *make_file_lines(
            f"{folder}/NDBC_ODD5_202002_D1_v00.csv", ["", "1", "2", "3,4"]
        ),
        *make_file_lines(
            f"{folder}/NDBC_ODD6_202002_D1_v00.csv", ["1,2", "3,x", "4,y"]
        ),
        *make_file_lines(f"{folder}/NDBC__202002.csv", [",a.1", "1,1", "2,2"]),
        *make_file_lines(
            f"{folder}/NDBC_ODD7_202002_adcp_v00.csv", [",a.1", "1,1", "2,2"]
        ),
        *make_file_lines(
            "../C:/_x/2020/12/csv/sim_NDBC_Ö+D%20_1.csv", [",a.1", "1,1", "2,3.5"]
        ),
        *make_file_lines("elsewhere.txt", [",a.1", "1,1", "2,2"]),
    ]


def _source_files():
    def make_variable(name, nums=None, chars=None):
        return {"var_name": name, "nums": nums, "chars": chars}

    def make_payload(name, *sensors):
        return {
            "payload_name": name,
            "sensors": [
                {"sensor_name": n, "vars": variables} for n, variables in sensors
            ],
        }

    variables = [
        make_variable("speed", [1.5, NAN, None]),
        make_variable("speed", [1.0, -32767.0, 3.0]),
        make_variable("speed", [9.96921e36, -32767.0, -INF]),
        make_variable("short", [1.0]),
        make_variable("flag", [1.0, 2.0, 3.0], ["0", None, ","]),
        make_variable("flag", [1.0, 2.0, 3.0], []),
        make_variable("flag", [1.0, 2.0, 3.0], ["0"]),
        make_variable("masked", None, [None, None, None]),
        make_variable("time_wpm_20", None, ["a", "b", "c"]),
        make_variable("dotted.speed", [1.0, 2.0, 3.0]),
        make_variable("nothing"),
        make_variable(None, [1.0, 2.0, 3.0]),
        None,
    ]
    root_vars = [
        ("datetime", [7.0]),
        ("first", [None, 1.0]),
        ("first", [NAN]),
        ("none", []),
        ("none", None),
        (None, [1.0]),
    ]
    root_vars = [{"var_name": name, "nums": nums} for name, nums in root_vars]
    payloads = [
        make_payload("p1", ("s1", variables), (None, None)),
        None,
        make_payload(None, (None, variables[:1])),
    ]
    ramp_vars = [
        make_variable("ramp", [step / 4 for step in range(1100)]),
        make_variable("flag", None, ["0", "f"] * 550),
    ]
    return [
        (
            "odd base/2021/03/NDBC_ODD1_202103.nc",
            [DST_GAP_TS, None, -1],
            [*root_vars, None],
            payloads,
        ),
        ("odd base/2021/03/NDBC_ODD2_202103.nc", [], root_vars, payloads),
        (
            "odd base/2020/03/NDBC_ODD3_202003.nc",
            list(range(1100)),
            None,
            [make_payload("p", ("s", ramp_vars))],
        ),
        ("odd base/2021/03/NDBC_ODD4_202103.NC", [1], root_vars, payloads),
        ("loose.nc.nc", None, None, [{"payload_name": "p", "sensors": None}]),
    ]


def _stored_profiles():
    def make_profile(path, fields, **defaults):
        return [
            {
                "file_path": path,
                "pos": 10 * pos,
                "field_name": name,
                "num_values": 5,
                "num_nulls": 1,
                **defaults,
                **overrides,
            }
            for pos, (name, overrides) in enumerate(fields.items())
        ]

    def make_normal_stats(mean, stddev, **overrides):
        return {
            "mean_text": mean,
            "stddev_text": stddev,
            "min_text": "-inf",
            "max_text": "12",
            **overrides,
        }

    distributions = [
        "{0: 0.5, '0': 0.25, nan: 0.125}",
        "{'a: b': 0.0, 'nan': 0.7, 'x}': 0.7, 3: 1e-3}",
        "{-9: 1}",
        *[
            "{}",
            None,
            "{0: 0.5",
            "{0: 1.5}",
            "{0: 0.5,1: 0.5}",
            "{a: 1}",
            "{'a,b': 1}",
            "{0: 1, }",
            "{0: nan}",
            "{",
        ],
    ]
    fields = {
        f"flag{n}_qc.1": {"distrib_text": text} for n, text in enumerate(distributions)
    }
    fields |= {
        "bare_qc": {"distrib_text": "{1: 1.0}"},
        "time.1": make_normal_stats("5", "1"),
        "wind_speed.1": make_normal_stats("100", "20"),
        "constant.1": make_normal_stats("0.1", "0"),
        "negative.1": make_normal_stats("1", "-1"),
        "endless.1": make_normal_stats("inf", "1"),
        "blank.1": make_normal_stats("3", None, num_nulls=4),
        "note.1": make_normal_stats("NA", "NA", data_type="object"),
    }
    basic_fields = {"wind_speed.1": make_normal_stats("5", "2")}
    path_prefix = "odd base/2020/01/analysis/analysis_"
    return [
        *make_profile(f"{path_prefix}NDBC_ODD1_202001_D1_202001.csv", fields),
        *make_profile(f"{path_prefix}NDBC_ODD1_209912_D1_209912.csv", basic_fields),
        *make_profile(f"{path_prefix}adcp_nodate.csv", basic_fields),
        *make_profile(f"{path_prefix}nostation.csv", basic_fields),
        *make_profile(
            "odd base/2019/01/analysis/analysis_NDBC_ODD1_201901.csv", basic_fields
        ),
        *make_profile(
            "odd base/2020/02/analysis/analysis_NDBC_ODD1_202002_D2_v00.csv",
            basic_fields,
        ),
        *make_profile(
            "odd base/2020/02/analysis/analysis_NDBC_ODD2_202002_D1_v00.csv",
            basic_fields,
        ),
        *make_profile(
            "odd base/2020/02/analysis/analysis_NDBC_ODD3_202002_D1_v00.csv",
            basic_fields,
            num_values=None,
        ),
        *make_profile(
            "odd base/2020/02/analysis/analysis_NDBC_ODD4_202002_D1_v00.csv",
            basic_fields,
        ),
        *make_profile(
            "/C:/_x [1]/2020/12/analysis/analysis_Ö+D%20_202012.csv", basic_fields
        ),
        *make_profile(
            "odd base/2020/13/analysis/analysis_NDBC_ODD1_202013.csv", fields
        ),
    ]


def _field_catalog():
    common_fields = [f"p.s.v{index}" for index in range(18)]
    fields_by_path = {
        "odd base/2020/01/NDBC_ODD1_1.nc": [
            "a.b.x",
            "x",
            "a.b.X",
            "a.b.x ",
            "a.b.",
            "bare",
        ],
        "odd base/2020/01/NDBC_ODD1_2.nc": [
            "c.d.x",
            "x",
            "a.b.X",
            "a.b.x ",
            "a.b.",
            "bare",
        ],
        "odd base/2020/04/NDBC_ODD1_1.nc": ["bare", "a.b.x", "new"],
        "odd base/2020/05/NDBC_ODD1_adcp_1.nc": ["other"],
        "odd base/2021/01/sim_ODD1_1.nc": common_fields,
        "odd base/2021/02/NDBC_ODD1_1.nc": common_fields[::-1],
        "odd base/2021/03/NDBC_ODD1_1.nc": [*common_fields, "y", "y"],
        "no/month/folder.nc": [*common_fields, "y", "z", "w"],
    }
    return [
        (path, 7 * pos - 3, name)
        for path, names in fields_by_path.items()
        for pos, name in enumerate(names)
    ]


def _file_listing():
    folder = "odd base/2020/02"
    earlier = datetime(2021, 3, 14, 2, 30)
    later = datetime(2021, 3, 14, 3, 15)
    names = [
        "NDBC_A_1.csv",
        "NDBC_A_1 b.csv",
        "A_adcp_.csv",
        "sim_simdata_B_1.csv",
        "NDBC_C.csv",
        "_x.csv",
        "Ä_1.txt",
    ]
    return [
        *[(f"{folder}/csv/{name}", 2**33, earlier) for name in names],
        (f"{folder}/NDBC_A_1.nc", 0, later),
        (f"{folder}/NDBC_C.nc", None, None),
        (f"{folder}/analysis/analysis_NDBC_C.csv", 1, earlier),
        (f"{folder}/analysis/analysis_Ä_1.txt", 1, earlier),
        (f"{folder}/analysis/analysis_lone.csv", 1, earlier),
        (f"{folder}/csv/deeper/NDBC_D_1.csv", 1, earlier),
        ("line\nbreak/2020/02/csv/NDBC_E_1.csv", 1, earlier),
        *[
            (path, 1, earlier)
            for path in [
                f"{folder}/csv/.csv",
                "/2020/02/csv/F_1.csv",
                f"{folder}/G_1.nc\n",
                "a/b.csv",
            ]
        ],
    ]


def _run_requests():
    valid_request = {
        "basis_path": "odd base/2020/02/csv/NDBC_A_1.csv",
        "num_stations": " 003 ",
        "csv_folder": "csv",
    }
    valid_request |= {
        "sim_prefix": "_x__",
        "data_freq": "5 Hours",
        "output_years": "2024 - 2023",
        "output_months": "3-1-2",
    }
    overrides = [
        {},
        {"num_stations": "10000000", "sim_prefix": None},
        {"csv_folder": "csv/deeper"},
        {"basis_path": "/2020/02/csv/F_1.csv"},
        {"basis_path": "a/b.csv"},
        {"output_years": "-2024"},
        {"output_years": "2024\n"},
        {"output_months": "\u0663"},
        {"num_stations": "9" * 30},
        {"num_stations": "+5"},
        {"csv_folder": ""},
        {"data_freq": " 2 Hours"},
        {"data_freq": "25"},
    ]
    return [
        {"request_id": request_id, **valid_request, **override}
        for request_id, override in enumerate(overrides)
    ]
