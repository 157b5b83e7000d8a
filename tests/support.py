"""Helpers that build input tables and compare results."""

import math
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from swellmark.sources.tables import SCHEMAS
from swellmark.sql_forms import build_job_sql

NEW_YEAR_TS = 1_609_459_200


def arrow_table(schema, rows):
    """Build an Arrow table with the given Spark schema from tuples or dicts. Dicts may omit columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [r if isinstance(r, dict) else dict(zip(arrow_schema.names, r)) for r in rows],
        arrow_schema,
    )


def create_df(spark, schema, rows):
    """Create a DataFrame from rows. ``schema`` is a DDL string or the name of an input table."""
    return spark.createDataFrame(arrow_table(schema, rows), SCHEMAS.get(schema, schema))


def write_table(data_dir, name, rows):
    """Append rows to an input table as a new Parquet part file."""
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table(name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def make_reading(
    reading_id, station, field_name, ts, raw_value, qc=0, delay=60, **flags
):
    """Build a ``readings`` row received ``delay`` seconds after its event time."""
    row = {
        "reading_id": reading_id,
        "station": station,
        "field_name": field_name,
        "ts": ts,
        "raw_value": raw_value,
    }
    return {
        **row,
        "qc": qc,
        "received_at": datetime(1970, 1, 1) + timedelta(seconds=ts + delay),
        **flags,
    }


def make_file_lines(path, lines, start=1, step=1):
    """Build the ``csv_lines`` rows for one file."""
    return [(path, start + step * index, line) for index, line in enumerate(lines)]


def make_source_file(path, times, **variables):
    """Build a ``source_files`` row with one root variable and one sensor containing the given variables."""
    sensor_vars = [
        {
            "var_name": name,
            (
                "chars" if any(isinstance(value, str) for value in values) else "nums"
            ): values,
        }
        for name, values in variables.items()
    ]
    sensors = [{"sensor_name": "s", "vars": sensor_vars}]
    return (
        path,
        times,
        [{"var_name": "depth", "nums": [2.5, 9.0]}],
        [{"payload_name": "p", "sensors": sensors}],
    )


def connect_duckdb(data_dir):
    """Return a DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        table_path = Path(data_dir) / f"{name}.parquet"
        if table_path.exists():
            connection.read_parquet(
                str(table_path / "*.parquet" if table_path.is_dir() else table_path)
            ).create_view(name)
    return connection


def collect_rows(df):
    """Collect a DataFrame as a list of tuples."""
    return list(zip(*[column.to_pylist() for column in df.toArrow().columns]))


def assert_matches_sql(df, connection, name):
    """Assert that the DataFrame has the same columns and rows as the named SQL query."""
    relation = connection.sql(build_job_sql(name))
    expected = relation.fetchall()
    assert expected, "an empty result would prove nothing"
    assert df.columns == relation.columns
    assert_same_rows(collect_rows(df), expected)


def assert_same_rows(actual, expected):
    """Assert that the rows match, ignoring order and allowing for floating-point rounding."""
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _values_match(
            actual_row, expected_row
        ), f"\n     got {actual_row}\nexpected {expected_row}"
    assert len(actual) == len(expected)


def _sort_key(row):
    exact_values = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float | list)
    ]
    return exact_values, [value for value in row if isinstance(value, float)]


def _values_match(got, wanted):
    if isinstance(got, list | tuple) and isinstance(wanted, list | tuple):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-7, abs_tol=1e-8)
    return got == wanted
