"""Fixtures for a shared Spark session and input tables from ``TEST_DATA_DIR`` with added edge-case rows."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from swellmark.session import build_session
from swellmark.sources.tables import SCHEMAS
from tests.odd_rows import build_edge_case_tables
from tests.support import connect_duckdb, write_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # A time zone with daylight saving and a half-hour offset exposes any result not computed in UTC.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "6g",
        # Tests finish before the JVM's optimizing JIT compiler would pay off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(spark, test_data, tmp_path_factory):
    """Return a directory containing the smallest sample tables plus the edge-case rows."""
    tables_dir = tmp_path_factory.mktemp("tables")
    edge_case_tables = build_edge_case_tables()
    for table_name in SCHEMAS:
        sample_rows = pq.read_table(
            test_data / "sf0.001" / f"{table_name}.parquet"
        ).to_pylist()
        write_table(tables_dir, table_name, sample_rows + edge_case_tables[table_name])
    return str(tables_dir)


@pytest.fixture(scope="session")
def duck(data_dir):
    with connect_duckdb(data_dir) as connection:
        yield connection


@pytest.fixture
def settings(spark):
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_values = {}

    def override_conf(key, value):
        original_values.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in original_values.items():
        spark.conf.set(key, value)
