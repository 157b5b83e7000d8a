"""Test that streaming jobs produce the same tables regardless of micro-batch boundaries and restarts."""

import random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from swellmark.jobs import find_jobs
from swellmark.sources.parquet_table import ParquetTable
from swellmark.sources.tables import SCHEMAS
from swellmark.streaming.conversion import stream_convert_source_files
from swellmark.streaming.sensors import stream_latest_values, stream_twin_differences
from swellmark.streaming.sessions import stream_reporting_sessions
from swellmark.streaming.summaries import stream_hourly_summary
from tests.odd_rows import build_edge_case_tables
from tests.support import (
    NEW_YEAR_TS,
    assert_matches_sql,
    connect_duckdb,
    make_reading,
    collect_rows,
    write_table,
)

STREAMING_JOBS = {
    name: job for name, job in find_jobs().items() if name.startswith("stream_")
}


@pytest.fixture(scope="module")
def shuffled(spark, tmp_path_factory):
    """Write shuffled edge-case rows to three files per table, so corrections can arrive before the originals."""
    input_dir = tmp_path_factory.mktemp("shuffled")
    tables = build_edge_case_tables()
    for name in SCHEMAS:
        random.Random(0).shuffle(tables[name])
        for offset in range(3):
            write_table(input_dir, name, tables[name][offset::3])
    return str(input_dir)


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_replaying_uncommitted_batch_is_idempotent(
    spark, shuffled, tmp_path, monkeypatch, name
):
    original_foreach_batch = DataStreamWriter.foreachBatch

    def foreach_batch_with_failure(writer, process_batch):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if batch_id == 1:
                raise InterruptedError("stopped by the test")

        return original_foreach_batch(writer, process_then_fail)

    def run_stream():
        return STREAMING_JOBS[name](
            spark, shuffled, output_root=str(tmp_path), files_per_batch=1
        )

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(DataStreamWriter, "foreachBatch", foreach_batch_with_failure)
        run_stream()
    assert_matches_sql(run_stream(), connect_duckdb(shuffled), name)


def test_late_data_merges_sessions_after_failure_between_table_writes(
    spark, tmp_path, monkeypatch
):
    def run_stream():
        return sorted(
            collect_rows(
                stream_reporting_sessions(
                    spark, str(tmp_path), output_root=str(tmp_path / "out")
                )
            )
        )

    write_table(
        tmp_path,
        "readings",
        [make_reading(1, "A", "a.1", 0, 1.0), make_reading(2, "A", "a.1", 14_400, 1.0)],
    )
    assert run_stream() == [("A", 0, 0, 1, 1), ("A", 14_400, 14_400, 1, 1)]
    write_table(
        tmp_path,
        "readings",
        [make_reading(3, "A", "a.1", 7200, 1.0), make_reading(4, "A", "b.1", 0, 1.0)],
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(ParquetTable, "append", None)
        run_stream()
    assert run_stream() == [("A", 0, 14_400, 3, 2)]


def test_batch_does_not_rewrite_old_session_partitions(spark, tmp_path):
    def ingest_readings(*timestamps):
        write_table(
            tmp_path,
            "readings",
            [make_reading(ts, "A", "a.1", ts, 1.0) for ts in timestamps],
        )
        sessions_df = stream_reporting_sessions(
            spark, str(tmp_path), output_root=str(tmp_path / "out")
        )
        return sorted(collect_rows(sessions_df)), set(
            (tmp_path / "out/reporting_sessions/sessions/month=1970-01").iterdir()
        )

    _, old_files = ingest_readings(0, NEW_YEAR_TS - 60)
    assert ingest_readings(NEW_YEAR_TS + 60) == (
        [("A", 0, 0, 1, 1), ("A", NEW_YEAR_TS - 60, NEW_YEAR_TS + 60, 2, 1)],
        old_files,
    )


def test_latest_values_table_keeps_initial_bucket_count(spark, tmp_path):
    for ts, n_buckets in ((1, 20), (2, 3)):
        write_table(
            tmp_path,
            "readings",
            [make_reading(ts, f"S{i}", "a.1", ts, 1.0) for i in range(200)],
        )
        latest_df = stream_latest_values(
            spark, str(tmp_path), output_root=str(tmp_path / "out"), n_buckets=n_buckets
        )
        assert collect_rows(latest_df.groupBy("ts").count()) == [(ts, 200)]
        assert len(list(tmp_path.glob("out/latest_values/latest/bucket=*"))) == 20


def test_retracted_value_deletes_only_sensor_pair_of_day(spark, tmp_path):
    def run_stream():
        return collect_rows(
            stream_twin_differences(
                spark, str(tmp_path), output_root=str(tmp_path / "out")
            )
        )

    paired_readings = [
        make_reading(1, "A", "wind_direction.2", 0, 5.0),
        make_reading(2, "A", "wind_direction.1", 0, 355.0),
    ]
    write_table(tmp_path, "readings", paired_readings)
    assert run_stream() == [("A", "wind_direction", 0, 355.0, 5.0, 10.0)]
    write_table(
        tmp_path, "readings", [make_reading(3, "A", "wind_direction.1", 0, None)]
    )
    assert run_stream() == []


def test_late_rows_are_quarantined_without_duplicates(spark, tmp_path):
    late_reading = make_reading(2, "A", "a.1", NEW_YEAR_TS, 9.0, delay=86_400.5)
    write_table(
        tmp_path,
        "readings",
        [
            make_reading(1, "A", "a.1", NEW_YEAR_TS, 1.0, delay=86_400),
            late_reading,
            late_reading,
        ],
    )
    hourly_df = stream_hourly_summary(
        spark, str(tmp_path), output_root=str(tmp_path / "out")
    )
    assert collect_rows(hourly_df) == [("A", "a.1", NEW_YEAR_TS, 1, 1, 1.0, 1.0, 1.0)]
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/out/hourly_summary/late_rows").select(
            "reading_id"
        )
    ) == [(2,)]
