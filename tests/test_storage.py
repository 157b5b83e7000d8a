"""Test table and file integrity with interrupted writes, retries and special characters in paths."""

import random
import shutil
from types import SimpleNamespace

import pytest
from swellmark.sources.filesystem import Location
from swellmark.sources.parquet_table import ParquetTable
from swellmark.sources.reading_store import ReadingStore
from swellmark.workspace import materialize, scratch_tables, get_checkpoint_dir
from tests.odd_rows import build_edge_case_tables
from tests.support import (
    assert_matches_sql,
    connect_duckdb,
    create_df,
    collect_rows,
    write_table,
)

SCHEMA = "key int, value string, part string"


@pytest.fixture
def table(spark, tmp_path):
    table = ParquetTable(Location(spark, tmp_path / "a [table]"), SCHEMA, "part")
    table.append(
        create_df(
            spark,
            SCHEMA,
            [(1, "old", "a"), (2, "old", "a"), (3, "old", "b"), (4, "old", "c")],
        )
    )
    return table


def test_merge_inserts_updates_and_deletes_without_touching_other_partitions(
    spark, table, tmp_path
):
    untouched_files = set((tmp_path / "a [table]" / "part=c").iterdir())
    stale_keys_df = create_df(
        spark, "key int, part string", [(1, "a"), (3, "b"), (5, "d")]
    )
    table.merge(
        create_df(spark, SCHEMA, [(1, "new", "a"), (5, "new", "d")]),
        ["key"],
        stale_keys_df,
    )
    assert sorted(collect_rows(table.read())) == [
        (1, "new", "a"),
        (2, "old", "a"),
        (4, "old", "c"),
        (5, "new", "d"),
    ]
    assert set((tmp_path / "a [table]" / "part=c").iterdir()) == untouched_files


def test_merge_recovers_from_partial_partition_overwrite(spark, table, monkeypatch):
    original_replace_partitions = ParquetTable.replace_partitions

    def fail_after_partial_write(self, df):
        original_replace_partitions(self, df.filter("key = 1"))
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ParquetTable, "replace_partitions", fail_after_partial_write)
        table.merge(create_df(spark, SCHEMA, [(1, "new", "a")]), ["key"])
    table.merge(create_df(spark, SCHEMA, [(1, "newer", "a")]), ["key"])
    assert sorted(collect_rows(table.read().filter("part = 'a'"))) == [
        (1, "newer", "a"),
        (2, "old", "a"),
    ]


def test_uncommitted_files_from_failed_append_are_ignored(spark, table, tmp_path):
    table_dir = tmp_path / "a [table]"
    uncommitted_dir = table_dir / "_temporary/0/task_202101010000_0001_m_000000/part=z"
    shutil.copytree(table_dir / "part=c", uncommitted_dir)
    table.append(create_df(spark, SCHEMA, [(5, "new", "c")]))
    assert sorted(key for key, _, _ in collect_rows(table.read())) == [1, 2, 3, 4, 5]


def test_reading_store_merge_is_idempotent_and_order_independent(spark, tmp_path):
    rows = build_edge_case_tables()["readings"]
    random.Random(0).shuffle(rows)
    write_table(tmp_path, "readings", rows)
    store = ReadingStore(Location(spark, tmp_path))
    for offset in (0, 1, 0, 2):
        store.merge(create_df(spark, "readings", rows[offset::3]))
    assert_matches_sql(store.read(), connect_duckdb(tmp_path), "upsert_readings")


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_tables_are_deleted_on_context_exit(spark):
    outer_df = materialize(spark.range(3))
    with scratch_tables():
        files = materialize(outer_df).inputFiles()
    assert (
        outer_df.count() == 3
        and files
        and not any(Location(spark, file).exists() for file in files)
    )


def test_cluster_session_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)


def test_local_session_creates_and_reuses_default_checkpoint_dir(monkeypatch, tmp_path):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    monkeypatch.setattr("swellmark.workspace.Location", lambda _, path: path)
    checkpoint_dirs = [None]
    spark_context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    local_session = SimpleNamespace(conf={}, sparkContext=spark_context)
    assert [get_checkpoint_dir(local_session), get_checkpoint_dir(local_session)] == [
        str(path) for path in tmp_path.iterdir()
    ] * 2
