"""Manage intermediate tables and default outputs on shared storage that survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from swellmark.sources.filesystem import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_temp_tables: ContextVar[list[Location] | None] = ContextVar("scratch", default=None)


def get_checkpoint_dir(spark: SparkSession) -> Location:
    """Return the configured checkpoint directory. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="swellmark-"))
        checkpoint_dir = sc.getCheckpointDir()
    return Location(spark, checkpoint_dir)


def resolve_output_dir(spark: SparkSession, output_root: str | None) -> Location:
    """Return ``output_root`` if set, otherwise a unique location under the checkpoint directory."""
    if output_root:
        return Location(spark, output_root)
    return get_checkpoint_dir(spark) / f"output-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, *, lasting: bool = False) -> DataFrame:
    """Write ``rows`` to a new Parquet table under the checkpoint directory and read it back.

    This truncates the lineage, survives executor loss and gives Spark accurate size statistics, so
    downstream joins broadcast the result only if it is actually small. The table is deleted when the
    enclosing ``scratch_tables`` block exits, or at application exit if there is none or ``lasting`` is set.
    """
    spark = rows.sparkSession
    with _allocate_table_location(spark, lasting) as location:
        rows.write.parquet(location.uri)
    return spark.read.schema(rows.schema).parquet(location.pattern)


def materialize_bucketed(
    rows: DataFrame,
    keys: Sequence[str],
    n_buckets: int,
    *,
    lasting: bool = False,
    **options: str,
) -> DataFrame:
    """Like ``materialize``, but bucket by ``keys`` so repeated joins on them do not reshuffle a large table.

    ``options`` are passed to the Parquet writer.
    """
    spark = rows.sparkSession
    table_name = f"swellmark_{uuid.uuid4().hex}"
    with _allocate_table_location(spark, lasting) as location:
        writer = rows.repartition(n_buckets, *keys).write.bucketBy(n_buckets, *keys)
        writer.saveAsTable(table_name, format="parquet", path=location.uri, **options)
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


@contextmanager
def scratch_tables() -> Iterator[None]:
    """Delete the temporary tables materialized in this block on exit. They must not be read afterwards."""
    locations: list[Location] = []
    token = _temp_tables.set(locations)
    try:
        yield
    finally:
        _temp_tables.reset(token)
        for location in locations:
            location.remove()


@contextmanager
def prompt_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action, so a loop keeps only one iteration's files on disk."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def _allocate_table_location(spark: SparkSession, lasting: bool) -> Iterator[Location]:
    location = get_checkpoint_dir(spark) / f"step-{uuid.uuid4().hex}"
    yield location
    temp_tables = _temp_tables.get()
    if temp_tables is None or lasting:
        location.remove_at_exit()
    else:
        temp_tables.append(location)
