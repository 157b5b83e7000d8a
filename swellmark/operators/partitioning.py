"""Partition sizing and skew handling for cases where Spark's defaults distribute work unevenly."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_BYTES = 64 * 2**20
# Maximum number of rows to sort in one task for a group with no known size bound.
SORT_LIMIT = 1_000_000
# Counting or sorting this many cells, or this many narrow rows, takes a few hundred MB per task.
CELLS_PER_TASK = 1_000_000
ROWS_PER_TASK = 500_000
# Size of a field profile, including its path, name and text values, relative to a narrow row.
PROFILE_WEIGHT = 5
# Spark's limit on the number of buckets per table.
MAX_TASKS = 100_000


def core_count(df: DataFrame) -> int:
    """Return the number of tasks the cluster runs concurrently (its default parallelism)."""
    return df.sparkSession.sparkContext.defaultParallelism


def tasks_for_input_splits(df: DataFrame) -> int:
    """Return the task count for rows with a fan-out of about 100x: one per input split, and at least one per core.

    By default, Spark sizes tasks by the input bytes before the fan-out, which leaves cores idle.
    """
    return max(core_count(df), df.rdd.getNumPartitions())


def tasks_for_cells(df: DataFrame, n_cells: Column) -> int:
    """Return the task count that targets ``CELLS_PER_TASK`` at any input size, given ``n_cells`` cells per row."""
    return _clamp_task_count(
        df, df.select(F.zeroifnull(F.sum(n_cells))).first()[0] / CELLS_PER_TASK
    )


def tasks_for_rows(df: DataFrame, fan_out: float = 1) -> int:
    """Return the task count for narrow rows that each expand to ``fan_out`` rows.

    For a Parquet table, the row count is read from the file footers.
    """
    return _clamp_task_count(df, df.count() * fan_out / ROWS_PER_TASK)


def tasks_for_fields(df: DataFrame, n_fields: Column) -> int:
    """Return the task count for field profile tables, given ``n_fields`` fields per row."""
    return _clamp_task_count(
        df,
        df.select(F.zeroifnull(F.sum(n_fields))).first()[0]
        * PROFILE_WEIGHT
        / ROWS_PER_TASK,
    )


def spread(df: DataFrame, keys: Sequence[str], n_tasks: int | None) -> DataFrame:
    """Repartition by ``keys`` into ``n_tasks`` partitions. If None, Spark picks the count from the compressed size."""
    return df.repartition(*keys) if n_tasks is None else df.repartition(n_tasks, *keys)


def groups_fit(df: DataFrame, keys: Sequence[str], max_rows: int) -> bool:
    """Return whether every group has at most ``max_rows`` rows."""
    return df.groupBy(*keys).count().filter(F.col("count") > max_rows).isEmpty()


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if a materialized table's measured size is small enough, otherwise a sort-merge join."""
    return F.broadcast(df) if _is_broadcastable(df) else df.hint("merge")


def skew_aware_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], salt_by: str
) -> DataFrame:
    """Inner-join a potentially skewed DataFrame to a lookup table with one row per key.

    The size of ``lookup`` is measured first, so it should be materialized. A small lookup table is
    broadcast. Otherwise ``df`` is salted by the hash of ``salt_by``, and each lookup row is
    replicated only to the salt values that occur for its key.
    """
    if _is_broadcastable(lookup):
        return df.join(F.broadcast(lookup), list(keys))
    salted = df.withColumn("salt", F.pmod(F.xxhash64(salt_by), F.lit(core_count(df))))
    salted_lookup = salted.select(*keys, "salt").distinct().join(lookup, list(keys))
    return salted.join(salted_lookup.hint("merge"), [*keys, "salt"]).drop("salt")


def _clamp_task_count(df: DataFrame, estimated_tasks: float) -> int:
    return min(max(core_count(df), math.ceil(estimated_tasks)), MAX_TASKS)


def _is_broadcastable(df: DataFrame) -> bool:
    n_bytes = df.select(
        F.zeroifnull(F.sum(F.octet_length(F.to_json(F.struct("*")))))
    ).first()[0]
    return n_bytes <= BROADCAST_BYTES
