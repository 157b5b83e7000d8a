"""Helpers for ``foreachBatch`` processing and for storing history across micro-batches.

Corrections and redeliveries can arrive arbitrarily late, so no watermark could safely evict state.
History is therefore stored in tables, and each micro-batch reads only the days that it affects.
Spark replays an interrupted micro-batch on restart, so every batch handler must be idempotent.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swellmark.functions.times import DAY, floor_to_interval, month_label, utc_date
from swellmark.operators.readings import STATION_DAY_KEYS
from swellmark.sources.filesystem import Location
from swellmark.sources.parquet_table import ParquetTable
from swellmark.sources.tables import SCHEMAS
from swellmark.workspace import cached, scratch_tables

CALENDAR_SCHEMA = "day string, month string"
BUCKET_MARKER_PREFIX = "_buckets-"


def process_available(
    stream: DataFrame,
    root: Location,
    handler: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Run ``handler`` on each micro-batch available since the last checkpoint under ``root``, then stop."""

    def process_with_cleanup(batch: DataFrame, batch_id: int) -> None:
        with scratch_tables():
            handler(batch, batch_id)

    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_with_cleanup)
        .trigger(availableNow=True)
    )
    writer.option(
        "checkpointLocation", (root / "checkpoint").uri
    ).start().awaitTermination()


def with_date_partitions(df: DataFrame, ts_col: str = "ts") -> DataFrame:
    """Add the ``day`` and ``month`` columns used for partitioning and pruning."""
    date = utc_date(F.col(ts_col))
    return df.withColumns({"day": date.cast("string"), "month": month_label(date)})


def station_bucket(table: Location, n_buckets: int | None = None) -> Column:
    """Return a station hash bucket for partitioning tables with few rows per station and no natural date partition.

    A new table gets ``n_buckets`` buckets (default: one per core). The count is persisted for later runs.
    """
    markers = [
        name for name in table.child_names() if name.startswith(BUCKET_MARKER_PREFIX)
    ]
    if not markers:
        markers = [
            f"{BUCKET_MARKER_PREFIX}{n_buckets or table.spark.sparkContext.defaultParallelism}"
        ]
        (table / markers[0]).touch()
    return F.pmod(
        F.xxhash64("station"), F.lit(int(markers[0].removeprefix(BUCKET_MARKER_PREFIX)))
    ).cast("string")


def append_deduplicated(table: ParquetTable, deliveries: DataFrame) -> None:
    """Append distinct deliveries whose ``reading_id`` is not yet in the table.

    Duplicates share a timestamp, so only the days present in ``deliveries`` are scanned.
    """
    new_deliveries = table.unseen(
        with_date_partitions(deliveries.distinct()), ["reading_id"], "day"
    )
    table.append(new_deliveries.sortWithinPartitions("month", "day"))


class DeliveryLog:
    """Append-only delivery history. Replayed batches add duplicates, which count once like any redelivery."""

    def __init__(self, root: Location, *columns: str) -> None:
        self._columns = [
            "reading_id",
            "station",
            "field_name",
            "ts",
            "raw_value",
            *columns,
            "day",
            "month",
        ]
        self._table = ParquetTable(
            root / "deliveries", f"{SCHEMAS['readings']}, {CALENDAR_SCHEMA}", "month"
        )

    @contextmanager
    def record(self, batch: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
        """Append a batch, then yield the affected station-days and their full delivery history."""
        deliveries = with_date_partitions(batch).select(self._columns)
        self._table.append(deliveries.sortWithinPartitions("month", "day"))
        station_days = batch.select(
            "station", floor_to_interval(F.col("ts"), DAY).alias("ts")
        ).distinct()
        with cached(with_date_partitions(station_days).drop("ts")) as affected_df:
            yield affected_df, self._table.read_near(affected_df, "day").join(
                affected_df, STATION_DAY_KEYS, "left_semi"
            )
