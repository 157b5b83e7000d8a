"""The current readings table, maintained by incremental upserts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swellmark.functions.times import utc_date
from swellmark.operators.readings import (
    READING_KEYS,
    to_revisions,
    deduplicate_revisions,
)
from swellmark.sources.filesystem import Location
from swellmark.sources.parquet_table import ParquetTable

SCHEMA = """
    station string, field_name string, ts bigint, reading_id bigint, clean_value double,
    qc int, detail_qc string, release_flag int, corrected boolean, day string"""


class ReadingStore:
    """One row per station, field and timestamp, partitioned by event date to limit rewrites for late data."""

    def __init__(self, root: Location) -> None:
        self._table = ParquetTable(root / "current_readings", SCHEMA, "day")

    def read(self) -> DataFrame:
        """Return all current readings."""
        return self._table.read().drop("day")

    def merge(self, deliveries: DataFrame) -> None:
        """Upsert new and corrected readings. Idempotent and independent of batch order."""
        revisions = _with_day_partition(to_revisions(deliveries))
        existing_df = self._table.read_near(revisions).join(
            revisions, READING_KEYS, "left_semi"
        )
        deduplicated_df = _with_day_partition(
            deduplicate_revisions(revisions.unionByName(existing_df))
        )
        self._table.merge(
            deduplicated_df.hint("rebalance", "day"), READING_KEYS, outdated=revisions
        )


def _with_day_partition(df: DataFrame) -> DataFrame:
    return df.withColumn("day", utc_date(F.col("ts")).cast("string"))
