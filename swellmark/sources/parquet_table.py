"""Appends and upserts on a plain partitioned Parquet table, safe to retry after a failure."""

import secrets
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from swellmark.sources.filesystem import Location

# Spark readers ignore names that start with an underscore, so these are never read as table data.
STAGING_DIR = "_staging"
READY_MARKER = "_READY"
PUBLISHED_MARKER = "_PUBLISHED"


@dataclass(frozen=True)
class ParquetTable:
    """A partitioned Parquet table. Concurrent writers are not supported.

    ``partition`` names a non-null, low-cardinality string column of ``schema``, such as month or day.
    """

    location: Location
    schema: StructType | str
    partition: str

    def is_new(self) -> bool:
        """Recover any interrupted merge, then return whether the table has no partitions yet."""
        self._finish_stopped_merge()
        return not any(
            name.startswith(f"{self.partition}=")
            for name in self.location.child_names()
        )

    def read(self) -> DataFrame:
        """Read the full table."""
        if self.is_new():
            return self._no_rows()
        return self.location.spark.read.schema(self.schema).parquet(
            self.location.pattern
        )

    def read_near(self, df: DataFrame, *pruning_cols: str) -> DataFrame:
        """Read the partitions present in ``df``, pruning row groups by the finer date columns in ``pruning_cols``."""
        if self.is_new():
            return self._no_rows()
        columns = [self.partition, *pruning_cols]
        distinct_values = df.agg(
            *[F.collect_set(column).alias(column) for column in columns]
        ).first()
        existing_df = self.read()
        for column in columns:
            existing_df = existing_df.filter(
                F.col(column).isin(distinct_values[column])
            )
        return existing_df

    def append(self, df: DataFrame) -> None:
        """Append rows. Each task writes one file per partition, and each file becomes visible atomically."""
        # With the default attempt ID, Hadoop would also commit leftover output from a killed append.
        attempt_id = secrets.randbits(31)
        writer = df.write.option("maxRecordsPerFile", 0).option(
            "mapreduce.job.application.attempt.id", attempt_id
        )
        writer.partitionBy(self.partition).parquet(self.location.uri, mode="append")

    def unseen(
        self, df: DataFrame, keys: Sequence[str], *pruning_cols: str
    ) -> DataFrame:
        """Return the rows whose keys are not in the table. Appending only these makes an append idempotent."""
        if self.is_new():
            return df
        return df.join(self.read_near(df, *pruning_cols), list(keys), "left_anti")

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``."""
        writer = df.write.option("partitionOverwriteMode", "dynamic").partitionBy(
            self.partition
        )
        writer.parquet(self.location.uri, mode="overwrite")

    def merge(
        self, df: DataFrame, keys: Sequence[str], outdated: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` into the table, matching on ``keys``.

        To also delete rows, pass the keys and partitions of all rows to replace or delete as ``outdated``.
        Only affected partitions are rewritten. Their new contents are fully staged first, so a failure
        during the overwrite loses no data: the merge is completed the next time the table is used.
        """
        if self.is_new():
            self.replace_partitions(df)
            return
        outdated = df if outdated is None else outdated
        unchanged_df = self.read_near(outdated).join(outdated, list(keys), "left_anti")
        placeholders = outdated.select(
            self.partition, F.lit(True).alias("placeholder")
        ).distinct()
        staging_dir = self.location / STAGING_DIR / uuid.uuid4().hex
        unchanged_df.unionByName(df).unionByName(
            placeholders, allowMissingColumns=True
        ).write.parquet(staging_dir.uri)
        (staging_dir / READY_MARKER).touch()
        self._publish(staging_dir)
        staging_dir.remove()

    def _publish(self, staging_dir: Location) -> None:
        staged_df = self.location.spark.read.parquet(f"{staging_dir.pattern}/part-*")
        is_data = F.col("placeholder").isNull()
        self.replace_partitions(staged_df.filter(is_data).drop("placeholder"))
        # A partition with only a placeholder had all its rows deleted, so the dynamic overwrite skipped it.
        empty_partitions = (
            staged_df.groupBy(self.partition)
            .agg(F.bool_or(is_data).alias("filled"))
            .filter("not filled")
        )
        for partition_value, _ in empty_partitions.collect():
            partition_dir = self.location / f"{self.partition}={partition_value}"
            self._no_rows().drop(self.partition).write.parquet(
                partition_dir.uri, mode="overwrite"
            )
        (staging_dir / PUBLISHED_MARKER).touch()

    def _finish_stopped_merge(self) -> None:
        staging_root = self.location / STAGING_DIR
        for name in staging_root.child_names():
            staging_dir = staging_root / name
            if (staging_dir / READY_MARKER).exists() and not (
                staging_dir / PUBLISHED_MARKER
            ).exists():
                self._publish(staging_dir)

    def _no_rows(self) -> DataFrame:
        return self.location.spark.createDataFrame([], self.schema).limit(0)
