"""Streaming job that converts source files as they arrive."""

from pyspark.sql import DataFrame, SparkSession

from swellmark.functions.paths import SOURCE
from swellmark.operators.conversion import conversion_summary, flatten_files
from swellmark.operators.partitioning import tasks_for_input_splits
from swellmark.plans.conversion import write_conversion
from swellmark.sources.parquet_table import ParquetTable
from swellmark.sources.tables import stream_table
from swellmark.streaming.batches import process_available
from swellmark.workspace import cached, resolve_output_dir

MANIFEST_SCHEMA = """
    file_path string, out_path string, n_rows bigint, n_fields int, n_null_cells bigint,
    min_ts bigint, max_ts bigint, month string"""


def stream_convert_source_files(
    spark: SparkSession,
    data_dir: str,
    *,
    output_root: str | None = None,
    files_per_batch: int | None = None
) -> DataFrame:
    """Write a wide CSV file for each new source file, and record it once in ``conversion_manifest``.

    A file is added to the manifest only after it is fully written. Files already in the manifest are skipped.
    """
    root = resolve_output_dir(spark, output_root)
    manifest = ParquetTable(root / "conversion_manifest", MANIFEST_SCHEMA, "month")
    month = SOURCE.parse().partition

    def convert_batch(batch: DataFrame, _batch_id: int) -> None:
        new_files = manifest.unseen(batch.withColumn("month", month), ["file_path"])
        with cached(flatten_files(new_files, tasks_for_input_splits(batch))) as chunks:
            write_conversion(chunks, root)
            manifest.append(conversion_summary(chunks).withColumn("month", month))

    source_stream = stream_table(spark, data_dir, "source_files", files_per_batch)
    process_available(source_stream, root / "conversion_stream", convert_batch)
    return manifest.read().drop("month")
