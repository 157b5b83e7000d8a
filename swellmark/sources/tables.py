"""Schemas and readers for the archive's input tables, each a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from swellmark.sources.filesystem import Location

SCHEMAS = {
    "readings": """
        reading_id bigint, station string, field_name string, ts bigint, raw_value double,
        qc int, detail_qc string, release_flag int, received_at timestamp_ntz""",
    "csv_lines": "file_path string, line_no bigint, line_text string",
    "source_files": """
        file_path string,
        times array<bigint>,
        root_vars array<struct<var_name string, nums array<double>>>,
        payloads array<struct<payload_name string, sensors array<struct<
            sensor_name string,
            vars array<struct<var_name string, nums array<double>, chars array<string>>>>>>>""",
    "stored_profiles": """
        file_path string, pos bigint, field_name string, data_type string,
        min_text string, max_text string, mean_text string, stddev_text string,
        median_text string, mode_text string, num_values bigint, num_nulls bigint, num_unique bigint,
        autocorr_text string, fft_text string, distrib_text string""",
    "field_catalog": "file_path string, pos bigint, var_path string",
    "file_listing": "file_path string, size_bytes bigint, modified_at timestamp_ntz",
    "exemplar_fields": "pos bigint, var_path string",
    "run_requests": """
        request_id bigint, basis_path string, num_stations string, csv_folder string,
        sim_prefix string, data_freq string, output_years string, output_months string""",
}

# Spark does not prune columns inside nested arrays, so jobs that only need names use this reduced schema.
SOURCE_NAMES_SCHEMA = """
    file_path string,
    root_vars array<struct<var_name string>>,
    payloads array<struct<sensors array<struct<vars array<struct<var_name string>>>>>>"""


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read a table's declared columns, or those in ``schema``, regardless of its partition layout."""
    table_path = Location(spark, f"{data_dir}/{name}.parquet")
    read_schema = StructType.fromDDL(schema or SCHEMAS[name])
    return (
        spark.read.schema(read_schema)
        .parquet(table_path.pattern)
        .select(read_schema.names)
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a streaming file source."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming source rejects a plain path to a single file; a glob works for both files and directories.
    return reader.parquet(
        f"{Location(spark, data_dir).pattern}/{{{name}.parquet}}",
        recursiveFileLookup=True,
    )
