"""Jobs that process the archive's file listing and synthesis requests."""

from pyspark.sql import DataFrame, SparkSession

from swellmark.operators import archive, requests
from swellmark.sources.tables import read_table


def select_basis_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select one file per station and month directory, and report why the others are skipped."""
    return archive.basis_verdicts(read_table(spark, data_dir, "file_listing"))


def pending_archive_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files pending conversion or profiling, and stale outputs that are older than their inputs."""
    return archive.next_steps(read_table(spark, data_dir, "file_listing"))


def archive_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the archive's files, stations and bytes by kind and period."""
    return archive.inventory(read_table(spark, data_dir, "file_listing"))


def basis_year_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the months available per station and year, to help choose a basis year."""
    return archive.year_coverage(read_table(spark, data_dir, "file_listing"))


def substitute_basis_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a fallback file from another year for each month missing from a station's best basis year."""
    return archive.substitute_months(read_table(spark, data_dir, "file_listing"))


def validate_run_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse user-entered requests into run parameters, rejecting invalid ones without failing the batch."""
    listing = read_table(spark, data_dir, "file_listing")
    return requests.validate_requests(
        read_table(spark, data_dir, "run_requests"), listing
    )


def plan_generation_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files that each accepted request would read and write."""
    listing = read_table(spark, data_dir, "file_listing")
    return requests.plan_runs(validate_run_requests(spark, data_dir), listing).drop(
        *requests.RUN_CALENDAR
    )
