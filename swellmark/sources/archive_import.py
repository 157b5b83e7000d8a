"""Import a directory tree of station files into the jobs' input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swellmark.functions.paths import PROFILE, file_name
from swellmark.operators.conversion import catalog_variables
from swellmark.sources.filesystem import Location
from swellmark.sources.netcdf import DatasetOpener, open_netcdf, read_station_files
from swellmark.sources.profile_files import parse_profile_lines
from swellmark.sources.tables import read_table
from swellmark.sources.text_files import list_files, read_lines


def import_archive(
    spark: SparkSession,
    archive: str,
    data_dir: str,
    *,
    csv_folder: str = "csv",
    binary: bool = False,
    exemplar: str | None = None,
    open_dataset: DatasetOpener = open_netcdf,
) -> None:
    """Write ``file_listing``, ``csv_lines`` and ``stored_profiles`` from the ``archive`` directory.

    If ``binary`` is set, source files are decoded into ``source_files``, ``field_catalog`` and
    ``unreadable_files``, and ``exemplar_fields`` is built from the file named ``exemplar``. Paths in the
    tables are relative to the archive's parent directory, so a job that uses that parent as its output
    root writes into the archive. Existing tables raise an error and are left unchanged.
    """
    archive_dir = Location(spark, archive)
    tables_dir = Location(spark, data_dir)
    root = archive_dir.parent

    def write_table(name: str, df: DataFrame) -> None:
        df.write.parquet((tables_dir / f"{name}.parquet").uri)

    write_table("file_listing", list_files(archive_dir, root))
    write_table("csv_lines", read_lines(archive_dir, f"*/*/{csv_folder}/*.csv", root))
    write_table(
        "stored_profiles",
        parse_profile_lines(
            read_lines(archive_dir, f"*/*/{PROFILE.lead}*{PROFILE.suffix}", root)
        ),
    )
    if not binary:
        return
    files, unreadable = read_station_files(archive_dir, root, open_dataset)
    write_table("source_files", files)
    write_table("unreadable_files", unreadable)
    write_table(
        "field_catalog",
        catalog_variables(files).select(
            "file_path", F.col("pos").cast("bigint"), "var_path"
        ),
    )
    if exemplar:
        matched_df = read_table(spark, data_dir, "field_catalog").filter(
            file_name(F.col("file_path")) == exemplar
        )
        path = matched_df.select(F.min("file_path")).first()[0]
        if path is None:
            raise FileNotFoundError(
                f"The archive has no readable source file named {exemplar}."
            )
        write_table(
            "exemplar_fields",
            matched_df.filter(F.col("file_path") == path).drop("file_path"),
        )
