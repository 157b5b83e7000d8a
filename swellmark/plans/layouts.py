"""Jobs that analyse the file layouts (field lists) in the field catalogue."""

from pyspark.sql import DataFrame, SparkSession

from swellmark.operators import layouts
from swellmark.operators.layout_similarity import find_similar_pairs
from swellmark.sources.tables import read_table


def leaf_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each variable name per file, alongside its count in the exemplar."""
    return layouts.count_variable_names(*_read_catalog_and_exemplar(spark, data_dir))


def layout_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields that differ between each file and the exemplar."""
    return layouts.diff_against_exemplar(*_read_catalog_and_exemplar(spark, data_dir))


def field_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each field's prevalence and typical position."""
    return layouts.compute_field_prevalence(
        *_read_catalog_and_exemplar(spark, data_dir)
    )


def layout_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect changes in each station's field list between consecutive files."""
    return layouts.detect_layout_changes(read_table(spark, data_dir, "field_catalog"))


def layout_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group files with identical field lists, to read them together or to choose a better exemplar."""
    return layouts.group_files_by_layout(read_table(spark, data_dir, "field_catalog"))


def similar_layouts(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.9
) -> DataFrame:
    """Find all pairs of near-duplicate field sets."""
    return find_similar_pairs(read_table(spark, data_dir, "field_catalog"), threshold)


def _read_catalog_and_exemplar(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "field_catalog"), read_table(
        spark, data_dir, "exemplar_fields"
    )
