"""Compare the field lists of station files with each other and with the exemplar.

A file's field list is just the header of its wide table, so it fits in one task. The number of files grows
with the archive, and most may share one layout, so files are counted per layout rather than collected.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swellmark.functions.fields import leaf_of, add_sensor_suffixes
from swellmark.functions.paths import SOURCE, is_synthesis_input
from swellmark.operators.frequencies import describe_counts
from swellmark.operators.ordered import with_window_row_number, with_lag, with_rank
from swellmark.workspace import materialize


def with_field_name_and_position(catalog: DataFrame) -> DataFrame:
    """Derive each catalogue variable's ``field_name`` and its 1-based ``position`` in the file."""
    leaves = catalog.select(
        "file_path", "pos", leaf_of(F.col("var_path")).alias("leaf")
    )
    numbered = with_window_row_number(leaves, ["file_path"], ["pos"], "position")
    return with_window_row_number(
        numbered, ["file_path", "leaf"], ["position"], "occurrence"
    ).select(
        "file_path",
        "position",
        F.concat_ws(".", "leaf", "occurrence").alias("field_name"),
    )


def collect_field_lists(catalog: DataFrame) -> DataFrame:
    """Return one row per catalogued file, with its ``fields`` ordered by position."""
    sorted_fields = F.sort_array(F.collect_list(F.struct("position", "field_name")))
    return (
        with_field_name_and_position(catalog)
        .groupBy("file_path")
        .agg(sorted_fields.field_name.alias("fields"))
    )


def get_exemplar_positions(exemplar: DataFrame) -> DataFrame:
    """Return the exemplar's fields with their ``exemplar_position``."""
    fields = with_field_name_and_position(
        exemplar.withColumn("file_path", F.lit("exemplar"))
    )
    return fields.select("field_name", F.col("position").alias("exemplar_position"))


def get_exemplar_columns(exemplar: DataFrame) -> list[str]:
    """Collect the exemplar's field names in order, for use as column names."""
    return [
        row.field_name
        for row in get_exemplar_positions(exemplar)
        .orderBy("exemplar_position")
        .collect()
    ]


def score_conformance(variable_names: DataFrame, exemplar: DataFrame) -> DataFrame:
    """Score how well each file's list of variable ``names`` matches the exemplar in content and order."""
    fields = (
        variable_names.withColumn("leaves", F.transform("names", leaf_of))
        .select(
            "file_path",
            F.posexplode(add_sensor_suffixes(F.col("leaves"))).alias(
                "index", "field_name"
            ),
        )
        .withColumn("position", F.col("index") + 1)
    )
    n_fields = F.col("n_fields")
    n_standard = F.col("n_standard")
    n_matched = F.col("n_matched")
    return (
        _compare_to_exemplar(fields, exemplar)
        .withColumn("n_standard", exemplar.select(F.count("*")).scalar().cast("int"))
        .select(
            "file_path",
            n_fields,
            n_standard,
            n_matched,
            F.try_divide(100 * n_matched, n_standard).alias("pct_matched"),
            "order_deviation",
            F.try_divide("order_deviation", n_matched).alias("avg_deviation"),
            (n_standard - n_matched).alias("n_missing"),
            (n_fields - n_matched).alias("n_nonstandard"),
        )
    )


def count_variable_names(catalog: DataFrame, exemplar: DataFrame) -> DataFrame:
    """Count the occurrences of each variable name in each file and in the exemplar."""
    leaf = leaf_of(F.col("var_path")).alias("leaf")
    return (
        catalog.groupBy("file_path", leaf)
        .agg(
            F.count("*").alias("n_occurrences"),
            F.min("pos").alias("first_pos"),
            F.max("pos").alias("last_pos"),
        )
        .join(exemplar.groupBy(leaf).count(), "leaf", "left")
        .select(
            "file_path",
            "leaf",
            F.col("n_occurrences").cast("int"),
            "first_pos",
            "last_pos",
            F.zeroifnull("count").cast("int").alias("n_in_exemplar"),
        )
    )


def diff_against_exemplar(catalog: DataFrame, exemplar: DataFrame) -> DataFrame:
    """Report each file's missing and nonstandard fields, and the order deviation of its matched fields."""
    sorted_fields = F.sort_array(
        F.collect_list(F.struct("exemplar_position", "field_name"))
    ).field_name
    exemplar_fields = get_exemplar_positions(exemplar).select(sorted_fields).scalar()
    has_same_fields = (F.size("missing_fields") == 0) & (
        F.size("nonstandard_fields") == 0
    )
    return (
        _compare_to_exemplar(with_field_name_and_position(catalog), exemplar)
        .withColumn("missing_fields", F.array_except(exemplar_fields, "matched_fields"))
        .withColumn("conforms", has_same_fields & (F.col("n_moved") == 0))
        .select(
            "file_path",
            "missing_fields",
            "nonstandard_fields",
            "n_matched",
            "n_moved",
            "order_deviation",
            "conforms",
        )
    )


def detect_layout_changes(catalog: DataFrame) -> DataFrame:
    """Return the files whose field list differs from that of the station's previous file."""
    files = (
        materialize(collect_field_lists(catalog))
        .withColumns(SOURCE.parse().parts("base", "year_month", "stem", "station"))
        .filter(is_synthesis_input(F.col("stem")))
        .select(
            "base",
            "station",
            "year_month",
            "file_path",
            F.struct("file_path", "fields").alias("file"),
        )
    )
    current = F.col("file.fields")
    previous = F.col("previous.fields")
    return (
        with_lag(files, ["base", "station"], "year_month", "file_path", "file")
        .filter(current != previous)
        .select(
            "file_path",
            "station",
            F.col("previous.file_path").alias("previous_path"),
            F.array_except(current, previous).alias("added_fields"),
            F.array_except(previous, current).alias("removed_fields"),
            (
                F.array_intersect(current, previous)
                != F.array_intersect(previous, current)
            ).alias("reordered"),
        )
    )


def group_files_by_layout(catalog: DataFrame) -> DataFrame:
    """Return one row per distinct field list, ranked by file count."""
    station = SOURCE.parse().station
    layout_counts = materialize(
        collect_field_lists(catalog)
        .groupBy(
            hash_field_list(F.col("fields")).alias("family"),
            F.size("fields").alias("n_fields"),
        )
        .agg(
            F.min("file_path").alias("first_path"),
            F.count("*").alias("n_files"),
            F.count_distinct(station).alias("n_stations"),
        )
    )
    file_share = F.col("n_files") / layout_counts.select(F.sum("n_files")).scalar()
    layout_stats = layout_counts.select(
        "first_path",
        "n_fields",
        "n_files",
        "n_stations",
        file_share.alias("file_share"),
    )
    return with_rank(layout_stats, [], [F.desc("n_files"), "first_path"], "place")


def compute_field_prevalence(catalog: DataFrame, exemplar: DataFrame) -> DataFrame:
    """Compute each field's file count and position statistics, alongside its position in the exemplar."""
    position = F.col("position").cast("double").alias("num_value")
    counts = (
        with_field_name_and_position(catalog)
        .groupBy("field_name", position)
        .agg(F.count("*").alias("n_rows"))
    )
    # A field needs about n * n / 2 catalogue rows to have n distinct positions, so groups are small enough to sort.
    position_stats = describe_counts(
        counts, ["field_name"], F.sum("n_rows").alias("n_files"), sort_limit=None
    )
    n_files = F.zeroifnull("n_files")
    return position_stats.join(
        get_exemplar_positions(exemplar), "field_name", "full"
    ).select(
        "field_name",
        n_files.alias("n_files"),
        F.try_divide(
            n_files, catalog.select(F.count_distinct("file_path")).scalar()
        ).alias("file_share"),
        F.col("min_num").cast("int").alias("min_position"),
        F.col("median").alias("median_position"),
        F.col("max_num").cast("int").alias("max_position"),
        "exemplar_position",
    )


def hash_field_list(fields: Column) -> Column:
    """Hash a list of field names into a compact grouping key."""
    return F.sha2(F.to_json(fields), 256)


def _compare_to_exemplar(fields: DataFrame, exemplar: DataFrame) -> DataFrame:
    deviation = F.abs(F.col("position") - F.col("exemplar_position"))
    nonstandard = F.when(deviation.isNull(), F.struct("position", "field_name"))
    return (
        fields.join(get_exemplar_positions(exemplar), "field_name", "left")
        .groupBy("file_path")
        .agg(
            F.count("*").cast("int").alias("n_fields"),
            F.count(deviation).cast("int").alias("n_matched"),
            F.count_if(deviation > 0).cast("int").alias("n_moved"),
            F.zeroifnull(F.sum(deviation)).alias("order_deviation"),
            F.collect_list(F.when(deviation.isNotNull(), F.col("field_name"))).alias(
                "matched_fields"
            ),
            F.sort_array(F.collect_list(nonstandard)).field_name.alias(
                "nonstandard_fields"
            ),
        )
    )
