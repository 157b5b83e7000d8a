"""Conversion between typed profiles and their stored form, in which statistics are serialized as strings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swellmark.functions.distributions import (
    EMPTY_DISTRIBUTION,
    lower_edges,
    parse_distribution,
)
from swellmark.functions.fields import field_kind
from swellmark.functions.paths import PROFILE
from swellmark.functions.statistics import normal_cdf
from swellmark.functions.values import format_number_text, parse_finite, parse_number
from swellmark.operators.archive import distinct_paths, first_file_per_station
from swellmark.operators.ordered import top_n_per_group
from swellmark.operators.profiling import COUNTS

INAPPLICABLE = "NA"


def to_stored_form(profiles: DataFrame, profile_path: Column) -> DataFrame:
    """Serialize typed profiles to the ``stored_profiles`` schema: ``NA`` where inapplicable, null where undefined."""
    is_text = F.col("data_type") == "object"
    is_integer = F.col("data_type") == "int64"

    def format_observed_stat(name: str) -> Column:
        formatted_number = format_number_text(F.col(f"{name}_num"), is_integer)
        return (
            F.when(is_text, F.col(f"{name}_text"))
            .otherwise(formatted_number)
            .alias(f"{name}_text")
        )

    def format_computed_stat(column: str, alias: str) -> Column:
        return (
            F.when(is_text, INAPPLICABLE)
            .otherwise(format_number_text(F.col(column)))
            .alias(alias)
        )

    return profiles.select(
        profile_path.alias("file_path"),
        F.col("pos").cast("bigint"),
        "field_name",
        "data_type",
        format_observed_stat("min"),
        format_observed_stat("max"),
        format_computed_stat("mean", "mean_text"),
        format_computed_stat("stddev", "stddev_text"),
        format_computed_stat("median", "median_text"),
        format_observed_stat("mode"),
        *COUNTS,
        format_computed_stat("autocorr", "autocorr_text"),
        format_computed_stat("fft_hours", "fft_text"),
        F.col("distrib").alias("distrib_text"),
    )


def deduplicate_field_names(stored_profiles: DataFrame) -> DataFrame:
    """Keep only the first occurrence of each field name in each profile."""
    return top_n_per_group(stored_profiles, ["file_path", "field_name"], ["pos"]).drop(
        "place"
    )


def normal_parameters() -> tuple[Column, Column]:
    """Parse the stored mean and standard deviation. Both are null unless they define a normal distribution."""
    mean = parse_finite(F.col("mean_text"))
    stddev = parse_finite(F.col("stddev_text"))
    is_valid = mean.isNotNull() & (stddev >= 0)
    return F.when(is_valid, mean), F.when(is_valid, stddev)


def to_typed_form(stored_profiles: DataFrame) -> DataFrame:
    """Parse stored statistics and distributions into typed columns, and flag the fields that synthesis can sample."""
    path = PROFILE.parse()
    kind = field_kind(F.col("field_name"))
    can_sample = (
        F.when(kind == "flag", F.col("distribution").isNotNull())
        .when(kind == "normal", normal_parameters()[0].isNotNull())
        .otherwise(True)
    )

    def parse_observed_stat(name: str) -> Column:
        is_text = F.col("data_type").eqNullSafe("object")
        return F.when(~is_text, parse_number(F.col(f"{name}_text"))).alias(
            f"{name}_num"
        )

    return stored_profiles.withColumn(
        "distribution", parse_distribution(F.col("distrib_text"))
    ).select(
        "file_path",
        "field_name",
        path.station.alias("station"),
        path.year_month.alias("year_month"),
        kind.alias("kind"),
        can_sample.alias("can_draw"),
        parse_observed_stat("min"),
        parse_observed_stat("max"),
        *[
            parse_number(F.col(f"{name}_text")).alias(name)
            for name in ("mean", "stddev", "median")
        ],
        parse_observed_stat("mode"),
        parse_number(F.col("autocorr_text")).alias("autocorr"),
        parse_number(F.col("fft_text")).alias("fft_hours"),
        "pos",
        "data_type",
        *COUNTS,
        "distribution",
    )


def compute_out_of_range_fractions(stored_profiles: DataFrame) -> DataFrame:
    """Compute the expected fraction of samples outside each field's observed range.

    Applies to fields sampled from a normal distribution with a positive standard deviation.
    ``share_negative`` is set only for fields that were never negative, such as wind speeds.
    """
    min_value = parse_finite(F.col("min_text"))
    max_value = parse_finite(F.col("max_text"))
    mean, stddev = normal_parameters()

    def fraction_below(threshold: Column) -> Column:
        return normal_cdf((threshold - F.col("mean")) / F.col("stddev"))

    return (
        stored_profiles.filter(field_kind(F.col("field_name")) == "normal")
        .withColumns(
            {"mean": mean, "stddev": stddev, "min_num": min_value, "max_num": max_value}
        )
        .filter(F.col("stddev") > 0)
        .select(
            "file_path",
            "field_name",
            "min_num",
            "max_num",
            fraction_below(F.col("min_num")).alias("share_below"),
            (1 - fraction_below(F.col("max_num"))).alias("share_above"),
            F.when(F.col("min_num") >= 0, fraction_below(F.lit(0.0))).alias(
                "share_negative"
            ),
        )
    )


def explode_distributions(stored_profiles: DataFrame) -> DataFrame:
    """Explode each well-formed distribution to one row per entry, with its cumulative probability interval in [0, 1)."""
    return (
        stored_profiles.select(
            "file_path",
            "field_name",
            parse_distribution(F.col("distrib_text")).alias("entries"),
        )
        .withColumn("lower_edge", lower_edges(F.col("entries.share")))
        .withColumn(
            "upper_edge",
            F.array_append(F.slice("lower_edge", 2, F.size("lower_edge")), 1.0),
        )
        .select(
            "*",
            F.posexplode(F.arrays_zip("entries", "lower_edge", "upper_edge")).alias(
                "index", "zipped"
            ),
        )
        .select(
            "file_path",
            "field_name",
            (F.col("index") + 1).alias("place"),
            "zipped.entries.*",
            "zipped.lower_edge",
            "zipped.upper_edge",
        )
    )


def find_malformed_distributions(stored_profiles: DataFrame) -> DataFrame:
    """Find stored rows whose distribution is non-empty but cannot be parsed."""
    distrib_text = F.col("distrib_text")
    is_malformed = (distrib_text != EMPTY_DISTRIBUTION) & parse_distribution(
        distrib_text
    ).isNull()
    return stored_profiles.filter(is_malformed).select(
        "file_path", "field_name", distrib_text
    )


def select_station_profiles(stored_profiles: DataFrame) -> DataFrame:
    """Select one profile per station and month directory, and add its path components as columns."""
    path = PROFILE.parse()
    selected_files = first_file_per_station(distinct_paths(stored_profiles), path.stem)
    return selected_files.withColumns(
        {"base": path.base, "basis_year": path.year, "month": path.month}
    )


def pool_by_year(stored_profiles: DataFrame) -> DataFrame:
    """Pool monthly profiles into yearly statistics per station and field, as if computed from the raw observations."""
    keys = ["base", "station", "basis_year", "field_name"]
    n, month_mean = F.col("n"), F.col("month_mean")
    monthly_stats = stored_profiles.select(
        "file_path",
        "field_name",
        (F.col("num_values") - F.col("num_nulls")).alias("n"),
        parse_finite(F.col("mean_text")).alias("month_mean"),
        F.zeroifnull(parse_finite(F.col("stddev_text"))).alias("month_stddev"),
        parse_finite(F.col("min_text")).alias("min_num"),
        parse_finite(F.col("max_text")).alias("max_num"),
    ).filter(month_mean.isNotNull() & (n > 0))
    year_window = Window.partitionBy(*keys)
    sum_of_squares = (n - 1) * F.col("month_stddev") ** 2 + n * (
        month_mean - F.col("mean")
    ) ** 2
    return (
        monthly_stats.join(select_station_profiles(stored_profiles), "file_path")
        .withColumn(
            "mean", F.sum(n * month_mean).over(year_window) / F.sum(n).over(year_window)
        )
        .groupBy(*keys)
        .agg(
            F.count("*").cast("int").alias("n_months"),
            F.sum(n).alias("n_values"),
            F.min("mean").alias("mean"),
            F.sqrt(F.try_divide(F.sum(sum_of_squares), F.sum(n) - 1)).alias("stddev"),
            F.min("min_num").alias("min_num"),
            F.max("max_num").alias("max_num"),
        )
    )
