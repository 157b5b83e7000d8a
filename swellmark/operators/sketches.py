"""Mergeable summaries of each field across all stations: quantiles, distinct counts and heavy hitters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swellmark.functions.times import month_label, truncate_to_month
from swellmark.functions.values import is_finite, is_valid
from swellmark.operators.partitioning import skew_aware_join
from swellmark.operators.readings import format_year_month
from swellmark.workspace import materialize

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
# Bounds the relative rank error of each quantile at 1/2000.
QUANTILE_ACCURACY = 2000
# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
DISTINCT_PRECISION = 14
FREQUENT_ONE_IN = 1000


def estimate_quantiles(
    values: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate percentiles per field and month. Each estimate is an observed value."""
    estimates = F.percentile_approx(
        "value", [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
    )
    return format_year_month(
        values.groupBy("field_name", "month")
        .agg(F.count("*").alias("n_values"), estimates.alias("estimates"))
        .select(
            "*",
            F.explode(F.map_from_arrays(F.lit(list(percentiles)), "estimates")).alias(
                "pct", "estimate"
            ),
        )
        .select("field_name", "month", "pct", "n_values", "estimate")
    )


def estimate_distinct(deliveries: DataFrame) -> DataFrame:
    """Compute each field's range of valid values and approximate distinct value and station counts, monthly and overall."""
    value = F.col("raw_value")
    # Adding zero normalizes -0.0 to 0.0 before hashing.
    hashes = {
        "n_distinct_values": F.xxhash64(value + 0.0),
        "n_stations": F.xxhash64("station"),
    }
    return (
        deliveries.filter(is_valid(value))
        .groupBy("field_name", truncate_to_month(F.col("ts")).alias("month"))
        .agg(
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            *[
                F.hll_sketch_agg(hash_expr, DISTINCT_PRECISION).alias(name)
                for name, hash_expr in hashes.items()
            ],
        )
        .withColumn(
            "period", F.explode(F.array(month_label(F.col("month")), F.lit("all")))
        )
        .groupBy("field_name", "period")
        .agg(
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in hashes
            ],
        )
    )


def find_heavy_hitters(
    deliveries: DataFrame, one_in: int = FREQUENT_ONE_IN
) -> DataFrame:
    """Find the raw values that account for at least ``1 / one_in`` of their field's finite deliveries.

    Sensors have a fixed resolution, so map-side aggregation shrinks the shuffle enough to allow exact counts.
    """
    value = F.col("raw_value")
    finite_deliveries = deliveries.filter(is_finite(value))
    value_counts = finite_deliveries.groupBy("field_name", value).agg(
        F.count("*").alias("n_estimate")
    )
    field_totals = materialize(
        finite_deliveries.groupBy("field_name").agg(F.count("*").alias("n_rows"))
    )
    return (
        skew_aware_join(value_counts, field_totals, ["field_name"], "raw_value")
        .filter(F.col("n_estimate") * one_in >= F.col("n_rows"))
        .select(
            "field_name",
            value,
            "n_rows",
            (~is_valid(value)).alias("known_fill"),
            "n_estimate",
        )
    )
