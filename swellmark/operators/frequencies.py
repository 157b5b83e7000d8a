"""Exact statistics from a frequency table: one row per group and ``num_value``, with its count in ``n_rows``.

Counting first lets Spark partially aggregate equal values before the shuffle. The range, moments,
median and mode can then all be derived from the same table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from swellmark.functions.statistics import clip, most_frequent, over
from swellmark.operators.partitioning import (
    SORT_LIMIT,
    groups_fit,
    skew_aware_join,
    spread,
)
from swellmark.workspace import materialize

HISTOGRAM_BINS = 4096


def describe_counts(
    counts: DataFrame,
    keys: Sequence[str],
    *extra_aggs: Column,
    sort_limit: int | None = SORT_LIMIT,
    n_tasks: int | None = None,
) -> DataFrame:
    """Compute ``min_num``, ``max_num``, ``mode_num``, ``mean``, ``stddev``, ``median`` and ``low_median`` per group.

    ``extra_aggs`` are computed in the same pass and may reference ``group_size``, the group's row count
    in ``counts``. If any group has more than ``sort_limit`` rows, medians are computed with histograms
    instead of a sort. That check rescans ``counts``, so materialize it first, or pass None if group
    sizes are known to be bounded. ``n_tasks`` optionally sets the number of partitions for the sort.
    """
    if sort_limit is None or groups_fit(counts, keys, sort_limit):
        prepared = _prepare_median_by_sort(counts, keys, n_tasks)
    else:
        prepared = _prepare_median_by_histogram(counts, keys, sort_limit, n_tasks)
    value = F.col("num_value")
    sum_squared_deviations = F.sum(F.col("n_rows") * (value - F.col("group_mean")) ** 2)
    return prepared.groupBy(*keys).agg(
        F.min(value).alias("min_num"),
        F.max(value).alias("max_num"),
        most_frequent(value, F.col("n_rows")).alias("mode_num"),
        F.min("group_mean").alias("mean"),
        F.sqrt(F.try_divide(sum_squared_deviations, F.sum(_weight()) - 1)).alias(
            "stddev"
        ),
        ((F.min("from_low_middle") + F.min("from_high_middle")) / 2).alias("median"),
        F.min("from_low_middle").alias("low_median"),
        *extra_aggs,
    )


def _weight() -> Column:
    return F.when(F.col("num_value").isNotNull(), F.col("n_rows"))


def _group_totals(window: WindowSpec | None = None) -> list[Column]:
    """Return ``group_size`` and ``group_mean`` as aggregates, or as window expressions if ``window`` is given."""
    value = F.col("num_value")
    mean = over(F.sum(value * F.col("n_rows")), window) / over(F.sum(_weight()), window)
    # Clip floating-point error so that a constant group has an exact mean and zero standard deviation.
    mean = clip(mean, over(F.min(value), window), over(F.max(value), window))
    return [over(F.count("*"), window).alias("group_size"), mean.alias("group_mean")]


def _median_rank_flags(window: WindowSpec, weight: Column) -> tuple[Column, Column]:
    """Return flags for whether a row's cumulative weight reaches its group's lower and upper median ranks."""
    rank = F.sum(weight).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total = F.sum(weight).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return 2 * rank >= total, 2 * rank > total


def _prepare_median_by_sort(
    counts: DataFrame, keys: Sequence[str], n_tasks: int | None
) -> DataFrame:
    if n_tasks is not None:
        counts = spread(counts, keys, n_tasks)
    value_window = Window.partitionBy(*keys).orderBy("num_value")
    reaches_low_median, reaches_high_median = _median_rank_flags(
        value_window, _weight()
    )
    return counts.select(
        "*",
        *_group_totals(
            value_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        ),
        F.when(reaches_low_median, F.col("num_value")).alias("from_low_middle"),
        F.when(reaches_high_median, F.col("num_value")).alias("from_high_middle"),
    )


def _prepare_median_by_histogram(
    counts: DataFrame, keys: Sequence[str], sort_limit: int, n_tasks: int | None
) -> DataFrame:
    clipped_counts = counts.filter(F.col("num_value").isNotNull()).select(
        *keys, "num_value", "n_rows"
    )
    while not groups_fit(clipped_counts, keys, max(sort_limit, 2)):
        clipped_counts = materialize(_clip_to_median_bin(clipped_counts, keys))
    medians = (
        _prepare_median_by_sort(clipped_counts, keys, n_tasks)
        .groupBy(*keys)
        .agg(
            *[
                F.min(name).alias(name)
                for name in ("from_low_middle", "from_high_middle")
            ]
        )
    )
    group_stats = materialize(
        counts.groupBy(*keys).agg(*_group_totals()).join(medians, list(keys), "left")
    )
    return skew_aware_join(
        counts.withColumn("row_hash", F.xxhash64(*counts.columns)),
        group_stats,
        keys,
        "row_hash",
    )


def _clip_to_median_bin(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Clip each group's values to its median histogram bin, reducing cardinality while preserving the median."""
    value = F.col("num_value")
    range_aggs = [F.min(value).alias("smallest"), F.max(value).alias("largest")]
    scaled_value = F.try_divide(
        value - F.col("smallest"), F.col("largest") - F.col("smallest")
    )
    bins = (
        skew_aware_join(
            counts,
            materialize(counts.groupBy(*keys).agg(*range_aggs)),
            keys,
            "num_value",
        )
        .groupBy(*keys, F.floor(scaled_value * HISTOGRAM_BINS).alias("bin"))
        .agg(F.sum("n_rows").alias("n_rows"), *range_aggs)
    )
    reaches_low_median, reaches_high_median = _median_rank_flags(
        Window.partitionBy(*keys).orderBy("bin"), F.col("n_rows")
    )
    # The bounds are the median bin's min and max, or the lower and upper medians if those fall in different bins.
    clip_bounds = materialize(
        bins.withColumns(
            {
                "one": F.when(reaches_low_median, F.col("largest")),
                "other": F.when(reaches_high_median, F.col("smallest")),
            }
        )
        .groupBy(*keys)
        .agg(F.min("one").alias("one"), F.min("other").alias("other"))
    )
    return (
        skew_aware_join(counts, clip_bounds, keys, "num_value")
        .groupBy(
            *keys,
            clip(value, F.least("one", "other"), F.greatest("one", "other")).alias(
                "num_value"
            ),
        )
        .agg(F.sum("n_rows").alias("n_rows"))
    )
