"""Order-dependent operations on groups that may be too large for one task.

A window over a whole group runs in a single task. These operators split each group into *blocks*,
process the blocks in parallel, and pass only one or two rows per block through a group-level
window. Block numbers must be non-decreasing in the sort order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swellmark.workspace import materialize


def with_window_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    output_col: str = "place",
) -> DataFrame:
    """Add a 1-based row number per group using a plain window. Each group must fit in one task."""
    return df.withColumn(
        output_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], n: int = 1
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their row number in ``place``.

    Spark applies the limit before the shuffle, so this is safe for very large groups.
    """
    return with_window_row_number(df, keys, order_by).filter(F.col("place") <= n)


def with_lag(
    df: DataFrame, keys: Sequence[str], block_col: str, order_col: str, value_col: str
) -> DataFrame:
    """Add ``previous``: the ``value_col`` of the preceding row in the group, or null for the first row."""
    block_window = Window.partitionBy(*keys, block_col).orderBy(order_col)
    flagged = df.withColumns(
        {
            "previous": F.lag(value_col).over(block_window),
            "opens_block": F.lag(order_col).over(block_window).isNull(),
            "closes_block": F.lead(order_col).over(block_window).isNull(),
        }
    )
    block_first_rows = (
        flagged.filter(F.col("opens_block") | F.col("closes_block"))
        .withColumn(
            "previous",
            F.lag(value_col).over(Window.partitionBy(*keys).orderBy(order_col)),
        )
        .filter("opens_block")
    )
    return (
        flagged.filter(~F.col("opens_block"))
        .unionByName(block_first_rows)
        .drop("opens_block", "closes_block")
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    block_col: str,
    order_by: Sequence[str | Column],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number per group: the row number within the block plus the row count of earlier blocks."""
    cumulative_window = Window.partitionBy(*keys).orderBy(block_col)
    offsets = (
        df.groupBy(*keys, block_col)
        .count()
        .select(
            *keys,
            block_col,
            (F.sum("count").over(cumulative_window) - F.col("count")).alias(
                "rows_before"
            ),
        )
    )
    block_row_number = F.row_number().over(
        Window.partitionBy(*keys, block_col).orderBy(*order_by)
    )
    return (
        df.join(offsets.hint("shuffle_hash"), [*keys, block_col])
        .withColumn(output_col, F.col("rows_before") + block_row_number)
        .drop("rows_before")
    )


def with_rank(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    output_col: str,
) -> DataFrame:
    """Apply ``with_row_number`` using range partitions as blocks, for orderings with no natural block column."""
    partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
        "range_no", F.spark_partition_id()
    )
    # Range boundaries are sampled, so materialize to keep them consistent across both reads.
    return with_row_number(
        materialize(partitioned), keys, "range_no", order_by, output_col
    ).drop("range_no")


def with_nearest_non_null(
    df: DataFrame, keys: Sequence[str], block_col: str, order_col: str, value_col: str
) -> DataFrame:
    """Add ``before`` and ``after``: the previous and next non-null ``(order_col, value_col)``, at any distance."""
    non_null_point = F.when(
        F.col(value_col).isNotNull(), F.struct(order_col, value_col)
    )

    def last_non_null(
        point: Column | str, partition_cols: Sequence[str], sort_order: Column
    ) -> Column:
        preceding_window = (
            Window.partitionBy(*partition_cols)
            .orderBy(sort_order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.last(point, ignorenulls=True).over(preceding_window)

    cross_block_points = (
        df.groupBy(*keys, block_col)
        .agg(
            F.min(non_null_point).alias("first_known"),
            F.max(non_null_point).alias("last_known"),
        )
        .select(
            *keys,
            block_col,
            last_non_null("last_known", keys, F.asc(block_col)).alias("before"),
            last_non_null("first_known", keys, F.desc(block_col)).alias("after"),
        )
    )
    block_keys = [*keys, block_col]
    return df.join(cross_block_points.hint("shuffle_hash"), block_keys).withColumns(
        {
            "before": F.coalesce(
                last_non_null(non_null_point, block_keys, F.asc(order_col)), "before"
            ),
            "after": F.coalesce(
                last_non_null(non_null_point, block_keys, F.desc(order_col)), "after"
            ),
        }
    )
