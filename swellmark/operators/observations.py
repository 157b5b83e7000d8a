"""Parse observation files, each with its own header, from a single table of lines.

Lines are partitioned by file and block of line numbers, so a long file is distributed over many tasks.
They are split as late as possible: a line is far cheaper to shuffle or sort than its hundred or so cells.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swellmark.functions.paths import OBSERVATION
from swellmark.functions.statistics import most_frequent
from swellmark.functions.times import HOUR
from swellmark.functions.values import cell_or_null
from swellmark.operators.ordered import with_lag, with_row_number
from swellmark.operators.partitioning import (
    broadcast_if_small,
    tasks_for_cells,
    tasks_for_fields,
)
from swellmark.workspace import materialize, materialize_bucketed

BLOCK_LINES = 1024
# Files with more lines than this are too long for a single task. A month of one-minute data is under the limit.
LONG_FILE_LINES = 65_536
# Lines with more fields than this count as multiple lines towards LONG_FILE_LINES.
FIELDS_PER_LINE = 256
BLOCK_KEYS = ["file_path", "block"]
FIELD_KEYS = ["file_path", "pos"]


class ObservationFiles:
    """Headers and data rows parsed from a table of ``file_path, line_no, line_text``.

    A file's lowest-numbered line is its header. Lines are split on every comma, with no quote handling
    or trimming. ``file_filter`` restricts the input to the paths in its ``file_path`` column. With
    ``several_passes``, lines are shuffled and classified once, then materialized in a table bucketed
    by block that every pass reuses.
    """

    def __init__(
        self,
        lines: DataFrame,
        file_filter: DataFrame | None = None,
        *,
        several_passes: bool = False,
        block_lines: int = BLOCK_LINES,
        long_file_lines: int = LONG_FILE_LINES,
    ) -> None:
        self._several_passes = several_passes
        self._long_file_lines = long_file_lines
        if file_filter is not None:
            paths = materialize(file_filter.select("file_path").distinct())
            lines = lines.join(broadcast_if_small(paths), "file_path", "left_semi")
        self._lines = lines.withColumn("block", F.floor(F.col("line_no") / block_lines))

    @cached_property
    def n_tasks(self) -> int:
        """Task count based on the number of cells. Spark would otherwise size tasks by compressed bytes."""
        return tasks_for_cells(self._blocks, F.col("block_cells"))

    @cached_property
    def n_field_tasks(self) -> int:
        """Task count for a table with one or two rows per field per block."""
        return tasks_for_fields(self._blocks, F.col("n_fields"))

    @cached_property
    def has_long_files(self) -> bool:
        """Whether any file has more than ``long_file_lines`` lines."""
        return not self._blocks.filter("is_long").isEmpty()

    @cached_property
    def headers(self) -> DataFrame:
        """One row per file, with its ``field_names``."""
        return self._blocks.filter("has_header").select("file_path", "field_names")

    @cached_property
    def lines(self) -> DataFrame:
        """All lines, classified by ``line_kind``: header, empty, bad_time, too_many_cells or data."""
        lines = self._classify(self._blocks).select(
            *BLOCK_KEYS, "line_no", "line_text", "line_kind", "n_commas", "n_fields"
        )
        return (
            materialize_bucketed(lines, BLOCK_KEYS, self.n_tasks, compression="zstd")
            if self._several_passes
            else lines
        )

    def rows(self, file_metadata: DataFrame | None = None) -> DataFrame:
        """Return the data rows with ``ts``, ``field_names`` and raw ``cells`` padded to the number of fields.

        The columns of ``file_metadata`` are joined at block level so that no file becomes a hot join key.
        """
        blocks = (
            self._blocks
            if file_metadata is None
            else self._blocks.join(file_metadata.hint("merge"), "file_path")
        )
        padding = F.repeat(F.lit(","), F.col("n_fields") - F.col("n_commas"))
        cells = F.slice(
            F.split(F.concat("line_text", padding), ","), 2, F.col("n_fields")
        )
        ts = F.substring_index("line_text", ",", 1).try_cast("bigint")
        if self._several_passes:
            lines = self.lines.drop("n_fields").join(blocks.hint("merge"), BLOCK_KEYS)
        else:
            lines = self._classify(blocks)
        rows = lines.filter(F.col("line_kind") == "data")
        return rows.withColumns({"ts": ts, "cells": cells}).drop(
            "line_text", "line_kind", "n_commas", "block_cells"
        )

    @cached_property
    def _blocks(self) -> DataFrame:
        """One row per block, each with its file's header."""
        file_window = Window.partitionBy("file_path")
        header_names = F.split("header.line_text", ",")
        weighted_line_count = F.sum("n_lines").over(file_window) * F.ceil(
            F.size(header_names) / FIELDS_PER_LINE
        )
        return materialize(
            self._lines.groupBy(BLOCK_KEYS)
            .agg(
                F.min(F.struct("line_no", "block", "line_text")).alias("first"),
                F.count("*").alias("n_lines"),
            )
            .withColumn("header", F.min("first").over(file_window))
            .select(
                *BLOCK_KEYS,
                (weighted_line_count > self._long_file_lines).alias("is_long"),
                (F.col("block") == F.col("header.block")).alias("has_header"),
                F.col("header.line_no").alias("header_line"),
                F.slice(header_names, 2, F.size(header_names)).alias("field_names"),
                (F.size(header_names) - 1).alias("n_fields"),
                (F.col("n_lines") * F.size(header_names)).alias("block_cells"),
            )
        )

    def _classify(self, blocks: DataFrame) -> DataFrame:
        text = F.col("line_text")
        line_kind = (
            F.when(F.col("line_no") == F.col("header_line"), "header")
            .when(text == "", "empty")
            .when(~text.rlike(r"^[0-9]{1,11}(?:,|\z)"), "bad_time")
            .when(F.col("n_commas") > F.col("n_fields"), "too_many_cells")
            .otherwise("data")
        )
        # Force a sort-merge join: headers compress so well that their size on disk would trigger a huge broadcast.
        # Count commas before the join, as a join directly after the repartition would override its partition count.
        return (
            self._lines.repartition(self.n_tasks, *BLOCK_KEYS)
            .withColumn(
                "n_commas",
                F.octet_length(text) - F.octet_length(F.replace(text, F.lit(","))),
            )
            .join(blocks.hint("merge"), BLOCK_KEYS)
            .withColumn("line_kind", line_kind)
            .drop("has_header", "header_line")
        )


def explode_fields(
    df: DataFrame, keep_cols: Sequence[str], **array_cols: str
) -> DataFrame:
    """Explode the first array with a 1-based ``pos``, selecting each array's element under its keyword name."""
    (first_name, first_array), *other_arrays = array_cols.items()
    # Use an outer explode: a plain one makes Spark evaluate the array again just to check whether it is empty.
    exploded = df.select("*", F.posexplode_outer(first_array).alias("index", "element"))
    return exploded.filter(F.col("index").isNotNull()).select(
        *keep_cols,
        (F.col("index") + 1).alias("pos"),
        F.col("element").alias(first_name),
        *[F.get(array_col, "index").alias(name) for name, array_col in other_arrays],
    )


def with_data_row_number(df: DataFrame) -> DataFrame:
    """Add ``row_no``, the 1-based number of each data row in its file, ignoring non-data lines."""
    return with_row_number(df, ["file_path"], "block", ["line_no"], "row_no")


def unpivot_cells(files: ObservationFiles) -> DataFrame:
    """Unpivot to one row per data row and field, with the cell text and the file's station and month."""
    rows = files.rows().withColumns(OBSERVATION.parse().parts("station", "year_month"))
    keep_cols = ["file_path", "line_no", "station", "year_month", "ts"]
    cells = explode_fields(rows, keep_cols, field_name="field_names", cell_text="cells")
    return cells.withColumn("cell_text", cell_or_null(F.col("cell_text")))


def get_rejected_lines(files: ObservationFiles) -> DataFrame:
    """Return the lines with an invalid timestamp or too many cells, each with its rejection ``reason``."""
    return files.lines.filter(_is_rejected()).select(
        "file_path", "line_no", F.col("line_kind").alias("reason"), "line_text"
    )


def audit_files(files: ObservationFiles) -> DataFrame:
    """Count each file's lines by kind and check its timestamps for duplicates, out-of-order values and gaps."""
    is_data_row = F.col("line_kind") == "data"
    line_counts = files.lines.groupBy("file_path").agg(
        F.max("n_fields").alias("n_fields"),
        F.count_if(is_data_row).alias("n_rows"),
        F.count_if(is_data_row & (F.col("n_commas") < F.col("n_fields"))).alias(
            "n_short"
        ),
        F.count_if(F.col("line_kind") == "empty").alias("n_empty"),
        F.count_if(_is_rejected()).alias("n_rejected"),
    )
    timestamps = files.rows().select(*BLOCK_KEYS, "line_no", "ts")
    ts_stats = timestamps.groupBy("file_path").agg(
        F.count_distinct("ts").alias("n_times"),
        F.min("ts").alias("min_ts"),
        F.max("ts").alias("max_ts"),
    )
    return line_counts.join(
        ts_stats.join(_summarize_gaps(timestamps), "file_path", "left"),
        "file_path",
        "left",
    ).select(
        *line_counts.columns,
        F.zeroifnull(F.col("n_rows") - F.col("n_times")).alias("n_repeated_ts"),
        "min_ts",
        "max_ts",
        F.zeroifnull("n_backward").alias("n_backward"),
        "first_gap_hours",
        "usual_gap_hours",
    )


def align_rows(files: ObservationFiles, columns: Sequence[str]) -> DataFrame:
    """Align each data row's ``cells`` to the given field names and count the non-null cells dropped."""
    target_fields = F.lit(list(columns)).cast("array<string>")
    source_indices = F.transform(
        target_fields,
        lambda name: F.array_position("field_names", name).cast("int") - 1,
    )
    rows = files.rows(files.headers.select("file_path", source_indices.alias("places")))
    aligned = rows.withColumn("own", F.transform("cells", cell_or_null)).withColumn(
        "cells", F.transform("places", lambda index: F.get("own", index))
    )
    n_dropped = F.size(F.array_compact("own")) - F.size(F.array_compact("cells"))
    return aligned.select(
        "file_path", "line_no", "ts", "cells", n_dropped.alias("n_dropped")
    )


def _is_rejected() -> Column:
    return F.col("line_kind").isin("bad_time", "too_many_cells")


def _summarize_gaps(timestamps: DataFrame) -> DataFrame:
    gap = F.col("gap")
    return (
        with_lag(timestamps, ["file_path"], "block", "line_no", "ts")
        .filter(F.col("previous").isNotNull())
        .groupBy("file_path", (F.col("ts") - F.col("previous")).alias("gap"))
        .agg(F.count("*").alias("n_gaps"), F.min("line_no").alias("first_line"))
        .groupBy("file_path")
        .agg(
            F.sum(F.when(gap < 0, F.col("n_gaps"))).alias("n_backward"),
            (F.min_by(gap, "first_line") / HOUR).alias("first_gap_hours"),
            (most_frequent(F.when(gap > 0, gap), F.col("n_gaps")) / HOUR).alias(
                "usual_gap_hours"
            ),
        )
    )
