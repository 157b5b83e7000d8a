"""Summary statistics for synthetic files, computed by reading back the written output."""

import posixpath
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from swellmark.sources.filesystem import Location, resolve_arrow_filesystem
from swellmark.sources.text_files import stored_path

SUMMARY_SCHEMA = pa.schema(
    dict.fromkeys(["out_path", "field_name", "profile_path", "kind"], pa.string())
    | dict.fromkeys(["n_rows", "first_ts", "last_ts", "n_nulls"], pa.int64())
    | dict.fromkeys(["mean", "stddev"], pa.float64())
)


def describe_written_fields(files: DataFrame, root: Location) -> DataFrame:
    """Return the row count, time range and null count per file and field, plus mean and stddev for normal fields.

    A file holds at most one month of hourly data, so one task parses it in full and no values are shuffled.
    """
    layouts = files.select(
        "out_path", "profile_path", "fields.field_name", "fields.kind"
    )
    return layouts.mapInArrow(
        partial(_describe_files, root.uri), from_arrow_schema(SUMMARY_SCHEMA)
    )


def _describe_files(
    root_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = resolve_arrow_filesystem(root_uri)
    for out_path, profile_path, names, kinds in (
        row for batch in batches for row in zip(*batch.to_pydict().values())
    ):
        with filesystem.open_input_stream(
            posixpath.join(root, stored_path(out_path)), compression=None
        ) as stream:
            timestamps, *columns = _read_columns(stream, kinds)
        time_stats = len(timestamps), *pc.min_max(timestamps).as_py().values()
        rows = [
            (
                out_path,
                name,
                profile_path,
                kind,
                *time_stats,
                column.null_count,
                *_mean_and_stddev(column, kind),
            )
            for name, kind, column in zip(names, kinds, columns, strict=True)
        ]
        yield pa.record_batch(list(map(list, zip(*rows))), schema=SUMMARY_SCHEMA)


def _read_columns(stream: pa.NativeFile, kinds: list[str]) -> list[pa.ChunkedArray]:
    types = [
        pa.int64(),
        *(pa.float64() if kind == "normal" else pa.binary() for kind in kinds),
    ]
    column_types = {str(index): dtype for index, dtype in enumerate(types)}
    return csv.read_csv(
        stream,
        csv.ReadOptions(
            column_names=list(column_types), skip_rows_after_names=1, use_threads=False
        ),
        csv.ParseOptions(newlines_in_values=True),
        csv.ConvertOptions(
            column_types=column_types, null_values=[""], strings_can_be_null=True
        ),
    ).columns


def _mean_and_stddev(
    column: pa.ChunkedArray, kind: str
) -> tuple[float | None, float | None]:
    return (
        (pc.mean(column).as_py(), pc.stddev(column, ddof=1).as_py())
        if kind == "normal"
        else (None, None)
    )
