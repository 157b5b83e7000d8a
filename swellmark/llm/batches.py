"""Helpers for running NumPy and Arrow code over texts in size-bounded slices."""

import ctypes
import sys
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from swellmark.llm.columns import text_or_empty

SLICE_BYTES = 2**20
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
SPANS = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


class Span(NamedTuple):
    """A labelled span of text."""

    kind: str
    start: int
    end: int


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at 4 MB unless already configured, since Python workers use memory outside the JVM heap."""
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, 4 * SLICE_BYTES)


def release_memory() -> None:
    """Release freed memory to the operating system.

    Spark reuses Python workers across tasks, and their allocators would otherwise retain the peak memory
    used by any batch, even while the worker is idle.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def map_texts(
    docs: DataFrame, name: str, func: Callable[[pa.Array], object], result: pa.DataType
) -> DataFrame:
    """Add column ``name`` using ``func``, which maps a slice of texts to one value of type ``result`` per text.

    Only the text column is sent to Python. Nulls become empty strings and invalid UTF-8 becomes U+FFFD.
    """
    limit_arrow_batch_size(docs.sparkSession)

    @F.arrow_udf(from_arrow_type(result))
    def process_batch(texts: pa.Array) -> pa.Array:
        return map_slices(func, result, texts)

    # Mark the UDF nondeterministic so Catalyst doesn't inline it into every expression that references the column.
    return docs.withColumn(
        name, process_batch.asNondeterministic()(F.make_valid_utf8(text_or_empty()))
    )


def map_slices(
    func: Callable[..., object],
    result: pa.DataType,
    texts: pa.Array,
    *extra_cols: pa.Array,
) -> pa.Array:
    """Apply ``func`` to aligned slices of ``texts`` and ``extra_cols``, retaining only the concatenated results."""
    chunks = [
        pa.array(func(*(column[rows] for column in (texts, *extra_cols))), result)
        for rows in _iter_slices(texts)
    ]
    release_memory()
    return pa.concat_arrays(chunks)


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as one code point array with line feeds around each text, plus their start offsets."""
    joined = "\n".join(["", *texts, ""])
    return (
        np.frombuffer(joined.encode("utf-32-le"), np.uint32),
        run_starts([len(text) + 1 for text in texts]) + 1,
    )


def run_starts(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offsets of consecutive runs with the given lengths (an exclusive prefix sum)."""
    lengths = np.asarray(lengths, np.int64)
    return np.cumsum(lengths) - lengths


def run_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its run: lengths ``[2, 3]`` give ``[0, 1, 0, 1, 2]``."""
    return np.arange(np.sum(lengths, dtype=np.int64)) - np.repeat(
        run_starts(lengths), lengths
    )


def run_lengths(is_run_start: np.ndarray) -> np.ndarray:
    """Return the lengths of the runs that begin where ``is_run_start`` is true."""
    return np.diff(np.flatnonzero(is_run_start), append=len(is_run_start))


def list_slices(lists: pa.Array) -> Iterator[slice]:
    """Yield the slice that each list occupies in ``lists.flatten()``."""
    offsets = lists.offsets.to_numpy()
    return (
        slice(start, end) for start, end in pairwise((offsets - offsets[0]).tolist())
    )


def _iter_slices(texts: pa.Array) -> Iterator[slice]:
    slice_ids = run_starts(pc.binary_length(texts).to_numpy()) // SLICE_BYTES
    bounds = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(texts)]
    return (slice(start, end) for start, end in pairwise(bounds))
