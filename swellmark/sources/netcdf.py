"""Read binary NetCDF-4 station files into the nested schema of the ``source_files`` table.

Decoding requires the optional ``netCDF4`` package on the executors.
"""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from swellmark.sources.filesystem import Location
from swellmark.sources.tables import SCHEMAS
from swellmark.sources.text_files import scanned_path
from swellmark.workspace import materialize

DatasetOpener = Callable[[bytes], AbstractContextManager]


def open_netcdf(content: bytes) -> AbstractContextManager:
    """Open a file's bytes as a dataset with ``variables`` and ``groups``."""
    try:
        import netCDF4
    except ImportError as error:
        raise ImportError(
            "Reading binary station files needs the netCDF4 package on the executors."
        ) from error
    return netCDF4.Dataset("station.nc", memory=content)


def read_station_files(
    source_dir: Location, root: Location, open_dataset: DatasetOpener = open_netcdf
) -> tuple[DataFrame, DataFrame]:
    """Decode every ``.nc`` file under ``source_dir``, recording paths relative to ``root``.

    Returns two DataFrames: the decoded files, and the unreadable files with their ``error``.
    """
    schema = StructType.fromDDL(f"{SCHEMAS['source_files']}, error string")
    decoded = materialize(
        source_dir.spark.read.format("binaryFile")
        .load(source_dir.pattern, recursiveFileLookup=True, pathGlobFilter="*.nc")
        .select(scanned_path(root).alias("file_path"), "content")
        .mapInArrow(
            partial(_decode_files, open_dataset, to_arrow_schema(schema)), schema
        )
    )
    has_error = F.col("error").isNotNull()
    return decoded.where(~has_error).drop("error"), decoded.where(has_error).select(
        "file_path", "error"
    )


def _decode_files(
    open_dataset: DatasetOpener, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file_path, content in zip(batch["file_path"], batch["content"]):
            try:
                with open_dataset(content.as_py()) as dataset:
                    row = _to_nested_row(dataset)
            except (OSError, LookupError, RuntimeError, TypeError, ValueError) as error:
                row = {"error": f"{type(error).__name__}: {error}"}
            yield pa.RecordBatch.from_pylist(
                [{"file_path": file_path.as_py(), **row}], schema=schema
            )


def _to_nested_row(dataset: Any) -> dict[str, list]:
    def read_sensors(payload: Any) -> list[dict]:
        return [
            {"sensor_name": name, "vars": _read_variables(sensor)}
            for name, sensor in payload.groups.items()
        ]

    return {
        "times": np.ma.ravel(dataset.variables["time"][...]).astype(np.int64).tolist(),
        "root_vars": _read_variables(dataset),
        "payloads": [
            {"payload_name": name, "sensors": read_sensors(group)}
            for name, group in dataset.groups.items()
        ],
    }


def _read_variables(group: Any) -> list[dict]:
    """Read a group's variables as flat lists, converting masked values to null."""
    variables = []
    for name, variable in group.variables.items():
        values = np.ma.ravel(variable[...])
        if values.dtype.kind in "biuf":
            variables.append({"var_name": name, "nums": values.astype(float).tolist()})
        else:
            chars = [
                char.decode("latin-1") if isinstance(char, bytes) else char
                for char in values.tolist()
            ]
            variables.append({"var_name": name, "chars": chars})
    return variables
