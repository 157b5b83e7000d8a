"""Path utilities for any file system that Spark is configured to use."""

import re

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession


class Location:
    """A file or directory path, resolved as Spark resolves it, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self.spark = spark
        self._storage = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._storage.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.uri.rstrip('/')}/{name}")

    def __repr__(self) -> str:
        return f"Location({self.uri!r})"

    @property
    def parent(self) -> "Location":
        """The parent directory."""
        return Location(self.spark, self._path.getParent().toString())

    @property
    def pattern(self) -> str:
        """The URI with glob metacharacters escaped, so that Spark readers treat it literally."""
        return re.sub(r"([\\*?\[\]{}])", r"\\\1", self.uri)

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._storage.exists(self._path)

    def has_match(self, glob: str) -> bool:
        """Return whether any path under this directory matches ``glob``."""
        pattern = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.pattern}/{glob}")
        return bool(self._storage.globStatus(pattern))

    def child_names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._storage.listStatus(self._path)
        )

    def touch(self) -> None:
        """Create an empty marker file."""
        self._storage.createNewFile(self._path)

    def remove(self) -> None:
        """Delete this path recursively. Intended only for temporary directories the caller just created."""
        self._storage.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Like ``remove``, but deferred until the application exits."""
        self._storage.deleteOnExit(self._path)


def resolve_arrow_filesystem(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Return the Arrow file system and path for a ``Location.uri``, for executors, which have no SparkSession."""
    scheme, authority, path = re.fullmatch(
        r"([^:]+):(?://([^/]*))?(.*)", uri, re.DOTALL
    ).groups()
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), path
    arrow_scheme = "s3" if scheme == "s3a" else scheme
    filesystem, root_path = arrow_fs.FileSystem.from_uri(
        f"{arrow_scheme}://{authority or ''}/"
    )
    return filesystem, root_path.rstrip("/") + path
