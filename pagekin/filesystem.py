"""Filesystem operations that Spark's readers and writers do not provide."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

# Maps Hadoop URI schemes to their Arrow equivalents where the names differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def list_directory(spark: SparkSession, directory: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not filesystem.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in filesystem.listStatus(hadoop_path)]


def get_directory_size(spark: SparkSession, directory: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, directory)
    return filesystem.getContentSummary(hadoop_path).getLength()


def list_empty_files(spark: SparkSession, directory: str) -> list[str]:
    """Return the names of the zero-byte files in a directory."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, directory)
    entries = filesystem.listStatus(hadoop_path)
    return [
        entry.getPath().getName()
        for entry in entries
        if entry.getLen() == 0 and entry.isFile()
    ]


def ensure_directory(spark: SparkSession, directory: str) -> str:
    """Create a directory if needed and return its fully qualified path, including the scheme."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, directory)
    filesystem.mkdirs(hadoop_path)
    return filesystem.makeQualified(hadoop_path).toString()


class ManagedDirectory:
    """A directory with a unique generated name. The library deletes no other directories."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str, suffix: str = ""):
        self.name = f"{prefix}-{uuid.uuid4().hex}{suffix}"
        self._spark = spark
        self._filesystem = _resolve_hadoop_path(spark, parent)[0]
        self._located = self._filesystem.makeQualified(
            _resolve_hadoop_path(spark, f"{parent}/{self.name}")[1]
        )
        self.path = self._located.toString()

    def remove(self) -> None:
        """Delete the directory immediately if it exists."""
        self._filesystem.delete(self._located, True)

    def remove_at_exit(self) -> None:
        """Create the directory and register it for deletion when the application exits."""
        self._filesystem.mkdirs(self._located)
        self._filesystem.deleteOnExit(self._located)

    def remove_partition(self, column: str, value: int) -> None:
        """Delete the ``column=value`` partition of the table stored in this directory."""
        partition_dir = f"{quote(column, safe='')}={value:d}"
        self._filesystem.delete(
            _resolve_hadoop_path(self._spark, f"{self.path}/{partition_dir}")[1], True
        )


@contextmanager
def work_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a temporary directory in ``parent``, hidden from Spark readers and deleted on exit."""
    temp_dir = ManagedDirectory(spark, parent, "_work")
    try:
        yield ensure_directory(spark, temp_dir.path)
    finally:
        temp_dir.remove()


def resolve_arrow_path(qualified_path: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a path from ``ensure_directory`` to an Arrow filesystem and path for use in tasks."""
    scheme, path = qualified_path.split(":", 1)
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), path
    uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(path, safe='/:@')}"
    return arrow_fs.FileSystem.from_uri(uri)
