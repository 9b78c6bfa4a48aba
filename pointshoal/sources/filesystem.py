"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, resolved against Spark's default scheme and working directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches a path or glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def iter_names_descending(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Iterate over the names matching a glob pattern in descending order, fetching each lazily from the JVM."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return (
        status.getPath().getName()
        for status in reversed(fs.globStatus(hadoop_path) or [])
    )


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path, False).close()


class TemporaryFolder:
    """A uniquely named directory that is deleted recursively when the application exits."""

    def __init__(self, spark: SparkSession, parent_dir: str, prefix: str):
        self._spark = spark
        self._folder = f"{parent_dir.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self._handed_out: set[str] = set()
        fs, hadoop_path = _get_fs_and_path(spark, self._folder)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)

    def new_path(self, name: str) -> str:
        """Allocate a unique path inside the directory."""
        path = f"{self._folder}/{name}-{uuid.uuid4().hex}"
        self._handed_out.add(path)
        return path

    def take_back(self, path: str) -> None:
        """Recursively delete a path allocated by ``new_path``. Any other path is ignored."""
        if path in self._handed_out:
            self._handed_out.remove(path)
            fs, hadoop_path = _get_fs_and_path(self._spark, path)
            fs.delete(hadoop_path, True)
