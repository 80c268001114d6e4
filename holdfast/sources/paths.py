"""Path utilities for local file systems, HDFS and object stores."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob characters in `path`, since Spark readers treat every path as a glob pattern."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI Spark resolves `location` to, for non-Spark readers and writers."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.makeQualified(path).toUri().toASCIIString()


def glob_paths(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the sorted paths in `directory` that match `pattern`."""
    file_system, path = _get_filesystem_and_path(
        spark, f"{escape_glob(directory)}/{pattern}"
    )
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or []
    )


def content_version(spark: SparkSession, location: str) -> str:
    """Fingerprint a file or directory by modification time, file count and size to detect changes."""
    file_system, path = _get_filesystem_and_path(spark, location)
    if not file_system.exists(path):
        return "missing"
    summary = file_system.getContentSummary(path)
    return (
        f"{modified_at(spark, location)}-{summary.getFileCount()}-{summary.getLength()}"
    )


def touch(spark: SparkSession, location: str) -> None:
    file_system, path = _get_filesystem_and_path(spark, location)
    file_system.create(path).close()


def modified_at(spark: SparkSession, location: str) -> int:
    """Return the modification time in epoch milliseconds."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.getFileStatus(path).getModificationTime()
