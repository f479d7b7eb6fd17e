"""File utilities that resolve the file system from the given path."""

from __future__ import annotations

import os
from contextlib import closing

from pyarrow import fs
from pyspark.sql import SparkSession

from isotherm.session import register_pickle_by_value

register_pickle_by_value(__name__)


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    filesystem, hadoop_path = resolve_hadoop_path(spark, pattern)
    return bool(filesystem.globStatus(hadoop_path))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so Arrow and Spark resolve it to the same location."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def resolve_arrow_path(path: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a local path or a ``qualify_path`` result.

    Safe to call on executors.
    """
    if "://" in path and not path.startswith("file:"):
        return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
    return fs.LocalFileSystem(), os.path.abspath(path.removeprefix("file:"))


def get_file_sizes(spark: SparkSession, pattern: str) -> dict[str, int]:
    """Return the byte size of each non-hidden file matching ``pattern`` or in a matching directory."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, pattern)
    statuses = []
    for match in filesystem.globStatus(hadoop_path) or []:
        statuses += (
            filesystem.listStatus(match.getPath()) if match.isDirectory() else [match]
        )
    size_by_path = {
        status.getPath().toString(): status.getLen()
        for status in statuses
        if status.isFile()
    }
    return {
        path: size
        for path, size in size_by_path.items()
        if os.path.basename(path)[0] not in "._"
    }


def names(spark: SparkSession, directory: str) -> list[str]:
    """List a directory's entry names, including hidden files, or return ``[]`` if it is missing."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, directory)
    if not filesystem.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in filesystem.listStatus(hadoop_path)]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not already exist."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    filesystem.createNewFile(hadoop_path)


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, overwriting any existing content."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(filesystem.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file, or return an empty string if it is missing."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return ""
    with closing(filesystem.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()
