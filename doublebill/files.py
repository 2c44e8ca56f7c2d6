"""File operations built on the Hadoop FileSystem API, so they work on any storage Spark can read."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path) or not (statuses := fs.listStatus(hadoop_path)):
        return []
    # Fetch all paths as one "{a,b}" string. A JVM call per path is slow once a stream has written thousands of them.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    listing = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
    return sorted(name[:-1] for name in listing.split(f"{paths[0].getParent()}/")[1:])


def get_directory_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file. Fails if the path already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a directory within the same file system. Fails if ``target`` already exists."""
    (fs, source_path), (_, target_path) = resolve_hadoop_path(
        spark, source
    ), resolve_hadoop_path(spark, target)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


@contextmanager
def temporary_directory(spark: SparkSession, parent: str, label: str) -> Iterator[str]:
    """Create a uniquely named directory under ``parent``, yield its path, and delete it on exit."""
    temp_dir = f"{parent}/{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = resolve_hadoop_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield temp_dir
    finally:
        fs.delete(hadoop_path, True)
