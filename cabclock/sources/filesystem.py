"""File operations on any Hadoop URI that Spark's readers and writers don't provide."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a URI."""
    fs_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return fs_path.getFileSystem(spark._jsc.hadoopConfiguration()), fs_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, fs_path = hadoop_path(spark, path)
    return fs.exists(fs_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, fs_path = hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(fs_path) or ()]


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a path."""
    fs, fs_path = hadoop_path(spark, path)
    return fs.getContentSummary(fs_path).getLength()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Raise ``FileExistsError`` if it already exists."""
    fs, fs_path = hadoop_path(spark, path)
    temp_path = fs_path.suffix(f".{uuid.uuid4().hex}")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if fs.exists(fs_path) or not fs.rename(temp_path, fs_path):
        raise FileExistsError(f"{path} was written by another job")


def read_text(spark: SparkSession, path: str) -> str:
    fs, fs_path = hadoop_path(spark, path)
    with closing(fs.open(fs_path)) as stream:
        return bytes(stream.readAllBytes()).decode()
