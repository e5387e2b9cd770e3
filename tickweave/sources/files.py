"""File utilities for any Hadoop-compatible file system. None of them deletes data."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file rather than a directory."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def is_posix(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is on a local or mounted disk rather than in distributed storage."""
    fs, _ = _resolve_path(spark, path)
    return fs.getUri().getScheme() == "file"


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, sorted by name."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def publish_atomically(spark: SparkSession, staged: str, target: str) -> None:
    """Atomically rename a staged file or directory to ``target``, which must not exist."""
    fs, source = _resolve_path(spark, staged)
    _, destination = _resolve_path(spark, target)
    fs.mkdirs(destination.getParent())
    if fs.exists(destination) or not fs.rename(source, destination):
        raise OSError(f"cannot publish {staged} as {target}")


def write_text_once(spark: SparkSession, path: str, text: str) -> None:
    """Atomically write a small text file if it does not already exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    if fs.exists(hadoop_path):
        return
    staging_path = f"{path.rpartition('/')[0]}/_{uuid.uuid4().hex}"
    with closing(fs.create(_resolve_path(spark, staging_path)[1], False)) as stream:
        stream.write(text.encode())
    publish_atomically(spark, staging_path, path)


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()
