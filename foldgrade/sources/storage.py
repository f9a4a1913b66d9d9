"""Lightweight metadata operations on any Hadoop-compatible file system, using Spark's credentials."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def uri(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI that Spark resolves ``location`` to."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.makeQualified(path).toUri().toASCIIString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def is_folder(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is an existing directory."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path) and fs.getFileStatus(path).isDirectory()


def size_in_bytes(spark: SparkSession, location: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.getContentSummary(path).getLength()


def subfolders(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted subdirectory names that match a glob, or an empty list if ``folder`` is missing."""
    fs, path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(path):
        return []
    statuses = fs.listStatus(
        path, getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    )
    children = [statuses[index] for index in range(len(statuses))]
    return sorted(
        child.getPath().getName() for child in children if child.isDirectory()
    )


def read_text(spark: SparkSession, location: str) -> str:
    """Read the contents of a small UTF-8 file."""
    fs, path = _resolve_hadoop_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_folder(spark: SparkSession, location: str) -> None:
    """Create a directory and its parents if they don't exist."""
    fs, path = _resolve_hadoop_path(spark, location)
    fs.mkdirs(path)


def create_text_file(spark: SparkSession, location: str, text: str) -> None:
    """Atomically create a small text file by writing a temporary file and renaming it."""
    fs, path = _resolve_hadoop_path(spark, location)
    if fs.exists(path):
        raise FileExistsError(location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, path):
        raise OSError(f"could not create {location}")


@contextmanager
def draft_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Yield a unique directory name under ``parent``, and delete that directory if the block raises."""
    name = f"{prefix}-{uuid.uuid4().hex}"
    try:
        yield name
    except Exception:
        fs, path = _resolve_hadoop_path(spark, f"{parent}/{name}")
        fs.delete(path, True)
        raise
