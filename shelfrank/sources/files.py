"""Helpers for paths and small text files on any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import Any

from pyspark.sql import SparkSession

from shelfrank.runtime import new_shared_path


def glob_files(spark: SparkSession, pattern: str) -> list[str]:
    """Return the full paths of the files matching a glob pattern, excluding directories."""
    file_system, path = _get_filesystem_and_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(path) or []
        if status.isFile()
    ]


def extract_path_numbers(
    spark: SparkSession, pattern: str, suffix_regex: str
) -> list[tuple[int, ...]]:
    """Return the integers captured by ``suffix_regex`` at the end of each path matching a glob pattern."""
    file_system, path = _get_filesystem_and_path(spark, pattern)
    # Fetching one string from the JVM is much faster than fetching thousands of path objects.
    matched_paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.globStatus(path)
    )
    listing = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(matched_paths)
    return [
        tuple(map(int, match.groups()))
        for match in re.finditer(suffix_regex + "[,}]", listing)
    ]


def read_text_file(spark: SparkSession, location: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    file_system, path = _get_filesystem_and_path(spark, location)
    if not file_system.exists(path):
        return None
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text_atomic(spark: SparkSession, location: str, text: str) -> None:
    """Atomically create a small text file by writing to a temporary path and renaming it."""
    file_system, path = _get_filesystem_and_path(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}")
    with closing(file_system.create(temp_path)) as stream:
        stream.write(text.encode())
    if not file_system.rename(temp_path, path):
        raise OSError(f"Could not write {location}.")


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return a path as a fully qualified URI, so every process and library resolves it the same way."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.makeQualified(path).toString()


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary directory shared by all executors, and delete it when the ``with`` block exits."""
    temp_dir = new_shared_path(spark)
    file_system, path = _get_filesystem_and_path(spark, temp_dir)
    file_system.mkdirs(path)
    try:
        yield temp_dir
    finally:
        file_system.delete(path, True)


def _get_filesystem_and_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
