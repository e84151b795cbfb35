"""Utilities for listings and small text files on any Hadoop-compatible file system."""

from __future__ import annotations

import posixpath
import re
from bisect import bisect_left
from collections.abc import Callable
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_qualified_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters, since Spark readers treat every path as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def count_glob_matches(spark: SparkSession, directory: str, pattern: str) -> int:
    """Count glob matches under ``directory``, returning 0 if it does not exist."""
    fs, hadoop_path = get_filesystem_and_path(
        spark, f"{escape_glob(directory)}/{pattern}"
    )
    return len(fs.globStatus(hadoop_path) or ())


def count_sequential_files(
    spark: SparkSession, path_for_index: Callable[[int], str]
) -> int:
    """Count files numbered consecutively from 0, using exponential search to avoid a listing."""

    def is_missing(index: int) -> bool:
        return not exists(spark, path_for_index(index))

    upper_bound = 1
    while not is_missing(upper_bound - 1):
        upper_bound *= 2
    return bisect_left(
        range(upper_bound - 1), True, lo=upper_bound // 2, key=is_missing
    )


def claim_output_path(spark: SparkSession, path: str) -> None:
    """Ensure that writing to ``path`` can only overwrite this library's own output.

    On first use, the path must be missing or an empty directory, and a hidden marker file is
    created next to it.
    """
    parent, name = posixpath.split(get_qualified_path(spark, path))
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    _, marker_path = get_filesystem_and_path(spark, f"{parent}/.{name}.flowsieve")
    if fs.exists(marker_path):
        return
    if fs.exists(hadoop_path) and len(fs.listStatus(hadoop_path)) > 0:
        raise FileExistsError(
            f"{path} is not an earlier output of flowsieve and stays as it is"
        )
    fs.createNewFile(marker_path)


def create_temp_directory(spark: SparkSession, directory: str) -> None:
    """Create a directory that is deleted on application exit. Raise if it already exists."""
    fs, hadoop_path = get_filesystem_and_path(spark, directory)
    if fs.exists(hadoop_path):
        raise FileExistsError(directory)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file atomically. Raise ``FileExistsError`` if it already exists."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}.draft")
    stream = fs.create(temp_path)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file atomically using :func:`publish`."""
    publish(spark, path, text.encode())


def ensure_state_format(spark: SparkSession, state_dir: str, format_name: str) -> None:
    """Record the format of a new state directory, or validate the format of an existing one."""
    marker_path = f"{state_dir}/_format"
    if not exists(spark, marker_path) and not count_glob_matches(
        spark, state_dir, "[^_]*"
    ):
        write_text_atomically(spark, marker_path, format_name)
    if not exists(spark, marker_path) or read_text(spark, marker_path) != format_name:
        raise ValueError(
            f"{state_dir} does not have the format '{format_name}'; use a new output folder"
        )
