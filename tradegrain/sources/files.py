"""Helpers for small-file I/O and directory listings on any file system Spark is configured for."""

from __future__ import annotations

import re
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_millis


class FileInfo(NamedTuple):
    """A data file's path relative to the listed directory, its size and its modification time."""

    name: str
    size: int
    modified: int


def settings(spark: SparkSession) -> JavaObject:
    """Return the Hadoop configuration used by Spark's readers, including session-level mounts and credentials."""
    return spark._jsparkSession.sessionState().newHadoopConf()


def get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(settings(spark)), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> JavaObject:
    """Return the fully qualified Hadoop ``Path``, including the file system scheme."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path)


def literal_pattern(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def status(spark: SparkSession, path: str) -> JavaObject:
    """Return the Hadoop ``FileStatus`` of a file."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.getFileStatus(hadoop_path)


def list_matching_names(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the sorted names in a directory that match a glob pattern, or an empty list if it does not exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, f"{directory}/{pattern}")
    return sorted(
        status.getPath().getName() for status in fs.globStatus(hadoop_path) or []
    )


def partition_folder(column: str, value: str) -> str:
    """Return the Hive-style partition directory name that Spark uses for ``value`` in ``column``."""
    escaped = re.sub(
        r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""",
        lambda match: f"%{ord(match[0]):02X}",
        value,
    )
    return f"{column}={escaped or '__HIVE_DEFAULT_PARTITION__'}"


def read_binary_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per data file at or under ``path``. Files are opened only if ``content`` is selected."""
    return spark.read.load(
        literal_pattern(path), "binaryFile", recursiveFileLookup=True
    )


def list_data_files(spark: SparkSession, path: str) -> list[FileInfo]:
    """Return the sorted files Spark would read at or under ``path``, or an empty list if it does not exist.

    Spark lists large directory trees in parallel, and no files are opened.
    """
    if not exists(spark, path):
        return []
    root = qualify_path(spark, path).toString()
    listing = (
        read_binary_files(spark, path)
        .select("path", "length", unix_millis("modificationTime"))
        .collect()
    )
    return sorted(
        FileInfo(name.removeprefix(root), size, modified)
        for name, size, modified in listing
    )


def move_into_place(spark: SparkSession, staging_path: str, path: str) -> None:
    """Publish a staged directory in one step by renaming it to ``path``, which must not already exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path.getParent())
    if fs.exists(hadoop_path) or not fs.rename(
        get_filesystem_and_path(spark, staging_path)[1], hadoop_path
    ):
        raise OSError(f"cannot move {staging_path} to {path}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file. An existing file is never overwritten."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()
