"""Read a landing directory of Parquet batches with schema drift."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import get, lit, regexp_replace, replace, split, url_decode
from pyspark.sql.types import StringType, StructField, StructType

from tradegrain.functions.names import snake_case
from tradegrain.operators.columns import merge_spellings, union_relaxed
from tradegrain.sources import files
from tradegrain.sources.declared import read_with_declared_schema
from tradegrain.sources.footers import (
    SMALL_FILE_BYTES,
    FileGroup,
    group_by_schema,
    partition_columns,
)

# Matches the Hive-style partition directories (column=value) immediately before the file name.
_PARTITION_FOLDERS = re.compile(r"(/[^/=]+=[^/]+)*(?=/[^/]*$)|$")


def read_batches(
    spark: SparkSession,
    directory: str,
    batch_column: str | None = None,
    small_file_bytes: int = SMALL_FILE_BYTES,
    required: Sequence[str] = (),
) -> DataFrame:
    """Recursively read ``directory`` into one DataFrame with snake-case column names and widened types.

    Columns missing from a batch are filled with nulls, or raise ``MissingColumnsError`` if ``required``. Partition
    directories such as ``period=2013`` become string columns. If given, ``batch_column`` holds the top-level entry of
    ``directory`` that each row came from. Files with the same schema share a scan, so the plan grows only with the
    number of distinct schemas and separately partitioned batches. Empty files contribute neither rows nor types.
    """
    root = files.qualify_path(spark, directory)
    groups = group_by_schema(spark, directory, small_file_bytes)
    scan_specs, scans = [
        spec
        for group in groups
        for spec in _group_by_partition_layout(root.toString(), group)
    ], []
    if not scan_specs:
        raise FileNotFoundError(f"no batch has landed in {directory}")
    for (schema, paths), options in scan_specs:
        # When one scan covers all files, listing the directory is much cheaper than looking up each file.
        paths = paths if len(scan_specs) > 1 else [options.get("basePath", directory)]
        patterns = list(map(files.literal_pattern, paths))
        scans.append(
            read_with_declared_schema(
                spark, patterns, schema, required, snake_case, **options
            )
        )
    if batch_column:
        scans = [
            scan.withColumn(batch_column, _path_segment(root.depth() + 1))
            for scan in scans
        ]
    return union_relaxed(list(map(merge_spellings, scans)))


def _group_by_partition_layout(
    root: str, group: FileGroup
) -> Iterator[tuple[FileGroup, dict]]:
    """Yield a file group and its reader options for each partition layout, to enable partition pruning."""
    paths_by_layout = defaultdict(list)
    for path in group.paths:
        match = _PARTITION_FOLDERS.search(path, len(root))
        partition_keys = tuple(partition_columns(match[0]))
        paths_by_layout[
            partition_keys, path[: match.start()] if partition_keys else None
        ].append(path)
    for (partition_keys, base_path), paths in paths_by_layout.items():
        data_fields = [
            field for field in group.schema if field.name not in partition_keys
        ]
        schema = StructType(
            [
                *data_fields,
                *(StructField(name, StringType()) for name in partition_keys),
            ]
        )
        yield FileGroup(schema, paths), (
            {"basePath": base_path} if partition_keys else {"recursiveFileLookup": True}
        )


def _path_segment(depth: int) -> Column:
    segments = split(regexp_replace("_metadata.file_path", "^[^/]*(//[^/]*)?", ""), "/")
    return url_decode(replace(get(segments, depth), lit("+"), lit("%2B")))
