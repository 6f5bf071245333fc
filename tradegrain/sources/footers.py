"""Group Parquet files by schema so they can share a scan. Spark does all I/O, so any supported file system works.

Spark can merge the schemas of any number of files, but fails on the first type conflict. The executors therefore
parse the footers of small files directly, which groups thousands of deliveries with schema drift in one pass. Large
files are fewer and too expensive to read in full: Spark merges their schemas, and the list is bisected on conflict.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, conv, least, substring
from pyspark.sql.types import StructType

from tradegrain.concurrency import map_concurrently
from tradegrain.sources import files

# Reading a file of this size costs about as much as opening it, by Spark's own default estimate.
SMALL_FILE_BYTES = 4 * 2**20

# A Parquet footer is followed by its 4-byte length and a 4-byte magic number.
_TRAILER_BYTES = 8


class FileGroup(NamedTuple):
    """Files that can all be read with the same schema."""

    schema: StructType
    paths: list[str]


def group_by_schema(
    spark: SparkSession, directory: str, small_file_bytes: int = SMALL_FILE_BYTES
) -> list[FileGroup]:
    """Group the files under ``directory`` by schema. Small files with no rows are used only if there are no others."""
    files_df = files.read_binary_files(spark, directory)
    is_small = col("length") <= small_file_bytes
    large_paths = sorted(
        path for (path,) in files_df.filter(~is_small).select("path").collect()
    )
    by_fingerprint: dict[bool, dict[str, list[str]]] = {
        True: defaultdict(list),
        False: defaultdict(list),
    }
    for path, fingerprint, has_rows in sorted(
        _fingerprint_file_schemas(files_df.filter(is_small)).collect()
    ):
        if fingerprint is None:
            raise ValueError(f"{path} is not a complete Parquet file")
        by_fingerprint[has_rows][fingerprint].append(path)
    small_groups = list(
        (
            by_fingerprint[True]
            if by_fingerprint[True] or large_paths
            else by_fingerprint[False]
        ).values()
    )
    schemas = map_concurrently(
        spark, partial(_try_merge_schemas, spark), [group[:1] for group in small_groups]
    )

    groups: dict[frozenset, FileGroup] = {}
    for schema, paths in (
        *zip(schemas, small_groups),
        *_split_on_schema_conflicts(spark, large_paths),
    ):
        schema_key = frozenset((field.name, field.dataType) for field in schema)
        groups.setdefault(schema_key, FileGroup(schema, [])).paths.extend(paths)
    return list(groups.values())


def partition_columns(path: str) -> list[str]:
    """Extract partition column names from path segments such as ``period=2013``."""
    return re.findall("/([^/=]+)=", path)


def _split_on_schema_conflicts(
    spark: SparkSession, paths: list[str]
) -> Iterator[FileGroup]:
    """Bisect sorted paths until each chunk's schemas merge. A delivery's files are adjacent and usually compatible."""
    chunks = [paths] if paths else []
    while chunks:
        merge_results = zip(
            map_concurrently(spark, partial(_try_merge_schemas, spark), chunks), chunks
        )
        chunks = []
        for schema, chunk in merge_results:
            if schema is None:
                chunks += [chunk[: len(chunk) // 2], chunk[len(chunk) // 2 :]]
            else:
                yield FileGroup(schema, chunk)


def _try_merge_schemas(spark: SparkSession, paths: Sequence[str]) -> StructType | None:
    try:
        return spark.read.parquet(
            *map(files.literal_pattern, paths),
            mergeSchema=True,
            recursiveFileLookup=True,
        ).schema
    except Py4JJavaError as error:
        if len(paths) > 1 and "CANNOT_MERGE_SCHEMAS" in str(error):
            return None
        raise


def _fingerprint_file_schemas(small_files_df: DataFrame) -> DataFrame:
    """Return each file's schema fingerprint (null if the file is corrupt) and whether it has rows."""
    length_hex = concat(
        *[
            F.hex(substring("content", offset - _TRAILER_BYTES, 1))
            for offset in (3, 2, 1, 0)
        ]
    )
    tail_size = least(
        conv(length_hex, 16, 10).cast("long") + _TRAILER_BYTES, "length"
    ).cast("int")
    tails_df = small_files_df.select(
        "path", substring("content", -tail_size, tail_size).alias("tail")
    )
    return tails_df.mapInArrow(
        _read_footers, "path string, kind string, filled boolean"
    )


def _read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints, has_rows = zip(*map(_read_footer, batch["tail"].to_pylist()))
        yield pa.record_batch(
            [batch["path"], pa.array(fingerprints, pa.string()), has_rows],
            ["path", "kind", "filled"],
        )


def _read_footer(tail: bytes) -> tuple[str | None, bool]:
    try:
        footer = pq.read_metadata(pa.BufferReader(tail))
    except (pa.ArrowInvalid, OSError):
        return None, False
    columns = sorted(
        (column.path, column.physical_type, str(column.logical_type))
        for column in footer.schema
    )
    return hashlib.sha256(repr(columns).encode()).hexdigest(), footer.num_rows > 0
