"""Parquet reads with an explicit schema, validated so that Spark does not silently fill missing columns with nulls.

The executors identify files that may be missing a column, so only those footers need to be checked. Each column is
given an out-of-range sentinel as its default, and a scan filters on that value. If the file has the column, its
statistics exclude the sentinel and no pages are read; if the column is missing, every row matches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from operator import or_
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructField, StructType

from tradegrain.functions.names import quoted
from tradegrain.operators.columns import require_columns
from tradegrain.sources import files
from tradegrain.sources.footers import partition_columns

# For each type, a SQL literal outside the range of any real column.
_SENTINEL_DEFAULTS = {
    "string": "'\U0010ffff'",
    "double": "-1E308D",
    "bigint": f"{1 - 2**63}L",
    "int": f"{1 - 2**31}",
}


def read_with_declared_schema(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    required: Sequence[str],
    normalize_name: Callable[[str], str] = str.lower,
    **options: object,
) -> DataFrame:
    """Read Parquet files with ``schema``, after validating that each file contains the ``required`` columns.

    Raises ``MissingColumnsError`` with the offending file and its missing columns. Stored names are passed through
    ``normalize_name`` before comparison. Partition directories such as ``period=2013`` count as columns when the scan
    discovers them, and an all-null column counts as present. Zero-byte files are skipped, and validating a single
    file does not trigger a Spark job.
    """

    def scan(fields: Sequence[StructField]) -> DataFrame:
        return (
            spark.read.schema(StructType(list(fields)))
            .options(**options)
            .parquet(*paths)
        )

    def validate_file(path: str) -> None:
        require_columns(
            [*map(normalize_name, _read_column_names(spark, path)), *partition_cols],
            required,
            path,
        )

    df = scan(schema.fields)
    input_files = df._jdf.inputFiles() if required else []
    if first_file := next(
        (
            path
            for path in map(unquote, input_files)
            if files.status(spark, path).getLen()
        ),
        None,
    ):
        base_cols = partition_columns(
            files.qualify_path(spark, options.get("basePath", paths[0])).toString()
        )
        discovered_cols = (
            []
            if options.get("recursiveFileLookup")
            else partition_columns(first_file)[len(base_cols) :]
        )
        partition_cols = list(map(normalize_name, discovered_cols))
        validate_file(first_file)
        if len(input_files) > 1:
            data_cols = set(required) - set(partition_cols)
            for path in _find_suspect_files(
                scan, [f for f in schema if normalize_name(f.name) in data_cols]
            ):
                validate_file(path)
    return df


def _find_suspect_files(
    scan: Callable[[Sequence[StructField]], DataFrame], fields: Sequence[StructField]
) -> Iterator[str]:
    """Yield files whose first row may contain a default. Types without a sentinel get a separate scan for nulls."""
    with_sentinel, without_sentinel = [], []
    for field in fields:
        if sentinel := _SENTINEL_DEFAULTS.get(field.dataType.simpleString()):
            with_sentinel.append(
                StructField(
                    field.name, field.dataType, metadata={"EXISTS_DEFAULT": sentinel}
                )
            )
        else:
            without_sentinel.append(StructField(field.name, field.dataType))
    for group in filter(None, (with_sentinel, without_sentinel)):
        default_checks = [
            expr(f"{quoted(c.name)} <=> {c.metadata.get('EXISTS_DEFAULT', 'NULL')}")
            for c in group
        ]
        suspect_df = scan(group).filter(
            reduce(or_, default_checks) & (col("_metadata.row_index") == 0)
        )
        yield from sorted(
            unquote(path)
            for (path,) in suspect_df.select("_metadata.file_path").collect()
        )


def _read_column_names(spark: SparkSession, path: str) -> list[str]:
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    file_schema = (
        reader.readFooter(files.settings(spark), files.status(spark, path))
        .getFileMetaData()
        .getSchema()
    )
    return list(map(file_schema.getFieldName, range(file_schema.getFieldCount())))
