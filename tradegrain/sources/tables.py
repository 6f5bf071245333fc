"""Locate and read the input tables in a data directory, as well as previously saved extracts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, from_json, lit
from pyspark.sql.types import AtomicType, StringType, StructField, StructType

from tradegrain.functions.names import quoted, snake_case
from tradegrain.operators.columns import merge_spellings, require_columns
from tradegrain.sources import files
from tradegrain.sources.batches import read_batches
from tradegrain.sources.declared import read_with_declared_schema
from tradegrain.sources.formats import read_csv_as_text
from tradegrain.sources.json_records import read_json_records
from tradegrain.sources.responses import ANNUAL_GOODS
from tradegrain.sources.schemas import SCHEMAS

SUFFIXES = (".parquet", ".parquet.gzip", ".batches", ".csv", ".json")

# Delivery metadata and descriptive columns, which a raw download may not include.
OPTIONAL_COLUMNS = frozenset(
    [
        "batch_id",
        "released_at",
        "landed_at",
        "cmd_desc",
        "classification_code",
        "description",
        "label",
        "flag",
        "note",
    ]
)


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path of the file or directory that holds a table."""
    for suffix in SUFFIXES:
        path = f"{data_dir}/{name}{suffix}"
        if files.exists(spark, path):
            return path
    raise FileNotFoundError(
        f"no table {name} in {data_dir}; looked for {', '.join(SUFFIXES)}"
    )


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    csv_line_breaks: bool = True,
    required: Sequence[str] = (),
) -> DataFrame:
    """Read an input table with its declared schema, followed by any extra ``required`` columns in their stored types.

    Every file in ``<name>.parquet`` must have the declared columns. Other formats are accepted as saved by a publisher
    or editor, so headers may look like ``reporterISO`` or ``Area Code (ISO3)``, and column types may differ between
    the Parquet files in ``<name>.parquet.gzip`` or ``<name>.batches``. In every format, a mandatory column that is
    missing from all files raises ``MissingColumnsError`` rather than being filled with nulls.
    """
    path = table_path(spark, data_dir, name)
    schema = StructType.fromDDL(SCHEMAS[name])
    required = list(map(snake_case, required))
    if path.endswith(".parquet"):
        if set(required) <= set(schema.names):
            return read_with_declared_schema(
                spark, [path], schema, _needed(schema, required)
            )
        df = read_with_declared_schema(
            spark, [path], spark.read.parquet(path).schema, _needed(schema, required)
        )
    elif path.endswith(".json"):
        df = read_json_records(spark, path, [*schema.names, *required, *ANNUAL_GOODS])
    elif path.endswith(".csv"):
        df = read_csv_as_text(spark, path, ",", csv_line_breaks)
        df = (
            df
            if len(df.columns) > 1
            else read_csv_as_text(spark, path, ";", csv_line_breaks)
        )
    else:
        df = read_batches(spark, path)
    return conform_to_schema(filter_annual_goods(df), schema, path, required)


def read_landed_reports(spark: SparkSession, directory: str) -> DataFrame:
    """Read a directory of batches with schema drift as trade reports, tagging each row with its source ``delivery``."""
    schema = StructType.fromDDL(f"delivery string, {SCHEMAS['trade_reports']}")
    return conform_to_schema(
        filter_annual_goods(read_batches(spark, directory, "delivery")),
        schema,
        directory,
    )


def conform_to_report_schema(
    df: DataFrame, source: str, required: Sequence[str] = ()
) -> DataFrame:
    """Conform records with snake_case columns to the declared trade reports schema."""
    return conform_to_schema(
        df, StructType.fromDDL(SCHEMAS["trade_reports"]), source, required
    )


def read_extract(spark: SparkSession, path: str, required: Sequence[str]) -> DataFrame:
    """Read a saved trade reports extract from any producer, for use in panels and mirror flows.

    The path may be a Parquet file or a directory, optionally partitioned by period. The ``required`` columns come
    first, and trade report columns are cast to their declared types. Raises ``MissingColumnsError`` if any file is
    missing a required column.
    """
    required = list(map(snake_case, required))
    df = read_batches(spark, path, required=required)
    declared_fields = [
        field
        for field in StructType.fromDDL(SCHEMAS["trade_reports"])
        if field.name in df.columns
    ]
    typed_df = df.withColumns(
        {field.name: col(field.name).cast(field.dataType) for field in declared_fields}
    )
    return typed_df.select(*map(quoted, dict.fromkeys([*required, *df.columns])))


def filter_annual_goods(df: DataFrame) -> DataFrame:
    """Normalize column names to snake_case and drop rows marked as monthly, services or a non-HS classification."""
    df = merge_spellings(df)
    for name in df.columns:
        if expected := ANNUAL_GOODS.get(name):
            df = df.filter(coalesce(name, lit(expected)) == expected)
    return df


def conform_to_schema(
    df: DataFrame, schema: StructType, source: str, required: Sequence[str] = ()
) -> DataFrame:
    """Match snake_case columns to a schema and cast them. Extra columns are dropped unless ``required``."""

    def resolve_name(name: str) -> str:
        stripped_name = name.replace("(", "").replace(")", "")
        return stripped_name if stripped_name in schema.names else name

    def cast_field(field: StructField) -> Column:
        if field.name not in df.columns:
            return lit(None).cast(field.dataType)
        is_json = df.schema[field.name].dataType == StringType() and not isinstance(
            field.dataType, AtomicType
        )
        return (
            from_json(field.name, field.dataType)
            if is_json
            else col(field.name).cast(field.dataType)
        )

    df = merge_spellings(df, resolve_name)
    require_columns(df.columns, _needed(schema, required), source)
    extra_cols = [quoted(name) for name in required if name not in schema.names]
    return df.select(
        *[cast_field(field).alias(field.name) for field in schema], *extra_cols
    )


def _needed(schema: StructType, required: Sequence[str]) -> list[str]:
    return [*(name for name in schema.names if name not in OPTIONAL_COLUMNS), *required]
