"""Validate that each API response contains the study's required columns before it is stored.

A field dropped or renamed upstream would otherwise become an all-null column and look like trade with missing
values. Each response is a single row and is validated independently, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    coalesce,
    col,
    flatten,
    get,
    inline,
    is_variant_null,
    isnull,
    lit,
    map_filter,
    map_keys,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import DoubleType, StringType, StructType

from tradegrain.functions.names import snake_case_column
from tradegrain.sources.responses import json_number
from tradegrain.sources.schemas import SCHEMAS


def check_columns(parsed_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Validate each non-empty, non-rejected response against the required snake-case ``columns``.

    Returns the ``response_id``, the record count in ``records``, and sorted arrays of ``absent_columns`` (missing from
    every record) and ``null_columns`` (present but always null). A response is ``accepted`` if no column is absent, in
    which case ``rows`` contains the required columns of all its records. If several fields in a record normalize to
    the same column name, the first non-null value is used.
    """
    df = _with_field_names(parsed_df.filter(isnull("reason"))).filter(
        size("objects") > 0
    )
    non_null_fields = _distinct_keys(
        transform(
            "objects", lambda record: map_filter(record, lambda _, v: _is_non_null(v))
        )
    )
    source_fields = array(
        *[_matching_field_names("names", column) for column in columns]
    )
    df = _with_columns_evaluated_once(
        df, absent=_missing_columns("names", columns), spellings=source_fields
    )
    is_accepted = size("absent") == 0
    return df.select(
        "response_id",
        size("objects").cast("long").alias("records"),
        col("absent").alias("absent_columns"),
        array_except(_missing_columns(non_null_fields, columns), "absent").alias(
            "null_columns"
        ),
        is_accepted.alias("accepted"),
        when(
            is_accepted,
            transform("objects", lambda record: _typed_row(record, columns)),
        ).alias("rows"),
    )


def reject_incomplete_responses(
    parsed_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Mark responses missing any of ``columns`` as rejected, so that their requests remain pending."""
    is_incomplete = (size("objects") > 0) & (
        size(_missing_columns("names", columns)) > 0
    )
    df = _with_field_names(parsed_df).withColumn(
        "reason", coalesce("reason", when(is_incomplete, "absent_columns"))
    )
    return df.withColumn("records", when(isnull("reason"), col("records"))).select(
        *parsed_df.columns
    )


def _with_field_names(parsed_df: DataFrame) -> DataFrame:
    df = _with_columns_evaluated_once(
        parsed_df,
        objects=array_compact(col("records").try_cast("array<map<string,variant>>")),
    )
    return _with_columns_evaluated_once(df, names=_distinct_keys("objects"))


def _with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add ``columns`` through a generator so that each is evaluated once per row.

    Spark would inline a plain projection into downstream filters and lambdas, recomputing it for every record.
    """
    return df.select(
        "*",
        inline(array(struct(*[expr.alias(name) for name, expr in columns.items()]))),
    )


def _distinct_keys(maps: Column | str) -> Column:
    return array_distinct(flatten(transform(maps, lambda record: map_keys(record))))


def _missing_columns(field_names: Column | str, columns: Sequence[str]) -> Column:
    return array_except(
        lit(sorted(columns)),
        transform(field_names, lambda name: snake_case_column(name)),
    )


def _matching_field_names(field_names: Column | str, column: str) -> Column:
    return sort_array(
        F.filter(field_names, lambda name: snake_case_column(name) == column)
    )


def _is_non_null(value: Column) -> Column:
    return value.isNotNull() & ~is_variant_null(value)


def _typed_row(record: Column, columns: Sequence[str]) -> Column:
    """Build a struct of ``columns``, casting trade report columns to their declared types and the rest to string."""
    declared_types = {
        field.name: field.dataType
        for field in StructType.fromDDL(SCHEMAS["trade_reports"])
    }

    def extract_column(index: int, column: str) -> Column:
        dtype = declared_types.get(column, StringType())
        values = transform(
            col("spellings")[index], lambda name: try_element_at(record, name)
        )
        values = transform(
            values,
            lambda value: (
                json_number(value) if dtype == DoubleType() else value.try_cast(dtype)
            ),
        )
        return get(array_compact(values), 0).alias(column)

    return struct(
        *[extract_column(index, column) for index, column in enumerate(columns)]
    )
