"""Helpers to select, rename and reorder columns, and to union DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegralType,
    LongType,
    NullType,
    NumericType,
    StringType,
    StructField,
)

from tradegrain.functions.names import quoted, snake_case


class MissingColumnsError(ValueError):
    """Raised when a source is missing required columns."""

    def __init__(self, missing: Sequence[str], found: Sequence[str], source: str):
        self.missing = list(missing)
        super().__init__(
            f"{source} lacks the columns {self.missing}; found {list(found)}"
        )


def require_columns(found: Sequence[str], required: Iterable[str], source: str) -> None:
    """Raise a ``MissingColumnsError`` listing any required columns missing from ``source``."""
    if missing := sorted(set(required) - set(found)):
        raise MissingColumnsError(missing, found, source)


def snake_case_columns(rows: DataFrame) -> DataFrame:
    """Convert every column name to snake case."""
    return rows.toDF(*map(snake_case, rows.columns))


def merge_spellings(
    rows: DataFrame, rename: Callable[[str], str] = snake_case
) -> DataFrame:
    """Rename every column, coalescing columns that map to the same name."""
    positional_df = rows.toDF(*[f"_{index}" for index in range(len(rows.columns))])
    fields_by_name = {}
    for name, field in zip(rows.columns, positional_df.schema):
        fields_by_name.setdefault(rename(name), []).append(field)

    def coalesce_fields(fields: list[StructField]) -> Column:
        target_type = (
            _common_type({field.dataType for field in fields})
            if len(fields) > 1
            else fields[0].dataType
        )
        return coalesce(*[col(field.name).cast(target_type) for field in fields])

    return positional_df.select(
        *[
            coalesce_fields(fields).alias(name)
            for name, fields in fields_by_name.items()
        ]
    )


def keep_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` in order, after normalizing both the requested and the existing names to snake case."""
    return snake_case_columns(rows).select(
        *[quoted(snake_case(column)) for column in columns]
    )


def move_column_after(rows: DataFrame, column: str, anchor: str) -> DataFrame:
    """Move ``column`` directly after ``anchor``."""
    order = [name for name in rows.columns if name != column]
    order.insert(order.index(anchor) + 1, column)
    return rows.select(*order)


def union_strict(tables: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by name, keeping duplicates. Column names and types must match."""
    first, *others = tables
    for other in others:
        if dict(other.dtypes) != dict(first.dtypes):
            raise ValueError(f"cannot stack {other.dtypes} on {first.dtypes}")
    return reduce(DataFrame.unionByName, others, first)


def union_labelled(tables: Mapping[str, DataFrame], label: str) -> DataFrame:
    """Union DataFrames with the same schema, prepending a column ``label`` that holds each source's name."""
    return union_strict(
        df.select(lit(name).alias(label), "*") for name, df in tables.items()
    )


def union_relaxed(batches: Sequence[DataFrame]) -> DataFrame:
    """Union batches with schema drift: integers mixed with floats widen to double, numbers mixed with strings to string.

    By default, Spark would cast the strings to numbers and lose leading zeros. Columns are matched by name,
    missing columns are filled with nulls, and a batch with no columns is skipped as an empty response.
    """
    batches_with_columns = [batch for batch in batches if batch.columns]
    if not batches_with_columns:
        return batches[0]
    types_by_column: dict[str, set[DataType]] = {}
    for batch in batches_with_columns:
        for field in batch.schema:
            types_by_column.setdefault(field.name, set()).add(field.dataType)

    def align_schema(batch: DataFrame) -> DataFrame:
        present = {name: col(quoted(name)) for name in batch.columns}
        return batch.select(
            *[
                present.get(name, lit(None)).cast(_common_type(types)).alias(name)
                for name, types in types_by_column.items()
            ]
        )

    return union_strict(map(align_schema, batches_with_columns))


def _common_type(types: set[DataType]) -> DataType:
    types = types - {NullType()}
    if len(types) == 1:
        return types.pop()
    for base_type, widest_type in (
        (IntegralType, LongType()),
        (NumericType, DoubleType()),
    ):
        if types and all(isinstance(data_type, base_type) for data_type in types):
            return widest_type
    return StringType()
