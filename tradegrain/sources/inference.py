"""Infer column types for CSV files without a schema, and count the values that casting would alter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count_if,
    inline,
    lit,
    nullif,
    struct,
    when,
)

from tradegrain.functions.names import quoted
from tradegrain.sources.formats import read_csv_as_text

INTEGER_PATTERN = r"^-?[0-9]+\z"
DECIMAL_PATTERN = r"^[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\z"
PADDED_INTEGER_PATTERN = r"^(-0|0[0-9])"

_SPARK_TYPES = {"integer": "bigint", "float": "double", "text": "string"}


def infer_column_types(raw_df: DataFrame) -> DataFrame:
    """Return one row per string column: its type inferred from all rows, null count and count of altered values.

    A code such as ``070110`` is altered by casting when its column contains only integers.
    """
    return raw_df.agg(
        array(*map(_column_summary, raw_df.columns)).alias("columns")
    ).select(inline("columns"))


def _column_summary(name: str) -> Column:
    value = nullif(col(quoted(name)), lit(""))
    all_integers = bool_and(value.rlike(INTEGER_PATTERN))
    kind = (
        when(all_integers, "integer")
        .when(bool_and(value.rlike(DECIMAL_PATTERN)), "float")
        .otherwise("text")
    )
    return struct(
        lit(name).alias("column_name"),
        kind.alias("inferred_kind"),
        count_if(value.isNull()).alias("null_count"),
        when(all_integers, count_if(value.rlike(PADDED_INTEGER_PATTERN)))
        .otherwise(0)
        .alias("altered_count"),
    )


def read_csv_inferred(
    spark: SparkSession, path: str, separator: str = ","
) -> DataFrame:
    """Read CSV with a header row and infer its types. Codes may lose leading zeros, so never use this between jobs."""
    raw_df = read_csv_as_text(spark, path, separator)
    inferred_kinds = dict(
        infer_column_types(raw_df).select("column_name", "inferred_kind").collect()
    )
    return raw_df.select(
        *[
            col(quoted(name)).cast(_SPARK_TYPES[inferred_kinds[name]])
            for name in raw_df.columns
        ]
    )
