"""Column statistics and previews."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    lit,
    map_from_arrays,
    posexplode,
    sort_array,
    struct,
)
from pyspark.sql.types import NumericType, StructField, StructType

from tradegrain.functions.measures import max_where
from tradegrain.functions.names import quoted
from tradegrain.operators.columns import union_labelled
from tradegrain.operators.quantiles import exact_quantiles, unpivot_measures

NUMBER_STATISTICS = {
    "mean": "avg",
    "std": "stddev_samp",
    "min_number": "min",
    "max_number": "max",
}
TEXT_STATISTICS = {"min_text": "min", "max_text": "max"}
QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def column_statistics(
    df: DataFrame, text_stats: Mapping[str, str] = TEXT_STATISTICS
) -> DataFrame:
    """Compute counts and type-specific statistics in a single pass, returning one row per column."""
    summaries = df.agg(column_summaries(df.schema, text_stats).alias("columns"))
    return summaries.select(explode("columns").alias("column_name", "summary")).select(
        "column_name", "summary.*"
    )


def column_summaries(
    schema: StructType, text_stats: Mapping[str, str], condition: str = "true"
) -> Column:
    """Aggregate the rows matching the SQL ``condition`` into a map from each column in ``schema`` to its statistics."""

    def build_summary_sql(field: StructField) -> str:
        expr = f"if({condition}, {quoted(field.name)}, NULL)"
        is_numeric = isinstance(field.dataType, NumericType)
        agg_exprs = [
            f"count({expr}) AS value_count",
            f"count_if({condition}) - count({expr}) AS null_count",
        ]
        for dtype, stats, applies in (
            ("double", NUMBER_STATISTICS, is_numeric),
            ("string", text_stats, not is_numeric),
        ):
            for alias, agg_func in stats.items():
                agg_exprs.append(
                    f"{dtype}({agg_func}({expr})) AS {alias}"
                    if applies
                    else f"{dtype}(NULL) AS {alias}"
                )
        return f"struct({', '.join(agg_exprs)})"

    return map_from_arrays(
        lit(schema.names), F.expr(f"array({', '.join(map(build_summary_sql, schema))})")
    )


def describe(tables: Mapping[str, DataFrame], label_col: str = "target") -> DataFrame:
    """Compute ``column_statistics`` and exact quartiles for several tables. Each table is scanned three times."""
    keys = [label_col, "column_name"]
    statistics = union_labelled(
        {name: column_statistics(df) for name, df in tables.items()}, label_col
    )
    numeric_values = union_labelled(
        {name: _numbers(df) for name, df in tables.items()}, label_col
    )
    quartiles = (
        exact_quantiles(numeric_values, keys, list(QUARTILES.values()))
        .groupBy(*keys)
        .agg(
            *[
                max_where(col("quantile") == q, "value").alias(name)
                for name, q in QUARTILES.items()
            ]
        )
    )
    return statistics.join(quartiles, keys, "left").select(
        *keys,
        "value_count",
        "null_count",
        "mean",
        "std",
        "min_number",
        *QUARTILES,
        "max_number",
        *TEXT_STATISTICS,
    )


def _numbers(df: DataFrame) -> DataFrame:
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    if not numeric_cols:
        return df.select(
            lit("").alias("column_name"), lit(None).cast("double").alias("value")
        )
    return unpivot_measures(df, [], numeric_cols, "column_name")


def table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with the row count and column count."""
    return df.agg(
        count("*").alias("row_count"), lit(len(df.columns)).alias("column_count")
    )


def distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of ``keys`` in ascending order."""
    return df.select(*keys).distinct().orderBy(*keys)


def preview(df: DataFrame, sort_cols: Sequence[str], num_rows: int = 5) -> DataFrame:
    """Return the first rows with their row number (``place``) and ``total_rows``. Other columns break sort ties."""
    sort_cols = [
        *sort_cols,
        *(column for column in df.columns if column not in sort_cols),
    ]
    head = (
        df.orderBy(*sort_cols)
        .limit(num_rows)
        .agg(sort_array(collect_list(struct(*sort_cols))).alias("first"))
    )
    return head.select(posexplode("first")).select(
        (col("pos") + 1).alias("place"),
        *[col("col")[column].alias(column) for column in df.columns],
        df.agg(count("*")).scalar().alias("total_rows"),
    )
