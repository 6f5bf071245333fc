"""Exact quantiles without sorting a full column or collecting a whole group.

A quantile here is always an input value: the one at zero-based position ``floor((n - 1) * q + 0.5)``
in ascending order, with NaN sorted last. None of Spark's percentile functions uses that position.

The position is found by iterative refinement. A histogram, aggregated before the shuffle, identifies the bucket
that contains it. That bucket is subdivided until it is small enough, and only its distinct values are sorted.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    col,
    create_map,
    explode,
    floor,
    lit,
    log1p,
    nanvl,
    percentile_approx,
    rint,
    signum,
    try_divide,
    when,
)

from tradegrain.operators.joins import broadcast_if_small_with_metrics

# Maximum bucket size to sort in a single task.
MAX_SORT_VALUES = 1_000_000

# The first histogram is logarithmic, because trade values span many orders of magnitude.
_BUCKETS_PER_LOG_UNIT = 4
_BUCKETS_PER_SPLIT = 4096

# Accuracy for percentile_approx: a hint's bounds have a relative rank error of at most 1 / _HINT_ACCURACY.
_HINT_ACCURACY = 10_000


def unpivot_measures(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    name_col: str = "measure",
) -> DataFrame:
    """Unpivot ``measures`` to long format, with each measure's name in ``name_col`` and its value in ``value``."""
    numeric_df = df.select(
        *keys, *[col(measure).cast("double") for measure in measures]
    )
    return numeric_df.unpivot(list(keys), list(measures), name_col, "value")


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    quantiles: Sequence[float],
    max_sort_values: int = MAX_SORT_VALUES,
) -> DataFrame:
    """Compute exact quantiles of the ``value`` column for each group of non-null ``keys`` that has a non-null value.

    Returns the keys, ``quantile``, the selected ``value``, the group's ``value_count``, and the number of values
    ``at_or_below`` the selected one. ``df`` is scanned at least twice and should be cheap to read.
    """
    df = df.select(*keys, "value").filter(col("value").isNotNull())
    brackets = _initial_brackets(df, keys, quantiles)
    while True:
        max_unresolved_size = F.max(when(col("low") < col("high"), col("inside")))
        brackets, metrics = broadcast_if_small_with_metrics(
            brackets, largest=max_unresolved_size
        )
        if (metrics["largest"] or 0) <= max_sort_values:
            break
        scaled_value = try_divide(col("value") - col("low"), col("high") - col("low"))
        brackets = _narrow_brackets(
            df, brackets, keys, rint(scaled_value * _BUCKETS_PER_SPLIT)
        )
    return _narrow_brackets(df, brackets, keys, col("value")).select(
        *keys,
        "quantile",
        col("low").alias("value"),
        "value_count",
        (col("below") + col("inside")).alias("at_or_below"),
    )


def quantile_hint(column: str, quantile: float) -> Column:
    """Aggregate to the non-null count and two approximate bounds on a quantile. Usable as an observed metric."""
    probabilities = [
        max(quantile - 3 / _HINT_ACCURACY, 0.0),
        min(quantile + 3 / _HINT_ACCURACY, 1.0),
    ]
    bounds = percentile_approx(
        nanvl(column, lit(math.inf)), probabilities, _HINT_ACCURACY
    )
    return array_prepend(bounds, F.count(column).cast("double"))


def column_quantiles(
    df: DataFrame,
    hints: Mapping[str, Sequence[float] | None],
    quantile: float,
    max_sort_values: int = MAX_SORT_VALUES,
) -> dict[str, float | None]:
    """Compute the exact quantile of each column in ``hints``, which maps column names to ``quantile_hint`` results.

    A single pass counts each distinct value within the hinted bounds, plus the totals below and above them. Falls back
    to ``exact_quantiles`` if those counts do not determine the quantile or too many values lie within the bounds.
    """
    results = {column: None for column, hint in hints.items() if hint is None}
    usable = {
        column: hint
        for column, hint in hints.items()
        if hint and hint[0] * 8 / _HINT_ACCURACY <= max_sort_values
    }
    if usable:
        hint_map = create_map(
            *[lit(item) for column in usable for item in (column, list(usable[column]))]
        )
        low = hint_map[col("measure")][1]
        high = hint_map[col("measure")][2]
        value = col("value")
        buckets = unpivot_measures(df, [], list(usable)).filter(value.isNotNull())
        buckets = buckets.groupBy(
            "measure", value >= low, value > high, when(value.between(low, high), value)
        )
        histogram = sorted(
            buckets.agg(F.count("*"), F.min(value), F.max(value)).collect(),
            key=lambda row: row[:4],
        )
        for column, column_buckets in groupby(histogram, lambda row: row.measure):
            position = math.floor((usable[column][0] - 1) * quantile + 0.5)
            for *_, count, min_value, max_value in column_buckets:
                if (
                    position == 0
                    or position == count - 1
                    or (0 < position < count and min_value == max_value)
                ):
                    results[column] = max_value if position else min_value
                position -= count
    if unresolved_cols := [column for column in hints if column not in results]:
        fallback = exact_quantiles(
            unpivot_measures(df, [], unresolved_cols),
            ["measure"],
            [quantile],
            max_sort_values,
        )
        results |= dict(fallback.select("measure", "value").collect())
    return results


def exact_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, median_col: str, count_col: str
) -> DataFrame:
    """Return each group's upper median of ``value_col`` as ``median_col`` and its non-null count as ``count_col``."""
    medians = exact_quantiles(
        df.select(*keys, col(value_col).alias("value")), keys, [0.5]
    )
    return medians.select(
        *keys, col("value").alias(median_col), col("value_count").alias(count_col)
    )


def _initial_brackets(
    df: DataFrame, keys: Sequence[str], quantiles: Sequence[float]
) -> DataFrame:
    bucket = rint(signum("value") * log1p(F.abs("value")) * _BUCKETS_PER_LOG_UNIT)
    return (
        _histogram(df, keys, bucket)
        .withColumn("value_count", F.sum("inside").over(Window.partitionBy(*keys)))
        .withColumn(
            "quantile", explode(lit([float(quantile) for quantile in quantiles]))
        )
        .withColumn("position", floor((col("value_count") - 1) * col("quantile") + 0.5))
        .filter(_contains_position())
    )


def _narrow_brackets(
    df: DataFrame, brackets: DataFrame, keys: Sequence[str], bucket: Column
) -> DataFrame:
    """Split each bracket into buckets and keep the one that contains the target position."""
    joined = df.join(brackets.withColumnRenamed("below", "skipped"), list(keys))
    candidates = joined.filter(col("value").between(col("low"), col("high")))
    return (
        _histogram(
            candidates,
            [*keys, "quantile", "value_count", "position", "skipped"],
            bucket,
        )
        .withColumn("below", col("below") + col("skipped"))
        .drop("skipped")
        .filter(_contains_position())
    )


def _histogram(df: DataFrame, keys: Sequence[str], bucket: Column) -> DataFrame:
    """Compute each bucket's minimum (``low``), maximum (``high``) and value counts ``inside`` and ``below`` it."""
    return (
        df.groupBy(*keys, bucket.alias("bucket"))
        .agg(
            F.count("*").alias("inside"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .withColumn(
            "below",
            F.sum("inside").over(Window.partitionBy(*keys).orderBy("low"))
            - col("inside"),
        )
        .drop("bucket")
    )


def _contains_position() -> Column:
    return (col("position") - col("below")).between(0, col("inside") - 1)
