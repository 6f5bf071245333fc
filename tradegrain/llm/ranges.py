"""Deterministic range partitioning into ordered slices, using only built-in expressions.

Spark's range partitioner samples new bounds on every run. Here, sampling is based on key hashes, so a row's slice
depends only on the input data. Reruns and recomputed tasks give the same assignment without a checkpoint.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    col,
    collect_list,
    desc,
    from_json,
    lag,
    lit,
    octet_length,
    posexplode,
    sort_array,
    struct,
    to_json,
    try_element_at,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from tradegrain.functions.hashing import unit_hash
from tradegrain.llm.batches import ROW_BYTES
from tradegrain.scratch import materialize_with_metrics

# Limits the number of bounds sent to every task. Beyond this limit, slices get larger instead.
MAX_SLICES = 2**16

# Target number of narrow rows sorted per task.
SLICE_ROWS = 100_000

_SAMPLES_PER_SLICE = 32
_FEW_SLICES = 12


@dataclass(frozen=True)
class RangeSlices:
    """A range partitioning into ``count`` slices, defined by sorted, inclusive upper ``bounds``."""

    bounds: Column
    count: int

    @classmethod
    def at(cls, keys_df: DataFrame, stride: int = 1) -> RangeSlices:
        """Split at every ``stride``-th sorted value of a single-column DataFrame. The caller must limit its size."""
        sorted_keys = sort_array(collect_list(keys_df.columns[0]))
        bounds = F.filter(sorted_keys, lambda _, index: (index + 1) % stride == 0)
        bounds_json, num_bounds = keys_df.agg(to_json(bounds), F.size(bounds)).first()
        return cls(
            from_json(lit(bounds_json), ArrayType(keys_df.schema[0].dataType)),
            num_bounds + 1,
        )

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: Column,
        weight: Column,
        slice_weight: float,
        total_weight: int,
    ) -> RangeSlices:
        """Sample bounds that divide ``total_weight`` into slices of about ``slice_weight``. Equal keys share a slice.

        Small inputs use smaller slices so that they are still spread across several tasks.
        """
        target_weight = max(
            min(slice_weight, max(total_weight, slice_weight) / _FEW_SLICES),
            total_weight / MAX_SLICES,
        )
        if total_weight <= target_weight:
            return cls(array(), 1)
        sample_df = df.filter(
            unit_hash(lit("slice"), key) * target_weight < weight * _SAMPLES_PER_SLICE
        )
        return cls.at(
            sample_df.select(key.alias("key")).distinct(),
            min(_SAMPLES_PER_SLICE, math.ceil(target_weight)),
        )

    @classmethod
    def of_texts(
        cls, df: DataFrame, key: Column, text_col: str, slice_bytes: int
    ) -> RangeSlices:
        """Build slices of about ``slice_bytes`` of text each, scanning the text column once."""
        size = zeroifnull(octet_length(text_col)).cast("long") + ROW_BYTES
        sizes_df, metrics = materialize_with_metrics(
            df.select(key.alias("key"), size.alias("bytes")), total=F.sum("bytes")
        )
        return cls.of(
            sizes_df, col("key"), col("bytes"), slice_bytes, metrics["total"] or 0
        )

    def number(self, key: Column, past_equal: bool = False) -> Column:
        """Find the slice index by binary search: the number of bounds ``< key``, or ``<= key`` if ``past_equal``."""
        if self.count == 1:
            return lit(0)

        def advance(index: Column, step: Column) -> Column:
            bound = try_element_at(self.bounds, index + step)
            return when(
                bound <= key if past_equal else bound < key, index + step
            ).otherwise(index)

        steps = [1 << bit for bit in reversed(range((self.count - 1).bit_length()))]
        return aggregate(lit(steps), lit(0), advance)


def with_running_totals(
    df: DataFrame,
    row_count: int,
    order_by: Sequence[str],
    totals: dict[str, Column],
    group_by: Sequence[str] = (),
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Add an inclusive cumulative sum for each entry in ``totals``, within each ``group_by`` group.

    To handle skewed groups, windows run within range slices, and subtotals per slice and group provide the offsets
    for later slices. ``order_by`` must be unique within a group. ``df`` is scanned three times and should be cheap
    to read; ``row_count`` is its number of rows or an upper bound.
    """
    key = struct(*group_by, *order_by)
    slices = RangeSlices.of(df, key, lit(1), slice_rows, row_count)
    sliced_df = df.withColumn("_slice", slices.number(key)).withColumn(
        "_part", struct(*group_by, "_slice")
    )
    slice_window = (
        Window.partitionBy("_slice", *group_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partitioned_df = sliced_df.repartitionById(slices.count, "_slice")
    local_sums_df = partitioned_df.withColumns(
        {name: F.sum(value).over(slice_window) for name, value in totals.items()}
    ).drop("_slice")
    if slices.count == 1:
        return local_sums_df.drop("_part")

    group_window = Window.partitionBy(*[f"_part.{name}" for name in group_by]).orderBy(
        "_part._slice"
    )
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    subtotals_df = sliced_df.groupBy("_part").agg(
        *[F.sum(value).alias(name) for name, value in totals.items()]
    )
    offsets = struct(
        *[zeroifnull(F.sum(name).over(preceding_window)).alias(name) for name in totals]
    )
    joined_df = local_sums_df.join(
        subtotals_df.select("_part", offsets.alias("_before")), "_part"
    )
    return joined_df.withColumns(
        {name: col(name) + col("_before")[name] for name in totals}
    ).drop("_part", "_before")


def with_next_document(docs: DataFrame, slice_bytes: int = 2**24) -> DataFrame:
    """Add a ``next`` struct holding the preceding row in id order. The first row wraps around to the last.

    The texts are shuffled once. The last row of each slice is replicated to the following slice, where it sorts
    first. Null ids sort before all other ids, and ties are broken by text.
    """
    slices = RangeSlices.of_texts(docs, col("doc_id"), "text", slice_bytes)
    primary_slice = slices.number(col("doc_id"))
    next_slice = slices.number(col("doc_id"), past_equal=True)
    is_last = col("doc_id").eqNullSafe(lit(docs.agg(F.max("doc_id")).first()[0]))
    replica_slice = when(is_last, 0).when(next_slice > primary_slice, next_slice)
    replicated_df = docs.select(
        "*",
        posexplode(array_compact(array(primary_slice, replica_slice))).alias(
            "_guest", "_slice"
        ),
    )
    slice_window = Window.partitionBy("_slice").orderBy(
        desc("_guest"), "doc_id", "text"
    )
    previous_row = lag(struct(*docs.columns)).over(slice_window)
    paired_df = replicated_df.repartitionById(slices.count, "_slice").withColumn(
        "next", previous_row
    )
    return paired_df.filter("_guest = 0").drop("_guest", "_slice")
