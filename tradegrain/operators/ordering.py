"""Distributed row number, lag and lead for windows that are too large for one task.

Rows are range-partitioned into slices. Window functions run within each slice, and one summary row per slice
propagates row counts and boundary values between slices.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from tradegrain.functions.measures import null_to_zero
from tradegrain.operators.joins import broadcast_if_small
from tradegrain.scratch import checkpoint

SLICE = "_slice"


def _materialize_range_slices(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition ``df`` and checkpoint it, because sampled range bounds would differ between evaluations."""
    return checkpoint(
        df.repartitionByRange(*order_by).withColumn(SLICE, spark_partition_id())
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str = "place"
) -> DataFrame:
    """Add a global 1-based row number in the given order."""
    sliced = _materialize_range_slices(df, order_by)
    sizes = dict(sliced.groupBy(SLICE).count().collect())
    offsets = accumulate(
        (sizes.get(slice_id, 0) for slice_id in range(max(sizes, default=0))), initial=0
    )
    local_row_number = row_number().over(Window.partitionBy(SLICE).orderBy(*order_by))
    return sliced.withColumn(
        output_col, lit(list(offsets))[col(SLICE)] + local_row_number
    ).drop(SLICE)


@dataclass(frozen=True)
class SlicedWindow:
    """Window functions partitioned by ``keys`` and ordered by a column that is unique within each key.

    Call ``cut`` first and drop the ``SLICE`` column when done. Keys must not be null.
    """

    keys: Sequence[str]
    order: str

    def cut(self, df: DataFrame) -> DataFrame:
        """Add each row's slice ID, or null if its key cannot span a slice boundary."""
        sliced = _materialize_range_slices(df, [*self.keys, self.order])
        last_keys = sliced.groupBy(SLICE).agg(F.max(struct(*self.keys)).alias("key"))
        boundary_keys = broadcast_if_small(
            last_keys.select("key.*", lit(True).alias("_at_edge")).distinct()
        )
        flagged = sliced.join(boundary_keys, list(self.keys), "left")
        return flagged.withColumn(SLICE, when(col("_at_edge"), col(SLICE))).drop(
            "_at_edge"
        )

    def with_previous(self, df: DataFrame, column: str, output_col: str) -> DataFrame:
        """Add the previous row's value (lag) of ``column``, which must not contain nulls."""
        summaries = self._summaries(df, max_by(column, self.order).alias("_last"))
        boundaries = summaries.select(
            *self._slice_key, lag("_last").over(self._across).alias("_carried")
        )
        return (
            df.join(broadcast_if_small(boundaries), self._slice_key, "left")
            .withColumn(
                output_col, coalesce(lag(column).over(self._within), "_carried")
            )
            .drop("_carried")
        )

    def with_number_and_end(
        self, df: DataFrame, row_number_col: str, end_col: str
    ) -> DataFrame:
        """Add a 1-based row number per key and the next row's value (lead) of the order column."""
        summaries = self._summaries(
            df, count("*").alias("_rows"), F.min(self.order).alias("_first")
        )
        boundaries = summaries.select(
            *self._slice_key,
            (F.sum("_rows").over(self._across) - col("_rows")).alias("_before"),
            lead("_first").over(self._across).alias("_after"),
        )
        new_cols = {
            row_number_col: row_number().over(self._within) + null_to_zero("_before"),
            end_col: coalesce(lead(self.order).over(self._within), "_after"),
        }
        return (
            df.join(broadcast_if_small(boundaries), self._slice_key, "left")
            .withColumns(new_cols)
            .drop("_before", "_after")
        )

    def _summaries(self, df: DataFrame, *aggregates: Column) -> DataFrame:
        return (
            df.filter(col(SLICE).isNotNull()).groupBy(*self._slice_key).agg(*aggregates)
        )

    @property
    def _slice_key(self) -> list[str]:
        return [*self.keys, SLICE]

    @property
    def _within(self) -> WindowSpec:
        return Window.partitionBy(*self._slice_key).orderBy(self.order)

    @property
    def _across(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(SLICE)
