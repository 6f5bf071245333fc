"""Record history for streaming jobs, laid out so that a micro-batch reads only its candidate matches."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    greatest,
    least,
    lit,
    pmod,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    xxhash64,
    zeroifnull,
)

from tradegrain.operators.grouping import (
    DISTINCT_ROWS,
    task_count,
    collapse_heavy_duplicates,
)
from tradegrain.scratch import LoopState
from tradegrain.sources.versioned import AppendTable
from tradegrain.streaming.runner import MAX_PUSHDOWN_IN_VALUES

# Part of the storage layout: changing this invalidates existing history tables.
PERIOD_SLOTS = 32

# Maximum number of buckets to look up individually. Above this, a batch scans its period partitions in full.
MAX_BUCKETS = 2048

# Parquet can only skip whole pages, so this is roughly the number of rows read per bucket lookup.
_PAGE_ROWS = 200

_PAIR_BITS = 32


class RecordHistory:
    """Previously seen records, partitioned by period slot and sorted by bucket key (the ``lane`` column).

    A bucket is a period and an unordered country pair; a corridor is one product within a bucket. A delivery usually
    covers one reporter and year, so it touches only a few hundred buckets regardless of its row count.
    """

    def __init__(self, records: DataFrame, path: str):
        self._columns = records.columns
        schema = _with_bucket_and_slot(records).schema
        self._table = AppendTable(
            records.sparkSession, path, schema, ["slot"], ["lane"], page_rows=_PAGE_ROWS
        )
        self._batch = LoopState()
        self._touched = LoopState()

    def with_earlier(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the deduplicated incoming and stored records for every corridor in the batch.

        The ``known`` column flags records seen in an earlier batch. A single shuffle both deduplicates the records
        and range-partitions them by bucket key to match the storage layout.
        """
        batch_df, _ = self._batch.advance(batch_df.select(*self._columns))
        stored = self.beside(batch_df, batch_id).withColumn("corridor", _corridor_key())
        existing = stored.join(
            batch_df.select(_corridor_key().alias("corridor")).distinct(),
            "corridor",
            "left_semi",
        )
        incoming, row_count = collapse_heavy_duplicates(batch_df)
        combined = incoming.withColumn("known", lit(False)).union(
            existing.select(*self._columns, lit(True))
        )
        range_keys = {"lane": _bucket_key(), "_spread": F.hash(*self._columns)}
        partition_args = (
            [task_count(batch_df.sparkSession, row_count, DISTINCT_ROWS)]
            if row_count > DISTINCT_ROWS
            else []
        )
        partitioned = combined.repartitionByRange(
            *partition_args, *range_keys.values()
        ).withColumns(range_keys)
        deduplicated = partitioned.groupBy(*range_keys, *self._columns).agg(
            bool_or("known").alias("known")
        )
        return self._touched.advance(
            deduplicated.sortWithinPartitions("lane").drop(*range_keys)
        )[0]

    def beside(self, batch_df: DataFrame, before: int | None = None) -> DataFrame:
        """Read a superset of the stored records in the batch's buckets, using partition pruning and page skipping."""
        buckets = _with_bucket_and_slot(batch_df).select("slot", "lane").distinct()
        bucket_rows = buckets.take(MAX_BUCKETS + 1)
        stored = replace(self._table, spark=batch_df.sparkSession).read(before)
        if len(bucket_rows) > MAX_BUCKETS:
            return stored.filter(
                _build_membership_predicate(
                    "slot", buckets.agg(sort_array(collect_set("slot"))).first()[0]
                )
            )
        slot_filter, bucket_filter = (
            _build_membership_predicate(
                column, sorted({row[column] for row in bucket_rows})
            )
            for column in buckets.columns
        )
        # Files written without a bucket key are read in full.
        return stored.filter(slot_filter).filter(f"lane IS NULL OR {bucket_filter}")

    def remember(self, affected_records: DataFrame, batch_id: int) -> None:
        """Append the records that ``with_earlier`` flagged as new."""
        self._table.append(
            _with_bucket_and_slot(affected_records.filter(~col("known"))),
            batch_id,
            in_ranges=True,
        )


def _with_bucket_and_slot(records: DataFrame) -> DataFrame:
    return records.withColumns({"lane": _bucket_key(), "slot": _period_slot()})


def _country_pair() -> tuple[Column, Column]:
    return least("reporter_iso", "partner_iso"), greatest("reporter_iso", "partner_iso")


def _period_slot() -> Column:
    return pmod(zeroifnull(col("period").try_cast("int")), lit(PERIOD_SLOTS))


def _bucket_key() -> Column:
    return shiftleft(_period_slot().cast("long"), _PAIR_BITS) + shiftrightunsigned(
        xxhash64(*_country_pair()), 64 - _PAIR_BITS
    )


def _corridor_key() -> Column:
    return xxhash64("period", "cmd_code", *_country_pair())


def _build_membership_predicate(column: str, sorted_values: Sequence[int]) -> str:
    """Build a SQL membership predicate, bisecting the values until each IN list is small enough for pushdown."""
    if len(sorted_values) <= MAX_PUSHDOWN_IN_VALUES:
        return f"{column} IN ({', '.join(map(str, sorted_values)) or 'NULL'})"
    mid = len(sorted_values) // 2
    lower = _build_membership_predicate(column, sorted_values[:mid])
    upper = _build_membership_predicate(column, sorted_values[mid:])
    return f"({column} < {sorted_values[mid]} AND {lower} OR {column} >= {sorted_values[mid]} AND {upper})"
