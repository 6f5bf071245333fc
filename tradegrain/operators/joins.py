"""Join operators that choose a strategy based on measured data sizes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    isnull,
    lit,
    octet_length,
    sequence,
    struct,
    to_json,
    when,
)

from tradegrain.functions.hashing import hash_bucket
from tradegrain.scratch import MeasuredDataFrame, materialize_with_metrics

# Broadcast size threshold. Tables are measured as JSON, which is larger than Spark's internal row format.
BROADCAST_BYTES = 64 * 2**20

# Maximum number of values to inline in an IN filter.
FILTER_VALUES = 2000

# A join key is salted across several tasks if it produces more row pairs than this value squared.
CELL_SIDE = 2_000

# Expected sample size per CELL_SIDE rows during hot key detection.
_SAMPLES_PER_SIDE = 20


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize a table that is expected to be small, and add a broadcast hint if it fits in ``BROADCAST_BYTES``.

    Spark overestimates the size of join results and would shuffle the large side before it has runtime statistics.
    A table above the threshold is returned without the hint and falls back to a shuffle join.
    """
    return broadcast_if_small_with_metrics(rows)[0]


def broadcast_if_small_with_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> MeasuredDataFrame:
    """Like ``broadcast_if_small``, but also evaluate ``aggregates`` over the table in the same pass."""
    size_bytes = F.sum(
        octet_length(to_json(struct(*rows.columns), {"ignoreNullFields": "false"}))
    )
    materialized, metrics = materialize_with_metrics(
        rows, _bytes=size_bytes, **aggregates
    )
    return (
        broadcast(materialized)
        if (metrics["_bytes"] or 0) <= BROADCAST_BYTES
        else materialized
    ), metrics


def filter_by_membership(rows: DataFrame, column: str, members: DataFrame) -> DataFrame:
    """Keep the rows whose ``column`` value occurs in the same column of ``members``, without duplicating rows.

    A short list becomes an IN filter, which is pushed down to the scan to skip row groups. A long one is semi-joined.
    """
    members = members.select(column).dropna().distinct()
    values = [value for (value,) in members.take(FILTER_VALUES + 1)]
    if len(values) <= FILTER_VALUES:
        return rows.filter(col(column).isin(sorted(values)))
    return rows.join(broadcast_if_small(members), column, "left_semi").select(
        *rows.columns
    )


def with_membership_flag(
    rows: DataFrame, column: str, members: DataFrame, flag: str
) -> DataFrame:
    """Add a boolean ``flag`` that is true where ``column`` occurs in the single-column table ``members``."""
    lookup = members.toDF(column).distinct().withColumn(flag, lit(True))
    return rows.join(lookup, column, "left").select(
        *rows.columns, col(flag).isNotNull().alias(flag)
    )


def salted_full_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    bucket_size: int = CELL_SIDE,
    distinct: bool = False,
) -> DataFrame:
    """Perform a full outer join with salting for hot keys. If ``distinct`` is set, deduplicate each side first.

    Adaptive query execution does not split this join type and measures skew in bytes, while the cost is in row pairs.
    """
    keys, hot = list(keys), find_hot_keys(left, right, keys, bucket_size)
    no_skew = hot.isEmpty()
    if distinct:
        # Without hot keys, deduplication shares the join's shuffle. With them, duplicates must be reduced map-side first.
        left, right = (
            (rows.repartition(*keys) if no_skew else rows).distinct()
            for rows in (left, right)
        )
    return (
        left.join(right, keys, "full")
        if no_skew
        else _salted_join(left, right, keys, broadcast_if_small(hot), "full")
    )


def salted_inner_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], bucket_size: int = CELL_SIDE
) -> DataFrame:
    """Perform an inner join with salting for hot keys."""
    keys, hot = list(keys), find_hot_keys(left, right, keys, bucket_size)
    return (
        left.join(right, keys)
        if hot.isEmpty()
        else _salted_join(left, right, keys, broadcast_if_small(hot), "inner")
    )


def find_hot_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], bucket_size: int = CELL_SIDE
) -> DataFrame:
    """Find keys with over ``bucket_size`` squared row pairs, and the salt bucket counts needed to meet that limit.

    Row counts are estimated from a small sample of both sides. Sampling error affects speed but never join results.
    """
    fraction = min(_SAMPLES_PER_SIDE / bucket_size, 1.0)

    def sample_keys(rows: DataFrame, side: str) -> DataFrame:
        return rows.select(*keys, lit(side).alias("_side")).sample(fraction, seed=0)

    def estimate_rows(side: str) -> Column:
        return greatest(count_if(col("_side") == side), lit(1)) / fraction

    def count_buckets(side: str, other: str) -> Column:
        rows_per_bucket = greatest(
            lit(bucket_size), bucket_size**2 / estimate_rows(other)
        )
        return (
            ceil(estimate_rows(side) / rows_per_bucket)
            .cast("int")
            .alias(f"_{side}_parts")
        )

    sampled_keys = sample_keys(left, "left").union(sample_keys(right, "right"))
    bucket_counts = sampled_keys.groupBy(*keys).agg(
        count_buckets("left", "right"), count_buckets("right", "left")
    )
    return bucket_counts.filter(greatest("_left_parts", "_right_parts") > 1)


def _salted_join(
    left: DataFrame, right: DataFrame, keys: list[str], hot: DataFrame, how: str
) -> DataFrame:
    """Join all pairs of left and right salt buckets. Spark must not coalesce these small, compute-heavy partitions."""
    salted_keys = [*keys, "_left_part", "_right_part"]
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left = _spread(left, hot, keys, "left", "right").repartition(
        num_partitions, *salted_keys
    )
    right = _spread(right, hot, keys, "right", "left").repartition(
        num_partitions, *salted_keys
    )
    # A row is only replicated if the other side has its key, so drop replicas left unmatched by an empty bucket.
    is_matched = col("_left_copied").isNotNull() & col("_right_copied").isNotNull()
    joined = left.join(right, salted_keys, how).filter(
        is_matched | ~coalesce("_left_copied", "_right_copied")
    )
    return joined.drop("_left_part", "_right_part", "_left_copied", "_right_copied")


def _spread(
    rows: DataFrame, hot: DataFrame, keys: list[str], side: str, other: str
) -> DataFrame:
    """Salt each row and replicate it per bucket of the other side. Null keys never match, so are not replicated."""
    join_condition = [rows[key].eqNullSafe(col(f"_hot_{key}")) for key in keys]
    hot = hot.withColumnsRenamed({key: f"_hot_{key}" for key in keys})
    can_match = ~array_contains(array(*map(isnull, keys)), True)
    num_replicas = coalesce(when(can_match, col(f"_{other}_parts")), lit(1))
    return rows.join(hot, join_condition, "left").select(
        *rows.columns,
        hash_bucket(coalesce(f"_{side}_parts", lit(1)), *rows.columns).alias(
            f"_{side}_part"
        ),
        explode(sequence(lit(0), num_replicas - 1)).alias(f"_{other}_part"),
        (num_replicas > 1).alias(f"_{side}_copied"),
    )
