"""Grouping and deduplication operators that handle data skew."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, struct, when, xxhash64
from pyspark.sql.types import StructType

from tradegrain.functions.measures import sum_where
from tradegrain.functions.names import quoted
from tradegrain.operators.joins import (
    broadcast_if_small,
    broadcast_if_small_with_metrics,
)

# Maximum number of rows that one task holds in memory as a pandas DataFrame.
TASK_ROWS = 2_000_000

# Approximate maximum number of distinct rows in one task's hash table during deduplication.
DISTINCT_ROWS = 500_000

# Heavy duplicate detection: expected sample size per task, and the sampled count above which a row is heavy.
_SAMPLES_PER_TASK = 200
_HEAVY_DUPLICATE_SAMPLES = 20


def collapse_heavy_duplicates(
    df: DataFrame, task_rows: int = DISTINCT_ROWS
) -> tuple[DataFrame, int]:
    """Deduplicate rows that are frequent enough to cause skew, and estimate the remaining row count.

    Heavy duplicates are detected from a small sample, so ``df`` should be cheap to read. All distinct rows are kept.
    """
    fraction = min(_SAMPLES_PER_TASK / task_rows, 1.0)
    row_hash = xxhash64(*map(quoted, df.columns))
    hash_counts = df.sample(fraction, seed=0).groupBy(row_hash.alias("hash")).count()
    is_heavy = col("count") > _HEAVY_DUPLICATE_SAMPLES
    heavy_hashes, other_count = hash_counts.agg(
        collect_list(when(is_heavy, col("hash"))), sum_where(~is_heavy, "count")
    ).first()
    if heavy_hashes:
        df = df.where(~row_hash.isin(heavy_hashes)).union(
            df.where(row_hash.isin(heavy_hashes)).distinct()
        )
    return df, int((other_count or 0) / fraction)


def distinct_rows(df: DataFrame, task_rows: int = DISTINCT_ROWS) -> DataFrame:
    """Deduplicate mostly unique data like ``df.distinct()``, with about ``task_rows`` rows per task.

    By default, Spark's partial aggregation loads each file split into a hash table at many times its stored size
    while removing almost no rows. Here, only heavy duplicates are removed before the shuffle.
    """
    collapsed, estimated_rows = collapse_heavy_duplicates(df, task_rows)
    if estimated_rows <= task_rows:
        return df.distinct()
    return collapsed.repartition(
        task_count(df.sparkSession, estimated_rows, task_rows), *map(quoted, df.columns)
    ).distinct()


def aggregate_by_composite_key(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Run ``groupBy(keys).agg(...)``, tuned for sort-based aggregates such as the maximum of a struct.

    Spark sorts quickly only if the leading key has high cardinality. A year does not, so prepend a hash of all keys.
    """
    return (
        df.groupBy(F.hash(*keys).alias("_key_hash"), *keys)
        .agg(*aggregates)
        .drop("_key_hash")
    )


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the maximum row per key by ``order_by``, then by the other columns, with nulls lowest and NaN highest.

    Uses an aggregate rather than a window so that each task partially aggregates its rows before the shuffle.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    max_per_key = aggregate_by_composite_key(
        df, keys, F.max(struct(*order_by, *other_cols)).alias("_row")
    )
    return max_per_key.select(*keys, "_row.*").select(*df.columns)


def keyed_schema(df: DataFrame, keys: Sequence[str], columns_ddl: str) -> StructType:
    """Build a schema from the key columns of ``df`` followed by the columns in ``columns_ddl``."""
    return StructType(
        [*(df.schema[key] for key in keys), *StructType.fromDDL(columns_ddl)]
    )


def task_count(
    spark: SparkSession, total_rows: int = 0, rows_per_task: int = TASK_ROWS
) -> int:
    """Return the task count for NumPy workloads. By default, Spark coalesces small but compute-heavy partitions."""
    return max(total_rows // rows_per_task, spark.sparkContext.defaultParallelism)


def apply_to_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pd.DataFrame], pd.DataFrame],
    schema: StructType,
    total_rows: int = 0,
) -> DataFrame:
    """Run ``applyInPandas`` on groups known to fit in memory, adding the key columns to the output of ``func``."""

    def apply_with_keys(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        return func(pdf).assign(**dict(zip(keys, key)))

    num_partitions = task_count(df.sparkSession, total_rows)
    return (
        df.repartition(num_partitions, *keys)
        .groupBy(*keys)
        .applyInPandas(apply_with_keys, schema)
    )


def solve_groups(
    df: DataFrame,
    keys: Sequence[str],
    pandas_solver: Callable[[pd.DataFrame], pd.DataFrame],
    distributed_solver: Callable[[DataFrame], DataFrame],
    schema: StructType,
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Run an iterative algorithm per group: in one task up to ``task_rows`` rows, with distributed joins above that.

    Both solvers give the same result. The first avoids a shuffle per iteration; the second has no size limit.
    ``df`` is scanned more than once and should be cheap to read.
    """
    group_sizes, metrics = broadcast_if_small_with_metrics(
        df.groupBy(*keys).count(), total=F.sum("count"), largest=F.max("count")
    )
    total_rows = metrics["total"] or 0
    if (metrics["largest"] or 0) <= task_rows:
        return apply_to_groups(df, keys, pandas_solver, schema, total_rows)
    large_groups = group_sizes.where(col("count") > task_rows)
    pandas_results = apply_to_groups(
        df.join(large_groups, list(keys), "left_anti"),
        keys,
        pandas_solver,
        schema,
        total_rows,
    )
    return pandas_results.unionByName(
        distributed_solver(df.join(large_groups, list(keys), "left_semi"))
    )


def find_duplicate_key_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows with a duplicate key. Hash collisions can cause rare false positives.

    Only key hashes are counted, which avoids shuffling the wide rows when there are few duplicates.
    """
    hashed = df.withColumn("_hash", xxhash64(*keys))
    duplicate_hashes = broadcast_if_small(
        hashed.groupBy("_hash").count().where(col("count") > 1).select("_hash")
    )
    return hashed.join(duplicate_hashes, "_hash", "left_semi").drop("_hash")
