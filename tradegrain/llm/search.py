"""Exact top-k search by integer inner product, with one KD-tree per shard.

Vectors are hash-partitioned by id into shards, and queries into blocks, so task size stays bounded even with many
duplicate vectors. Each query first searches one shard. Its k-th best score there becomes a lower bound for all other
shards, which prune the bounding boxes and vectors that cannot reach that score.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    exists,
    explode,
    floor,
    forall,
    isnotnull,
    isnull,
    lit,
    row_number,
    sequence,
    transform,
    when,
)

from tradegrain.functions.hashing import hash_bucket
from tradegrain.llm import kdtree
from tradegrain.llm.batches import ragged_indices
from tradegrain.scratch import MeasuredDataFrame, materialize, materialize_with_metrics

_MATCH_COLUMNS = ("query_id", "vec_id", "score")

# Beyond this limit, each task searches several shards or blocks sequentially.
_MAX_TASKS = 50_000


@dataclass(frozen=True)
class SearchSettings:
    """Tuning parameters that affect speed and memory use, but not results."""

    shard_rows: int = 16_384
    block_queries: int = 16_384
    leaf_size: int = 128


def quantize(vector: Column | str, scale: int = 1024) -> Column:
    """Quantize each component to ``floor(scale * x)``. Return null if any component is null or non-finite."""
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def find_top_matches(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    skip_own_id: bool = True,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return each query's top ``k`` matches by inner product: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer array ``vector``; other columns are ignored. Ties go to the smaller id.
    Rows with a null id, vector or component are dropped, and ids are deduplicated by keeping the greatest vector.
    Shorter vectors are zero-padded. A query returns fewer rows if there are fewer than ``k`` candidates, and none if
    ``vectors`` is empty. Components large enough to overflow a 64-bit score raise an error.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    vectors, vector_metrics = _materialize_valid_vectors(vectors)
    queries, query_metrics = _materialize_valid_vectors(queries)
    parallelism = min(
        vectors.sparkSession.sparkContext.defaultParallelism,
        vector_metrics["rows"] // settings.leaf_size,
    )
    num_shards = max(
        math.ceil(vector_metrics["rows"] / settings.shard_rows), parallelism, 1
    )
    primary_shard = hash_bucket(num_shards, lit("shard"), "vec_id")

    def search_shards(routed_df: DataFrame, queries_per_shard: float) -> DataFrame:
        num_blocks = max(math.ceil(queries_per_shard / settings.block_queries), 1)

        def group_by_cell(df: DataFrame) -> GroupedData:
            return df.repartition(
                min(2 * num_shards * num_blocks, _MAX_TASKS), "shard", "block"
            ).groupBy("shard", "block")

        routed_df = routed_df.withColumn(
            "block", hash_bucket(num_blocks, lit("block"), "vec_id")
        )
        replicated_df = vectors.select(
            "*", primary_shard.alias("shard"), _explode_range(num_blocks).alias("block")
        )
        search_fn = partial(_search_cell, k, skip_own_id, settings.leaf_size)
        schema = ", ".join(f"{name} long" for name in _MATCH_COLUMNS)
        return (
            group_by_cell(routed_df)
            .cogroup(group_by_cell(replicated_df))
            .applyInArrow(lambda left, right: search_fn(left, right), schema)
        )

    matches = search_shards(
        queries.withColumns({"shard": primary_shard, "floor": lit(kdtree.NO_SCORE)}),
        query_metrics["rows"] / num_shards,
    )
    if num_shards > 1:
        matches = materialize(matches)
        kth_score = when(F.count("*") == k, F.min("score")).alias("floor")
        thresholds = matches.groupBy(col("query_id").alias("vec_id")).agg(kth_score)
        fanout_df = queries.join(thresholds, "vec_id", "left").withColumn(
            "shard", _explode_range(num_shards)
        )
        matches = matches.union(
            search_shards(
                fanout_df.filter(col("shard") != primary_shard), query_metrics["rows"]
            )
        )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _materialize_valid_vectors(df: DataFrame) -> MeasuredDataFrame:
    df = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    deduplicated_df = (
        df.filter(isnotnull("vec_id"))
        .groupBy("vec_id")
        .agg(F.max(_complete_vector_or_null("vector")).alias("vector"))
    )
    return materialize_with_metrics(deduplicated_df.dropna(), rows=F.count("*"))


def _complete_vector_or_null(vector_col: str) -> Column:
    return when(~exists(vector_col, isnull), col(vector_col))


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0), lit(count - 1)))


def _search_cell(
    k: int, skip_own_id: bool, leaf_size: int, asked: pa.Table, stored: pa.Table
) -> pa.Table:
    if not len(asked) or not len(stored):
        return pa.table({name: pa.array([], pa.int64()) for name in _MATCH_COLUMNS})
    queries, vectors = _to_matrices(
        asked["vector"].combine_chunks(), stored["vector"].combine_chunks()
    )
    query_ids = asked["vec_id"].to_numpy()
    thresholds = asked["floor"].fill_null(kdtree.NO_SCORE).to_numpy()
    tree = kdtree.build(vectors, leaf_size)
    excluded_ids = query_ids if skip_own_id else None
    scores, ids = kdtree.search(
        tree, vectors, stored["vec_id"].to_numpy(), queries, excluded_ids, thresholds, k
    )
    is_match = scores != kdtree.NO_SCORE
    return pa.table(
        [query_ids[np.nonzero(is_match)[0]], ids[is_match], scores[is_match]],
        list(_MATCH_COLUMNS),
    )


def _to_matrices(*arrays: pa.ListArray) -> list[np.ndarray]:
    """Convert to zero-padded matrices of equal width. Use float64 for speed if it represents every sum exactly."""
    lengths = [vectors.value_lengths().to_numpy() for vectors in arrays]
    matrices = [
        np.zeros((len(vectors), max(*map(np.max, lengths), 1)), np.int64)
        for vectors in arrays
    ]
    for matrix, vectors, vector_lengths in zip(matrices, arrays, lengths):
        matrix[ragged_indices(vector_lengths)] = vectors.flatten().to_numpy()
    score_bound = np.prod(
        [np.abs(matrix.astype(float)).max(axis=0) for matrix in matrices], axis=0
    ).sum()
    if score_bound >= 2.0**63:
        raise OverflowError("the vectors' components are too large for 64-bit scores")
    return (
        [matrix.astype(float) for matrix in matrices]
        if score_bound < 2.0**53
        else matrices
    )
