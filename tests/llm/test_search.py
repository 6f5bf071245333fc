"""Tests for top-k inner product search against a brute-force reference."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.llm.texts import with_conflicting_columns
from tests.support import assert_same_rows, assert_same_table, run_sql
from tradegrain.llm import jobs, kdtree
from tradegrain.llm.search import SearchSettings, quantize, find_top_matches
from tradegrain.sources.literals import literal_table

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, vectors, k, skip_own_id=True):
    for query_id, query in queries:
        candidates = [row for row in vectors if not skip_own_id or row[0] != query_id]
        ranked = sorted(
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], start=1)
        )


@pytest.mark.parametrize("reach", [3, 2**30], ids=["many ties", "beyond doubles"])
def test_sharded_block_search_matches_brute_force(spark, reach):
    points = np.random.default_rng(1).integers(-reach, reach, (400, 3)).tolist()
    rows = list(enumerate(points + [points[0]] * 200))
    queries, vectors = (
        with_conflicting_columns(literal_table(spark, data, VECTORS_SCHEMA))
        for data in (rows[::9], rows)
    )
    actual = find_top_matches(
        queries,
        vectors,
        7,
        settings=SearchSettings(shard_rows=150, block_queries=40, leaf_size=4),
    )
    assert_same_rows(actual, brute_force_top_k(rows[::9], rows, 7))


def test_bounds_and_score_thresholds_prune_most_leaves(monkeypatch):
    vectors = np.random.default_rng(2).integers(-999, 999, (4096, 2))
    leaf_visits = []
    merge = kdtree._merge
    monkeypatch.setattr(
        kdtree, "_merge", lambda *args: leaf_visits.append(merge(*args))
    )
    tree = kdtree.build(vectors, 8)
    query = np.array([[3, -2]])
    scores, _ = kdtree.search(
        tree, vectors, np.arange(4096), query, None, np.array([kdtree.NO_SCORE]), 5
    )
    assert (
        list(scores[0]) == sorted(vectors @ query[0])[:-6:-1] and len(leaf_visits) < 10
    )
    scores, _ = kdtree.search(
        tree, vectors, np.arange(4096), query, None, scores[:, 1], 5
    )
    assert (scores != kdtree.NO_SCORE).sum() == 2


def test_handles_edge_case_rows(spark):
    valid_rows = [(1, [1, 2]), (2, [5]), (3, []), (4, [0, -1, 7]), (5, [2] * 5000)]
    vectors = literal_table(
        spark,
        [*valid_rows, (1, [1, 2]), (2, [4]), (None, [9]), (6, None), (7, [9, None])],
        VECTORS_SCHEMA,
    )
    assert_same_rows(
        find_top_matches(vectors, vectors, 10, skip_own_id=False),
        brute_force_top_k(valid_rows, valid_rows, 10, False),
    )
    assert (
        find_top_matches(vectors, vectors.limit(0), 3).isEmpty()
        and find_top_matches(vectors.limit(0), vectors, 3).isEmpty()
    )


def test_raises_on_score_overflow(spark):
    vectors = literal_table(spark, [(1, [2**32]), (2, [2**32])], VECTORS_SCHEMA)
    with pytest.raises(Exception, match="too large for 64-bit"):
        find_top_matches(vectors, vectors, 1).collect()


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    df = literal_table(
        spark,
        zip([[0.5, -0.0001], [1.0, math.nan], [-math.inf], [None], None]),
        "v array<float>",
    )
    assert [vector for (vector,) in df.select(quantize("v")).collect()] == [
        [512, -1],
        None,
        None,
        None,
        None,
    ]


def test_nearest_embeddings_match_reference_sql(spark, medium_dir):
    expected = run_sql(medium_dir, jobs.NEAREST_EMBEDDINGS_SQL, ["embeddings"])
    assert_same_table(jobs.nearest_embeddings(spark, medium_dir), expected)
