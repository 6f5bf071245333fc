"""Test ranked search against a brute-force reference that scores every item-document pair with integer arithmetic."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.texts import documents, make_prose, with_conflicting_columns, words
from tests.support import assert_same_rows, assert_same_table, run_sql
from tradegrain.llm import jobs
from tradegrain.llm.lexical import (
    IMPACT_SCALE,
    SearchSettings,
    rank_documents,
    score_tiles,
    build_weight_tiles,
)


def terms(text):
    return Counter(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def brute_force_ranking(items, docs, k):
    doc_terms = [(doc_id, terms(text)) for doc_id, text in docs if terms(text)]
    doc_freqs = Counter(term for _, tf in doc_terms for term in tf)
    total_terms = sum(tf.total() for _, tf in doc_terms)
    idf = {
        term: math.floor(1000 * math.log((2 * len(doc_terms) + 2) / (2 * freq + 1)))
        for term, freq in doc_freqs.items()
    }
    for item_id, text in items:
        scores = []
        for doc_id, tf in doc_terms:
            length_norm = 20 * (50 + 50 * tf.total() * len(doc_terms) // total_terms)
            impacts = {
                term: 10**9 * tf[term] // (1000 * tf[term] + length_norm)
                for term in terms(text) & tf
            }
            scores.append(
                (
                    -sum(idf[term] * impact for term, impact in impacts.items()),
                    doc_id is None,
                    doc_id,
                )
            )
        for rank, (neg_score, _, doc_id) in enumerate(
            sorted(score for score in scores if score[0])[:k], start=1
        ):
            yield item_id, rank, doc_id, -neg_score


def check(spark, items, docs, k, settings=SearchSettings()):
    input_dfs = [
        with_conflicting_columns(documents(spark, rows)) for rows in (items, docs)
    ]
    ranked_df = rank_documents(
        input_dfs[0].withColumnRenamed("doc_id", "item_id"), input_dfs[1], k, settings
    )
    assert_same_rows(ranked_df, brute_force_ranking(items, docs, k))


@pytest.mark.parametrize(
    "settings",
    [
        SearchSettings(),
        SearchSettings(block_bytes=1000, tile_items=3, tile_terms=5, tile_documents=11),
    ],
    ids=["one tile", "many blocks and tiles"],
)
def test_breaks_ties_by_smallest_id_across_tiles_and_tasks(spark, settings):
    texts = [" ".join(words(n, 1 + n % 9, "ab")) for n in range(400)] + [
        "aa ab bab"
    ] * 200
    docs = list(zip(random.Random(1).sample(range(-300, 300), 600), texts))
    check(
        spark,
        [(n, " ".join(words(f"item {n}", 6, "ab"))) for n in range(20)],
        docs,
        7,
        settings,
    )


def test_scores_are_exact_beyond_double_precision():
    count = 400_001
    term_ids = np.arange(count)
    zero_indices = np.zeros(count, int)
    tiles = build_weight_tiles(
        zero_indices, term_ids, np.full(count, 44_001), max_terms=count
    )
    scores = score_tiles(
        tiles, zero_indices, term_ids, np.full(count, IMPACT_SCALE - 1), (1, 1)
    )
    assert (
        len(tiles) == 2 and scores.item() == count * 44_001 * (IMPACT_SCALE - 1) > 2**53
    )


def test_handles_edge_case_rows(spark):
    docs = [
        (1, None),
        (2, ""),
        (3, "?! _"),
        (None, "Oak, ÉLM"),
        (4, "oak élm"),
        (4, "oak élm"),
        (4, "OAK_ÉLM 7"),
    ]
    docs += [
        (5, "oak\xa0ash \U0001f332"),
        (6, make_prose("long", 300_000) + " ash"),
        (7, "oak ÉLM"),
    ]
    items = [
        (1, None),
        (2, "..."),
        (None, "oak oak OAK"),
        (3, "Élm"),
        (3, "Élm"),
        (3, "ash 7 \U0001f332"),
    ]
    check(spark, [*items, (4, "zzz"), (5, make_prose("long", 50_000))], docs, 5)


@pytest.mark.parametrize(
    "items, docs", [([], [(1, "oak")]), ([(1, "oak")], []), ([(1, None)], [(1, None)])]
)
def test_empty_or_null_input_returns_no_matches(spark, items, docs):
    check(spark, items, docs, 5)


def test_benchmark_ranking_matches_reference_sql(spark, medium_dir):
    expected = run_sql(
        medium_dir, jobs.BENCHMARK_MATCHES_SQL, ["benchmark", "documents"]
    )
    assert_same_table(jobs.benchmark_matches(spark, medium_dir), expected)
