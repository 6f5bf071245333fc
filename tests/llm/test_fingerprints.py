"""Test digests against a brute-force sliding-window reference, and their similarity after text edits."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import documents, make_prose, with_conflicting_columns
from tradegrain.llm import fingerprints
from tradegrain.llm.batches import to_byte_buffers
from tradegrain.llm.fingerprints import (
    MIN_POPULARITY,
    MAX_ENTROPY_SCORE,
    WINDOW,
    compare,
    entropy_scores,
)

TEXTS = [make_prose(n, 40 * n) for n in range(12)] + [
    "short",
    "x" * 32,
    "-" * 200,
    "größer \U0001f332 " * 20,
]


@pytest.fixture(scope="module")
def ranks(spark):
    return fingerprints.compute_rarity_ranks(
        with_conflicting_columns(documents(spark, enumerate([*TEXTS, None])))
    )


def get_entropy_scores(text):
    data = np.frombuffer(text.encode(), np.uint8)
    return entropy_scores(data)[: max(len(data) - WINDOW + 1, 0)]


def compare_texts(ranks, left, right):
    return compare(
        *fingerprints.compute_digests(pa.array([left, right]), ranks).to_pylist()
    )


@pytest.mark.parametrize(
    "text", [TEXTS[3], TEXTS[-2], TEXTS[-1], "".join(map(chr, range(90)))]
)
def test_rolling_entropy_matches_per_window_entropy(text):
    windows = (
        text.encode()[start : start + WINDOW]
        for start in range(len(get_entropy_scores(text)))
    )
    exact = [
        -sum(
            n / WINDOW * math.log(n / WINDOW, WINDOW) for n in Counter(window).values()
        )
        for window in windows
    ]
    assert list(get_entropy_scores(text)) == pytest.approx(
        [MAX_ENTROPY_SCORE * value for value in exact], abs=1.01
    )


def test_ranks_are_ordered_by_entropy_score_frequency(ranks):
    counts = Counter(
        score
        for text in TEXTS
        for score in get_entropy_scores(text)
        if score >= fingerprints.WEAK_ENTROPY_THRESHOLD
    )
    counts_by_rank = [
        counts[score] for score in sorted(counts, key=lambda score: ranks[score])
    ]
    assert counts_by_rank == sorted(counts_by_rank) and ranks[0] > max(
        ranks[list(counts)]
    )


@pytest.mark.parametrize("stretch_bytes", [2**19, 97])
def test_selects_windows_meeting_min_popularity_as_features(
    ranks, monkeypatch, stretch_bytes
):
    monkeypatch.setattr(fingerprints, "_STRETCH_BYTES", stretch_bytes)
    data, offsets = to_byte_buffers(pa.array(TEXTS))
    expected = []
    for text, offset in zip(TEXTS, offsets):
        window_ranks = ranks[get_entropy_scores(text)]
        spans = (
            range(max(start, 0), min(start + WINDOW, len(window_ranks)))
            for start in range(1 - WINDOW, len(window_ranks))
        )
        popularity = Counter(
            min(span, key=lambda pos: window_ranks[pos]) for span in spans if span
        )
        expected += [
            offset + pos
            for pos in sorted(popularity)
            if popularity[pos] >= MIN_POPULARITY
        ] or [offset] * bool(text)
    assert list(fingerprints.find_feature_starts(data, offsets, ranks)) == expected


def get_filter_bit_sets(ranks, text):
    digest = np.frombuffer(
        fingerprints.compute_digests(pa.array([text]), ranks)[0].as_py(), np.uint8
    )
    return [
        set(np.flatnonzero(bits))
        for bits in np.unpackbits(digest).reshape(-1, fingerprints.FILTER_BITS)
    ]


def test_each_bloom_filter_is_union_of_its_feature_bits(ranks):
    text = make_prose("chain", 1500)
    size = fingerprints.FEATURES_PER_FILTER
    starts = fingerprints.find_feature_starts(*to_byte_buffers(pa.array([text])), ranks)
    feature_bits = [
        get_filter_bit_sets(ranks, text[start : start + WINDOW])[0] for start in starts
    ]
    assert (
        len(feature_bits) > 2 * size
        and max(map(len, feature_bits)) == fingerprints.BITS_PER_FEATURE
    )
    assert get_filter_bit_sets(ranks, text) == [
        set().union(*feature_bits[i : i + size])
        for i in range(0, len(feature_bits), size)
    ]


def test_similarity_is_chance_adjusted_overlap_of_best_matching_filters(ranks):
    def score_overlap(bits, other_bits):
        max_overlap = min(len(bits), len(other_bits))
        expected = len(bits) * len(other_bits) / 2048
        cutoff = min(
            expected
            + 3 * math.sqrt(expected * (1 - max(len(bits), len(other_bits)) / 2048)),
            max_overlap - 0.5,
        )
        return (
            max(len(bits & other_bits) - cutoff, 0)
            / (max_overlap - cutoff)
            * max_overlap
        )

    texts = (
        make_prose("own", 1500),
        f"{make_prose('other', 700)} {make_prose('own', 900)}",
    )
    left, right = (get_filter_bit_sets(ranks, text) for text in texts)
    total_overlap = sum(
        max(score_overlap(bits, other_bits) for other_bits in b)
        for a, b in ((left, right), (right, left))
        for bits in a
    )
    assert compare_texts(ranks, *texts) == pytest.approx(
        total_overlap / sum(map(len, left + right))
    )


@pytest.mark.parametrize("length", [300, 20_000])
def test_similarity_decreases_as_more_text_is_replaced(ranks, length):
    text = make_prose("own", length)
    other = make_prose("other", length)
    prefix_lengths = [int(len(text) * fraction) for fraction in (1, 0.9, 0.5, 0)]
    identical, mostly_same, half_same, unrelated = (
        compare_texts(ranks, text, text[:n] + other[n : len(text)])
        for n in prefix_lengths
    )
    assert identical == 1 > mostly_same > 0.7 > half_same > 0.3 and unrelated < 0.05
    assert compare_texts(ranks, text, f"A new opening. {text}") > 0.85


def test_handles_edge_case_and_identical_texts(spark, ranks):
    long_text = make_prose("long", 200_000)
    pairs = [
        (None, ""),
        ("", "a"),
        ("a", "a"),
        ("a", "b"),
        (long_text, long_text),
        (long_text, f"{long_text} {make_prose('end', 50)}"),
    ]
    df = documents(spark, [(None, *pair) for pair in pairs], "other string")
    digest, other_digest = (
        fingerprints.fingerprint(name, ranks) for name in ("text", "other")
    )
    actual = df.select(
        digest == other_digest,
        fingerprints.fingerprint_similarity(digest, other_digest),
    ).collect()
    assert actual[:-1] == [(True, 1), (False, 0), (True, 1), (False, 0), (True, 1)]
    assert not actual[-1][0] and 0.99 < actual[-1][1] < 1


def test_empty_input_produces_valid_ranks(spark):
    empty_df = documents(spark, [])
    ranks = fingerprints.compute_rarity_ranks(empty_df)
    assert sorted(ranks) == list(range(MAX_ENTROPY_SCORE + 1))
    assert empty_df.select(fingerprints.fingerprint("text", ranks)).collect() == []
