"""Tests for MinHash similarity estimates and duplicate classes against brute-force references."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations

import pytest

from tests.llm.texts import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    make_prose,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows
from tradegrain.llm import near_duplicates, probminhash
from tradegrain.llm.near_duplicates import (
    DuplicateSettings,
    drop_near_duplicates,
    find_duplicate_classes,
)
from tradegrain.llm.probminhash import (
    probability_jaccard,
    build_shingles,
    compute_signatures,
)
from tradegrain.sources.literals import literal_table


def weighted_shingles(text):
    tokens = text.lower().split()
    counts = Counter(
        tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
    )
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def reference_similarity(first, second):
    x = weighted_shingles(first)
    y = weighted_shingles(second)
    weight_pair_counts = Counter((x.get(i, 0), y.get(i, 0)) for i in x | y)
    return sum(
        shared_count
        / sum(
            count * max(xj / xi, yj / yi)
            for (xj, yj), count in weight_pair_counts.items()
        )
        for (xi, yi), shared_count in weight_pair_counts.items()
        if xi and yi
    )


def brute_force_links(texts):
    pairs = combinations(range(len(texts)), 2)
    return {
        (a, b)
        for a, b in pairs
        if reference_similarity(texts[a], texts[b]) >= 0.8 - 1e-9
    }


def brute_force_classes(texts):
    classes = list(range(len(texts)))
    for pair in brute_force_links(texts):
        min_label, max_label = sorted(classes[doc_id] for doc_id in pair)
        classes = [min_label if label == max_label else label for label in classes]
    return [(doc_id, label, doc_id == label) for doc_id, label in enumerate(classes)]


@pytest.mark.parametrize(
    ("shared", "own", "refrains"), [(6, 1, 0), (40, 5, 3), (300, 150, 0), (300, 20, 40)]
)
def test_signatures_estimate_probability_jaccard(shared, own, refrains):
    common = words("common", shared)
    phrase = words("refrain", 12)
    texts = [
        " ".join(common + phrase * min(refrains, 1) + words(1, own)),
        " ".join(common + phrase * refrains),
    ]
    shingles = build_shingles(texts, 5)
    exact = probability_jaccard(shingles.of(0), shingles.of(1))
    assert exact == pytest.approx(reference_similarity(*texts))
    first, second = compute_signatures(shingles, 8192)
    assert (first == second).mean() == pytest.approx(exact, abs=0.02)


def test_signature_is_independent_of_chunk_size(monkeypatch):
    texts = ["", make_prose(1, 3000), "few words", make_prose(2, 500)]
    expected = compute_signatures(build_shingles(texts, 5), 64)
    monkeypatch.setattr("tradegrain.llm.words.PIECE_CHARACTERS", 1000)
    monkeypatch.setattr(probminhash, "_ARRIVALS_AT_ONCE", 333)
    assert (compute_signatures(build_shingles(texts, 5), 64) == expected).all()


def test_signature_is_independent_of_other_texts_in_batch():
    texts = [make_prose(1, 200), "", "two words", make_prose(2, 3000)]
    batched = compute_signatures(build_shingles(texts, 5), 192)
    assert all(
        (compute_signatures(build_shingles([text], 5), 192) == row).all()
        for text, row in zip(texts, batched)
    )


def make_edited_copies(count):
    """Return copies of a text with a repeated phrase, each with 1-5 words replaced. The original is excluded."""
    rng = random.Random(1)
    base = words("lost", 130) + words("refrain", 10) * 2
    edits = (set(rng.sample(range(150), 1 + n % 5)) for n in range(count))
    return [
        " ".join(f"edit{n}" if i in indices else word for i, word in enumerate(base))
        for n, indices in enumerate(edits)
    ]


def make_boilerplate_texts():
    passage = words("passage", 80)
    texts = [" ".join(passage + words(n, 12 + n)) for n in range(40)]
    return (
        texts
        + [f"{text} more" for text in texts[5::7]]
        + [" ".join(passage + words(-n, n)) for n in range(1, 9)]
    )


@pytest.mark.parametrize(
    "tile_shingles", [4_000, 400_000], ids=["prefix filter and many tiles", "one tile"]
)
def test_duplicate_classes_match_brute_force(spark, tile_shingles):
    stream = words("stream", 400)
    base = words("base", 300)
    texts = (
        make_boilerplate_texts()
        + [make_prose(n, 60) for n in range(10)]
        + make_edited_copies(60)
    )
    texts += [" ".join(stream[start : start + 100]) for start in range(0, 120, 8)]
    texts += [
        " ".join([*base[:n], "edit", *base[n + 1 :]]) for n in range(0, 300, 10)
    ] + [" ".join(base)] * 20
    texts += [" ".join(words("edge", count)) for count in (104, 84, 67)]
    actual = find_duplicate_classes(
        documents(spark, enumerate(texts)),
        DuplicateSettings(tile_shingles=tile_shingles),
    )
    assert_same_rows(actual, brute_force_classes(texts))


def test_prefix_filter_keeps_all_near_duplicates_and_prunes_most_others(spark):
    texts = make_boilerplate_texts() + make_edited_copies(30)
    empty_classes = literal_table(spark, [], "doc_id long, class_id long")
    candidates = near_duplicates._find_link_candidates(
        documents(spark, enumerate(texts)), empty_classes, DuplicateSettings()
    ).collect()
    linked_ids = {doc_id for link in brute_force_links(texts) for doc_id in link}
    assert (
        linked_ids <= {row.doc_id for row in candidates}
        and len(candidates) - len(linked_ids) < (len(texts) - len(linked_ids)) / 3
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = make_prose("long", 150_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two  words"),
        (5, "two words"),
        (6, "two others"),
        (None, "no id"),
    ]
    rows += [
        (7, long_text),
        (8, f"{long_text} and an end"),
        (9, long_text[: len(long_text) // 2]),
        (None, "no id"),
    ]
    rows += [(10, "repeated row")] * 3 + [
        (11, "one id"),
        (11, "two texts"),
        (12, "two texts"),
    ]
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows))
    )
    assert deduplicated.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
    expected = [
        (doc_id, "my class_id") for doc_id in (None, None, 1, 4, 6, 7, 9, 10, 11)
    ]
    assert_same_rows(deduplicated.select("doc_id", "class_id"), expected)


def test_empty_input_returns_no_classes(spark):
    assert (
        find_duplicate_classes(
            literal_table(spark, [], "doc_id int, text string")
        ).collect()
        == []
    )
