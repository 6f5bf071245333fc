"""Tests for repeated substring removal against a brute-force substring count."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.texts import documents, make_prose, with_conflicting_columns
from tests.support import assert_same_rows, get_physical_plan
from tradegrain.llm import jobs, repeats
from tradegrain.llm.anchors import find_anchors
from tradegrain.llm.multikey import sort_strings
from tradegrain.llm.repeats import remove_repeats
from tradegrain.operators import joins


def brute_force(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        repeat_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                repeat_mask[start : start + length] = b"x" * length
        deduplicated = bytes(
            byte for byte, is_repeated in zip(text, repeat_mask) if not is_repeated
        )
        yield doc_id, len(text), [
            match.span() for match in re.finditer(b"x+", repeat_mask)
        ], deduplicated


def check(spark, rows, length, **settings):
    result_rows = remove_repeats(
        with_conflicting_columns(documents(spark, rows)), length, **settings
    ).collect()
    actual = [
        (doc_id, size, list(map(tuple, spans)), bytes(deduplicated))
        for doc_id, size, spans, deduplicated in result_rows
    ]
    assert_same_rows(actual, brute_force(rows, length))
    return actual


@given(
    st.lists(
        st.text("\0a\x7f\x80", max_size=20).map(lambda text: text.encode("latin-1"))
    )
)
def test_multikey_quicksort_returns_sort_order_and_lcp_array(strings):
    order, lcp = sort_strings(pa.array(strings, pa.binary()))
    assert list(order) == sorted(range(len(strings)), key=strings.__getitem__)
    assert list(lcp[1:-1]) == [
        len(commonprefix([strings[a], strings[b]])) for a, b in zip(order, order[1:])
    ]


def test_anchors_are_sparse_and_cover_each_substring_once():
    data = np.frombuffer(make_prose(1, 20_000).encode(), np.uint8)
    anchors = find_anchors(data, np.array([0, len(data)]), 400)
    first_starts = anchors.position - anchors.behind
    last_starts = anchors.position + anchors.ahead - 400
    assert (
        list(first_starts) == [0, *(last_starts[:-1] + 1)]
        and last_starts[-1] == len(data) - 400
    )
    assert len(first_starts) < len(data) / 150


@pytest.mark.parametrize("unit", ["-", "ha ", "a much longer refrain. "])
def test_periodic_text_has_few_anchors(unit):
    data = np.frombuffer((unit * 5000).encode(), np.uint8)
    assert len(find_anchors(data, np.array([0, len(data)]), 400).position) <= 4


@pytest.mark.parametrize(
    "bucket_bytes", [repeats.BUCKET_BYTES, 4000], ids=["few buckets", "many boundaries"]
)
@pytest.mark.parametrize("length", [8, 23])
def test_repeats_in_random_texts_match_brute_force(spark, length, bucket_bytes):
    rng = random.Random(length)
    alphabet = "abc\0" if length == 8 else "aab"
    rows = [
        (doc_id, "".join(rng.choices(alphabet, k=rng.randrange(400))))
        for doc_id in range(100)
    ]
    actual = check(spark, rows, length, bucket_bytes=bucket_bytes)
    assert (
        0.05
        < sum(len(deduplicated) for *_, deduplicated in actual)
        / sum(size for _, size, *_ in actual)
        < 0.95
    )


@pytest.mark.parametrize(
    "tasks", [repeats.MAX_TASKS, 3], ids=["a task per bucket", "many buckets per task"]
)
def test_finds_minimum_length_repeats_around_frequent_passage(
    spark, monkeypatch, tasks
):
    """The passage only reaches the minimum length with a matching prefix and suffix. Its copies span many buckets."""
    monkeypatch.setattr(repeats, "MAX_TASKS", tasks)
    rng = random.Random(3)
    passage = make_prose("passage", 100)[:392]
    affixes = [
        ["".join(rng.choices("xy", k=rng.randint(3, 7))) for _ in "ab"]
        for _ in range(150)
    ]
    rows = [
        (n, f"{make_prose(n, 5)}{prefix}{passage}{suffix}{make_prose(-n, 5)}")
        for n, (prefix, suffix) in enumerate(affixes)
    ]
    actual = check(spark, rows, 400, bucket_bytes=3000)
    assert 10 < sum(bool(spans) for _, _, spans, _ in actual) < 140


def test_duplicates_and_frequent_passage_do_not_skew_buckets(spark, monkeypatch):
    oversized_buckets = spark.sparkContext.accumulator(0)
    sort_bucket = repeats._sort_bucket

    def sort_bucket_spy(*args):
        batches = list(args[-1])
        oversized_buckets.add(sum(map(len, batches)) > 400)
        return sort_bucket(*args[:-1], batches)

    monkeypatch.setattr(repeats, "_sort_bucket", sort_bucket_spy)
    rows = [
        (
            n,
            (
                make_prose("copy", 120)
                if n % 2
                else f"{make_prose(n, 70)} {make_prose('passage', 90)}"
            ),
        )
        for n in range(600)
    ]
    check(spark, rows, 400, bucket_bytes=50_000)
    assert oversized_buckets.value == 0


def test_falls_back_to_shuffle_join_when_spans_exceed_broadcast_threshold(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    rows = [
        (n % 5 or None, f"{make_prose(n, 30)} {make_prose(f'passage {n // 2}', 90)}")
        for n in range(21)
    ]
    rows += [(7, make_prose("copy", 100))] * 3 + [(8, None), (None, None)]
    assert "Broadcast" not in get_physical_plan(
        remove_repeats(documents(session, rows))
    )
    assert sum(bool(spans) for _, _, spans, _ in check(session, rows, 400)) == 23


def test_handles_edge_case_rows(spark):
    repeated_text = make_prose("twice", 100)
    long_text = make_prose("long", 60_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "short"),
        (4, "short"),
        (5, "-" * 400),
        (6, "=" * 401),
        (7, "ha " * 100_000),
    ]
    rows += [(8, repeated_text)] * 5 + [
        (None, make_prose(1, 90)),
        (None, make_prose(2, 90) * 2),
        (9, make_prose(3, 90)),
        (9, make_prose(4, 90)),
    ]
    rows += [
        (10, long_text),
        (11, long_text[repeats.WINDOW_BYTES - 200 : repeats.WINDOW_BYTES + 200]),
    ]
    rows += [
        (12, long_text[:399]),
        (13, long_text[1000:1200]),
        (14, long_text[1200:1400]),
    ]
    rows += [(15, "é" + make_prose(5, 90) + "é"), (16, "ĩ" + make_prose(5, 90) + "è")]
    check(spark, rows, 400)
    assert check(spark, [], 400) == [] and len(check(spark, rows[:4], 400)) == 4
    with pytest.raises(ValueError, match="at least"):
        remove_repeats(documents(spark, rows[:1]), 7)


def test_corpus_report_matches_brute_force(spark, small_dir):
    rows = list(
        pd.read_parquet(f"{small_dir}/documents.parquet")[
            ["doc_id", "text"]
        ].itertuples(index=False)
    )
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in brute_force(rows, 400)
    ]
    assert any(removed_bytes for _, _, removed_bytes, *_ in expected)
    assert_same_rows(jobs.repeat_removal(spark, small_dir), expected)
