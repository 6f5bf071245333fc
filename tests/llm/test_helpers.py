"""Tests for chunking, word hashing, running totals and connected components."""

from __future__ import annotations

import random
from itertools import accumulate, groupby, pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, collect_list, lit, sort_array

from tests.llm.texts import documents, make_prose
from tests.support import assert_same_rows
from tradegrain.llm.batches import iter_chunks
from tradegrain.llm.components import connected_components
from tradegrain.llm.ranges import RangeSlices, with_next_document, with_running_totals
from tradegrain.llm.words import Words, is_visible, iter_word_chunks
from tradegrain.sources.literals import literal_table


def test_chunks_are_independent_of_batch_size():
    table = pa.table(
        {"text": ["x" * (n * 37 % 500) if n % 9 else None for n in range(200)]}
    )
    results = [
        [
            chunk["text"].to_pylist()
            for chunk in iter_chunks(table.to_batches(n), "text", size=2000)
        ]
        for n in (1, 7, 999)
    ]
    assert results[0] == results[1] == results[2] and len(results[0]) > 10
    assert sum(results[0], []) == table["text"].to_pylist()


@settings(deadline=None)
@given(st.lists(st.text("aAbß \n \0\U0001f332", max_size=12), min_size=1))
def test_tokens_match_str_split_and_hash_by_content(texts):
    actual = Words(texts, is_visible)
    expected = [text.lower().split() for text in texts]
    tokens = actual.spelled(slice(None))
    assert tokens == sum(expected, []) and list(actual.counts) == list(
        map(len, expected)
    )
    assert (
        len(set(zip(tokens, actual.hashes())))
        == len(set(tokens))
        == len(set(actual.hashes()))
    )
    assert list(Words(["other text", *texts], is_visible).hashes()[2:]) == list(
        actual.hashes()
    )


def test_chunking_long_texts_preserves_words():
    texts = [
        "one two",
        make_prose(1, 150_000),
        "",
        "x" * 300_000,
        f"{make_prose(2, 50_000)} ",
    ]
    actual = [[] for _ in texts]
    for text_indices, words in iter_word_chunks(texts, is_visible):
        assert len(words.starts) < 100_000
        for text_index, word in zip(
            text_indices[words.owners()], words.spelled(slice(None))
        ):
            actual[text_index].append(word)
    assert actual == [text.split() for text in texts]


def test_slices_are_balanced_ordered_and_independent_of_partitioning(spark):
    def get_slice_ids(num_partitions):
        df = spark.range(0, 5000, 1, num_partitions)
        slices = RangeSlices.of(df, col("id"), lit(1), 500, 5000)
        return [
            slice_id for (slice_id,) in df.select(slices.number(col("id"))).collect()
        ]

    slice_ids = get_slice_ids(1)
    assert slice_ids == get_slice_ids(3) == sorted(slice_ids)
    assert max(map(slice_ids.count, set(slice_ids))) < 1000


def test_running_totals_span_slices_for_skewed_and_null_keys(spark):
    rng, expected = random.Random(1), []
    sizes = {"hot": 900, None: 150, "z": 1}
    rows = [
        (group, n, rng.randrange(9))
        for group, size in sizes.items()
        for n in range(size)
    ]
    for _, group_rows in groupby(rows, lambda row: row[0]):
        group_rows = list(group_rows)
        expected += [
            (*row, total)
            for row, total in zip(group_rows, accumulate(row[2] for row in group_rows))
        ]
    df = literal_table(spark, rows, "name string, place int, value int")
    assert_same_rows(
        with_running_totals(
            df, len(rows), ["place"], {"sum": col("value")}, ["name"], 100
        ),
        expected,
    )


def test_next_document_spans_slices_and_wraps_around(spark):
    rows = [(None, "no id at all"), *[(n // 3, f"{n:03d} " * 50) for n in range(90)]]
    paired_df = with_next_document(documents(spark, rows[::-1]), slice_bytes=5000)
    assert_same_rows(
        paired_df.select("doc_id", "text", "next.*"),
        [(*row, *rows[n - 1]) for n, row in enumerate(rows)],
    )


def test_connected_components_merges_chains_and_stars_across_tasks(spark):
    edges = [
        *pairwise(range(-40, 40)),
        *[(100, leaf) for leaf in range(101, 160)],
        (200, 201),
        (201, 200),
        (300, 300),
    ]
    components_df = connected_components(
        literal_table(spark, edges, "a long, b long").repartition(5), task_links=30
    )
    groups = (
        components_df.groupBy("root").agg(sort_array(collect_list("node"))).collect()
    )
    assert sorted(nodes for _, nodes in groups) == [
        list(range(-40, 40)),
        list(range(100, 160)),
        [200, 201],
        [300],
    ]
