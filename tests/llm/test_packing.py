"""Tests for sequence packing: token IDs, minimum-cost cuts and lossless round trips."""

from __future__ import annotations

from itertools import accumulate, groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tests.llm.texts import documents, make_prose, with_conflicting_columns, words
from tests.support import assert_same_rows, collect_as_pandas
from tradegrain.llm import jobs, tokens
from tradegrain.llm.packing import PackingSettings, find_optimal_cuts, pack_documents

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 　'.1aé語…\U0001f332\0",
    "  ",
    "the",
    "'ll",
    "<|endoftext|>",
    ",",
    "!",
    "Z",
]


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_str(tokens.read_vocabulary())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return tokens.Encoder(tokens.read_vocabulary())


def collect_sorted_pieces(pieces):
    return sorted(pieces.collect(), key=lambda piece: (piece.sequence_id, piece.offset))


@settings(deadline=None, max_examples=500)
@given(
    texts=st.lists(
        st.none() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_tokenization(encoder, encode, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [list(ids[start:end]) for start, end in pairwise(offsets)] == list(
        map(encode, texts)
    )


def test_encoding_is_correct_after_word_cache_overflow(encoder, encode, monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_WORDS", 10)
    for text in (make_prose(1, 500), make_prose(1, 900)):
        assert list(encoder.encode(pa.array([text]))[0]) == encode(text)


@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 15)), min_size=1, max_size=40)
)
def test_optimal_cuts_have_minimum_cost(steps):
    positions = list(accumulate((gap for gap, _ in steps), initial=0))
    penalties = [0, *(cost for _, cost in steps)]
    penalty = dict(zip(positions, penalties))
    min_cost = {0: 0}
    for end in positions[1:]:
        min_cost[end] = penalty[end] + min(
            cost + 10 - (end - start)
            for start, cost in min_cost.items()
            if end - start <= 10
        )
    cuts = find_optimal_cuts(positions, penalties, 10)
    assert cuts[0] == 0 and cuts[-1] == positions[-1] and max(np.diff(cuts)) <= 10
    assert (
        sum(10 - (end - start) + penalty[end] for start, end in pairwise(cuts))
        == min_cost[positions[-1]]
    )


def test_edge_case_rows_round_trip_in_order(spark, encode):
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "twice."),
        (3, "twice."),
        (4, " ".join(words("run-on", 30_000))),
    ]
    rows += [(n, make_prose(n, n * 7 % 300)) for n in range(5, 200)]
    docs = with_conflicting_columns(documents(spark, rows[::-1]))
    small_settings = PackingSettings(window=256, run_bytes=20_000, slice_bytes=100_000)
    pieces = collect_sorted_pieces(pack_documents(docs, settings=small_settings))
    assert len({piece.sequence_id >> 32 for piece in pieces}) > 1
    restored = []
    for piece in pieces:
        restored += [(piece.doc_id, [], piece.doc_tokens)] * (piece.start == 0)
        assert (piece.doc_id, piece.start, 4 * piece.length) == (
            restored[-1][0],
            len(restored[-1][1]),
            len(piece.ids),
        )
        restored[-1][1].extend(np.frombuffer(piece.ids, "<u4"))
    assert restored == [
        (doc_id, [*encode(text), 0], len(encode(text)) + 1) for doc_id, text in rows
    ]
    for _, sequence in groupby(pieces, lambda piece: piece.sequence_id):
        sequence = list(sequence)
        *offsets, total = accumulate((piece.length for piece in sequence), initial=0)
        assert [piece.offset for piece in sequence] == offsets and total == sequence[
            0
        ].sequence_tokens <= 256
    assert_same_rows(
        pack_documents(docs.repartition(3), settings=small_settings), pieces
    )


def test_cuts_are_independent_of_task_size(spark):
    docs = documents(spark, [(n, make_prose(n, n * 7 % 300)) for n in range(300)])

    def compute_layout(slice_bytes):
        settings = PackingSettings(
            window=256, run_bytes=20_000, slice_bytes=slice_bytes
        )
        pieces = collect_sorted_pieces(pack_documents(docs, settings=settings))
        return len({piece.sequence_id >> 32 for piece in pieces}), [
            (p.doc_id, p.start, p.offset) for p in pieces
        ]

    (num_slices, cuts), (baseline_num_slices, baseline_cuts) = compute_layout(
        15_000
    ), compute_layout(10**8)
    assert num_slices > 5 and baseline_num_slices == 1 and cuts == baseline_cuts


def test_packing_respects_sentence_boundaries_and_custom_order(spark, encode):
    docs = documents(
        spark,
        [(n, " ".join([f"This is sentence {n} of 3.5 words."] * 30)) for n in range(9)],
    )
    pieces = collect_sorted_pieces(
        pack_documents(docs, -col("doc_id"), settings=PackingSettings(window=100))
    )
    assert [doc_id for doc_id, _ in groupby(piece.doc_id for piece in pieces)] == list(
        range(9)
    )[::-1]
    assert {np.frombuffer(piece.ids, "<u4")[0] for piece in pieces if piece.start} == {
        *encode(" This")
    }


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(documents(spark, [])).collect() == []


def test_packed_corpus_has_low_padding_ratio(spark, medium_dir):
    pieces = collect_as_pandas(jobs.packing_layout(spark, medium_dir))
    assert pieces["doc_id"].nunique() == 1000
    assert pieces["length"].sum() >= 0.97 * 1024 * pieces["sequence_id"].nunique()
