"""Similarity digests built from statistically improbable features (based on Roussev 2010).

Each sliding window over a text's UTF-8 bytes gets an entropy score, and scores are ranked by rarity in the corpus.
A window becomes a feature if it is the rarest in enough neighbourhoods. Features are hashed into a sequence of small
Bloom filters, so digest size grows with text length and an edit affects only the features around it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from tradegrain.llm.batches import (
    to_binary_array,
    to_byte_buffers,
    iter_chunks,
    limit_arrow_batch_size,
    map_texts,
    counts_to_offsets,
    ragged_indices,
)
from tradegrain.llm.words import mix64

# Digest format parameters. Digests are comparable only if they were built with the same values.
WINDOW = 32  # bytes per feature, and windows per neighbourhood
MIN_POPULARITY = (
    8  # minimum number of neighbourhoods in which a window must be the rarest
)
MAX_ENTROPY_SCORE = 1000  # entropy score of a window with no repeated bytes
WEAK_ENTROPY_THRESHOLD = 250  # windows below this, such as separators and padding, rank last regardless of rarity
FILTER_BITS = 2048
FEATURES_PER_FILTER = 128
BITS_PER_FEATURE = 5

_FILTER_WORDS = FILTER_BITS // 64
_FIXED_POINT_SCALE = 2**16
_FILTER_PAIR_BATCH_SIZE = 2**15
_STRETCH_BYTES = 2**19


def compute_rarity_ranks(docs: DataFrame) -> np.ndarray:
    """Rank entropy scores by frequency across all windows of the ``text`` column, with 0 as the rarest.

    Store the ranks with the digests and reuse them for any text to be compared against those digests. Ties, including
    those from an empty table, are broken by descending score. Null texts have no windows; duplicate rows are counted.
    """
    limit_arrow_batch_size(docs.sparkSession)
    counts = np.zeros(MAX_ENTROPY_SCORE + 1)
    histograms = docs.select("text").mapInArrow(
        _count_scores, "score long, windows long"
    )
    for score, n_windows in histograms.groupBy("score").sum("windows").collect():
        counts[score] = n_windows
    scores = np.arange(MAX_ENTROPY_SCORE + 1)
    return np.argsort(np.lexsort([-scores, counts, scores < WEAK_ENTROPY_THRESHOLD]))


def fingerprint(text: Column | str, ranks: np.ndarray) -> Column:
    """Compute the similarity digest of each full text, using 256 bytes per Bloom filter.

    Null and empty texts produce an empty digest, and a text shorter than one window is a single feature. Rarity ties
    go to the leftmost window. Very long texts are scanned in overlapping segments. Rows are processed independently,
    so duplicate rows get the same digest, other columns are ignored and an empty table stays empty.
    """
    return map_texts(
        text,
        lambda texts: compute_digests(pa.array(texts, pa.string()), ranks),
        "binary",
    )


def fingerprint_similarity(first: Column | str, second: Column | str) -> Column:
    """Score similarity from 0 (unrelated) to 1 (identical). Null counts as the empty digest, which matches only itself.

    Passages may be reordered, so all filter pairs are compared and runtime scales with the product of the text lengths.
    """

    def compare_batch(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            map(
                compare,
                left.fill_null(b"").to_pylist(),
                right.fill_null(b"").to_pylist(),
            ),
            "double",
        )

    return arrow_udf(compare_batch, "double")(first, second)


def entropy_scores(data: np.ndarray) -> np.ndarray:
    """Return the entropy of the window starting at each byte, scaled to ``MAX_ENTROPY_SCORE``. The end is zero-padded.

    Sliding by one byte changes two counts, so entropy is a cumulative sum of deltas, which is exact in fixed point.
    """
    padded = np.pad(data, WINDOW)
    matches_before, matches_after = np.zeros((2, len(padded)), np.uint8)
    for distance in range(1, WINDOW):
        matches = (padded[distance:] == padded[:-distance]).view(np.uint8)
        matches_before[distance:] += matches
        matches_after[:-distance] += matches
    probs = np.arange(1, WINDOW + 1) / WINDOW
    terms = np.round(
        -probs * np.log(probs) / np.log(WINDOW) * MAX_ENTROPY_SCORE * _FIXED_POINT_SCALE
    ).astype(np.int32)
    deltas = np.diff(terms, prepend=np.int32(0))
    entropy = np.cumsum(
        deltas.take(matches_before[WINDOW:]) - deltas.take(matches_after[:-WINDOW]),
        dtype=np.int32,
    )
    return entropy[WINDOW - 1 : -1] // _FIXED_POINT_SCALE


def find_feature_starts(
    data: np.ndarray, offsets: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Return the start position of every feature in the texts delimited by ``offsets``."""
    feature_starts = [np.zeros(0, np.int64)]
    for segment_start, segment, segment_offsets, core in _iter_overlapping_segments(
        data, offsets
    ):
        starts = _select_popular_windows(segment, segment_offsets, ranks)
        feature_starts.append(
            segment_start + starts[(starts >= core.start) & (starts < core.stop)]
        )
    return np.concatenate(feature_starts)


def _iter_overlapping_segments(
    data: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray, slice]]:
    """Yield each segment's start, bytes, relative text offsets and core slice. Segments overlap, but cores do not."""
    for core_start in range(0, len(data), _STRETCH_BYTES):
        start = max(core_start - 2 * WINDOW, 0)
        end = core_start + _STRETCH_BYTES + 2 * WINDOW
        yield start, data[start:end], offsets.clip(start, end) - start, slice(
            core_start - start, core_start - start + _STRETCH_BYTES
        )


def _select_popular_windows(
    data: np.ndarray, offsets: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Return a segment's feature positions. Incomplete windows rank last, which keeps neighbourhoods within one text."""
    window_ranks = ranks.take(entropy_scores(data))
    window_ranks[_find_incomplete_windows(offsets)] = len(ranks)
    minima = np.pad(
        window_ranks << 32 | np.arange(len(data)),
        WINDOW - 1,
        constant_values=len(ranks) << 32,
    )
    for level in range(WINDOW.bit_length() - 1):
        minima = np.minimum(minima[: -(1 << level)], minima[1 << level :])
    run_offsets = np.flatnonzero(np.diff(minima, prepend=-1, append=-1))
    popular = minima[run_offsets[:-1][np.diff(run_offsets) >= MIN_POPULARITY]]
    lengths = np.diff(offsets)
    short_text_starts = offsets[:-1][(lengths > 0) & (lengths < WINDOW)]
    return np.sort(
        np.concatenate(
            [popular[popular >> 32 < len(ranks)] & 0xFFFFFFFF, short_text_starts]
        )
    )


def compute_digests(texts: pa.Array, ranks: np.ndarray) -> pa.Array:
    """Build each text's digest as concatenated Bloom filters."""
    data, offsets = to_byte_buffers(texts)
    starts = find_feature_starts(data, offsets, ranks)
    feature_counts = np.diff(np.searchsorted(starts, offsets))
    text_indices, feature_indices = ragged_indices(feature_counts)
    lengths = np.minimum(offsets[text_indices + 1] - starts, WINDOW)
    windows = sliding_window_view(np.pad(data, (0, WINDOW)), WINDOW)[starts] * (
        np.arange(WINDOW) < lengths[:, None]
    )
    hashes = lengths.astype(np.uint64)
    for word in windows.view("<u8").T:
        hashes = mix64(hashes) ^ word
    hashes = mix64(hashes).view(np.int64)

    filter_offsets = counts_to_offsets(-(-feature_counts // FEATURES_PER_FILTER))
    bits = np.zeros((filter_offsets[-1], FILTER_BITS), bool)
    filter_indices = (
        filter_offsets[text_indices] + feature_indices // FEATURES_PER_FILTER
    )
    for _ in range(BITS_PER_FEATURE):
        bits[filter_indices, hashes % FILTER_BITS] = True
        hashes = hashes // FILTER_BITS
    return to_binary_array(np.packbits(bits), filter_offsets * (FILTER_BITS // 8))


def compare(first: bytes, second: bytes) -> float:
    """Return the fraction of both digests' set bits that filters share with their best match, adjusted for chance."""
    if not first or not second or first == second:
        return float(first == second)
    a, b = (
        np.frombuffer(digest, np.uint64).reshape(-1, _FILTER_WORDS)
        for digest in (first, second)
    )
    a_bits, b_bits = (
        np.bitwise_count(filters).sum(axis=1, dtype=float) for filters in (a, b)
    )
    matched_in_a = 0.0
    matched_in_b = np.zeros(len(b))
    batch_size = max(_FILTER_PAIR_BATCH_SIZE // len(b), 1)
    for start in range(0, len(a), batch_size):
        filters, bits = (
            a[start : start + batch_size, None],
            a_bits[start : start + batch_size, None],
        )
        max_overlap = np.minimum(bits, b_bits)
        expected = bits * b_bits / FILTER_BITS
        # The best match among many unrelated filters is a few standard deviations above the expected overlap.
        cutoff = np.minimum(
            expected
            + 3 * np.sqrt(expected * (1 - np.maximum(bits, b_bits) / FILTER_BITS)),
            max_overlap - 0.5,
        )
        matched = (
            (np.bitwise_count(filters & b).sum(axis=2) - cutoff).clip(0)
            / (max_overlap - cutoff)
            * max_overlap
        )
        matched_in_a += matched.max(axis=1).sum()
        matched_in_b = np.maximum(matched_in_b, matched.max(axis=0))
    return min(
        float((matched_in_a + matched_in_b.sum()) / (a_bits.sum() + b_bits.sum())), 1.0
    )


def _find_incomplete_windows(offsets: np.ndarray) -> np.ndarray:
    text_indices, distances_from_end = ragged_indices(
        np.minimum(np.diff(offsets), WINDOW - 1)
    )
    return offsets[text_indices + 1] - 1 - distances_from_end


def _count_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(MAX_ENTROPY_SCORE + 1, np.int64)
    for chunk in iter_chunks(batches, "text"):
        for _, segment, segment_offsets, core in _iter_overlapping_segments(
            *to_byte_buffers(chunk["text"])
        ):
            scores = entropy_scores(segment)
            scores[_find_incomplete_windows(segment_offsets)] = len(counts)
            counts += np.bincount(scores[core], minlength=len(counts))[: len(counts)]
    yield pa.record_batch(
        {"score": np.flatnonzero(counts), "windows": counts[counts > 0]}
    )
