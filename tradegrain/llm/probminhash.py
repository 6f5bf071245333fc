"""Weighted word shingles, their probability Jaccard similarity, and ProbMinHash signatures (Ertl 2020)."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tradegrain.llm.batches import counts_to_offsets
from tradegrain.llm.words import (
    GOLDEN_GAMMA,
    RollingHasher,
    is_visible,
    mix64,
    iter_word_chunks,
)

# Maximum number of shingles hashed, or Poisson arrivals sampled, per batch.
_ARRIVALS_AT_ONCE = 2**18


class Shingles(NamedTuple):
    """Distinct weighted shingles per text. Text ``i`` has the sorted hashes ``hashes[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def of(self, text: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes and weights of the text at the given index."""
        text_slice = slice(self.offsets[text], self.offsets[text + 1])
        return self.hashes[text_slice], self.weights[text_slice]


def build_shingles(texts: Sequence[str], width: int) -> Shingles:
    """Build shingles of ``width`` lowercased words. A shorter or empty text produces a single shingle.

    A shingle that occurs ``n`` times has weight ``1 + ln(n)``, so repeated phrases contribute without dominating.
    """
    hashes, offsets = _shingle_hashes(texts, width)
    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    is_run_start = np.concatenate([[True], hashes[1:] != hashes[:-1], [True]])
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    return Shingles(
        hashes[run_starts[:-1]],
        1 + np.log(np.diff(run_starts)),
        np.searchsorted(run_starts, offsets),
    )


def _shingle_hashes(texts: Sequence[str], width: int) -> tuple[np.ndarray, np.ndarray]:
    word_hashes = []
    word_counts = np.zeros(len(texts), np.int64)
    for chunk_text_ids, chunk in iter_word_chunks(texts, is_visible):
        word_hashes.append(chunk.hashes())
        word_counts[chunk_text_ids] += chunk.counts
    word_hashes = np.concatenate(word_hashes)
    word_offsets = counts_to_offsets(word_counts)
    offsets = counts_to_offsets(np.maximum(word_counts - width + 1, 1))
    hashes = np.empty(offsets[-1], np.uint64)
    for first in range(0, len(hashes), _ARRIVALS_AT_ONCE):
        text_ids = _text_indices(offsets, first, _ARRIVALS_AT_ONCE)
        starts = (word_offsets - offsets)[text_ids] + np.arange(
            first, first + len(text_ids)
        )
        ends = np.minimum(starts + width, word_offsets[text_ids + 1])
        base = starts[0]
        hashes[first : first + len(text_ids)] = RollingHasher(
            word_hashes[base : ends[-1]]
        )(starts - base, ends - base)
    return hashes, offsets


def _text_indices(offsets: np.ndarray, start: int, most: int) -> np.ndarray:
    """Return the text index of each of up to ``most`` shingles, beginning at ``start``."""
    return np.repeat(
        np.arange(len(offsets) - 1), np.diff(offsets.clip(start, start + most))
    )


def compute_signatures(shingles: Shingles, size: int) -> np.ndarray:
    """Compute ``size`` registers per text, whose collision probability is the probability Jaccard similarity.

    Each shingle seeds a Poisson process whose rate is its weight. Arrivals are assigned to random registers, and each
    register stores the shingle with the earliest arrival. Sampling stops once a shingle can no longer improve any
    register of its text. For long texts that takes one arrival, so the cost is nearly independent of ``size``.
    """
    num_texts = len(shingles.offsets) - 1
    min_times = np.full(num_texts * size, np.inf)
    signatures = np.zeros(num_texts * size, np.uint64)
    for start in range(0, len(shingles.hashes), _ARRIVALS_AT_ONCE):
        batch = slice(start, start + _ARRIVALS_AT_ONCE)
        text_ids = _text_indices(shingles.offsets, start, _ARRIVALS_AT_ONCE)
        _update_registers(
            shingles.hashes[batch],
            shingles.weights[batch],
            text_ids,
            min_times,
            signatures,
            size,
        )
    return signatures.reshape(num_texts, size)


def _update_registers(
    hashes: np.ndarray,
    weights: np.ndarray,
    text_ids: np.ndarray,
    min_times: np.ndarray,
    signatures: np.ndarray,
    size: int,
) -> None:
    """Sample arrivals for a batch of shingles, updating ``min_times`` and ``signatures`` in place."""
    last_times, num_drawn = np.zeros(len(hashes)), 0
    while len(hashes):
        count = max(min(num_drawn // 2, _ARRIVALS_AT_ONCE // len(hashes)), 1)
        bits = mix64(
            hashes
            + np.arange(num_drawn + 1, num_drawn + count + 1, dtype=np.uint64)[:, None]
            * np.uint64(GOLDEN_GAMMA)
        )
        uniform = ((bits >> np.uint64(24)).view(np.int64) + 1) * 2.0**-40
        times = last_times - np.cumsum(np.log(uniform), axis=0) / weights
        registers = text_ids * size + ((bits.view(np.int64) & 0xFFFFFF) * size >> 24)
        np.minimum.at(min_times, registers.ravel(), times.ravel())
        is_earliest = times == min_times[registers]
        signatures[registers[is_earliest]] = np.broadcast_to(hashes, is_earliest.shape)[
            is_earliest
        ]
        active = np.flatnonzero(
            times[-1] < min_times.reshape(-1, size).max(axis=1)[text_ids]
        )
        hashes = hashes[active]
        weights = weights[active]
        text_ids = text_ids[active]
        last_times = times[-1, active]
        num_drawn += count


def probability_jaccard(
    first: tuple[np.ndarray, np.ndarray], second: tuple[np.ndarray, np.ndarray]
) -> float:
    """Sum ``1 / sum_j max(x_j / x_i, y_j / y_i)`` over shared ``i``. Equal weights give the standard Jaccard index.

    After sorting by ``x / y``, the maximum is the first term for ``j >= i`` and the second for ``j < i``.
    """
    (first_hashes, first_weights), (second_hashes, second_weights) = first, second
    _, first_idx, second_idx = np.intersect1d(
        first_hashes, second_hashes, assume_unique=True, return_indices=True
    )
    order = np.argsort(
        first_weights[first_idx] / second_weights[second_idx], kind="stable"
    )
    x = first_weights[first_idx[order]]
    y = second_weights[second_idx[order]]
    x_suffix_sum = first_weights.sum() - np.cumsum(x)
    y_prefix_sum = second_weights.sum() - y.sum() + np.cumsum(y)
    return float(np.sum(1 / (x_suffix_sum / x + y_prefix_sum / y)))
