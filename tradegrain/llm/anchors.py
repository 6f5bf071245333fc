"""Minimizer sampling: select, by content alone, enough suffixes to detect every long repeat (Roberts et al. 2004).

Each window of the given length selects as its anchor the position whose eight-byte n-gram has the smallest hash.
Identical windows select the same position, and adjacent windows usually share one, so a text has about two anchors
per window length.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tradegrain.llm.words import GOLDEN_GAMMA, mix64

# Size of the n-gram hashed to select an anchor, and therefore the minimum window length.
GRAM_BYTES = 8


class Anchors(NamedTuple):
    """Parallel arrays with one entry per anchor.

    The windows that select an anchor span from ``behind`` bytes before its ``position`` to ``ahead`` bytes after.
    ``core`` is the hash of the bytes around the position that all those windows share. When a span repeats
    consecutively, as in a long run of dashes, later copies are collapsed into the second, and ``echo`` is the number
    of extra bytes they cover.
    """

    text: np.ndarray
    position: np.ndarray
    behind: np.ndarray
    ahead: np.ndarray
    echo: np.ndarray
    core: np.ndarray


def find_anchors(data: np.ndarray, text_offsets: np.ndarray, length: int) -> Anchors:
    """Find the anchors of all windows of ``length`` bytes that lie within ``data`` and within a single text.

    ``text_offsets`` are the text boundaries, and may point beyond either end of ``data``.
    """
    core_bytes = max(length // 6 // GRAM_BYTES, 1) * GRAM_BYTES
    minimizers = _find_minimizer_positions(
        data[: len(data) - core_bytes + GRAM_BYTES], length - core_bytes + 1
    )
    text_bounds = np.concatenate([text_offsets, text_offsets - length + 1]).clip(
        0, len(minimizers)
    )
    bounds = np.union1d(
        np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1, text_bounds
    )
    text_ids = np.searchsorted(text_offsets, bounds[:-1], side="right") - 1
    in_text = bounds[:-1] + length <= text_offsets[text_ids + 1]
    text_ids = text_ids[in_text]
    starts = bounds[:-1][in_text]
    ends = bounds[1:][in_text] + length - 1

    is_duplicate = _equals_previous(data.tobytes(), text_ids, starts, ends)
    keep_indices = np.flatnonzero(~(is_duplicate & np.roll(is_duplicate, 1)))
    repeat_bytes = np.maximum.reduceat(ends, keep_indices) - ends[keep_indices]
    text_ids = text_ids[keep_indices]
    starts = starts[keep_indices]
    ends = ends[keep_indices]

    core_starts = minimizers[starts].astype(np.int64)
    words = sliding_window_view(data, core_bytes)[core_starts].view("<u8")
    hashes = mix64(
        words + np.arange(words.shape[1], dtype=np.uint64) * np.uint64(GOLDEN_GAMMA)
    ).sum(axis=1)
    centres = core_starts + core_bytes // 2
    return Anchors(
        text_ids,
        centres - text_offsets[text_ids],
        centres - starts,
        ends - centres,
        repeat_bytes,
        hashes.view(np.int64),
    )


def _find_minimizer_positions(data: np.ndarray, window_size: int) -> np.ndarray:
    """Return the position of the leftmost minimum hash in each sliding window of ``window_size`` n-grams."""
    ngrams = np.ndarray(len(data) - GRAM_BYTES + 1, "<u8", data, strides=1)
    keys = ngrams * np.uint64(GOLDEN_GAMMA) & np.uint64(0xFFFFFFFF << 32) | np.arange(
        len(ngrams), dtype=np.uint64
    )
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        keys = np.minimum(keys[:-step], keys[step:])
        width = width + step
    return keys.astype(np.uint32)


def _equals_previous(
    data: bytes, text_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    is_equal = np.zeros(len(starts), bool)
    candidates = (
        np.flatnonzero((np.diff(ends - starts) == 0) & (np.diff(text_ids) == 0)) + 1
    )
    spans = zip(
        starts[candidates].tolist(),
        ends[candidates].tolist(),
        starts[candidates - 1].tolist(),
    )
    is_equal[candidates] = [
        data.startswith(data[start:end], prev_start) for start, end, prev_start in spans
    ]
    return is_equal
