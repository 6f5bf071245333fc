"""Sort byte strings with multikey quicksort (Bentley and Sedgewick 1997), using eight-byte tokens."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tradegrain.llm.batches import to_byte_buffers, ragged_indices


class SortedStrings(NamedTuple):
    """The sort ``order`` of an array of strings and its longest common prefix (LCP) array, ``shared``.

    ``shared[i]`` is the LCP length in bytes at sorted positions ``i - 1`` and ``i``, with a zero at both ends.
    """

    order: np.ndarray
    shared: np.ndarray

    def longest_match(self) -> np.ndarray:
        """Return, for each sorted position, the byte length of the longest prefix shared with any other string."""
        return np.maximum(self.shared[:-1], self.shared[1:])

    def classes(self, prefix_length: int) -> np.ndarray:
        """Return a group id per sorted position, equal exactly when the first ``prefix_length`` bytes match."""
        return np.cumsum(self.shared[:-1] < prefix_length)


def sort_strings(strings: pa.Array) -> SortedStrings:
    """Sort by unsigned bytes, as Spark does. Memory scales with the number of strings times the maximum length."""
    data, offsets = to_byte_buffers(strings)
    lengths = np.diff(offsets)
    width = lengths.max(initial=0) // 8 * 8 + 8
    padded = sliding_window_view(np.pad(data, (0, width)), width)[offsets[:-1]]
    padded *= np.arange(width) < lengths[:, None]
    # Append the length as the last token to distinguish padding from real zero bytes.
    order = multikey_quicksort(
        np.column_stack([padded.view(">u8"), lengths.astype(np.uint64)])
    )
    padded, lengths = padded[order], lengths[order]
    mismatches = padded[1:] != padded[:-1]
    mismatches[np.arange(len(mismatches)), np.minimum(lengths[1:], lengths[:-1])] = True
    lcp = np.zeros(len(order) + 1, np.int32)
    lcp[1:-1] = mismatches.argmax(axis=1)
    return SortedStrings(order, lcp)


def multikey_quicksort(tokens: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort a matrix's rows in lexicographic order.

    Each group of rows is partitioned three ways around a pivot token at the group's depth. Only the equal partition
    advances to the next token, so a group's known common prefix is never reread. All active groups are partitioned
    in one vectorized step.
    """
    order = np.arange(len(tokens))
    rng = np.random.default_rng(0)
    starts, sizes, depths = np.array([[0], [len(tokens)], [0]])
    while (is_active := (sizes > 1) & (depths < tokens.shape[1])).any():
        starts = starts[is_active]
        sizes = sizes[is_active]
        depths = depths[is_active]
        group_idx, offsets = ragged_indices(sizes)
        rows = order[starts[group_idx] + offsets]
        keys = tokens[rows, depths[group_idx]]
        pivots = tokens[order[starts + rng.integers(sizes)], depths][group_idx]
        sides = np.add(keys >= pivots, keys > pivots, dtype=np.int8)
        partition_sizes = np.bincount(
            3 * group_idx + sides, minlength=3 * len(sizes)
        ).reshape(-1, 3)
        partition_starts = (
            starts[:, None] + np.cumsum(partition_sizes, axis=1) - partition_sizes
        )
        for side in range(3):
            partition_idx, offsets = ragged_indices(partition_sizes[:, side])
            order[partition_starts[partition_idx, side] + offsets] = rows[sides == side]
        starts = partition_starts.ravel()
        sizes = partition_sizes.ravel()
        depths = (depths[:, None] + [0, 1, 0]).ravel()
    return order
