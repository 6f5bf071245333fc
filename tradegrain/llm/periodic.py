"""Finding and collapsing the stretches in which a text loops: the same words again and again, back to back.

Neighbours in a text's suffix array are joined in the order of decreasing common prefix (LCP), as in Kruskal's
algorithm, and every class keeps its positions in order. Two positions that become neighbours in a class agree for
exactly the current LCP. If they are no further apart than that, the words between them repeat, and no shorter period
can hold, or a third position would already lie between them. Texts are independent, so nothing is shuffled.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, get, when

from tradegrain.llm.batches import map_texts
from tradegrain.llm.words import (
    RollingHasher,
    find_in_sorted,
    mix64,
    split_on_whitespace,
)

# Up to this many positions are inserted into a set individually; larger groups are merged in a single pass.
_SMALL_POSITION_COUNT = 64

_HASH_BATCH_SIZE = 2**16


def find_periodic_runs(
    text: Column | str, min_words: int = 24, min_repeats: int = 3
) -> Column:
    """Return a struct of a text's ``runs`` (``start``, ``length``, ``period``, in words) and the ``collapsed`` text.

    Words are split on ASCII whitespace and compared exactly. A run has minimal period ``period``, cannot be extended,
    and spans at least ``min_words`` words and ``min_repeats`` periods. Runs may overlap and are sorted by start, then
    period. Collapsing removes every word that falls in a run after its first period, and joins the remaining words
    with single spaces.

    A null or blank text has no runs and collapses to an empty string. The result depends only on the row's text, so
    duplicate rows get the same result, other columns are ignored and empty input stays empty. A period can be a third
    of a text, so even very long texts are processed whole, using about 100 bytes of memory per word, or 200 in
    repeated regions.
    """
    if min_repeats < 2 or min_words < 2:
        raise ValueError("a run needs at least two words and two periods")
    schema = (
        "runs array<struct<start: long, length: long, period: long>>, collapsed string"
    )
    return map_texts(text, partial(_find_runs, min_words, min_repeats), schema)


def most_repeated_run(runs: Column | str) -> Column:
    """Return the run with the most periods, or null if there are no runs.

    Period counts are compared as exact fractions. Ties go to the first run in the array.
    """

    def pick_more_repeated(best: Column, run: Column) -> Column:
        return when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return aggregate(runs, get(runs, 0), pick_more_repeated)


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array, built by prefix doubling, and each suffix's LCP with the next.

    The last symbol must be unique.
    """
    num_symbols, step = len(symbols), 1
    unique_keys, ranks = np.unique(symbols, return_inverse=True)
    while len(unique_keys) < num_symbols:
        unique_keys, ranks = np.unique(
            ranks * num_symbols + np.roll(ranks, -step), return_inverse=True
        )
        step *= 2
    suffix_array = np.empty(num_symbols, np.int64)
    lcp_by_position = np.zeros(num_symbols, np.int64)
    suffix_array[ranks] = np.arange(num_symbols)
    successors = np.append(suffix_array[1:], -1)[ranks]
    # Dropping the first symbol of a suffix shortens its LCP by at most one (Kasai et al. 2001).
    symbol_view = memoryview(symbols)
    lcp_view = memoryview(lcp_by_position)
    lcp = 0
    for start, successor in enumerate(memoryview(successors)):
        while (
            successor >= 0 and symbol_view[start + lcp] == symbol_view[successor + lcp]
        ):
            lcp += 1
        if lcp:
            lcp_view[start] = lcp
            lcp -= 1
    return suffix_array, lcp_by_position[suffix_array[:-1]]


def find_tandem_repeat_seeds(
    suffix_array: np.ndarray, lcp_array: np.ndarray, min_lcp: int
) -> Iterator[tuple[int, int, int]]:
    """Yield the start, length and minimal period of tandem repeats that cannot be extended to the right.

    Suffix sets are merged using union by size, down to an LCP of ``min_lcp``.
    """
    edges = np.flatnonzero(lcp_array >= min_lcp)
    edges = edges[np.argsort(-lcp_array[edges], kind="stable")]
    parents = memoryview(np.arange(len(suffix_array)))
    members = {}

    def find_root(position: int) -> int:
        while (parent := parents[position]) != position:
            parents[position] = position = parents[parent]
        return position

    for node_a, node_b, lcp in zip(
        *map(
            memoryview, (suffix_array[edges], suffix_array[edges + 1], lcp_array[edges])
        )
    ):
        node_a = find_root(node_a)
        node_b = find_root(node_b)
        larger, smaller = members.pop(node_a, None) or [node_a], members.pop(
            node_b, None
        ) or [node_b]
        if len(larger) < len(smaller):
            node_a, node_b, larger, smaller = node_b, node_a, smaller, larger
        insert_indices = [bisect(larger, position) for position in smaller]
        for position, prev_index, index, next_index in zip(
            smaller, [-1, *insert_indices], insert_indices, [*insert_indices[1:], -1]
        ):
            if (
                index != prev_index
                and index > 0
                and (period := position - larger[index - 1]) <= lcp
            ):
                yield position - period, period + lcp, period
            if (
                index != next_index
                and index < len(larger)
                and (period := larger[index] - position) <= lcp
            ):
                yield position, period + lcp, period
        if len(smaller) > _SMALL_POSITION_COUNT:
            larger += smaller
            larger.sort()
        else:
            for index, position in zip(reversed(insert_indices), reversed(smaller)):
                larger.insert(index, position)
        parents[node_b], members[node_a] = node_a, larger


def _find_runs(min_words: int, min_repeats: int, texts: list[str]) -> pa.Array:
    words, row_indices = split_on_whitespace(pa.array(texts, pa.string()))
    # A run's first suffix matches the suffix one period later for at least this many words.
    min_lcp = min_words - min_words // min_repeats
    positions, symbols = _extract_repeated_segments(
        row_indices << 32 | words.dictionary_encode().indices.to_numpy(), min_lcp
    )
    symbol_view = memoryview(symbols)
    runs = sorted(
        (start, period, length)
        for start, length, period in find_tandem_repeat_seeds(
            *build_suffix_array(symbols), min_lcp
        )
        if symbol_view[start - 1] != symbol_view[start + period - 1]
        and length >= max(min_words, min_repeats * period)
    )
    starts, periods, lengths = np.array(runs, np.int64).reshape(-1, 3).T
    starts = positions[starts]

    def group_by_row(values: pa.Array, value_row_indices: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(
            np.searchsorted(value_row_indices, np.arange(len(texts) + 1)), values
        )

    relative_starts = starts - np.searchsorted(row_indices, row_indices[starts])
    run_structs = pa.StructArray.from_arrays(
        [relative_starts, lengths, periods], ["start", "length", "period"]
    )
    keep_mask = ~_coverage_mask(starts + periods, starts + lengths, len(words))
    collapsed = pc.binary_join(
        group_by_row(words.filter(keep_mask), row_indices[keep_mask]), " "
    )
    return pa.StructArray.from_arrays(
        [group_by_row(run_structs, row_indices[starts]), collapsed],
        ["runs", "collapsed"],
    )


def _extract_repeated_segments(
    symbols: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and symbols covered by repeated n-grams, with a unique sentinel after each segment.

    Other suffixes have an LCP below ``ngram_size`` and would never be merged, so they do not need to be sorted.
    """
    starts = _find_candidate_repeat_starts(symbols.view(np.uint64), ngram_size)
    covered = _coverage_mask(starts, starts + ngram_size, len(symbols) + 1)
    positions = np.flatnonzero(covered | np.roll(covered, 1))
    return positions, np.where(
        covered[positions], np.append(symbols, 0)[positions], ~positions
    )


def _find_candidate_repeat_starts(symbols: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return the start positions of n-grams whose hash occurs more than once.

    Hash collisions can add false positives, which cost time but do not affect the final result.
    """
    hashes = np.empty(max(len(symbols) - ngram_size + 1, 0), np.uint64)
    for offset in range(0, len(hashes), _HASH_BATCH_SIZE):
        chunk = mix64(symbols[offset : offset + _HASH_BATCH_SIZE + ngram_size - 1])
        starts = np.arange(len(chunk) - ngram_size + 1)
        hashes[offset : offset + len(starts)] = RollingHasher(chunk)(
            starts, starts + ngram_size
        )
    sorted_hashes = np.sort(hashes)
    return np.flatnonzero(
        find_in_sorted(
            hashes, sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
        )[1]
    )


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    return (
        np.cumsum(
            np.bincount(starts, minlength=length + 1)
            - np.bincount(ends, minlength=length + 1)
        )[:-1]
        > 0
    )
