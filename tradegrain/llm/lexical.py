"""BM25 ranking of all documents for many query items, using dense matrix products in exact integer arithmetic.

Items are processed in blocks of bounded size. One corpus scan computes each document's term frequencies for the
block's vocabulary, and the corpus statistics are derived from those counts. Each task then multiplies tiles: the
weights of a few items, restricted to their own terms, by the impacts of those terms in a few hundred documents. Tile
width is capped to keep every partial sum below 2^53, where doubles are exact in any summation order. Each task emits
only its top-k documents per item, so neither texts nor postings are shuffled, however common a term is.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    call_function,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    zeroifnull,
)

from tradegrain.functions.hashing import hash_bucket
from tradegrain.llm.batches import (
    ROW_BYTES,
    to_binary_array,
    to_byte_buffers,
    iter_chunks,
)
from tradegrain.llm.ranges import with_running_totals
from tradegrain.llm.words import split_on_whitespace
from tradegrain.scratch import LoopState, materialize, materialize_with_metrics

# A term's impact in a document approaches this limit as its term frequency grows.
IMPACT_SCALE = 1_000_000

# Byte lookup table for tokenization: lowercases ASCII letters and maps non-alphanumeric ASCII to a space.
_CASE_FOLD_TABLE = np.array(
    [
        b if b > 0x7F else ord(chr(b).lower() if chr(b).isalnum() else " ")
        for b in range(256)
    ],
    np.uint8,
)


@dataclass(frozen=True)
class SearchSettings:
    """BM25 parameters and memory limits. Only the first two fields affect the results."""

    saturation_tenths: int = 20  # BM25's k1
    length_percent: int = 50  # BM25's b
    block_bytes: int = (
        2**22
    )  # item text per corpus scan; may be exceeded by at most one item
    tile_items: int = 64
    tile_terms: int = 2048
    tile_documents: int = 512


class WeightTile(NamedTuple):
    """A tile of the item-by-term weight matrix in COO format. ``terms`` maps its columns to term ids."""

    terms: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    weights: np.ndarray


def rank_documents(
    items: DataFrame,
    docs: DataFrame,
    k: int = 50,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Rank the top ``k`` matching ``docs`` (``doc_id``, ``text``) for each of ``items`` (``item_id``, ``text``).

    Returns ``item_id``, a 1-based ``rank``, ``doc_id`` and a positive ``score``. Terms are runs of ASCII letters,
    digits and non-ASCII characters, with only A to Z lowercased. A score sums, over the item's distinct terms, a
    weight of ``floor(1000 ln((2N + 2) / (2 df + 1)))`` times an impact of
    ``10^6 tf / (tf + k1 (1 - b + b n / mean n))``, where the length ratio is rounded down to hundredths and the impact
    to an integer. Documents with no terms do not count towards ``N``.

    Ties are broken by ascending ``doc_id``, nulls last. Null and empty texts have no terms and match nothing; a very
    long text takes about ten times its size in memory. Duplicate documents are counted and ranked separately, and
    every item row is ranked independently, regardless of its id. Other columns are ignored, and the result is empty
    if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    items = items.select(monotonically_increasing_id().alias("item"), "item_id", "text")
    items, metrics = materialize_with_metrics(items, rows=count("*"))
    size = zeroifnull(octet_length("text")).cast("long") + ROW_BYTES
    blocked_items = with_running_totals(items, metrics["rows"], ["item"], {"end": size})
    blocked_items = materialize(
        blocked_items.withColumn(
            "block", floor((col("end") - size) / settings.block_bytes)
        )
    )
    blocks = [
        blocked_items.filter(col("block") == block)
        for (block,) in blocked_items.select("block").distinct().collect()
    ]
    ranked = reduce(
        DataFrame.union,
        [_rank_block(block, docs, k, settings) for block in blocks or [blocked_items]],
    )
    return ranked.join(items.select("item", "item_id"), "item").select(
        "item_id", "rank", "doc_id", "score"
    )


def build_weight_tiles(
    rows: np.ndarray, terms: np.ndarray, weights: np.ndarray, max_terms: int
) -> list[WeightTile]:
    """Split the item-by-term weights into tiles narrow enough that their products with impacts stay below 2^53."""
    width = min(max_terms, (2**53 - 1) // (int(weights.max(initial=1)) * IMPACT_SCALE))
    unique_terms, columns = np.unique(terms, return_inverse=True)
    tiles = []
    for start in range(0, len(unique_terms), width):
        mask = (columns >= start) & (columns < start + width)
        tiles.append(
            WeightTile(
                unique_terms[start : start + width],
                rows[mask],
                columns[mask] - start,
                weights[mask],
            )
        )
    return tiles


def score_tiles(
    tiles: list[WeightTile],
    doc_idx: np.ndarray,
    terms: np.ndarray,
    impacts: np.ndarray,
    shape: tuple[int, int],
) -> np.ndarray:
    """Compute the exact item-by-document score matrix from the ``impacts`` at (``doc_idx``, ``terms``)."""
    scores = np.zeros(shape, np.int64)
    for tile in tiles:
        width = len(tile.terms)
        # Terms outside the tile map to a padding column that is excluded from the product.
        term_to_column = np.full(tile.terms[-1] + 2, width)
        term_to_column[tile.terms] = np.arange(width)
        item_matrix = np.zeros((shape[0], width))
        doc_matrix = np.zeros((shape[1], width + 1))
        item_matrix[tile.rows, tile.columns] = tile.weights
        doc_matrix[doc_idx, term_to_column.take(terms, mode="clip")] = impacts
        scores += (item_matrix @ doc_matrix.T[:width]).astype(np.int64)
    return scores


def _rank_block(
    items: DataFrame, docs: DataFrame, k: int, settings: SearchSettings
) -> DataFrame:
    sc = docs.sparkSession.sparkContext
    state = LoopState()
    block = items.select("item", "text").toArrow()
    tokens, item_idx = _tokenize(block["text"].combine_chunks())
    tokens = tokens.dictionary_encode()
    rows, terms, _ = _compute_term_frequencies(item_idx, tokens.indices.to_numpy())

    vocabulary = sc.broadcast(tokens.dictionary)
    counts = docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        partial(_count_terms, vocabulary),
        "doc_id long, length long, terms array<int>, counts array<int>",
    )
    counts, corpus_stats = state.advance(
        counts, documents=count_if(col("length") > 0), terms=F.sum("length")
    )
    weights = np.zeros(len(tokens.dictionary), np.int64)
    doc_freqs = (
        counts.select(explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .toArrow()
        .to_pydict()
    )
    weights[doc_freqs["term"]] = [
        int(1000 * math.log((2 * corpus_stats["documents"] + 2) / (2 * freq + 1)))
        for freq in doc_freqs["count"]
    ]

    groups = []
    for start in range(0, len(block), settings.tile_items):
        span = slice(*np.searchsorted(rows, [start, start + settings.tile_items]))
        tiles = build_weight_tiles(
            rows[span] - start, terms[span], weights[terms[span]], settings.tile_terms
        )
        groups.append(
            (
                block["item"].slice(start, settings.tile_items).to_numpy(),
                list(map(tuple, tiles)),
            )
        )
    item_tiles = sc.broadcast(groups)

    scaled_length = col("length").cast("decimal(19,0)") * (
        settings.length_percent * corpus_stats["documents"]
    )
    length_norm = (
        100
        - settings.length_percent
        + call_function("div", scaled_length, lit(corpus_stats["terms"] or 1))
    )
    candidates = counts.filter(F.size("terms") > 0).withColumn(
        "damping", settings.saturation_tenths * length_norm
    )
    local_top_k = candidates.mapInArrow(
        partial(_partition_top_k, item_tiles, k, settings),
        "item long, doc_id long, score long",
    )
    # Merge in two stages so that, per item, one task receives only about sqrt(number of tasks) top-k lists.
    salt = hash_bucket(math.isqrt(len(counts.inputFiles())) + 1, "doc_id")
    ranked, _ = state.advance(_select_top_k(_select_top_k(local_top_k, k, salt), k))
    for broadcast in (vocabulary, item_tiles):
        broadcast.unpersist()
    return ranked


def _select_top_k(scored: DataFrame, k: int, *partition_cols: Column) -> DataFrame:
    window = Window.partitionBy("item", *partition_cols).orderBy(
        desc("score"), asc_nulls_last("doc_id")
    )
    return scored.withColumn("rank", row_number().over(window)).filter(col("rank") <= k)


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    data, offsets = to_byte_buffers(texts)
    return split_on_whitespace(
        to_binary_array(_CASE_FOLD_TABLE[data], offsets).view(pa.string())
    )


def _compute_term_frequencies(
    text_idx: np.ndarray, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (text index, term id) pairs and their counts."""
    packed_keys, counts = np.unique(text_idx << 32 | terms, return_counts=True)
    return packed_keys >> 32, packed_keys.astype(np.int32), counts.astype(np.int32)


def _count_terms(
    vocabulary: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Every lookup rehashes the vocabulary, so use chunks at least that large to amortize the cost.
    for chunk in iter_chunks(batches, "text", size=max(2**20, vocabulary.value.nbytes)):
        tokens, doc_idx = _tokenize(chunk["text"])
        term_ids = pc.index_in(tokens, vocabulary.value).fill_null(-1).to_numpy()
        rows, terms, counts = _compute_term_frequencies(
            doc_idx[term_ids >= 0], term_ids[term_ids >= 0]
        )
        group_by_doc = partial(
            pa.ListArray.from_arrays, np.searchsorted(rows, np.arange(len(chunk) + 1))
        )
        arrays = [
            chunk["doc_id"],
            np.bincount(doc_idx, minlength=len(chunk)),
            group_by_doc(terms),
            group_by_doc(counts),
        ]
        yield pa.record_batch(arrays, ["doc_id", "length", "terms", "counts"])


def _partition_top_k(
    item_tiles: Broadcast,
    k: int,
    settings: SearchSettings,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    groups = [
        (items, [WeightTile(*tile) for tile in tiles])
        for items, tiles in item_tiles.value
    ]
    accumulators = [_TopKAccumulator(items, k) for items, _ in groups]
    for batch in batches:
        for start in range(0, len(batch), settings.tile_documents):
            chunk = batch.slice(start, settings.tile_documents)
            doc_idx = np.repeat(
                np.arange(len(chunk)), chunk["terms"].value_lengths().to_numpy()
            )
            terms, counts = (
                chunk[name].flatten().to_numpy().astype(np.int64)
                for name in ("terms", "counts")
            )
            impacts = (
                1000
                * IMPACT_SCALE
                * counts
                // (1000 * counts + chunk["damping"].to_numpy()[doc_idx])
            )
            for acc, (items, tiles) in zip(accumulators, groups):
                acc.offer(
                    score_tiles(
                        tiles, doc_idx, terms, impacts, (len(items), len(chunk))
                    ),
                    chunk["doc_id"],
                )
    yield from (acc.result() for acc in accumulators)


class _TopKAccumulator:
    """Tracks the running top ``k`` documents for each item in a group."""

    def __init__(self, items: np.ndarray, k: int):
        self._items = items
        self._k = k
        self._needed = np.ones(len(items), np.int64)
        self._best = pa.record_batch(
            dict.fromkeys(["item", "doc_id", "score"], np.zeros(0, np.int64))
        )

    def offer(self, scores: np.ndarray, doc_ids: pa.Array) -> None:
        """Merge a score tile. Scores equal to the k-th remain candidates, so ties break by id, not arrival order."""
        if scores.shape[1] > self._k:
            self._needed = np.maximum(
                self._needed, np.partition(scores, -self._k)[:, -self._k]
            )
        rows, columns = np.nonzero(scores >= self._needed[:, None])
        candidates = pa.record_batch(
            {
                "item": rows,
                "doc_id": doc_ids.take(columns),
                "score": scores[rows, columns],
            }
        )
        sort_keys = [
            ("item", "ascending"),
            ("score", "descending"),
            ("doc_id", "ascending"),
        ]
        merged = pa.concat_batches([self._best, candidates]).sort_by(sort_keys)
        rows = merged["item"].to_numpy()
        ranks = np.arange(1, len(rows) + 1) - np.searchsorted(rows, rows)
        self._needed[rows[ranks == self._k]] = merged["score"].to_numpy()[
            ranks == self._k
        ]
        self._best = merged.filter(ranks <= self._k)

    def result(self) -> pa.RecordBatch:
        """Return the top-k results as rows of ``item``, ``doc_id`` and ``score``."""
        return self._best.set_column(
            0, "item", pa.array(self._items[self._best["item"].to_numpy()])
        )
