"""A KD-tree for batched maximum inner product search over one shard of integer vectors."""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from itertools import count

import numpy as np

NO_SCORE = np.iinfo(np.int64).min


@dataclass(frozen=True)
class Node:
    """The minimum bounding box of the vectors at ``rows``, with two children unless it is a leaf."""

    rows: np.ndarray
    low: np.ndarray
    high: np.ndarray
    children: tuple[Node, ...]


def build(vectors: np.ndarray, leaf_size: int, rows: np.ndarray | None = None) -> Node:
    """Build a tree by splitting at the median of the widest dimension until leaves have at most ``leaf_size`` rows."""
    rows = np.arange(len(vectors)) if rows is None else rows
    points = vectors[rows]
    low, high = points.min(axis=0), points.max(axis=0)
    if len(rows) <= leaf_size:
        return Node(rows, low, high, ())
    mid = len(rows) // 2
    halves = np.split(
        rows[np.argpartition(points[:, np.argmax(high - low)], mid)], [mid]
    )
    return Node(
        rows,
        low,
        high,
        tuple(build(vectors, leaf_size, child_rows) for child_rows in halves),
    )


def search(
    root: Node,
    vectors: np.ndarray,
    ids: np.ndarray,
    queries: np.ndarray,
    query_ids: np.ndarray | None,
    floors: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top ``k`` scores and IDs, breaking ties by smaller ID and padding with ``NO_SCORE``.

    The best corner of a node's bounding box is an upper bound on a query's score. Nodes are visited best-first, and
    pruned for queries whose current k-th score exceeds the bound. ``floors`` holds k-th scores found elsewhere; lower
    scores are not returned. Self-matches are excluded when ``query_ids`` is given.
    """
    best = np.full((len(queries), k), NO_SCORE)
    best_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
    thresholds = floors.copy()
    queries_by_sign = np.hstack([queries.clip(max=0), queries.clip(min=0)])
    heap, tiebreaker = [], count()

    def push(nodes: tuple[Node, ...], active: np.ndarray) -> None:
        corners = np.array([np.concatenate([node.low, node.high]) for node in nodes])
        for node, bounds in zip(
            nodes, (corners @ queries_by_sign[active].T).astype(np.int64)
        ):
            heapq.heappush(
                heap, (-bounds.max(), next(tiebreaker), node, active, bounds)
            )

    push((root,), np.arange(len(queries)))
    while heap:
        _, _, node, active, bounds = heapq.heappop(heap)
        active = active[bounds >= thresholds[active]]
        if not len(active):
            continue
        if node.children:
            push(node.children, active)
            continue
        scores = (queries[active] @ vectors[node.rows].T).astype(np.int64)
        leaf_ids = ids[node.rows]
        query, row = np.nonzero(scores >= thresholds[active, None])
        query, score, candidate_ids = active[query], scores[query, row], leaf_ids[row]
        qualifies = (score > best[query, -1]) | (candidate_ids < best_ids[query, -1])
        if query_ids is not None:
            qualifies &= candidate_ids != query_ids[query]
        _merge(
            best, best_ids, query[qualifies], score[qualifies], candidate_ids[qualifies]
        )
        thresholds[active] = np.maximum(thresholds[active], best[active, -1])
    return best, best_ids


def _merge(
    best: np.ndarray,
    best_ids: np.ndarray,
    query: np.ndarray,
    score: np.ndarray,
    found: np.ndarray,
) -> None:
    """Merge new matches into each query's top-k results in place."""
    updated_queries = np.unique(query)
    k = best.shape[1]
    query = np.append(np.repeat(updated_queries, k), query)
    score = np.append(best[updated_queries], score)
    found = np.append(best_ids[updated_queries], found)
    order = np.lexsort([found, ~score, query])
    top_k_indices = order[
        np.searchsorted(query[order], updated_queries)[:, None] + np.arange(k)
    ]
    best[updated_queries], best_ids[updated_queries] = (
        score[top_k_indices],
        found[top_k_indices],
    )
