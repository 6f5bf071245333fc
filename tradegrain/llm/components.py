"""Connected components of an edge list of integer ids, computed by partition-local contraction.

Each task finds the components of its own edges and assigns a root to each. A node seen by several tasks connects
their roots, and those root pairs are the next round's edges. Near-duplicate graphs are dense and shallow, so they
converge in two or three rounds of one shuffle each; random roots make a chain shrink by a third or more per round.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, explode, size, sort_array

from tradegrain.llm.batches import ROW_BYTES, iter_chunks
from tradegrain.llm.words import mix64
from tradegrain.scratch import materialize_with_metrics

# Maximum number of edges that a task contracts at a time.
MAX_LINKS_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, task_links: int = MAX_LINKS_PER_TASK, depth: int = 0
) -> DataFrame:
    """Return every ``node`` of a two-column edge list with the ``root`` that identifies its component."""
    # Sort so that a retried task produces the same chunks and assigns the same roots.
    sorted_edges = edges.toDF("a", "b").sortWithinPartitions("a", "b")
    local_roots = sorted_edges.mapInArrow(
        partial(_contract_edges, task_links, depth), "node long, root long"
    )
    roots_by_node = local_roots.groupBy("node").agg(
        sort_array(collect_set("root")).alias("roots")
    )
    roots_by_node, metrics = materialize_with_metrics(
        roots_by_node, ties=F.sum(size("roots") - 1)
    )
    components = roots_by_node.select("node", col("roots")[0].alias("root"))
    if not metrics["ties"]:
        return components
    root_edges = roots_by_node.select(
        col("roots")[0].alias("a"), explode("roots").alias("b")
    ).filter("a != b")
    merged = connected_components(
        root_edges.repartition(math.ceil(metrics["ties"] / task_links)),
        task_links,
        depth + 1,
    )
    resolved = components.join(merged.toDF("root", "top"), "root", "left")
    return resolved.select("node", coalesce("top", "root").alias("root"))


def _contract_edges(
    task_links: int, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, size=task_links * ROW_BYTES):
        nodes = np.concatenate([chunk["a"].to_numpy(), chunk["b"].to_numpy()])
        _, first_idx, inverse = np.unique(
            mix64((nodes + seed).view(np.uint64)),
            return_index=True,
            return_inverse=True,
        )
        parents = np.arange(len(first_idx))
        edges = inverse.reshape(2, -1)
        while edges.size:
            np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
            while (parents != parents[parents]).any():
                parents = parents[parents]
            edges = parents[edges[:, parents[edges[0]] != parents[edges[1]]]]
        yield pa.record_batch(
            {"node": nodes[first_idx], "root": nodes[first_idx[parents]]}
        )
