"""Graph algorithms on edge lists. Multiple networks, identified by key columns, are processed together."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    greatest,
    least,
    lit,
    struct,
    when,
)

from tradegrain.operators.grouping import TASK_ROWS, keyed_schema, solve_groups
from tradegrain.scratch import LoopState, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column undirected edge list with the smallest node in its ``component``.

    Self-loops and edges with a null endpoint are ignored. Uses the large-star/small-star algorithm of Kiveris
    et al. (2014), which converges in few iterations even on long chains and never collects a node's neighbours.
    """
    edges = edges.toDF("a", "b").where(col("a") != col("b"))
    edges = edges.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("other")
    )
    loop = LoopState()
    while True:
        neighbours = _with_smallest_neighbour(
            edges.union(edges.select("other", "node"))
        )
        large_star = neighbours.where(col("other") > col("node")).select(
            col("other").alias("node"),
            col("smallest").alias("other"),
            (col("smallest") != col("node")).alias("moved"),
        )
        neighbours = _with_smallest_neighbour(large_star)
        is_smallest = col("other") == col("smallest")
        small_star = neighbours.groupBy(
            when(is_smallest, col("node")).otherwise(col("other")), "smallest"
        ).agg(bool_or(col("moved") | ~is_smallest))
        edges, metrics = loop.advance(
            small_star.toDF("node", "other", "moved"), moved=count_if("moved")
        )
        edges = edges.drop("moved")
        if not metrics["moved"]:
            return edges.union(edges.select("other", "other").distinct()).toDF(
                "node", "component"
            )


def _with_smallest_neighbour(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("node").agg(
        least(F.min("other"), col("node")).alias("smallest")
    )
    return edges.join(smallest, "node")


def find_nearest_origins(
    edges: DataFrame, origins: DataFrame, network: Sequence[str]
) -> DataFrame:
    """Run a breadth-first search from all ``origins`` (column ``node``) along ``edges`` (``source`` to ``target``).

    Returns each reachable ``node`` with its distance in ``hops`` and the smallest ``origin`` at that distance.
    ``edges`` is scanned once per hop and should be cheap to read.
    """
    visited = origins.select(
        *network, "node", lit(0).alias("hops"), col("node").alias("origin")
    )
    loop = LoopState()
    for hops in count(1):
        frontier = visited.where(col("hops") == hops - 1).withColumnRenamed(
            "node", "source"
        )
        candidates = frontier.join(edges, [*network, "source"]).select(
            *network, "target", col("hops") + 1, "origin"
        )
        nearest = (
            visited.union(candidates)
            .groupBy(*network, "node")
            .agg(F.min(struct("hops", "origin")).alias("best"))
        )
        visited, metrics = loop.advance(
            nearest.select(*network, "node", "best.*"), farthest=F.max("hops")
        )
        if metrics["farthest"] != hops:
            break
    return visited


def propagate_scores(
    terms: DataFrame,
    network: Sequence[str],
    steps: int,
    tolerance: float = 0.0,
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Iteratively update each node's ``score`` to a weighted sum of the previous scores, starting from zero.

    Each row of ``terms`` adds ``weight`` times the score of ``source`` to the score of ``node``. A null source
    makes the weight a constant term, and every node must have such a row. Iteration stops after ``steps`` steps,
    or earlier once no score changes by more than ``tolerance``.
    """
    return solve_groups(
        materialize(terms.select(*network, "node", "source", "weight")),
        network,
        partial(_propagate_in_task, steps=steps, tolerance=tolerance),
        partial(_propagate_by_joins, network=network, steps=steps, tolerance=tolerance),
        keyed_schema(terms, [*network, "node"], "score double"),
        task_rows,
    )


def _propagate_in_task(
    terms: pd.DataFrame, steps: int, tolerance: float
) -> pd.DataFrame:
    targets, nodes = pd.factorize(terms["node"])
    sources = nodes.get_indexer(terms["source"])
    weights = terms["weight"].to_numpy()
    # A null source has index -1, which selects the trailing 1.0 and makes its weight a constant term.
    scores = np.append(np.zeros(len(nodes)), 1.0)
    for _ in range(steps):
        new_scores = np.bincount(targets, weights * scores[sources])
        max_delta = np.abs(new_scores - scores[:-1]).max()
        scores[:-1] = new_scores
        if max_delta <= tolerance:
            break
    return pd.DataFrame({"node": nodes, "score": scores[:-1]})


def _propagate_by_joins(
    terms: DataFrame, network: Sequence[str], steps: int, tolerance: float
) -> DataFrame:
    """Propagate only per-step deltas (``gain``), which sum to the same scores and also measure convergence."""
    edges = terms.where(col("source").isNotNull())
    constants = (
        terms.where(col("source").isNull())
        .groupBy(*network, "node")
        .agg(F.sum("weight").alias("score"))
    )
    state = constants.withColumn("gain", col("score"))
    loop = LoopState()
    for _ in range(steps - 1):
        active_nodes = state.where(col("gain") != 0).withColumnRenamed("node", "source")
        delta = col("weight") * col("gain")
        messages = edges.join(active_nodes, [*network, "source"]).select(
            *network, "node", delta, delta
        )
        totals = (
            state.withColumn("gain", lit(0.0))
            .union(messages)
            .groupBy(*network, "node")
            .sum("score", "gain")
        )
        state, metrics = loop.advance(
            totals.toDF(*state.columns), most=F.max(F.abs("gain"))
        )
        if metrics["most"] <= tolerance:
            break
    return state.drop("gain")
