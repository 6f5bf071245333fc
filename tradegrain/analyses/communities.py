"""Community detection on the trade graph using multilevel modularity optimisation.

Each year's graph is coarsened until it fits in a single task. At each level, nodes move in parallel to the neighbouring
group with the highest modularity gain (Louvain; Blondel et al. 2008) over a few rounds of joins, and each connected
group is then contracted to one node. The task greedily merges the pair of groups with the highest modularity gain
(Clauset, Newman and Moore 2004). Finally, coarsened years get a country-level refinement pass to correct assignments
fixed prematurely during coarsening. All groups remain connected after every step.
"""

from __future__ import annotations

from functools import partial
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, stack, struct, when

from tradegrain.functions.hashing import unit_hash
from tradegrain.operators.graphs import connected_components
from tradegrain.operators.grouping import apply_to_groups, keyed_schema
from tradegrain.scratch import LoopState, materialize

# Maximum number of groups merged in one task, which holds their pairwise gain matrix in memory.
MAX_GROUPS_PER_TASK = 1500

# Number of local-move sweeps before group assignments are fixed.
_SWEEPS = 6

# Round gains to this many decimals before comparing, so that summation order cannot affect tie-breaking.
_GAIN_DECIMALS = 14


def detect_trade_communities(
    flows: DataFrame, task_groups: int = MAX_GROUPS_PER_TASK
) -> DataFrame:
    """Return each country's ``community`` (its smallest member ISO code) and community size for each year."""
    if task_groups < 2:
        raise ValueError("a task must hold at least two groups")
    both_directions = stack(
        lit(2), "exporter_iso", "importer_iso", "importer_iso", "exporter_iso"
    )
    edges = materialize(
        _sum_edge_weights(
            flows.select("year", both_directions, "trade_value").toDF(
                "year", "group", "other", "weight"
            )
        )
    )
    totals = edges.groupBy("year").agg(F.sum("weight").alias("total"))
    edges = coarse_edges = (
        edges.join(totals, "year")
        .withColumn("weight", col("weight") / col("total"))
        .drop("total")
    )
    members = edges.select("year", col("group").alias("iso"), "group").distinct()

    gain_state, edge_state, move_state, member_state = (LoopState() for _ in range(4))
    coarsened_years = []
    for level in count():
        merge_gains, _ = gain_state.advance(_compute_merge_gains(coarse_edges))
        # Gains are additive, so a group with no positive gain now cannot have one after later merges.
        candidates = (
            merge_gains.where(F.round("gain", _GAIN_DECIMALS) > 0)
            .select("year", "group")
            .distinct()
        )
        oversized_years = [
            year
            for year, num_groups in candidates.groupBy("year").count().collect()
            if num_groups > task_groups
        ]
        if not oversized_years:
            break
        coarsened_years = coarsened_years or oversized_years
        edges_to_coarsen = coarse_edges.where(col("year").isin(oversized_years))
        moves = move_state.advance_by(partial(_regroup, edges_to_coarsen, None, level))
        members, _ = member_state.advance(_relabel(members, "group", moves))
        coarse_edges, _ = edge_state.advance(
            _sum_edge_weights(
                _relabel(_relabel(coarse_edges, "group", moves), "other", moves)
            )
        )

    for endpoint in ("group", "other"):
        merge_gains = merge_gains.join(
            candidates.toDF("year", endpoint), ["year", endpoint], "left_semi"
        )
    schema = keyed_schema(edges, ["year"], "mover string, host string")
    merges = apply_to_groups(merge_gains, ["year"], _merge_greedily, schema)
    members, _ = member_state.advance(_relabel(members, "group", merges))
    if coarsened_years:
        was_coarsened = col("year").isin(coarsened_years)
        moves = move_state.advance_by(
            partial(_regroup, edges.where(was_coarsened), members, level)
        )
        members = members.where(~was_coarsened).union(moves)
    sizes = members.groupBy("year", "group").agg(F.count("*").alias("community_size"))
    members_with_size = members.join(sizes, ["year", "group"])
    return members_with_size.select(
        "year", "iso", col("group").alias("community"), "community_size"
    )


def _sum_edge_weights(ties: DataFrame) -> DataFrame:
    return ties.groupBy("year", "group", "other").agg(F.sum("weight").alias("weight"))


def _compute_group_volumes(ties: DataFrame) -> DataFrame:
    return ties.groupBy("year", "group").agg(F.sum("weight").alias("volume"))


def _relabel(rows: DataFrame, column: str, moves: DataFrame) -> DataFrame:
    joined = rows.join(moves.toDF("year", column, "host"), ["year", column], "left")
    return joined.withColumn(column, coalesce("host", column)).select(*rows.columns)


def _compute_merge_gains(ties: DataFrame) -> DataFrame:
    """Return each edge between two distinct groups with the modularity ``gain`` of merging them."""
    volumes = _compute_group_volumes(ties)
    return (
        ties.where(col("group") != col("other"))
        .join(volumes, ["year", "group"])
        .join(volumes.toDF("year", "other", "other_volume"), ["year", "other"])
        .withColumn("gain", col("weight") - col("volume") * col("other_volume"))
    )


def _regroup(ties: DataFrame, start: DataFrame | None, seed: int) -> DataFrame:
    """Run local-move sweeps, starting from singleton groups or the assignments in ``start``.

    Returns each node with the smallest node ID of its connected component within its group.
    """
    nodes = _compute_group_volumes(ties).withColumn("label", col("group"))
    node_state = LoopState()
    proposal_state = LoopState()
    nodes, _ = node_state.advance(
        nodes if start is None else _relabel(nodes, "label", start)
    )
    ties = materialize(ties.where(col("group") != col("other")))
    for sweep in range(seed * _SWEEPS, (seed + 1) * _SWEEPS):
        nodes, _ = node_state.advance(
            _accept_moves(
                proposal_state.advance(_propose_moves(ties, nodes, sweep))[0], sweep
            )
        )

    labels = nodes.drop("volume")
    node_key = struct("year", "group")
    internal_edges = ties.join(labels, ["year", "group"]).join(
        labels.toDF("year", "other", "label"), ["year", "other", "label"]
    )
    components = connected_components(
        internal_edges.select(node_key, struct("year", col("other").alias("group")))
    )
    assignments = labels.join(components, node_key == col("node"), "left")
    return assignments.select(
        "year", "group", coalesce("component.group", "group").alias("host")
    )


def _propose_moves(ties: DataFrame, nodes: DataFrame, sweep: int) -> DataFrame:
    """Return each node with its proposed target group, if any, and the modularity gain over its current group.

    Only about half of the nodes are sampled per sweep, to prevent neighbours from repeatedly swapping groups.
    """
    group_edges = ties.join(
        nodes.select("year", col("group").alias("other"), "label"), ["year", "other"]
    )
    group_edges = group_edges.select("year", "group", "label", "weight").union(
        nodes.select("year", "group", "label", lit(0))
    )
    volumes = nodes.groupBy("year", col("label").alias("other")).agg(
        F.sum("volume").alias("size")
    )
    is_current_group = col("other") == col("label")
    volume_without_node = when(is_current_group, col("size") - col("volume")).otherwise(
        col("size")
    )
    gain = F.round(col("weight") - col("volume") * volume_without_node, _GAIN_DECIMALS)
    candidates = (
        _sum_edge_weights(group_edges.toDF(*ties.columns))
        .join(nodes, ["year", "group"])
        .join(volumes, ["year", "other"])
    )
    best_move = F.max(struct(gain.alias("gain"), "other"))
    net_gain = best_move["gain"] - F.max(when(is_current_group, gain))
    target_group = when(
        (net_gain > 0) & (unit_hash(lit(sweep), "group") < 0.5), best_move["other"]
    )
    return candidates.groupBy(*nodes.columns).agg(
        target_group.alias("wish"), net_gain.alias("surplus")
    )


def _accept_moves(proposals: DataFrame, sweep: int) -> DataFrame:
    """Apply the moves whose gain stays positive after accounting for concurrent moves to the same group.

    Each node assumes that a pseudorandom fraction of the other incoming volume moves first. Without this penalty, a
    hub would absorb every node.
    """
    incoming_volumes = (
        proposals.dropna(subset="wish")
        .groupBy("year", "wish")
        .agg(F.sum("volume").alias("queue"))
    )
    preceding_volume = (col("queue") - col("volume")) * unit_hash(
        lit(sweep), "group", "wish"
    )
    label = when(
        col("surplus") > col("volume") * preceding_volume, col("wish")
    ).otherwise(col("label"))
    updated_nodes = proposals.join(incoming_volumes, ["year", "wish"]).select(
        "year", "group", "volume", label.alias("label")
    )
    return updated_nodes.union(
        proposals.where(isnull("wish")).select(*updated_nodes.columns)
    )


def _merge_greedily(offers: pd.DataFrame) -> pd.DataFrame:
    """Merge the highest-gain pair of groups until no merge improves modularity, breaking ties by ISO code."""
    volumes = offers.groupby("group")["volume"].max()
    groups = volumes.index
    labels = np.arange(len(volumes))
    gains = -np.outer(volumes, volumes)
    gains[
        groups.get_indexer(offers["group"]), groups.get_indexer(offers["other"])
    ] += offers["weight"].to_numpy()
    gains = (gains + gains.T) / 2
    np.fill_diagonal(gains, -np.inf)
    best_gains = gains.max(axis=1, initial=0)
    while best_gains.round(_GAIN_DECIMALS).max(initial=0) > 0:
        target = best_gains.round(_GAIN_DECIMALS).argmax()
        source = gains[target].round(_GAIN_DECIMALS).argmax()
        is_stale = (best_gains > 0) & (
            (gains[target] == best_gains) | (gains[source] == best_gains)
        )
        is_stale[[target, source]] = True
        gains[target] = gains[:, target] = gains[target] + gains[source]
        gains[source] = gains[:, source] = -np.inf
        best_gains = np.maximum(best_gains, gains[target])
        best_gains[is_stale] = gains[is_stale].max(axis=1, initial=0)
        labels[labels == source] = target
    return pd.DataFrame({"mover": groups, "host": groups[labels]})
