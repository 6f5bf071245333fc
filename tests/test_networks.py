"""Tests comparing graph algorithms with brute-force reference implementations."""

from __future__ import annotations

import random
from itertools import combinations, pairwise

import numpy as np
import pandas as pd

from tests.rows import FLOWS_SCHEMA, SHIPMENTS_SCHEMA, make_iso_df, table
from tests.support import (
    assert_same_rows,
    collect_as_pandas,
    run_reference_sql_as_pandas,
)
from tradegrain.analyses import communities, networks
from tradegrain.operators import graphs, hierarchy
from tradegrain.plans import markets
from tradegrain.sources.literals import literal_table


def shortest_distances(source, edges):
    distances, frontier = {source: 0}, {source}
    while frontier:
        distance = max(distances.values()) + 1
        frontier = {b for a, b in edges if a in frontier and b not in distances}
        distances |= dict.fromkeys(frontier, distance)
    return distances


def test_connected_components_on_long_chains_stars_and_random_edges(spark):
    rng = random.Random(3)
    edges = [
        *pairwise(rng.sample(range(100), 100)),
        *[(150, leaf) for leaf in range(100, 150)],
    ]
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)]
    undirected_edges = [edge for a, b in edges if a != b for edge in ((a, b), (b, a))]
    expected = [
        (node, min(shortest_distances(node, undirected_edges)))
        for node in dict(undirected_edges)
    ]
    actual_df = graphs.connected_components(
        literal_table(spark, [*edges, (999, 999), (998, None)], "a int, b int")
    )
    assert_same_rows(actual_df, expected)


def test_ancestors_with_deep_chains_cycles_and_multiple_parents(spark):
    edges = [
        *pairwise(map(str, range(12))),
        ("3", "9"),
        ("11", "7"),
        ("x", "x"),
        ("x", "missing"),
        ("x", "0"),
    ]
    rows = [
        {"classification": "H0", "code": code, "parent_code": parent}
        for code, parent in [*edges, ("y", None)]
    ]
    expected = [
        ("H0", code, ancestor, distance, ancestor != "missing")
        for code in dict(edges)
        for ancestor, distance in shortest_distances(code, edges).items()
        if distance
    ]
    assert_same_rows(
        hierarchy.ancestors(table(spark, "hs_classification", rows * 2)), expected
    )


def test_centrality_solves_the_pagerank_equations(spark, awkward_dir):
    flows_pdf = run_reference_sql_as_pandas(awkward_dir, "reconciled_flows")
    expected = []
    for (year, chapter), network_pdf in flows_pdf.groupby(
        ["year", flows_pdf["cmd_code"].str[:2]]
    ):
        nodes = sorted({*network_pdf["exporter_iso"], *network_pdf["importer_iso"]})
        adjacency = network_pdf.pivot_table(
            "trade_value", "importer_iso", "exporter_iso", "sum"
        )
        adjacency = adjacency.reindex(index=nodes, columns=nodes).fillna(0)
        transition_matrix = (
            adjacency.div(adjacency.sum(axis=1), axis=0)
            .fillna(1 / len(nodes))
            .to_numpy()
        )
        scores = np.linalg.solve(
            np.eye(len(nodes)) - 0.85 * transition_matrix.T,
            np.full(len(nodes), 0.15 / len(nodes)),
        )
        expected += [
            (int(year), chapter, node, score)
            for node, score in zip(nodes, scores.tolist())
        ]
    assert_same_rows(markets.supplier_centrality(spark, awkward_dir), expected)


def test_distributed_risky_shares_match_single_task_result(spark):
    rng = random.Random(4)
    edges = [
        (year, *rng.sample("ABCDEFG", 2))
        for year, size in ((2000, 25), (2001, 2))
        for _ in range(size)
    ]
    shipments_df = literal_table(
        spark,
        [(year, "logs", *pair, rng.uniform(1, 9)) for year, *pair in edges],
        SHIPMENTS_SCHEMA,
    )
    production_rows = [
        ("A", "logs", 2000, 5.0),
        ("B", "logs", 2000, 20.0),
        ("Z", "logs", 2000, 0.0),
    ]
    production_df = literal_table(
        spark,
        production_rows,
        "iso string, item_code string, year int, production_kg double",
    )
    inputs = production_df, shipments_df, make_iso_df(spark, "A", "Z")
    single_task_rows = networks.trace_risky_content(*inputs, steps=4).collect()
    assert any(0 < row.risky_share < 1 for row in single_task_rows)
    assert_same_rows(
        networks.trace_risky_content(*inputs, steps=4, task_rows=10), single_task_rows
    )


class Network:
    """Undirected trade graph for one year, with modularity computed directly from its definition."""

    def __init__(self, flows_pdf: pd.DataFrame):
        self.nodes = sorted({*flows_pdf["exporter_iso"], *flows_pdf["importer_iso"]})
        adjacency = flows_pdf.pivot_table(
            "trade_value", "exporter_iso", "importer_iso", "sum"
        )
        adjacency = (
            adjacency.reindex(index=self.nodes, columns=self.nodes).fillna(0).to_numpy()
        )
        self.shares = (adjacency + adjacency.T) / (2 * adjacency.sum())
        self.excess = self.shares - np.outer(
            self.shares.sum(axis=0), self.shares.sum(axis=0)
        )

    def modularity(self, labels: np.ndarray) -> float:
        return self.excess[labels[:, None] == labels].sum()

    def greedy_modularity(self) -> float:
        labels = np.arange(len(self.nodes))
        while True:
            membership = np.eye(len(labels))[labels]
            gains = np.triu(membership.T @ self.excess @ membership, 1)
            if gains.max() <= 0:
                return self.modularity(labels)
            target_label, source_label = np.unravel_index(gains.argmax(), gains.shape)
            labels[labels == source_label] = target_label

    def check(self, actual_pdf: pd.DataFrame) -> None:
        assert sorted(actual_pdf["iso"]) == self.nodes
        labels = actual_pdf.sort_values("iso")["community"].to_numpy()
        assert self.modularity(labels) >= self.greedy_modularity() - 0.02
        intra_community_edges = np.argwhere(
            (self.shares > 0) & (labels[:, None] == labels)
        ).tolist()
        for community, group in actual_pdf.groupby("community"):
            assert community == group["iso"].min() and set(group["community_size"]) == {
                len(group)
            }
            assert len(
                shortest_distances(self.nodes.index(community), intra_community_edges)
            ) == len(group)


def test_coarsened_graph_yields_deterministic_communities_with_comparable_modularity(
    spark,
):
    rng = random.Random(5)
    rows = [
        (
            year,
            f"C{a:02}",
            f"C{b:02}",
            "440310",
            rng.lognormvariate(0, 2) if year == 2000 else 1.0,
        )
        for year, num_countries in ((2000, 45), (2001, 27))
        for a, b in combinations(range(num_countries), 2)
        if rng.random() < (0.5 if a // 9 == b // 9 else 0.02)
    ]
    flows_df = literal_table(spark, rows, FLOWS_SCHEMA)
    actual_df = communities.detect_trade_communities(flows_df, task_groups=25)
    assert_same_rows(
        actual_df,
        communities.detect_trade_communities(flows_df.repartition(3), task_groups=25),
    )
    for year_filter in ("year = 2000", "year = 2001"):
        Network(collect_as_pandas(flows_df.where(year_filter))).check(
            collect_as_pandas(actual_df.where(year_filter))
        )


def test_community_detection_converges_quickly_on_large_power_law_graph(
    spark, monkeypatch
):
    rng = np.random.default_rng(7)
    original_regroup = communities._regroup
    calls = []
    monkeypatch.setattr(
        communities,
        "_regroup",
        lambda *args: calls.append(1) or original_regroup(*args),
    )
    edges = zip(np.repeat(range(10_000), 4), rng.zipf(1.3, 40_000) % 10_000)
    rows = [
        (2000, f"C{a:04}", f"C{b:04}", "440310", rng.lognormal(0, 2))
        for a, b in edges
        if a != b
    ]
    actual_pdf = collect_as_pandas(
        communities.detect_trade_communities(literal_table(spark, rows, FLOWS_SCHEMA))
    )
    assert (
        len(actual_pdf) == 10_000
        and actual_pdf["community"].nunique() < 1000
        and len(calls) <= 4
    )


def test_detects_communities_when_country_count_exceeds_task_limit(spark):
    rng = random.Random(6)
    edges = [(a, b) for a in range(1600) for b in range(a + 1, a // 40 * 40 + 40)]
    rows = [
        (2000, f"C{a:04}", f"C{b:04}", "440310", rng.lognormvariate(0, 1))
        for a, b in edges
    ]
    rows += [
        (2000, f"C{a:04}", f"C{(a + 40) % 1600:04}", "440310", 0.1)
        for a in range(0, 1600, 7)
    ]
    actual_df = communities.detect_trade_communities(
        literal_table(spark, rows, FLOWS_SCHEMA)
    )
    assert_same_rows(
        actual_df, [(2000, f"C{a:04}", f"C{a // 40 * 40:04}", 40) for a in range(1600)]
    )
