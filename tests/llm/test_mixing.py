"""Test source mixing against reference targets computed by iterative redistribution, and verify stream ordering."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import product

import pytest
from pyspark.sql.functions import lit, xxhash64

from tests.llm.texts import documents, with_conflicting_columns
from tests.support import assert_same_rows, collect_as_pandas, get_physical_plan
from tradegrain.llm import jobs
from tradegrain.llm.mixing import mix_sources


def reference_targets(sizes, weights):
    capped = {}
    while True:
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[s] for s in sizes if s not in capped
        )
        newly_capped = {
            s: 3.0 * size
            for s, size in sizes.items()
            if s not in capped and scale * weights[s] > 3 * size
        }
        if not newly_capped:
            return {
                source: capped.get(source, scale * weights[source]) for source in sizes
            }
        capped |= newly_capped


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    sources = ["B"] * 8 + ["a"] * 900 + ["b"] * 100 + ["é"] * 150 + [None] * 200
    rows = [
        (n, "word " * rng.randint(1, 40), source) for n, source in enumerate(sources)
    ]
    return documents(spark, rows, "source string")


@pytest.fixture(scope="module")
def mixture(docs):
    return mix_sources(docs, (5, 2, 1), slice_rows=300)


def test_each_source_is_within_tolerance_of_target(mixture):
    report = collect_as_pandas(mixture.report()).fillna({"source": "none"})
    sources = report.groupby("source").agg(
        size=("size", "sum"), target=("target", "max"), taken=("taken", "sum")
    )
    expected = reference_targets(
        sources["size"].to_dict(), {"B": 5, "a": 2, "b": 1, "é": 5, "none": 2}
    )
    assert sources["target"].to_dict() == pytest.approx(expected)
    assert (sources["taken"] - sources["target"]).abs().max() <= 40
    assert 0 <= report["size"].sum() - report["taken"].sum() < 40
    assert (
        report["copies"].max() == 3
        and (report.groupby("source")["copies"].nunique() <= 2).all()
    )


def test_stream_is_ordered_by_finish_time_and_every_prefix_is_balanced(mixture):
    stream = sorted(mixture.stream.collect(), key=lambda row: row.position)
    running_totals = Counter()
    weights = dict(mixture.targets.select("source", "weight").collect())
    assert [row.position for row in stream] == list(range(1, len(stream) + 1))
    for row in stream:
        running_totals[row.source] += row.size
        assert row.finish == pytest.approx(
            running_totals[row.source] / weights[row.source]
        )
        assert abs(running_totals["a"] - running_totals[None]) <= 40


def test_sampling_matches_reference_weighted_fair_queue(mixture):
    rows = mixture.sizes.orderBy(xxhash64(lit(0), "row")).collect()
    queue = []
    running_totals = Counter()
    for _, (i, row) in product(range(3), enumerate(rows)):
        running_totals[row.source] += row.size
        queue.append(
            (
                running_totals[row.source]
                / {"B": 5, "a": 2, "b": 1, "é": 5, None: 2}[row.source],
                i,
            )
        )
    remaining_budget = sum(row.size for row in rows)
    sampled_words = Counter()
    for _, i in sorted(queue):
        remaining_budget -= rows[i].size
        sampled_words[rows[i].doc_id] += rows[i].size * (remaining_budget >= 0)
    assert_same_rows(mixture.report().select("doc_id", "taken"), sampled_words.items())


def test_stream_is_independent_of_partitioning_and_slice_size(docs, mixture):
    assert_same_rows(mix_sources(docs.repartition(5), (5, 2, 1)).stream, mixture.stream)


def test_plan_has_no_python_udfs_or_cross_joins(docs, mixture):
    for result in (mixture.report(), mixture.documents(docs)):
        assert not re.search(
            "Python|Pandas|InArrow|Cartesian|NestedLoop", get_physical_plan(result)
        )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (1, None, "a"),
        (2, " \t", "a"),
        (None, "x y\vz", "a"),
        *[(4, "one two", "a")] * 2,
        (5, "", "blank"),
    ]
    rows += [(6, "w " * 200_000, "unwanted"), (7, "no source", None)]
    docs = with_conflicting_columns(documents(spark, rows, "source string"))
    mixture = mix_sources(docs, {"a": 1, "blank": 1, None: 2})
    expected = [
        (1, 0, 0),
        (2, 0, 0),
        (None, 2, 6),
        (4, 2, 6),
        (4, 2, 6),
        (5, 0, 0),
        (6, 200_000, 0),
        (7, 2, 6),
    ]
    assert_same_rows(mixture.report().select("doc_id", "size", "taken"), expected)
    mixed = mixture.documents(docs).collect()
    assert Counter(row.doc_id for row in mixed) == {None: 3, 4: 6, 7: 3} and set(
        mixed
    ) <= set(docs.collect())
    assert [row.source for row in mixed] == [
        row.source for row in mixture.stream.orderBy("position").collect()
    ]


def test_reports_every_occurrence_of_heavily_duplicated_row(spark):
    rows = [(n, "one two three", "ab"[n % 2]) for n in range(600)] + [
        (600, "again and again", "c")
    ] * 300
    docs = documents(spark, rows, "source string")
    report = mix_sources(docs, {"a": 1, "b": 1, "c": 2}, slice_rows=200).report()
    copies = Counter(row.copies for row in report.collect() if row.doc_id == 600)
    assert copies == {1: 150, 2: 150}
    assert_same_rows(
        mix_sources(docs.repartition(5), {"a": 1, "b": 1, "c": 2}).report(), report
    )


def test_empty_input_returns_empty_mixture(spark):
    assert (
        mix_sources(documents(spark, [], "source string"), (5, 2, 1)).report().collect()
        == []
    )


def test_report_covers_entire_corpus(spark, medium_dir):
    report = collect_as_pandas(jobs.source_mixture(spark, medium_dir))
    sources = report.groupby("source").agg(
        target=("target", "max"), taken=("taken", "sum")
    )
    assert (
        report["doc_id"].is_unique
        and len(report) == 1000
        and (report["taken"] <= 3 * report["size"]).all()
    )
    assert (sources["taken"] - sources["target"]).abs().max() <= report["size"].max()
