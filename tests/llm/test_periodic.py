"""Tests for periodic run detection against a brute-force scan of every period."""

from __future__ import annotations

import hashlib
import random
import re
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.texts import documents, with_conflicting_columns, words
from tests.support import assert_same_rows, get_physical_plan
from tradegrain.llm import jobs
from tradegrain.llm.periodic import find_periodic_runs, build_suffix_array


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_runs(text, min_words=24, min_repeats=3):
    """Return all runs as (start, length, period) tuples, along with the collapsed text."""
    tokens, periods = split(text), {}
    for period in range(1, len(tokens) // min_repeats + 1):
        for match in re.finditer(
            b"\x01+", bytes(a == b for a, b in zip(tokens, tokens[period:]))
        ):
            if len(match[0]) + period >= max(min_words, min_repeats * period):
                periods.setdefault((match.start(), len(match[0]) + period), period)
    runs = sorted(
        ((*span, period) for span, period in periods.items()), key=lambda run: run[::2]
    )
    dropped = {
        index
        for start, length, period in runs
        for index in range(start + period, start + length)
    }
    return runs, " ".join(
        word for index, word in enumerate(tokens) if index not in dropped
    )


def brute_force_report(doc_id, text):
    runs, collapsed = brute_force_runs(text)
    start, length, period = max(
        runs, key=lambda run: Fraction(*run[1:]), default=[None] * 3
    )
    serialized_runs = "".join("{},{},{}\n".format(*run) for run in runs)
    digests = [
        hashlib.sha256(part.encode()).hexdigest()
        for part in (serialized_runs, collapsed)
    ]
    return (
        doc_id,
        len(runs),
        start,
        length,
        period,
        period and 1000 * length // period,
        *digests,
    )


def collect_runs(spark, texts, *settings):
    rows = (
        documents(spark, enumerate(texts))
        .select("doc_id", find_periodic_runs("text", *settings))
        .collect()
    )
    return [
        (list(map(tuple, runs)), collapsed) for _, (runs, collapsed) in sorted(rows)
    ]


def make_nested_repeats(rng, depth):
    if not depth:
        return rng.choices("abc", k=rng.randint(1, 3))
    unit = [
        word
        for _ in range(rng.randint(1, 2))
        for word in make_nested_repeats(rng, depth - 1)
    ]
    return (unit * 6)[: rng.randint(len(unit), 6 * len(unit))]


@given(st.lists(st.integers(0, 2), max_size=40))
def test_suffix_array(symbols):
    symbols = [*symbols, -1]
    suffix_array, lcp = build_suffix_array(np.array(symbols))
    suffixes = [symbols[start:] for start in suffix_array]
    assert suffixes == sorted(symbols[start:] for start in range(len(symbols)))
    assert list(lcp) == [
        [x == y for x, y in zip(a, b)].index(False)
        for a, b in zip(suffixes, suffixes[1:])
    ]


@pytest.mark.parametrize("settings", [(24, 3), (2, 2), (7, 4)])
def test_nested_and_overlapping_runs(spark, settings):
    rng, fibonacci = random.Random(1), ["a", "ab"]
    while len(fibonacci[-1]) < 900:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    texts = [
        " ".join(letters)
        for letters in (
            fibonacci[-1],
            *(make_nested_repeats(rng, 3) for _ in range(200)),
        )
    ]
    expected = [brute_force_runs(text, *settings) for text in texts]
    assert sum(len(runs) for runs, _ in expected) > 200
    assert collect_runs(spark, texts, *settings) == expected


def test_runs_require_minimum_length_and_repeat_count(spark):
    texts = [
        "x " * 23,
        "x " * 24,
        " ".join((words(1, 9) * 3)[:-1]),
        " ".join(words(1, 9) * 3),
        "x X " * 11 + "x",
    ]
    assert [runs for runs, _ in collect_runs(spark, texts)] == [
        [],
        [(0, 24, 1)],
        [],
        [(0, 27, 9)],
        [],
    ]


def test_finds_runs_in_very_long_text(spark):
    unit = [f"w{i}" for i in range(100_000)]
    ((runs, collapsed),) = collect_runs(
        spark, [" ".join(["first", *unit * 3, *["ha"] * 200_000])]
    )
    assert runs == [
        (1, 300_000, 100_000),
        (300_001, 200_000, 1),
    ] and collapsed == " ".join(["first", *unit, "ha"])


def test_report_handles_edge_case_rows_without_shuffle(spark):
    tied = "a b " * 12 + "c d " * 12
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (None, tied),
        (4, tied),
        (4, tied),
        (5, "é\x0bé\x0cé\r\n" * 9),
    ]
    rows += [(6, "no\xa0break\x1c\x85" * 40), (7, "x " * 12), (8, "x " * 12)]
    docs = with_conflicting_columns(documents(spark, rows))
    assert_same_rows(
        jobs.periodic_run_report(docs.coalesce(1)),
        [brute_force_report(*row) for row in rows],
    )
    assert jobs.periodic_run_report(docs.limit(0)).isEmpty()
    plan = get_physical_plan(jobs.periodic_run_report(docs))
    assert "Exchange" not in plan and plan.count("over_chunks") == 1


def test_report_selects_run_with_highest_exact_exponent(spark):
    first, second = (
        [f"{prefix}{i}" for i in range(size)]
        for prefix, size in (("a", 1201), ("b", 1200))
    )
    text = " ".join([*first * 3, first[0], *second * 3, second[0]])
    report = jobs.periodic_run_report(documents(spark, [(1, text)])).first()
    assert (report.n_runs, report.period, report.exponent_milli) == (2, 1200, 3000)
