"""Tests comparing generic operators with plain Python, using low thresholds to exercise the large-data code paths."""

from __future__ import annotations

import math
import random
from itertools import groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import desc

from tests.support import assert_same_rows, get_physical_plan
from tradegrain.functions.names import make_names_unique, snake_case
from tradegrain.operators import columns, joins
from tradegrain.operators.grouping import max_row_per_key
from tradegrain.operators.ordering import SLICE, SlicedWindow, with_row_number
from tradegrain.operators.quantiles import (
    column_quantiles,
    exact_quantiles,
    quantile_hint,
)
from tradegrain.sources.literals import literal_table


def nan_highest(value):
    return (1, 0.0) if math.isnan(value) else (0, value)


@pytest.mark.parametrize("sortable", [1_000_000, 3])
def test_exact_quantiles_match_python_sort(spark, sortable):
    rng = random.Random(1)
    groups = {
        "wide": [rng.lognormvariate(0, 8) * rng.choice([1, -1]) for _ in range(500)],
        "narrow": [1000 + rng.random() * 1e-9 for _ in range(500)] + [1001.0],
        "tied": [5.0] * 300 + [4.0, 6.0],
        "odd": [math.nan] * 6
        + [math.inf] * 5
        + [-math.inf, 0.0, -0.0, 5e-324, 1.7e308, None],
        "single": [3.0],
        "empty": [None],
    }
    quantiles = [0.0, 0.05, 0.5, 0.75, 1.0]
    expected = []
    for name, values in groups.items():
        sorted_values = sorted(
            (value for value in values if value is not None), key=nan_highest
        )
        for quantile in quantiles if sorted_values else []:
            quantile_value = sorted_values[
                math.floor((len(sorted_values) - 1) * quantile + 0.5)
            ]
            cumulative_count = sum(
                nan_highest(value) <= nan_highest(quantile_value)
                for value in sorted_values
            )
            expected.append(
                (name, quantile, quantile_value, len(sorted_values), cumulative_count)
            )
    rows = [(name, value) for name, values in groups.items() for value in values]
    values = literal_table(spark, rows, "name string, value double").repartition(5)
    assert_same_rows(
        exact_quantiles(values, ["name"], quantiles, sortable), expected, tolerance=0
    )


@pytest.mark.parametrize("quantile", [0.05, 0.9])
def test_hinted_quantiles_are_exact_even_if_the_hint_is_wrong(spark, quantile):
    exprs = [
        "double(id * 7919 % 20011) AS spread",
        "if(id % 5 = 0, double('NaN'), double(id % 3)) AS odd",
    ]
    df = spark.range(20_000).selectExpr(*exprs, "double(NULL) AS empty")
    hints = (
        df.agg(*[quantile_hint(name, quantile).alias(name) for name in df.columns])
        .first()
        .asDict()
    )
    index, (spread_values, odd_values, _) = math.floor(19_999 * quantile + 0.5), zip(
        *df.collect()
    )
    expected = {
        "spread": sorted(spread_values)[index],
        "odd": sorted(odd_values, key=nan_highest)[index],
        "empty": None,
    }
    for candidate_hints in (hints, hints | {"spread": [20_000.0, 3.0, 4.0]}):
        assert_same_rows(
            column_quantiles(df, candidate_hints, quantile).items(),
            expected.items(),
            tolerance=0,
        )


def test_fifth_percentile_uses_nearest_rank(spark):
    rows = [(n, float(value)) for n in (11, 20, 31, 100) for value in range(1, n + 1)]
    actual_df = exact_quantiles(
        literal_table(spark, rows, "n int, value double"), ["n"], [0.05]
    )
    assert dict(actual_df.select("n", "value").collect()) == {
        11: 2,
        20: 2,
        31: 3,
        100: 6,
    }


@pytest.mark.parametrize("cell_side", [1, 7])
def test_salted_joins_match_unsalted_joins(spark, cell_side):
    row_counts = {
        "both": (30, 20),
        "left": (40, 1),
        "right": (2, 40),
        "only left": (25, 0),
        "only right": (0, 25),
    }
    row_counts |= {None: (15, 15), "cold": (1, 1), "lonely": (1, 0)}
    left_df, right_df = (
        literal_table(
            spark,
            [
                (key, n // 2)
                for key, counts in row_counts.items()
                for n in range(counts[side])
            ],
            schema,
        )
        for side, schema in enumerate(["key string, a int", "key string, b int"])
    )
    salted_df = joins.salted_full_join(left_df, right_df, ["key"], cell_side)
    assert "_left_part" in get_physical_plan(salted_df)
    assert_same_rows(salted_df, left_df.join(right_df, "key", "full"))
    assert_same_rows(
        joins.salted_inner_join(left_df, right_df, ["key"], cell_side),
        left_df.join(right_df, "key"),
    )
    deduplicated_df = joins.salted_full_join(
        left_df, right_df, ["key"], cell_side, distinct=True
    )
    assert_same_rows(
        deduplicated_df, left_df.distinct().join(right_df.distinct(), "key", "full")
    )


def test_hot_keys_are_detected_by_join_output_size_not_input_size(spark):
    left_df = spark.range(60_000).selectExpr(
        "if(id < 30000, 'square', 'thin') AS key", "id AS a"
    )
    right_df = spark.range(30_003).selectExpr(
        "if(id < 30000, 'square', 'thin') AS key", "id AS b"
    )
    ((key, left_buckets, right_buckets),) = joins.find_hot_keys(
        left_df, right_df, ["key"]
    ).collect()
    assert (
        key == "square"
        and 30_000**2 / (left_buckets * right_buckets) <= 1.5 * joins.CELL_SIDE**2
    )


def test_lookup_is_broadcast_only_below_size_threshold(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    fact_df = session.range(1000)
    dimension_df = session.range(100)
    assert "BroadcastHashJoin" in get_physical_plan(
        fact_df.join(joins.broadcast_if_small(dimension_df), "id")
    )
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 100)
    assert "Broadcast" not in get_physical_plan(
        fact_df.join(joins.broadcast_if_small(dimension_df), "id")
    )


@pytest.mark.parametrize("limit", [2000, 1])
def test_membership_filter_returns_same_rows_via_predicate_or_join(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(joins, "FILTER_VALUES", limit)
    df = literal_table(
        spark,
        [(1, "a"), (1, "a"), (2, "b"), (3, "c"), (4, None)],
        "id int, code string",
    )
    allowlist_df = literal_table(
        spark, [("a",), ("a",), ("c",), ("z",), (None,)], "code string"
    )
    filtered_df = joins.filter_by_membership(df, "code", allowlist_df)
    assert ("Join" in get_physical_plan(filtered_df)) == (limit == 1)
    assert_same_rows(filtered_df, [(1, "a"), (1, "a"), (3, "c")])


def test_max_row_per_key_orders_nulls_lowest_and_nan_highest(spark):
    rows = [
        ("a", None, 9.0),
        ("a", 1, None),
        ("a", 1, 2.0),
        ("b", 1, math.inf),
        ("b", 1, math.nan),
        (None, None, None),
    ]
    actual_df = max_row_per_key(
        literal_table(spark, rows, "key string, time int, value double"),
        ["key"],
        ["time"],
    )
    assert_same_rows(actual_df, [("a", 1, 2.0), ("b", 1, math.nan), (None, None, None)])


def test_row_numbers_are_consecutive_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = with_row_number(session.range(500), [desc("id")])
    assert_same_rows(numbered_df, [(i, 500 - i) for i in range(500)])


def test_sliced_window_splits_hot_key_and_preserves_lag_lead_and_row_numbers(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(2)
    rows = [(key, time, rng.randrange(2)) for key in "abcxyz" for time in range(12)]
    rows += [
        ("hot", time, 0 if 100 < time < 400 else rng.randrange(3))
        for time in range(500)
    ]
    expected = []
    for key, series in groupby(rows, lambda row: row[0]):
        starts = [next(run)[1] for _, run in groupby(series, lambda row: row[2])]
        expected += [
            (key, start, n, end)
            for n, (start, end) in enumerate(zip(starts, [*starts[1:], None]), start=1)
        ]

    window = SlicedWindow(["key"], "time")
    sliced_df = window.cut(
        literal_table(session, rows, "key string, time int, state int")
    )
    assert sliced_df.filter("key = 'hot'").select(SLICE).distinct().count() > 4
    changes_df = window.with_previous(sliced_df, "state", "before").filter(
        "NOT state <=> before"
    )
    actual_df = window.with_number_and_end(changes_df, "number", "end")
    assert_same_rows(actual_df.select("key", "time", "number", "end"), expected)


def test_relaxed_union_widens_types_and_keeps_leading_zeros(spark):
    batches = [
        literal_table(spark, [(1, "070110")], "weight bigint, code string"),
        spark.range(0).select(),
        literal_table(
            spark, [(440310, 2.5, True)], "code int, weight double, `is.new` boolean"
        ),
    ]
    union_df = columns.union_relaxed(batches)
    assert union_df.dtypes == [
        ("weight", "double"),
        ("code", "string"),
        ("is.new", "boolean"),
    ]
    assert_same_rows(union_df, [(1.0, "070110", None), (2.5, "440310", True)])


def test_strict_union_rejects_mismatched_types(spark):
    with pytest.raises(ValueError, match="cannot stack"):
        columns.union_strict(
            [spark.range(1), spark.range(1).selectExpr("string(id) AS id")]
        )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("reporterISO", "reporter_iso"),
        ("netWgt", "net_wgt"),
        ("partner2ISO", "partner2iso"),
        ("Area Code (ISO3)", "area_code_(iso3)"),
    ],
)
def test_snake_case(name, expected):
    assert snake_case(name) == expected


@given(st.lists(st.text("a_2", max_size=3)))
def test_make_names_unique_preserves_count_and_prefixes(names):
    unique_names = make_names_unique(names)
    assert len(set(unique_names)) == len(names)
    assert all(new.startswith(old) for new, old in zip(unique_names, names))
