"""Tests for the physical plan properties that determine how the core jobs scale."""

from __future__ import annotations

import re

import pytest

from tests.support import get_physical_plan
from tradegrain.plans import discrepancies, records, steps


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"(?<!Broadcast)Exchange ", plan))


@pytest.mark.parametrize(
    "job", [records.clean_trade, records.latest_reports, records.reconciled_flows]
)
def test_base_tables_use_one_pruned_scan_and_one_shuffle(spark, small_dir, job):
    plan = get_physical_plan(job(spark, small_dir))
    assert plan.count("FileScan") == 1 and count_shuffles(plan) == 1
    assert (
        "cmd_desc" not in plan
        and "Window" not in plan
        and "PushedFilters: []" not in plan
    )


def test_mirror_join_shuffles_each_side_once(spark, small_dir):
    assert count_shuffles(get_physical_plan(steps.mirror_join(spark, small_dir))) == 2


def test_lookup_steps_do_not_scan_trade_reports(spark, small_dir):
    for job in (
        steps.country_table,
        steps.level_filter,
        steps.expand_to_countries,
        steps.sort_codes,
    ):
        assert not any(
            "trade_reports" in path for path in job(spark, small_dir).inputFiles()
        )


def test_trade_extract_does_not_shuffle(spark, small_dir):
    assert count_shuffles(get_physical_plan(steps.trade_extract(spark, small_dir))) == 0


def test_product_filters_are_pushed_down(spark, small_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    assert "StringStartsWith(cmd_code,4403)" in get_physical_plan(
        discrepancies.corridor_gaps(session, small_dir)
    )
    assert "In(cmd_code, [" in get_physical_plan(
        steps.trade_extract(session, small_dir)
    )
