"""Test that deduplication never holds an entire file split in a single task's memory."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, least, lit, spark_partition_id

from tests.rows import report, table
from tests.support import assert_same_rows, get_physical_plan
from tradegrain.operators.grouping import (
    DISTINCT_ROWS,
    distinct_rows,
    collapse_heavy_duplicates,
)
from tradegrain.plans.catalog import JOBS
from tradegrain.sources.formats import FileFormat
from tradegrain.sources.literals import literal_table

DEDUPLICATED_JOBS = [
    "clean_trade",
    "conditional_literal",
    "sink_csv",
    "table_shape",
    "dedup_rows",
    "attach_parent_code",
]


@pytest.fixture(scope="module")
def many_reports(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("many_reports")
    template_df = table(spark, "trade_reports", [report("AAA", "X", "BBB", 1.0)]).drop(
        "primary_value"
    )
    values_df = spark.range(2 * DISTINCT_ROWS).select(
        col("id").cast("double").alias("primary_value")
    )
    values_df.crossJoin(broadcast(template_df)).write.parquet(
        str(data_dir / "trade_reports.parquet")
    )
    for name in ("countries", "policy_codes", "hs_classification"):
        table(spark, name, []).write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


@pytest.mark.parametrize("name", DEDUPLICATED_JOBS)
def test_large_input_is_repartitioned_before_aggregation(
    spark, many_reports, monkeypatch, name
):
    monkeypatch.setattr(FileFormat, "store", lambda _, df, path: df)
    plan_above_scan = get_physical_plan(JOBS[name](spark, many_reports)).partition(
        "FileScan"
    )[0]
    post_shuffle, shuffle, pre_shuffle = plan_above_scan.rpartition(
        "Exchange hashpartitioning"
    )
    assert shuffle and "Aggregate" in post_shuffle and "Aggregate" not in pre_shuffle


def test_repartitioned_deduplication_matches_builtin_distinct(spark):
    data = [
        (text, number)
        for text in (None, "", "a")
        for number in (None, 0.0, -0.0, math.nan, 1.5)
    ]
    data = literal_table(
        spark, data * 2 + [("a", None)] * 50, "`the.text` string, number double"
    )
    assert data.distinct().count() == 12
    assert_same_rows(distinct_rows(data, task_rows=3), data.distinct())


def test_collapses_heavy_duplicates_and_balances_partitions(spark):
    skewed_df = spark.range(50_000).select(least("id", lit(20_000)).alias("id"))
    assert collapse_heavy_duplicates(skewed_df, task_rows=500)[0].count() == 20_001
    partition_counts_df = (
        distinct_rows(skewed_df, task_rows=500).groupBy(spark_partition_id()).count()
    )
    total_rows, max_partition_rows = partition_counts_df.agg(
        F.sum("count"), F.max("count")
    ).first()
    assert total_rows == 20_001 and max_partition_rows < 750
