"""Tests that streaming jobs match the batch results regardless of file order and recover from crashes."""

from __future__ import annotations

from itertools import islice
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, explode, lit

from tests.rows import timestamp_at_day, report, table
from tests.support import assert_matches_sql, assert_same_rows, get_physical_plan
from tradegrain import DEFAULT_CONFIG, StudyConfig
from tradegrain.operators.cleaning import filter_reports
from tradegrain.plans.catalog import JOBS
from tradegrain.sources.versioned import AppendTable
from tradegrain.streaming import reports, revisions
from tradegrain.streaming.backfill import Backfill
from tradegrain.streaming.history import PERIOD_SLOTS, RecordHistory
from tradegrain.streaming.runner import MAX_PUSHDOWN_IN_VALUES, read_landing_stream


def delete_last_commit(out_dir: Path, batch_id: int) -> None:
    """Delete a batch's checkpoint commit markers to simulate a crash between writing its output and committing."""
    markers = list(out_dir.glob(f"*/checkpoints/*/commits/*{batch_id}*"))
    assert markers
    for marker in markers:
        marker.unlink()


def test_interrupted_backfill_resumes(spark, small_dir, tmp_path, monkeypatch):
    job = JOBS["stream_release_windows"]
    original_deliver = Backfill.deliver
    with monkeypatch.context() as patch:
        patch.setattr(
            Backfill,
            "deliver",
            lambda backfill, inbox: islice(original_deliver(backfill, inbox), 1),
        )
        partial_count = job(spark, small_dir, out_dir=str(tmp_path)).count()
    result = job(spark, small_dir, out_dir=str(tmp_path))
    assert 0 < partial_count < result.count()
    assert_matches_sql(result, small_dir, "stream_release_windows")


def test_backfill_ingests_rows_without_landed_at(spark, small_dir, tmp_path):
    raw_reports = pq.read_table(Path(small_dir, "trade_reports.parquet")).drop_columns(
        "landed_at"
    )
    pq.write_table(raw_reports, tmp_path / "trade_reports.parquet.gzip")
    result = JOBS["stream_clean_trade"](
        spark, str(tmp_path), StudyConfig(stream_partitions=3), str(tmp_path / "out")
    )
    assert_matches_sql(result, small_dir, "clean_trade")
    assert len(list(tmp_path.glob("out/*/checkpoints/table/state/0/[0-9]*"))) == 3


def test_small_batch_prunes_unaffected_period_partitions(spark, tmp_path):
    rows = [
        report("AAA", "X", partner, 1.0, period=str(year))
        for year in (2012, 2013, 2014)
        for partner in "BCDE"
    ]
    existing_df = table(spark, "trade_reports", rows)
    history = RecordHistory(existing_df, str(tmp_path))
    history.remember(history.with_earlier(existing_df, 0), 0)
    pruned_files = [
        path
        for path in tmp_path.rglob("*.parquet")
        if path.parent.name != f"slot={2013 % PERIOD_SLOTS}"
    ]
    for path in pruned_files:
        path.write_text(
            "deliberately damaged for the test, so that reading it would fail"
        )
    affected_df = history.with_earlier(
        table(spark, "trade_reports", [report("B", "M", "AAA", 2.0)]), 1
    )
    assert len(pruned_files) == 2
    assert_same_rows(
        affected_df.select("period", "partner_iso", "known"),
        [("2013", "B", True), ("2013", "AAA", False)],
    )


def test_rows_scanned_stay_bounded_when_period_grows_tenfold(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(
        "spark.sql.parquet.pushdown.inFilterThreshold", MAX_PUSHDOWN_IN_VALUES
    )

    def count_scanned_rows(num_countries):
        partners = session.range(num_countries).select(
            col("id").cast("string").alias("partner_iso")
        )
        constants = {"period": lit("2013"), "reporter_iso": lit("AAA")}
        existing_df = partners.withColumns(constants).withColumn(
            "cmd_code", explode(lit(list("01234")))
        )
        history = RecordHistory(existing_df, str(tmp_path / str(num_countries)))
        history.remember(history.with_earlier(existing_df, 0), 0)
        matched_df = history.beside(existing_df.filter("int(partner_iso) < 50"))
        assert len(matched_df.collect()) == 250
        scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert count_scanned_rows(200_000) < 1.3 * count_scanned_rows(20_000) < 20_000


def deliver(spark, tmp_path, table_name, rows):
    table(spark, table_name, rows).coalesce(1).write.mode("append").parquet(
        str(tmp_path / "inbox")
    )
    return read_landing_stream(spark, str(tmp_path / "inbox"), table_name)


def test_mirror_join_window_is_exactly_one_year(spark, tmp_path):
    batches = [
        [
            report("AAA", "X", "BBB", 1.0, landed_at=timestamp_at_day(0)),
            report("CCC", "M", "DDD", 9.0, landed_at=timestamp_at_day(0)),
        ],
        [
            report("BBB", "M", "AAA", 2.0, landed_at=timestamp_at_day(365)),
            report("BBB", "M", "AAA", 3.0, landed_at=timestamp_at_day(365.001)),
        ],
    ]
    for rows in batches:
        stream = deliver(spark, tmp_path, "trade_reports", rows * 2)
        matches = reports.append_mirror_matches(
            stream, str(tmp_path / "job"), DEFAULT_CONFIG
        )
    assert_same_rows(
        matches.select("primary_value_exp", "primary_value_imp"), [(1.0, 2.0)]
    )


def test_deduplication_and_history_partitioning_share_one_shuffle(
    spark, tmp_path, monkeypatch, stored_tables
):
    batch = table(
        spark, "trade_reports", [report("AAA", "X", partner, 1.0) for partner in "BCDD"]
    )
    monkeypatch.setattr(
        AppendTable, "_write", lambda _, df, *args, **kwargs: stored_tables.append(df)
    )
    history = RecordHistory(batch, str(tmp_path))
    history.remember(history.with_earlier(batch, 0), 0)
    assert stored_tables[-1].count() == 3
    assert sum(get_physical_plan(df).count("Exchange ") for df in stored_tables) == 1


def test_pair_join_replicates_reports_only_for_skewed_keys(spark):
    days = (0, 300, 700, 1100)
    rows = [
        report("AAA", "X", "BBB", float(n), landed_at=timestamp_at_day(n)) for n in days
    ]
    rows += [
        report("BBB", "M", "AAA", float(n), landed_at=timestamp_at_day(n)) for n in days
    ]
    rows += [
        report("CCC", "X", "DDD", 1.0, landed_at=timestamp_at_day(1)),
        report("DDD", "M", "CCC", 600.0, landed_at=timestamp_at_day(2)),
    ]
    affected_df = filter_reports(
        table(spark, "trade_reports", rows), extra=["landed_at"]
    )
    affected_df = affected_df.withColumn("known", col("primary_value") < 500)
    expected = [(1.0, 600.0), (700.0, 700.0), (1100.0, 1100.0)]
    for skew_threshold, is_replicated in ((2, True), (10, False)):
        pairs = reports._join_new_pairs(
            affected_df, 365 * 86_400 * 10**6, skew_threshold
        )
        assert ("Generate" in get_physical_plan(pairs)) == is_replicated
        assert_same_rows(
            pairs.select("primary_value_exp", "primary_value_imp"), expected
        )


def test_only_newer_revision_restores_withdrawn_record(spark, tmp_path):
    def ingest_and_get_active_ids(*rows):
        stream = deliver(spark, tmp_path, "trade_revisions", rows)
        return [
            row.revision_id
            for row in revisions.maintain_newest_revisions(
                stream, str(tmp_path / "job")
            ).collect()
        ]

    def make_revision(revision_id, released_at, **overrides):
        return report(
            "AAA",
            "M",
            "BBB",
            1.0,
            revision_id=revision_id,
            released_at=released_at,
            **overrides,
        )

    assert ingest_and_get_active_ids(make_revision(1, timestamp_at_day(1))) == [1]
    assert (
        ingest_and_get_active_ids(make_revision(2, timestamp_at_day(5), withdrawn=True))
        == []
    )
    assert (
        ingest_and_get_active_ids(
            make_revision(3, timestamp_at_day(3)), make_revision(4, None)
        )
        == []
    )
    assert ingest_and_get_active_ids(make_revision(5, timestamp_at_day(6))) == [5]
    assert [
        row.revision_id
        for row in spark.read.parquet(str(tmp_path / "job" / "rejected")).collect()
    ] == [4]
