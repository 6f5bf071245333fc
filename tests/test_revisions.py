"""Tests for merging revisions into stored tables."""

from __future__ import annotations

import pandas as pd

from tests.rows import timestamp_at_day, report, table
from tests.support import assert_matches_sql, assert_same_rows
from tradegrain.operators import current, revisions
from tradegrain.plans import revisions as jobs
from tradegrain.plans.study import Study
from tradegrain.sources.schemas import RECORD_KEY
from tradegrain.sources.versioned import KeyedTable


def test_apply_revisions_upserts_deletes_and_ignores_stale_revisions(spark):
    reports = [
        report(iso, "M", "ZED", 1.0, released_at=timestamp_at_day(5))
        for iso in ("AAA", "AAA", "BBB", "CCC", "DDD", None)
    ]
    feed = [
        report("AAA", "M", "ZED", 2.0, revision_id=1, released_at=timestamp_at_day(5)),
        report("AAA", "M", "ZED", 3.0, revision_id=2, released_at=timestamp_at_day(5)),
        report("BBB", "M", "ZED", 4.0, revision_id=3, released_at=timestamp_at_day(4)),
        report(
            "CCC",
            "M",
            "ZED",
            5.0,
            revision_id=4,
            released_at=timestamp_at_day(6),
            withdrawn=True,
        ),
        report("DDD", "M", "ZED", 6.0, revision_id=5, released_at=None),
        report("EEE", "M", "ZED", None, revision_id=6),
        report(None, "M", "ZED", 7.0, revision_id=7, released_at=timestamp_at_day(9)),
    ]
    reports = table(spark, "trade_reports", reports)
    feed = table(spark, "trade_revisions", feed * 2)
    revised = revisions.revised_reports(reports, feed).select(
        "reporter_iso", "primary_value", "revision_id"
    )
    unchanged = [(iso, 1.0, None) for iso in ("BBB", "DDD", None)]
    assert_same_rows(revised, [("AAA", 3.0, 2), ("EEE", None, 6), *unchanged])
    reasons = revisions.rejected_revisions(feed).select("revision_id", "reason")
    assert dict(reasons.collect()) == {5: "null_released_at", 7: "null_reporter_iso"}


def test_merge_is_idempotent_after_interruption(spark, small_dir, tmp_path):
    jobs.apply_revisions(spark, small_dir, out_dir=str(tmp_path))
    next((tmp_path / "revised_reports").glob("*changes*.done")).unlink()
    for _ in range(2):
        assert_matches_sql(
            jobs.apply_revisions(spark, small_dir, out_dir=str(tmp_path)),
            small_dir,
            "apply_revisions",
        )


def test_rejected_revisions_are_written_with_reason(spark, awkward_dir, tmp_path):
    jobs.apply_revisions(spark, awkward_dir, out_dir=str(tmp_path))
    (snapshot,) = (tmp_path / "rejected_revisions").glob("*/")
    rejected = pd.read_parquet(snapshot)
    feed = pd.read_parquet(f"{awkward_dir}/trade_revisions.parquet")
    invalid = feed[feed[[*RECORD_KEY, "released_at"]].isna().any(axis=1)]
    assert set(rejected["revision_id"]) == set(invalid["revision_id"]) != set()
    assert rejected["reason"].str.startswith("null_").all()


def test_refresh_matches_full_rebuild_and_is_idempotent(spark, awkward_dir, tmp_path):
    study = Study(spark, awkward_dir)
    rebuilt = current.reconciled_flows(
        revisions.revised_reports(study.reports, study.table("trade_revisions"))
    )
    target_table = KeyedTable(
        spark, str(tmp_path / "reconciled_flows"), rebuilt.schema, current.FLOW_KEY
    )
    assert not jobs.refresh_reconciled_flows(
        spark, awkward_dir, out_dir=str(tmp_path)
    ).isEmpty()
    assert jobs.refresh_reconciled_flows(
        spark, awkward_dir, out_dir=str(tmp_path)
    ).isEmpty()
    assert_same_rows(target_table.read(), rebuilt)
