"""Tests that intermediate results are written to the shared directory and that cleanup deletes nothing else."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace

import pytest

from tradegrain import scratch


def test_scratch_tables_use_configured_dir_and_are_deleted_on_scope_exit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "shared_folder", lambda session: str(tmp_path))
    (tmp_path / "foreign.txt").write_text("not ours")
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        scoped_files = [
            Path(name.removeprefix("file:"))
            for name in scratch.materialize(spark.range(5)).inputFiles()
        ]
        assert scoped_files and all(
            tmp_path in path.resolve().parents for path in scoped_files
        )
    assert not any(path.exists() for path in scoped_files)
    assert outer_df.count() == 3 and (tmp_path / "foreign.txt").exists()


def test_loop_state_retains_only_latest_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(scratch, "shared_folder", lambda session: str(tmp_path))
    loop, state = scratch.LoopState(), spark.range(3)
    for _ in range(3):
        state, _ = loop.advance(state.selectExpr("2 * id AS id"))
    assert (
        sorted(row.id for row in state.collect()) == [0, 8, 16]
        and len(list(tmp_path.glob("*/table-*"))) == 1
    )


def test_step_cleanup_retains_only_result_and_tables_from_other_threads(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "shared_folder", lambda session: str(tmp_path))
    other_thread_dfs = []

    def step():
        with ThreadPoolExecutor() as pool:
            other_thread_dfs.append(
                pool.submit(scratch.materialize, spark.range(7)).result()
            )
        return scratch.materialize(scratch.materialize(spark.range(3)))

    assert (
        scratch.LoopState().advance_by(step).count() == 3
        and other_thread_dfs[0].count() == 7
    )
    assert len(list(tmp_path.glob("*/table-*"))) == 2


def mock_cluster_session(conf):
    """Return a mock cluster session with no checkpoint directory, and a list recording the directories set on it."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context), checkpoint_dirs


def test_cluster_uses_configured_checkpoint_dir():
    session, checkpoint_dirs = mock_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert scratch.shared_folder(session) == "hdfs:///shared" and checkpoint_dirs == [
        "hdfs:///shared"
    ]


def test_cluster_does_not_fall_back_to_local_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(mock_cluster_session({})[0])
