"""Test that the operators run on executors that do not have the library installed."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

DRIVER_SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from tradegrain.llm import jobs
from tradegrain.session import get_session

spark, data_dir = get_session("local[4]", {"spark.sql.shuffle.partitions": "4"}), sys.argv[2]
spark.sparkContext.setCheckpointDir("checkpoints")
for job in (jobs.article_texts, jobs.document_languages, jobs.benchmark_matches, jobs.repeat_removal):
    job(spark, data_dir).collect()
jobs.periodic_run_report(jobs.read_corpus_table(spark, data_dir, "documents")).collect()
"""


def test_udfs_and_broadcast_models_are_self_contained(small_dir, tmp_path):
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    command = [
        sys.executable,
        "-c",
        DRIVER_SCRIPT,
        str(Path(__file__).parents[2]),
        os.path.abspath(small_dir),
    ]
    result = subprocess.run(
        command,
        cwd=tmp_path,
        env=environment,
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert result.returncode == 0, result.stderr[-3000:]
