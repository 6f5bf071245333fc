"""Scratch storage for intermediate results that must survive executor loss.

All data is written to the shared directory configured by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import get_ident
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tradegrain.sources import files

MeasuredDataFrame = tuple[DataFrame, dict[str, Any]]

# (path, thread ID) of each scratch table written by this process. Every path has a unique random name.
# Cleanup only ever deletes paths registered here.
_WRITTEN_PATHS: list[tuple[str, int]] = []


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured unless running in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tradegrain-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def scratch_path(
    spark: SparkSession, label: str, token: uuid.UUID | None = None
) -> str:
    """Return a path in this application's scratch directory: deterministic if ``token`` is given, else random."""
    return f"{shared_folder(spark)}/tradegrain-{spark.sparkContext.applicationId}/{label}-{token or uuid.uuid4()}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage, for reuse in a plan or loop.

    The result is written as Parquet, so later reads benefit from column pruning and accurate size statistics.
    A checkpoint would instead inherit a size estimate that compounds with each iteration.
    """
    return LoopState().advance(rows)[0]


def materialize_with_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> MeasuredDataFrame:
    """Materialize ``rows`` and evaluate ``aggregates`` as observed metrics in the same pass."""
    return LoopState().advance(rows, **aggregates)


class LoopState:
    """Materialized state of an iterative computation. Only the latest iteration's table is retained."""

    def __init__(self) -> None:
        self._path: str | None = None

    def advance(self, rows: DataFrame, /, **aggregates: Column) -> MeasuredDataFrame:
        """Write the next state and evaluate ``aggregates`` over it. The previous state is deleted and unreadable."""
        spark = rows.sparkSession
        observation = Observation()
        if aggregates:
            rows = rows.observe(
                observation, *[expr.alias(name) for name, expr in aggregates.items()]
            )
        previous_path, self._path = self._path, scratch_path(spark, "table")
        _WRITTEN_PATHS.append((self._path, get_ident()))
        rows.write.parquet(self._path)
        if previous_path:
            _delete_scratch_data(spark, previous_path)
        return spark.read.schema(rows.schema).parquet(self._path), (
            observation.get if aggregates else {}
        )

    def advance_by(self, step: Callable[[], DataFrame]) -> DataFrame:
        """Store the result of ``step`` as the next state, then delete the intermediate tables it wrote."""
        start_index = len(_WRITTEN_PATHS)
        result_df = step()
        intermediate_paths = [
            path
            for path, thread_id in _WRITTEN_PATHS[start_index:]
            if thread_id == get_ident()
        ]
        state_df, _ = self.advance(result_df)
        for path in intermediate_paths:
            _delete_scratch_data(result_df.sparkSession, path)
        return state_df


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``. Use instead of ``materialize`` when partitioning and row order must be preserved."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables materialized within the scope. Results must be consumed before then."""
    start_index = len(_WRITTEN_PATHS)
    try:
        yield
    finally:
        while len(_WRITTEN_PATHS) > start_index:
            _delete_scratch_data(spark, _WRITTEN_PATHS.pop()[0])


def _delete_scratch_data(spark: SparkSession, written: str) -> None:
    fs, hadoop_path = files.get_filesystem_and_path(spark, written)
    fs.delete(hadoop_path, True)
