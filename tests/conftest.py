"""Shared fixtures. ``TEST_DATA_DIR`` points to the directory containing sf0.001, sf0.01 and sf0.1."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import DataFrameWriter

from tests.awkward_data import write_dirty_copy, write_empty_copy
from tradegrain.scratch import scratch_scope
from tradegrain.session import get_session

pytest.register_assert_rewrite("tests.support")

SPARK_TEST_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "6g",
    # Test queries are too short to benefit from the JVM's optimising JIT compiler.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session("local[*]", SPARK_TEST_CONF)
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    with scratch_scope(session):
        yield session


@pytest.fixture
def mounted(spark, tmp_path):
    """Mount ``tmp_path`` via ViewFS to simulate object storage, which many clusters expose only through Hadoop."""
    mount_table = f"mount{uuid.uuid4().hex}"
    spark.conf.set(
        f"fs.viewfs.mounttable.{mount_table}.link./shared", tmp_path.as_uri()
    )
    return f"viewfs://{mount_table}/shared"


@pytest.fixture
def stored_tables(monkeypatch):
    """Capture the source DataFrame of every Parquet write during a test."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def record_write(writer, path):
        written_dfs.append(writer._df)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return written_dfs


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(small_dir, tmp_path_factory):
    return write_dirty_copy(small_dir, tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(small_dir, tmp_path_factory):
    return write_empty_copy(small_dir, tmp_path_factory.mktemp("empty"))
