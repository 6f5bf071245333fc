"""Helpers for streaming files from a landing directory and running queries until all available input is processed."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tradegrain.sources.schemas import SCHEMAS

# Maximum input size per micro-batch.
BYTES_PER_BATCH = 16 * 2**30

# Default number of state store partitions when neither the study config nor the session sets one.
STATE_PARTITIONS = 32

# IN lists up to this size are pushed down to Parquet as equality predicates, which can use the page index.
MAX_PUSHDOWN_IN_VALUES = 128

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_SETTINGS_LOCK = Lock()


def read_landing_stream(
    spark: SparkSession, landing_dir: str, table_name: str
) -> DataFrame:
    """Stream Parquet files from ``landing_dir`` recursively, using the declared schema for ``table_name``."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    return reader.options(
        maxBytesPerTrigger=BYTES_PER_BATCH, recursiveFileLookup=True
    ).parquet(landing_dir)


def run_until_caught_up(
    spark: SparkSession,
    folder: str,
    partitions: int | None,
    **writers: DataStreamWriter,
) -> None:
    """Run queries concurrently, each with its own checkpoint, until they have processed all available files.

    ``partitions`` sets the number of state store partitions on a query's first run and cannot be changed afterwards.
    """
    queries = []
    try:
        with _SETTINGS_LOCK, _stream_settings(spark, partitions):
            for name, writer in writers.items():
                writer = writer.option(
                    "checkpointLocation", f"{folder}/checkpoints/{name}"
                )
                queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


@contextmanager
def _stream_settings(spark: SparkSession, partitions: int | None) -> Iterator[None]:
    """Temporarily set the Spark config that a query captures at startup. Session settings override the defaults."""
    defaults = {
        # State grows with the number of distinct records, so keep it on disk rather than on the heap.
        f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
        f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
        "spark.sql.parquet.pushdown.inFilterThreshold": MAX_PUSHDOWN_IN_VALUES,
        # Keep splits small: each task sorts its records before writing, which takes over 10x their Parquet size.
        "spark.sql.files.maxPartitionBytes": "32m",
        _SHUFFLE_PARTITIONS_KEY: STATE_PARTITIONS,
    }
    original_conf = {key: spark.conf.get(key, None) for key in defaults}
    for key, default in defaults.items():
        spark.conf.set(
            key,
            (partitions if key == _SHUFFLE_PARTITIONS_KEY else None)
            or original_conf[key]
            or default,
        )
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
