"""Utilities for running numpy kernels on chunks of bounded size, regardless of Spark's Arrow batch size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from tradegrain.session import apply_preferred_setting

# Kernels use a few dozen bytes of memory per byte of text, and run fastest when that fits in the CPU cache.
CHUNK_BYTES = 2**18

# Per-row overhead added to the text size, which bounds the row count of a chunk when rows have little or no text.
ROW_BYTES = 64


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless the session already sets a size."""
    apply_preferred_setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch")


def release_memory() -> None:
    """Release unused Arrow memory to the OS. Workers are reused across tasks and would otherwise stay at peak usage."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def iter_chunks(
    batches: Iterable[pa.RecordBatch], *text_cols: str, size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that the ``text_cols`` of each chunk hold about ``size`` bytes, plus at most one row.

    Chunk boundaries depend only on the rows and their order, not on the input batch boundaries.
    """

    def iter_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        byte_offset = 0
        for batch in batches:
            row_sizes = sum(
                (_byte_lengths(batch[name]) for name in text_cols),
                np.full(len(batch), ROW_BYTES),
            )
            for chunk_id, start, stop in _iter_chunk_ranges(
                row_sizes, size, byte_offset
            ):
                yield chunk_id, batch[start:stop]
            byte_offset += row_sizes.sum()
            release_memory()

    for _, slices in groupby(iter_slices(), itemgetter(0)):
        yield pa.concat_batches([batch_slice for _, batch_slice in slices])


def map_texts(
    text_col: Column | str,
    kernel: Callable[[list[str]], pa.Array],
    result_type: str,
    size: int = CHUNK_BYTES,
) -> Column:
    """Apply ``kernel`` to a text column in chunks, returning one value per row. Nulls are passed as empty strings."""

    def apply_kernel(texts: pa.Array) -> pa.Array:
        release_memory()
        chunk_ranges = _iter_chunk_ranges(_byte_lengths(texts) + ROW_BYTES, size)
        return pa.concat_arrays(
            [
                kernel(to_python_strings(texts[start:stop]))
                for _, start, stop in chunk_ranges
            ]
        )

    return arrow_udf(apply_kernel, result_type)(text_col)


def to_python_strings(texts: pa.Array) -> list[str]:
    """Convert an Arrow array to Python strings, replacing nulls with empty strings."""
    return [text or "" for text in texts.to_pylist()]


def to_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the slices of ``data`` between consecutive offsets, without copying the data."""
    byte_offsets = pa.array(offsets * data.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(data)],
    )


def ragged_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position within its group, for contiguous groups of the given sizes."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        group_ids,
        np.arange(len(group_ids)) - (np.cumsum(counts) - counts)[group_ids],
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def _byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def _iter_chunk_ranges(
    row_sizes: np.ndarray, size: int, byte_offset: int = 0
) -> Iterator[tuple[int, int, int]]:
    chunk_ids = (byte_offset + np.cumsum(row_sizes) - row_sizes) // size
    for start, stop in pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(row_sizes)]
    ):
        yield chunk_ids[start], start, stop
