"""Order-preserving packing of documents into training sequences.

The documents' token ids are concatenated into one stream. Dynamic programming cuts it into windows, minimizing the
padding plus the penalties for truncating documents. The stream is split into runs of about a megabyte, each solved
exactly; closing a window after every run adds about 0.1% padding. Whether a run ends after a document depends only on
that document, and tasks process whole runs, so the cuts are independent of partitioning.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    lit,
    octet_length,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tradegrain.functions.hashing import unit_hash
from tradegrain.llm.batches import (
    ROW_BYTES,
    to_binary_array,
    to_byte_buffers,
    iter_chunks,
    limit_arrow_batch_size,
    ragged_indices,
    release_memory,
)
from tradegrain.llm.ranges import RangeSlices
from tradegrain.llm.tokens import Encoder, read_vocabulary
from tradegrain.scratch import materialize_with_metrics

PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "sequence_tokens long, ids binary"
)

# Each encoder call scans all of its known words, so encode several runs at a time to amortize that cost.
_ENCODE_BATCH_BYTES = 2**22


@dataclass(frozen=True)
class PackingSettings:
    """Settings for sequence packing.

    Penalties are measured in padding tokens: a cut is worthwhile if it saves more padding than its penalty.
    """

    window: int = 1024
    separator_id: int = 0
    sentence_penalty: int = 8  # for cutting a document at a sentence boundary
    run_on_penalty: int = (
        64  # for cutting inside a run-on: a list, table or other span with no sentence boundary
    )
    run_on_tokens: int = (
        128  # spans up to this length count as sentences and are never cut
    )
    run_bytes: int = (
        2**22
    )  # maximum text per run, plus one document; a typical run is a quarter of this
    slice_bytes: int = (
        2**25
    )  # text packed per task; only affects the gaps between sequence ids


def pack_documents(
    docs: DataFrame,
    order: Column | None = None,
    tokenizer_path: str | None = None,
    settings: PackingSettings = PackingSettings(),
) -> DataFrame:
    """Split ``docs`` (``doc_id``, ``text``) into pieces and pack them into sequences, sorted by ``order`` or by id.

    A piece contains ``length`` tokens of its document beginning at ``start``, stored as little-endian 32-bit ``ids``,
    and is placed at ``offset`` in its sequence. ``sequence_id`` increases in sort order but is not consecutive. Every
    document ends with the separator, which is included in ``doc_tokens``. The result is independent of the input
    partitioning.

    A null or empty text produces only the separator, and a long text spans as many sequences as needed. Null ids sort
    first, ties are broken by text hash, and duplicate rows are each packed. Other columns are ignored, and empty input
    returns no pieces.
    """
    limit_arrow_batch_size(docs.sparkSession)
    sort_key = struct(
        (col("doc_id") if order is None else order).alias("order"),
        xxhash64("text").alias("content"),
    )
    target_run_bytes = settings.run_bytes / 4
    boundary_hash = unit_hash(lit("run"), "key")
    is_run_end = (
        boundary_hash * target_run_bytes < zeroifnull(octet_length("text")) + ROW_BYTES
    )
    keyed = docs.select(sort_key.alias("key"), col("doc_id").cast("long"), "text")
    keyed = keyed.withColumn("closing", when(is_run_end, boundary_hash).otherwise(-1))
    boundary_keys, metrics = materialize_with_metrics(
        keyed.filter("closing >= 0").select("key"), runs=count("*")
    )
    slices = RangeSlices.of(
        boundary_keys,
        col("key"),
        lit(1),
        settings.slice_bytes / target_run_bytes,
        metrics["runs"],
    )
    partitioned = keyed.withColumn("slice", slices.number(col("key"))).repartitionById(
        slices.count, "slice"
    )
    sorted_docs = partitioned.sortWithinPartitions(
        "key.order", "key.content", "doc_id"
    ).drop("key")
    return sorted_docs.mapInArrow(
        partial(_pack_slice, read_vocabulary(tokenizer_path), settings), PIECES_SCHEMA
    )


def find_optimal_cuts(
    positions: Sequence[int], penalties: Sequence[int], window: int
) -> list[int]:
    """Return the subset of ascending ``positions``, including both endpoints, that minimizes padding plus penalties.

    Ending a window at ``j`` after a cut at ``i`` costs ``cost[i] + window - (positions[j] - positions[i])`` plus the
    penalty of ``j``. Only ``cost[i] + positions[i]`` depends on ``i``, so a monotonic queue on that sum keeps the best
    reachable start at its front, giving linear time. Consecutive positions must be at most ``window`` apart.
    """
    predecessors = [0] * len(positions)
    queue = deque([(0, positions[0], 0)])
    for index in range(1, len(positions)):
        position = positions[index]
        while queue[0][1] < position - window:
            queue.popleft()
        min_score, _, predecessors[index] = queue[0]
        score = min_score + window + penalties[index]
        while queue and queue[-1][0] >= score:
            queue.pop()
        queue.append((score, position, index))
    cut_indices = [len(positions) - 1]
    while cut_indices[-1]:
        cut_indices.append(predecessors[cut_indices[-1]])
    return [positions[index] for index in reversed(cut_indices)]


def _pack_slice(
    vocabulary: str, settings: PackingSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder, num_sequences = Encoder(vocabulary), 0
    encoded = (
        _with_token_ids(encoder, chunk)
        for chunk in iter_chunks(batches, "text", size=_ENCODE_BATCH_BYTES)
    )
    for run in _split_into_runs(encoded, settings.run_bytes):
        id_bytes, offsets = to_byte_buffers(run["ids"])
        token_ids = id_bytes.view("<u4")
        offsets = offsets // 4
        sentence_ends = encoder.sentence_ends(token_ids)
        sentence_doc_indices = np.searchsorted(offsets, sentence_ends, side="right") - 1
        token_ids = np.insert(token_ids, offsets[1:], settings.separator_id)
        doc_boundaries = offsets + np.arange(len(offsets))
        cuts = np.array(
            find_optimal_cuts(
                *_find_candidate_cuts(
                    doc_boundaries, sentence_ends + sentence_doc_indices, settings
                ),
                settings.window,
            )
        )

        piece_boundaries = _sorted_union(cuts, doc_boundaries)
        starts = piece_boundaries[:-1]
        doc_indices = np.searchsorted(doc_boundaries, starts, side="right") - 1
        sequence_indices = np.searchsorted(cuts, starts, side="right") - 1
        yield pa.record_batch(
            {
                "doc_id": run["doc_id"].take(doc_indices),
                "start": starts - doc_boundaries[doc_indices],
                "length": np.diff(piece_boundaries),
                "doc_tokens": np.diff(doc_boundaries)[doc_indices],
                "sequence_id": (run["slice"][0].as_py() << 32)
                + num_sequences
                + sequence_indices,
                "offset": starts - cuts[sequence_indices],
                "sequence_tokens": np.diff(cuts)[sequence_indices],
                "ids": to_binary_array(token_ids, piece_boundaries),
            }
        )
        num_sequences += len(cuts) - 1


def _with_token_ids(encoder: Encoder, batch: pa.RecordBatch) -> pa.RecordBatch:
    token_ids = to_binary_array(*encoder.encode(batch["text"]))
    release_memory()
    return batch.append_column("ids", token_ids)


def _split_into_runs(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per run.

    A run ends after a ``closing`` row (the last one, if several share a key), or when it reaches the size limit.
    """

    def iter_run_segments() -> Iterator[tuple[int, pa.RecordBatch]]:
        run_id, previous_marker = 0, -1.0
        for batch in batches:
            markers = np.append(previous_marker, batch["closing"])
            starts = np.flatnonzero((markers[:-1] >= 0) & (markers[:-1] != markers[1:]))
            for index, (start, stop) in enumerate(
                pairwise([0, *starts.tolist(), len(batch)])
            ):
                yield run_id + index, batch[start:stop]
            run_id = run_id + len(starts)
            previous_marker = markers[-1]

    for _, segments in groupby(iter_run_segments(), itemgetter(0)):
        yield from iter_chunks(
            (segment for _, segment in segments), "text", size=max_bytes
        )


def _find_candidate_cuts(
    doc_boundaries: np.ndarray, sentence_ends: np.ndarray, settings: PackingSettings
) -> tuple[list, list]:
    """Return candidate cut positions and their penalties. A run-on can be cut every 1/64 of a window."""
    boundaries = _sorted_union(doc_boundaries, sentence_ends)
    lengths = np.diff(boundaries)
    stride = max(settings.window // 64, 1)
    is_run_on = lengths > min(settings.run_on_tokens, settings.window)
    sentence_indices, steps = ragged_indices(
        np.where(is_run_on, -(-lengths // stride), 1)
    )
    positions = np.append(boundaries[sentence_indices] + steps * stride, boundaries[-1])
    penalties = np.append(
        np.where(steps > 0, settings.run_on_penalty, settings.sentence_penalty), 0
    )
    penalties[np.searchsorted(positions, doc_boundaries)] = 0
    return positions.tolist(), penalties.tolist()


def _sorted_union(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    merged = np.sort(np.concatenate([left, right]), kind="stable")
    return merged[np.diff(merged, prepend=-1) > 0]
