"""Exact substring deduplication: remove long repeated byte strings from a corpus using a distributed suffix array.

A full suffix array would shuffle hundreds of bytes per byte of text. This one is sparse but misses no matches: equal
strings contain an anchor at the same offset (see ``anchors``), so only suffixes starting at anchors are sorted, along
with their preceding bytes. Suffixes whose context is unique are filtered out before their bytes are shuffled.

Suffixes are range-partitioned on their leading bytes using sampled bounds, with a salt that spreads equal suffixes
across buckets. Each bucket is sorted by multikey quicksort, and repeats are detected from common prefixes. A prefix
shared with a bucket's first or last suffix may also occur in an adjacent bucket, so only those prefixes are compared
across boundaries. Matches are always confirmed by comparing bytes, never hashes.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    isnotnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    shiftleft,
    struct,
    substring,
    when,
    xxhash64,
)

from tradegrain.llm.anchors import GRAM_BYTES, find_anchors
from tradegrain.llm.batches import to_byte_buffers, iter_chunks, release_memory
from tradegrain.llm.multikey import SortedStrings, sort_strings
from tradegrain.llm.words import is_repeated
from tradegrain.operators.grouping import task_count
from tradegrain.operators.joins import broadcast_if_small
from tradegrain.scratch import LoopState, materialize_with_metrics

# Approximate number of suffix bytes sorted at once. Sorting needs about ten times this much memory.
BUCKET_BYTES = 2**24

# Limits the sample size for range partitioning. Beyond this limit, each task sorts several buckets sequentially.
MAX_TASKS = 5000

# Texts of any length are scanned for anchors in overlapping windows of this size.
WINDOW_BYTES = 2**17

_SUFFIXES_PER_BATCH = 4096
_MAX_TRACKED_ROWS = 2**16

_ROW_SCHEMA = "row struct<doc_id: long, content: long>"
_ANCHORS_SCHEMA = (
    f"{_ROW_SCHEMA}, position int, behind int, ahead int, echo int, core long"
)
_SUFFIXES_SCHEMA = f"{_ROW_SCHEMA}, position int, echo int, ahead binary, behind binary"
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def remove_repeats(
    docs: DataFrame, min_bytes: int = 400, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove all repeated substrings of at least ``min_bytes`` from ``docs`` (``doc_id``, ``text``).

    Returns per row: ``doc_id``, the UTF-8 length ``n_bytes``, the maximal removed ``spans`` (``start``, exclusive
    ``end``) and the ``kept`` bytes, which may contain partial characters. Every occurrence is removed, including
    overlapping ones and those within a single text. Matches never cross document boundaries.

    Null texts are treated as empty, and texts shorter than ``min_bytes`` are unchanged. A very long text is copied a
    few times in memory, but scanned in windows and sorted across many buckets. Ids may be null or duplicated;
    duplicate rows are all returned and count as repeats of each other. Other columns are ignored, and empty input
    produces an empty result.
    """
    if min_bytes < GRAM_BYTES:
        raise ValueError(f"min_bytes must be at least {GRAM_BYTES}")
    text = coalesce("text", lit("")).cast("binary")
    row_key = struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64(text).alias("content")
    )
    texts = docs.select(row_key.alias("row"), text.alias("text"))
    matches = _find_matches(
        *_build_candidate_suffixes(texts, min_bytes), min_bytes, bucket_bytes
    )
    start = col("position") - col("behind_match")
    end = col("position") + col("ahead_match") + col("echo")
    packed_span = shiftleft(start.cast("long"), 32) + end
    joined_df = texts.join(
        broadcast_if_small(
            matches.groupBy("row").agg(collect_set(packed_span).alias("spans"))
        ),
        "row",
        "left",
    )
    remove_spans_udf = arrow_udf(
        _remove_spans, "spans array<struct<start: long, end: long>>, kept binary"
    )
    has_repeats = isnotnull("spans")
    return joined_df.withColumn(
        "cut", remove_spans_udf(when(has_repeats, col("text")), "spans")
    ).select(
        "row.doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        "cut.spans",
        when(has_repeats, col("cut.kept")).otherwise(col("text")).alias("kept"),
    )


def _build_candidate_suffixes(texts: DataFrame, length: int) -> tuple[DataFrame, int]:
    """Return the suffixes that may be part of a repeat and their total size in bytes. ``behind`` is stored reversed."""
    state = LoopState()
    anchors = texts.mapInArrow(partial(_find_anchors, length), _ANCHORS_SCHEMA)
    anchors, _ = state.advance(
        anchors.withColumn("serial", monotonically_increasing_id())
    )
    # Anti-join on the ids of singleton anchors, since using the core as a join key would cause skew on frequent cores.
    singletons = (
        anchors.groupBy("core")
        .agg(F.min("serial").alias("serial"), count("*").alias("count"))
        .filter("count = 1")
    )
    anchor = struct("position", "behind", "ahead", "echo")
    candidates = (
        anchors.join(singletons, "serial", "left_anti")
        .groupBy("row")
        .agg(collect_set(anchor).alias("anchors"))
    )
    size = aggregate(
        "anchors", lit(0).cast("long"), lambda acc, x: acc + x["behind"] + x["ahead"]
    )
    candidates, metrics = state.advance(candidates, size=F.sum(size))
    return (
        texts.join(candidates, "row").mapInArrow(_extract_suffixes, _SUFFIXES_SCHEMA),
        metrics["size"] or 0,
    )


def _find_matches(
    suffixes: DataFrame, size: int, length: int, bucket_bytes: int
) -> DataFrame:
    """Compute the match lengths before and after each anchor. An anchor may produce several rows.

    A very common passage can turn whole buckets into boundary prefixes, each with different preceding bytes. A second
    pass therefore range-partitions and sorts the boundary prefixes by those bytes. The few substrings that fall on a
    boundary in both passes are then enumerated and counted directly.
    """
    columns = ["row", "position", "echo", "ahead_match", "behind_match"]
    match_dfs = []
    for lead, other in (("ahead", "behind"), ("behind", "ahead")):
        num_buckets = task_count(suffixes.sparkSession, size, bucket_bytes)
        buckets = suffixes.repartitionByRange(
            min(num_buckets, MAX_TASKS), lead, xxhash64("row", "position")
        )
        sort = partial(_sort_bucket, length, lead, other)
        if num_buckets > MAX_TASKS:
            buckets = buckets.sortWithinPartitions(lead)
            sort = partial(_sort_each_bucket, sort, bucket_bytes)
        result_df = buckets.mapInArrow(
            sort, f"{_SUFFIXES_SCHEMA}, {lead}_match int, {other}_match int"
        )
        result_df, metrics = materialize_with_metrics(
            result_df, size=F.sum(F.length("ahead") + F.length("behind"))
        )
        match_dfs.append(result_df.filter("ahead_match > 0").select(*columns))
        suffixes = result_df.filter(isnotnull(lead)).drop("ahead_match", "behind_match")
        size = metrics["size"] or 0

    substrings = suffixes.withColumn(
        "ahead_match", explode(sequence(length - F.length("behind"), F.length("ahead")))
    )
    substrings = substrings.withColumn("behind_match", length - col("ahead_match"))
    substrings = substrings.withColumns(
        {side: substring(side, 1, f"{side}_match") for side in ("ahead", "behind")}
    )
    duplicates = substrings.groupBy("ahead", "behind").count().filter("count > 1")
    return (
        substrings.join(duplicates, ["ahead", "behind"], "left_semi")
        .select(*columns)
        .union(match_dfs[0])
        .union(match_dfs[1])
    )


def _find_anchors(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "text", size=16 * WINDOW_BYTES):
        data, offsets = to_byte_buffers(chunk["text"])
        for start in range(0, len(data) - length + 1, WINDOW_BYTES):
            anchors = find_anchors(
                data[start : start + WINDOW_BYTES + length - 1], offsets - start, length
            )
            columns = {
                name: getattr(anchors, name).astype(np.int32)
                for name in ("position", "behind", "ahead", "echo")
            }
            yield pa.record_batch(
                {
                    "row": chunk["row"].take(anchors.text),
                    **columns,
                    "core": anchors.core,
                }
            )


def _extract_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    row_counts: Counter[tuple] = Counter()
    for chunk in iter_chunks(batches, "text", size=2**20):
        if len(row_counts) > _MAX_TRACKED_ROWS:
            row_counts.clear()
        # Two copies of a duplicate row are enough to detect all of its repeats.
        keep_mask = []
        for row in chunk["row"].to_pylist():
            row_counts[key := tuple(row.values())] += 1
            keep_mask.append(row_counts[key] <= 2)
        chunk = chunk.filter(pa.array(keep_mask))
        texts, anchors = chunk["text"].to_pylist(), pa.RecordBatch.from_struct_array(
            chunk["anchors"].flatten()
        )
        anchors = anchors.append_column("text", chunk["anchors"].value_parent_indices())
        for start in range(0, len(anchors), _SUFFIXES_PER_BATCH):
            batch = anchors.slice(start, _SUFFIXES_PER_BATCH)
            locations = list(
                zip(
                    *(
                        batch[name].to_numpy().tolist()
                        for name in ("text", "position", "behind", "ahead")
                    )
                )
            )
            yield pa.record_batch(
                {
                    "row": chunk["row"].take(batch["text"]),
                    "position": batch["position"],
                    "echo": batch["echo"],
                    "ahead": [
                        texts[text_idx][pos : pos + ahead]
                        for text_idx, pos, _, ahead in locations
                    ],
                    "behind": [
                        texts[text_idx][pos - behind : pos][::-1]
                        for text_idx, pos, behind, _ in locations
                    ],
                }
            )


def _sort_each_bucket(
    sort: Callable, size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for bucket in iter_chunks(batches, "ahead", "behind", size=size):
        yield from sort([bucket])


def _sort_bucket(
    length: int, lead: str, other: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sort a bucket and yield suffixes with a match or a boundary prefix. Only boundary prefixes retain their bytes."""
    if not (batches := list(batches)):
        return
    bucket = pa.concat_batches(batches)
    del batches
    lead_sorted = sort_strings(bucket[lead])
    bucket = bucket.take(lead_sorted.order)
    lead_match, other_match = _match_lengths(
        lead_sorted, sort_strings(bucket[other]), length
    )

    boundary_bytes = {name: [None] * len(bucket) for name in ("ahead", "behind")}
    for pair, index in _boundary_prefixes(
        bucket[lead], bucket[other], lead_sorted, length
    ).items():
        boundary_bytes[lead][index], boundary_bytes[other][index] = pair
    columns = {name: bucket[name] for name in ("row", "position", "echo")}
    columns |= {
        name: pa.array(values, pa.binary()) for name, values in boundary_bytes.items()
    }
    result = pa.record_batch(
        columns | {f"{lead}_match": lead_match, f"{other}_match": other_match}
    )
    yield result.filter((lead_match > 0) | result[lead].is_valid().to_numpy(False))
    release_memory()


def _match_lengths(
    lead_sorted: SortedStrings, other_sorted: SortedStrings, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's match lengths on the leading and opposite sides, in ``lead_sorted`` order.

    A substring with ``size`` leading bytes is repeated if another suffix shares its prefix class on both sides.
    """
    num_suffixes = len(lead_sorted.order)
    other_ranks = np.argsort(other_sorted.order)
    lead_bound = lead_sorted.longest_match()
    other_bound = other_sorted.longest_match()[other_ranks]
    lead_match, other_match = np.zeros((2, num_suffixes), np.int32)
    for size in range(length - other_bound.max(), lead_bound.max() + 1):
        candidates = np.flatnonzero(
            (lead_bound >= size) & (other_bound >= length - size)
        )
        repeated = candidates[
            is_repeated(
                lead_sorted.classes(size)[candidates] << 32
                | other_sorted.classes(length - size)[other_ranks[candidates]]
            )
        ]
        lead_match[repeated] = size
        other_match[repeated] = other_match[repeated].clip(min=length - size)
    return lead_match, other_match


def _boundary_prefixes(
    lead_bytes: pa.Array, other_bytes: pa.Array, lead_sorted: SortedStrings, length: int
) -> dict[tuple, int]:
    """Map each (boundary prefix, opposite side) pair totaling at least ``length`` bytes to its row index.

    A boundary prefix is the longest prefix a suffix shares with the first or last suffix of the sorted bucket.
    Equal pairs are deduplicated, since they have already matched each other.
    """
    adjacent_lcp = lead_sorted.shared[1:-1]
    lcp_with_first = np.minimum.accumulate(
        np.append(len(lead_bytes[0].as_py()), adjacent_lcp)
    )
    lcp_with_last = np.minimum.accumulate(
        np.append(adjacent_lcp, len(lead_bytes[-1].as_py()))[::-1]
    )[::-1]
    prefix_lengths = np.maximum(lcp_with_first, lcp_with_last)
    indices = np.flatnonzero(
        prefix_lengths + np.diff(to_byte_buffers(other_bytes)[1]) >= length
    )
    candidates = zip(
        lead_bytes.take(indices).to_pylist(),
        other_bytes.take(indices).to_pylist(),
        indices.tolist(),
    )
    return {
        (lead[: prefix_lengths[index]], other): index
        for lead, other, index in candidates
    }


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    merged_spans, cleaned_texts = [], []
    for text, packed_spans in zip(texts, spans):
        starts, ends = (
            _merge_spans(packed_spans.values.to_numpy())
            if packed_spans.is_valid
            else ([], [])
        )
        text = text.as_py() or b""
        merged_spans.append(list(zip(starts, ends)))
        cleaned_texts.append(
            b"".join(
                text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
            )
        )
    return pa.StructArray.from_arrays(
        [pa.array(merged_spans, _SPANS_TYPE), pa.array(cleaned_texts, pa.binary())],
        ["spans", "kept"],
    )


def _merge_spans(spans: np.ndarray) -> tuple[list[int], list[int]]:
    """Merge overlapping or adjacent spans, packed as ``start << 32 | end``, and return their starts and ends."""
    starts = np.sort(spans >> 32)
    ends = np.sort(spans & 0xFFFFFFFF)
    has_gap = starts[1:] > ends[:-1]
    return (
        starts[np.append(True, has_gap)].tolist(),
        ends[np.append(has_gap, True)].tolist(),
    )
