"""Near-duplicate detection using ProbMinHash signatures, LSH banding and exact verification.

Two texts are linked if the probability Jaccard similarity of their weighted shingles meets the threshold. A duplicate
class is a connected component of those links. Buckets are never capped or expanded into all of their pairs:

1. Exact duplicates are collapsed, so only one copy goes through banding.
2. Each bucket member is verified against the bucket's most central text (its hub). This links most near duplicates.
3. Buckets that still contain multiple classes are split into tiles of bounded size. Within a tile, texts outside the
   largest class are compared with the other texts, and only links that merge two classes are returned.
4. If the texts outside a bucket's largest class exceed one tile, as when unrelated texts share boilerplate, a prefix
   filter first prunes the texts that cannot link to another class. The filter has no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tradegrain.functions.hashing import hash_bucket
from tradegrain.llm.batches import (
    iter_chunks,
    limit_arrow_batch_size,
    ragged_indices,
    to_python_strings,
)
from tradegrain.llm.components import connected_components
from tradegrain.llm.probminhash import (
    probability_jaccard,
    build_shingles,
    compute_signatures,
)
from tradegrain.llm.words import distinct, mix64
from tradegrain.operators.grouping import task_count
from tradegrain.operators.joins import (
    broadcast_if_small,
    broadcast_if_small_with_metrics,
)
from tradegrain.scratch import MeasuredDataFrame, materialize, materialize_with_metrics

# Each text counts as at least this many shingles when sizing tiles, which also bounds the number of texts per tile.
_MIN_LOAD = 1000

_SPOKES_PER_REPLICA = 50


@dataclass(frozen=True)
class DuplicateSettings:
    """Settings for near-duplicate detection.

    With the defaults, banding misses 6 in 100,000 links at a similarity of exactly 0.8, and 3 in ten million at 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 6
    tile_shingles: int = (
        400_000  # per side of a tile; affects speed and memory, never the result
    )

    @property
    def max_spread(self) -> float:
        """The maximum spread of a linked pair: total weight divided by shared weight, summed over both texts.

        The similarity is at most ``1 / (spread - 1)``, with equality when no shingle repeats.
        """
        return 1 + 1 / self.least_similarity

    @property
    def least_similarity(self) -> float:
        """The threshold minus a tolerance for floating-point rounding errors."""
        return self.threshold - 1e-9


def find_duplicate_classes(
    docs: DataFrame, settings: DuplicateSettings = DuplicateSettings()
) -> DataFrame:
    """Assign each document in ``docs`` (``doc_id``, ``text``) to a duplicate class.

    Returns one row per ``doc_id``, with ``class_id`` (the smallest id in its class) and a ``keep`` flag.

    Matching ignores case and the type of whitespace. Null, empty and blank texts are duplicates of each other. Long
    texts are not truncated and use about 40 bytes of memory per word. Rows with the same id are treated as one
    document, which can match on any of its texts. Rows with a null id are omitted. Other columns are ignored, and
    empty input returns an empty result.
    """
    classes = _assign_classes(docs, settings)
    return classes.select(
        "doc_id", "class_id", (col("doc_id") == col("class_id")).alias("keep")
    )


def drop_near_duplicates(
    docs: DataFrame, settings: DuplicateSettings = DuplicateSettings()
) -> DataFrame:
    """Keep the row with the smallest id in each class from ``find_duplicate_classes``, preserving all columns.

    If multiple rows share that id, the greatest in struct ordering is kept. All rows with a null id are kept.
    """
    is_canonical = col("doc_id") == col("class_id")
    duplicate_ids = _assign_classes(docs, settings).filter(
        ~is_canonical | (col("rows") > 1)
    )
    duplicate_ids, metrics = broadcast_if_small_with_metrics(
        duplicate_ids.select("doc_id", is_canonical.alias("once")),
        once=count_if("once"),
    )
    flagged = docs.select("doc_id", struct("*").alias("document")).join(
        duplicate_ids, "doc_id", "left"
    )
    deduplicated = flagged.filter(isnull("once")).select("document")
    if metrics["once"]:
        deduplicated = deduplicated.union(
            flagged.filter("once")
            .groupBy("doc_id")
            .agg(F.max("document"))
            .drop("doc_id")
        )
    return deduplicated.select("document.*")


def _assign_classes(docs: DataFrame, settings: DuplicateSettings) -> DataFrame:
    """Return each ``doc_id`` with its ``class_id`` and row count (``rows``)."""
    limit_arrow_batch_size(docs.sparkSession)
    docs = docs.select(col("doc_id").cast("long"), "text").filter(isnotnull("doc_id"))
    schema = "doc_id long, content binary, load long, buckets array<long>"
    signatures = materialize(
        docs.mapInArrow(partial(_compute_signatures, settings), schema)
    )
    content_groups = signatures.groupBy("content").agg(
        F.min("doc_id").alias("original"), F.max("doc_id").alias("last")
    )
    with_original = signatures.join(
        broadcast_if_small(content_groups.filter("original < last").drop("last")),
        "content",
        "left",
    )
    is_exact_duplicate = coalesce(col("original") < col("doc_id"), lit(False))

    members = materialize(
        _find_shared_buckets(with_original.filter(~is_exact_duplicate))
    )
    candidates = broadcast_if_small(
        members.groupBy("doc_id").agg(F.sum("size").alias("centrality"))
    )
    texts = materialize(docs.join(candidates, "doc_id", "left_semi").distinct())
    most_central = F.max(struct("centrality", "doc_id")).alias("hub")
    hubs = broadcast_if_small(
        members.join(candidates, "doc_id").groupBy("bucket").agg(most_central)
    )
    spokes = members.join(hubs, "bucket").filter("doc_id != hub.doc_id")
    links = materialize(
        _verify_candidate_pairs(
            spokes.select("hub", "doc_id").distinct(), texts, settings
        )
    )
    classes = _links_to_classes(
        links.union(
            with_original.filter(is_exact_duplicate).select("doc_id", "original")
        )
    )

    cross_class_links = _find_cross_class_links(
        spokes.select("bucket", "doc_id", "load"), classes, texts, settings
    )
    cross_class_links, metrics = materialize_with_metrics(
        cross_class_links, links=count("*")
    )
    if metrics["links"]:
        classes = _links_to_classes(cross_class_links.union(classes))
    min_ids = broadcast_if_small(
        classes.groupBy("class_id").agg(F.min("doc_id").alias("smallest"))
    )
    relabeled = classes.join(min_ids, "class_id").select(
        "doc_id", col("smallest").alias("class_id")
    )
    return _with_class_id(
        signatures.groupBy("doc_id").agg(count("*").alias("rows")), relabeled
    )


def _find_shared_buckets(signatures: DataFrame) -> DataFrame:
    """Return the members of buckets with more than one member, along with the bucket ``size``."""
    members = signatures.select(explode("buckets").alias("bucket"), "doc_id", "load")
    sizes = members.groupBy("bucket").agg(count("*").alias("size"))
    return members.join(
        broadcast_if_small(sizes.filter("size > 1")), "bucket"
    ).distinct()


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, settings: DuplicateSettings
) -> DataFrame:
    """Return the (``hub``, ``doc_id``) pairs that meet the threshold. Large hubs are salted to reduce join skew."""
    salt = hash_bucket(
        ceil(col("hub.centrality") / (settings.bands * _SPOKES_PER_REPLICA)), "doc_id"
    )
    pairs = pairs.select("hub.doc_id", salt, "doc_id").toDF("a", "salt", "b")
    hubs = pairs.select("a", "salt").distinct().join(texts.toDF("a", "text_a"), "a")
    text_pairs = pairs.join(texts.toDF("b", "text_b"), "b").join(hubs, ["a", "salt"])
    return text_pairs.mapInArrow(
        partial(_verify_pair_batches, settings), "a long, b long"
    )


def _links_to_classes(links: DataFrame) -> DataFrame:
    return broadcast_if_small(connected_components(links).toDF("doc_id", "class_id"))


def _with_class_id(df: DataFrame, classes: DataFrame) -> DataFrame:
    return df.join(classes, "doc_id", "left").withColumn(
        "class_id", coalesce("class_id", "doc_id")
    )


def _find_cross_class_links(
    members: DataFrame,
    classes: DataFrame,
    texts: DataFrame,
    settings: DuplicateSettings,
) -> DataFrame:
    members, metrics = _find_unresolved_members(_with_class_id(members, classes))
    if metrics["most"] > settings.tile_shingles:
        is_oversized = col("outside") > settings.tile_shingles
        oversized = members.filter(is_oversized)
        candidate_ids = _find_link_candidates(
            texts.join(oversized, "doc_id", "left_semi"), classes, settings
        )
        pruned = members.filter(~is_oversized).unionByName(
            oversized.join(candidate_ids, "doc_id", "left_semi")
        )
        members, metrics = _find_unresolved_members(
            materialize(pruned.drop("largest", "all", "outside"))
        )

    # Tiles form a grid: members outside the largest class are hashed to rows, and all members to columns.
    num_rows, num_columns = (
        ceil(col(load_col) / settings.tile_shingles) for load_col in ("outside", "all")
    )
    row = when(col("class_id") != col("largest"), hash_bucket(num_rows, "doc_id"))
    grid_members = members.withColumns(
        {"row": row, "column": hash_bucket(num_columns, "doc_id")}
    )
    column_tiles = sequence(
        col("column").cast("long"), num_rows * num_columns - 1, num_columns
    )
    row_tiles = sequence(col("row") * num_columns, (col("row") + 1) * num_columns - 1)
    tiles = grid_members.withColumn(
        "tile", explode(coalesce(array_union(column_tiles, row_tiles), column_tiles))
    ).select(
        "bucket",
        "tile",
        "doc_id",
        "class_id",
        col("row").eqNullSafe(floor(col("tile") / num_columns)).alias("asks"),
        (col("column") == col("tile") % num_columns).alias("answers"),
    )
    num_partitions = task_count(
        texts.sparkSession, metrics["total"], 50 * settings.tile_shingles
    )
    grouped = (
        tiles.join(texts, "doc_id")
        .repartition(num_partitions, "bucket", "tile")
        .groupBy("bucket", "tile")
    )
    return grouped.applyInArrow(
        lambda tile: _link_classes_in_tile(settings, tile), "a long, b long"
    )


def _find_unresolved_members(members: DataFrame) -> MeasuredDataFrame:
    """Return the members of buckets that contain multiple classes, along with load metrics.

    Adds each bucket's ``largest`` class, its total load (``all``) and the load ``outside`` the largest class.
    """
    class_loads = members.groupBy("bucket", "class_id").agg(F.sum("load").alias("load"))
    buckets = class_loads.groupBy("bucket").agg(
        F.max(struct("load", "class_id"))["class_id"].alias("largest"),
        F.sum("load").alias("all"),
        (F.sum("load") - F.max("load")).alias("outside"),
    )
    metric_exprs = {
        "most": zeroifnull(F.max("outside")),
        "total": zeroifnull(F.sum("all")),
    }
    buckets, metrics = broadcast_if_small_with_metrics(
        buckets.filter(col("outside") > 0), **metric_exprs
    )
    return members.join(buckets, "bucket"), metrics


def _find_link_candidates(
    texts: DataFrame, classes: DataFrame, settings: DuplicateSettings
) -> DataFrame:
    """Use a prefix filter to find the ids of all texts that link to another class, with few false positives.

    With shingles sorted from rare to frequent, two texts share nothing before their first common shingle, and at most
    the shorter remainder (``rest``) from there on. Each rare shingle therefore acts as a bucket, and a text is kept
    only if one of its buckets contains a possible match.
    """
    shingles = texts.mapInArrow(
        partial(_list_shingles, settings),
        "doc_id long, text long, bucket long, weight double",
    )
    with_counts = shingles.join(
        broadcast_if_small(shingles.groupBy("bucket").count().filter("count > 1")),
        "bucket",
        "left",
    )
    rarest_first = sort_array(collect_list(struct("count", "bucket", "weight")))
    per_text = (
        with_counts.fillna(1, ["count"])
        .groupBy("doc_id", "text")
        .agg(rarest_first.alias("shingles"))
    )
    schema = "bucket long, doc_id long, weight double, rest long, excess double"
    prefixes = _with_class_id(
        materialize(per_text.mapInArrow(partial(_prefix_shingles, settings), schema)),
        classes,
    )
    bounds = struct(
        F.min("weight").alias("weight"),
        F.max("rest").alias("rest"),
        F.max("excess").alias("excess"),
    )
    bucket_bounds = (
        prefixes.groupBy("bucket")
        .agg(when(F.min("class_id") < F.max("class_id"), bounds).alias("best"))
        .dropna()
    )
    max_overlap = least("rest", "best.rest")
    doc_ratio, match_ratio = (
        col(f"{side}weight") / (max_overlap + col(f"{side}excess"))
        for side in ("", "best.")
    )
    candidates = prefixes.join(broadcast_if_small(bucket_bounds), "bucket").filter(
        doc_ratio + greatest(match_ratio, lit(1.0)) <= settings.max_spread
    )
    return candidates.select("doc_id").distinct()


def _compute_signatures(
    settings: DuplicateSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    signature_size = settings.bands * settings.band_rows
    for chunk in iter_chunks(batches, "text"):
        texts = to_python_strings(chunk["text"])
        shingles = build_shingles(texts, settings.shingle_words)
        registers = mix64(
            compute_signatures(shingles, signature_size)
            + np.arange(signature_size, dtype=np.uint64)
        )
        buckets = registers.reshape(-1, settings.band_rows).sum(axis=1).view(np.int64)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "content": [xxhash.xxh3_128_digest(text.encode()) for text in texts],
                "load": np.diff(shingles.offsets).clip(_MIN_LOAD),
                "buckets": pa.ListArray.from_arrays(
                    np.arange(0, len(buckets) + 1, settings.bands), buckets
                ),
            }
        )


def _verify_pair_batches(
    settings: DuplicateSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "text_a", "text_b"):
        shingles_a, shingles_b = (
            build_shingles(to_python_strings(chunk[name]), settings.shingle_words)
            for name in ("text_a", "text_b")
        )
        similarity = np.array(
            [
                probability_jaccard(shingles_a.of(row), shingles_b.of(row))
                for row in range(len(chunk))
            ]
        )
        yield chunk.select(["a", "b"]).filter(similarity >= settings.least_similarity)


def _link_classes_in_tile(settings: DuplicateSettings, tile: pa.Table) -> pa.Table:
    """Return the links that merge classes within a tile.

    Each query text (``asks``) is screened against all target texts (``answers``) in one vectorized pass. Only pairs
    that could add a link are verified exactly.
    """
    shingle_chunks = [
        build_shingles(to_python_strings(chunk["text"]), settings.shingle_words)
        for chunk in iter_chunks(tile.to_batches(), "text")
    ]
    doc_shingles = [
        shingles.of(row)
        for shingles in shingle_chunks
        for row in range(len(shingles.offsets) - 1)
    ]
    hashes, weights = map(np.concatenate, zip(*doc_shingles))
    ends = np.cumsum([len(doc_hashes) for doc_hashes, _ in doc_shingles])
    starts = np.append(0, ends[:-1])
    shingle_ids = distinct(hashes)[1]
    total_weights = np.add.reduceat(weights, starts)
    query_weights = np.zeros(shingle_ids.max() + 1)
    labels = tile["class_id"].to_numpy().copy()
    is_target = tile["answers"].to_numpy()
    links = []
    for query in np.flatnonzero(tile["asks"].to_numpy()):
        query_shingle_ids = shingle_ids[starts[query] : ends[query]]
        query_weights[query_shingle_ids] = doc_shingles[query][1]
        matched_weights = query_weights[shingle_ids]
        query_weights[query_shingle_ids] = 0
        query_overlap, target_overlap = (
            np.add.reduceat(side, starts).clip(1e-9)
            for side in (matched_weights, weights * (matched_weights > 0))
        )
        spreads = total_weights[query] / query_overlap + total_weights / target_overlap
        for target in np.flatnonzero(
            is_target & (spreads <= settings.max_spread) & (labels != labels[query])
        ):
            is_cross_class = labels[target] != labels[query]
            if (
                is_cross_class
                and probability_jaccard(doc_shingles[query], doc_shingles[target])
                >= settings.least_similarity
            ):
                labels[labels == labels[target]] = labels[query]
                links.append((query, target))
    return pa.table(
        [
            tile["doc_id"].take(indices)
            for indices in np.array(links, int).reshape(-1, 2).T
        ],
        ["a", "b"],
    )


def _list_shingles(
    settings: DuplicateSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "text"):
        texts = to_python_strings(chunk["text"])
        hashes, weights, offsets = build_shingles(texts, settings.shingle_words)
        row_indices, _ = ragged_indices(np.diff(offsets))
        text_hashes = np.array(
            [xxhash.xxh3_64_intdigest(text.encode()) >> 1 for text in texts]
        )
        arrays = [
            chunk["doc_id"].take(row_indices),
            text_hashes[row_indices],
            hashes.view(np.int64),
            weights,
        ]
        yield pa.record_batch(arrays, ["doc_id", "text", "bucket", "weight"])


def _prefix_shingles(
    settings: DuplicateSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the shared shingles that could be the first common shingle of a linked pair.

    ``excess`` is the extra weight that repeats add to the remaining shingles (``rest``).
    """
    for batch in batches:
        counts, buckets, weights = (
            values.to_numpy() for values in batch["shingles"].flatten().flatten()
        )
        lengths = batch["shingles"].value_lengths().to_numpy()
        row_indices, positions = ragged_indices(lengths)
        suffix_weights = np.concatenate(
            [
                np.cumsum(doc_weights[::-1])[::-1]
                for doc_weights in np.split(weights, np.cumsum(lengths)[:-1])
            ]
        )
        total_weights = suffix_weights[positions == 0][row_indices]
        suffix_lengths = lengths[row_indices] - positions
        arrays = [
            buckets,
            batch["doc_id"].take(row_indices),
            total_weights,
            suffix_lengths,
            suffix_weights - suffix_lengths,
        ]
        rows = pa.record_batch(arrays, ["bucket", "doc_id", "weight", "rest", "excess"])
        yield rows.filter(
            (counts > 1) & (total_weights / suffix_weights + 1 <= settings.max_spread)
        )
