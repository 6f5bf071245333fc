"""Toxicity scoring with non-negative positive-unlabelled (PU) learning (Kiryo et al. 2017).

Moderators label toxic documents, but there are no negative labels. Unlabelled text is a mixture of both classes with
a known toxic fraction, the class prior, so the negative risk can be estimated as the loss on unlabelled text
minus the prior times the loss on toxic text. Overfitting drives that estimate below zero, in which case training
takes a gradient ascent step on it instead.

Spark counts words and word stems in the training sample and selects the cues: features that are over-represented in
the toxic examples. A linear numpy classifier is fitted on the cue densities. Both training and scoring max-pool over
a document's views, which are its full text and its overlapping passages. Scoring is a single pass with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count_if,
    lit,
    log,
    xxhash64,
    zeroifnull,
)

from tradegrain.llm.batches import (
    iter_chunks,
    limit_arrow_batch_size,
    map_texts,
    counts_to_offsets,
    ragged_indices,
    sigmoid,
    to_python_strings,
)
from tradegrain.llm.words import (
    Words,
    distinct,
    find_in_sorted,
    is_letter,
    iter_word_chunks,
)
from tradegrain.operators.grouping import task_count
from tradegrain.scratch import materialize_with_metrics

_STEM_LENGTHS = (3, 4, 5, 6, 7)

# Cap on a feature's count per document during cue selection.
_MAX_CUE_COUNT = 3

# Densities are per this many words. It is also added to each text's length to avoid extreme values for short texts.
_DENSITY_WORDS = 100

# Length normalisation is sublinear, so that cues spread over a long text still accumulate.
_LENGTH_NORM_EXPONENT = 0.75

# Sliding window stride in words. Each passage is two strides long.
PASSAGE_STRIDE = 128

_EXAMPLES_SCHEMA = (
    "doc_id long, positive boolean, unlabelled boolean, views long, "
    "cells array<struct<view: int, cue: int, density: float>>"
)


@dataclass(frozen=True)
class ToxicitySettings:
    """Training hyperparameters. The two sample size limits also bound the size of the feature matrix."""

    max_positives: int = 4_000
    max_unlabelled: int = 16_000
    min_evidence: float = 15.0  # minimum likelihood-ratio statistic for a cue
    sparsity: float = (
        0.005  # L1 penalty, before division by the square root of the number of positives
    )
    steps: int = 300
    learning_rate: float = 0.1


class CueDensities(NamedTuple):
    """A sparse COO matrix with one column per cue and ``views[i]`` consecutive rows for text ``i``."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    views: np.ndarray

    def evidence(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the weighted sum for each view and the maximum of those sums for each text."""
        view_scores = np.bincount(
            self.rows, weights[self.columns] * self.values, self.views.sum()
        )
        return view_scores, np.maximum.reduceat(
            view_scores, counts_to_offsets(self.views)[:-1]
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier with one weight per feature hash in the sorted ``cues`` array."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return a score from 0 to 1 for how likely the full text or any of its passages is toxic.

        Null and empty texts score the same as texts with no cues. Very long texts are processed in chunks.
        """
        return map_texts(text, self._scores, "double")

    def _scores(self, texts: list[str]) -> pa.Array:
        _, max_scores = _compute_cue_densities(self.cues, texts).evidence(self.weights)
        return pa.array(sigmoid(self.bias + max_scores))


def fit_toxicity(
    docs: DataFrame,
    toxic_ids: DataFrame,
    prior: float,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Fit a model on ``docs`` (``doc_id``, ``text``), given labelled ``toxic_ids`` and the toxic fraction ``prior``.

    Positive and unlabelled examples are sampled by a hash of the id. Null ids are dropped, repeated ids are
    deduplicated and other columns are ignored. With no positive examples, as in an empty table, every text scores 0.
    """
    if not 0 <= prior <= 1:
        raise ValueError("the class prior must lie between 0 and 1")
    limit_arrow_batch_size(docs.sparkSession)
    sample, metrics = materialize_with_metrics(
        _sample_training_docs(docs, toxic_ids, settings), positives=count_if("positive")
    )
    if not metrics["positives"] or not prior:
        return ToxicityModel(np.array([], np.uint64), np.array([]), -np.inf)
    cues = _select_cues(sample, settings)
    examples = (
        sample.mapInArrow(partial(_build_cue_rows, cues), _EXAMPLES_SCHEMA)
        .toArrow()
        .sort_by("doc_id")
    )
    view_counts = examples["views"].to_numpy()
    cells = examples["cells"].combine_chunks()
    view, cue, density = (values.to_numpy() for values in cells.flatten().flatten())
    densities = CueDensities(
        counts_to_offsets(view_counts)[cells.value_parent_indices()] + view,
        cue,
        density,
        view_counts,
    )
    masks = examples["positive"].to_numpy(), examples["unlabelled"].to_numpy()
    # Underestimating the prior costs far more than overestimating it, so add two standard errors for sampling noise.
    prior = min(prior + 2 * np.sqrt(prior * (1 - prior) / masks[1].sum()), 1.0)
    weights, bias = minimise_pu_risk(densities, len(cues), *masks, prior, settings)
    return ToxicityModel(cues[weights > 0], weights[weights > 0], bias)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, keeping all columns. Each row is scored independently."""
    return docs.filter(model.score("text") < threshold)


def minimise_pu_risk(
    densities: CueDensities,
    cue_count: int,
    positive: np.ndarray,
    unlabelled: np.ndarray,
    prior: float,
    settings: ToxicitySettings = ToxicitySettings(),
) -> tuple[np.ndarray, float]:
    """Minimise the non-negative PU risk under the sigmoid loss with Adam. Return non-negative weights and a bias."""
    rows, columns, values, view_counts = densities
    text_idx, _ = ragged_indices(view_counts)
    pos_weights = prior * positive / positive.sum()
    neg_weights = unlabelled / unlabelled.sum() - pos_weights
    l1_penalty = settings.sparsity * prior / np.sqrt(positive.sum())
    # Initialise weights to one: from zero, the model would collapse to the majority class before any weight grew.
    parameters = np.append(np.ones(cue_count), -1.0)
    first_moment, second_moment = np.zeros((2, cue_count + 1))
    for step in range(1, settings.steps + 1):
        view_scores, max_scores = densities.evidence(parameters)
        probs = sigmoid(parameters[-1] + max_scores)
        is_max_view = view_scores == max_scores[text_idx]
        is_overfitting = neg_weights @ probs < 0
        logit_grads = (
            (-neg_weights if is_overfitting else neg_weights - pos_weights)
            * probs
            * (1 - probs)
        )
        logit_grads = (logit_grads / np.bincount(text_idx, is_max_view))[
            text_idx
        ] * is_max_view
        gradient = np.append(
            np.bincount(columns, logit_grads[rows] * values, cue_count) + l1_penalty,
            logit_grads.sum(),
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        learning_rate = settings.learning_rate * (1 - step / (settings.steps + 1))
        parameters -= (
            learning_rate
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
        )
        parameters[:-1] = parameters[:-1].clip(0)
    return parameters[:-1], float(parameters[-1])


def _sample_training_docs(
    docs: DataFrame, toxic_ids: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    def sample_ids(ids: DataFrame, size: int, role: str) -> DataFrame:
        sampled = (
            ids.dropna()
            .distinct()
            .orderBy(xxhash64(lit(role), "doc_id"), "doc_id")
            .limit(size)
        )
        return sampled.withColumn("role", lit(role))

    docs = docs.select(col("doc_id").cast("long"), "text")
    ids = docs.select("doc_id")
    positives = sample_ids(
        ids.join(toxic_ids.select("doc_id"), "doc_id", "left_semi"),
        settings.max_positives,
        "positive",
    )
    role_flags = [
        bool_or(col("role") == role).alias(role) for role in ("positive", "unlabelled")
    ]
    sampled_ids = (
        positives.union(sample_ids(ids, settings.max_unlabelled, "unlabelled"))
        .groupBy("doc_id")
        .agg(*role_flags)
    )
    sampled_docs = docs.join(broadcast(sampled_ids), "doc_id").repartition(
        task_count(docs.sparkSession), "doc_id"
    )
    return sampled_docs.groupBy("doc_id", "positive", "unlabelled").agg(
        F.max("text").alias("text")
    )


def _select_cues(sample: DataFrame, settings: ToxicitySettings) -> np.ndarray:
    """Select significant features that occur in several positives, at twice their rate in other examples or more."""
    counts = sample.mapInArrow(
        _count_features, "feature long, examples long, toxic double, other double"
    )
    counts = counts.groupBy("feature").agg(
        *[F.sum(name).alias(name) for name in counts.columns[1:]]
    )
    counts, totals = materialize_with_metrics(
        counts, toxic=F.sum("toxic"), other=F.sum("other")
    )
    if not totals["toxic"] or not totals["other"]:
        return np.array([], np.uint64)

    pooled_rate = (col("toxic") + col("other")) / (totals["toxic"] + totals["other"])
    g_statistic = sum(
        2 * col(label) * zeroifnull(log(col(label) / (pooled_rate * totals[label])))
        for label in totals
    )
    is_enriched = col("toxic") / totals["toxic"] >= 2 * col("other") / totals["other"]
    cues = counts.filter(
        is_enriched & (col("examples") >= 3) & (g_statistic >= settings.min_evidence)
    )
    return np.sort(
        cues.select("feature").toArrow()["feature"].to_numpy().view(np.uint64)
    )


def _feature_occurrences(
    words: Words, cues: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash of every stem and whole word, restricted to ``cues`` if given."""
    unique_idx, inverse = distinct(words.hashes())
    starts = words.starts[unique_idx, None]
    ends = words.ends[unique_idx, None]
    # Include the trailing space to distinguish a whole word from a stem with the same letters.
    feature_ends = np.hstack([starts + _STEM_LENGTHS, ends + 1])
    hashes = words.hash(starts, np.minimum(feature_ends, ends + 1))
    mask = feature_ends <= ends
    mask[:, -1] = True
    if cues is not None:
        mask &= find_in_sorted(hashes, cues)[1]
    feature_counts = mask.sum(axis=1)
    word_idx, feature_idx = ragged_indices(feature_counts[inverse])
    return (
        word_idx,
        hashes[mask][
            counts_to_offsets(feature_counts)[inverse[word_idx]] + feature_idx
        ],
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def aggregate_counts(counts: pa.Table) -> pa.Table:
        sums = counts.group_by(["text", "feature"], use_threads=False).aggregate(
            [("uses", "sum")]
        )
        return sums.rename_columns({"uses_sum": "uses"})

    for chunk in iter_chunks(batches, "text", size=2**20):
        partial_counts = []
        for text_indices, words in iter_word_chunks(
            to_python_strings(chunk["text"]), is_letter
        ):
            word_idx, hashes = _feature_occurrences(words)
            occurrences = {
                "text": text_indices[words.owners()[word_idx]],
                "feature": hashes,
                "uses": np.ones(len(word_idx), np.int8),
            }
            partial_counts.append(aggregate_counts(pa.table(occurrences)))
            if sum(map(len, partial_counts[1:])) > len(partial_counts[0]):
                partial_counts = [aggregate_counts(pa.concat_tables(partial_counts))]
        counts = (
            aggregate_counts(pa.concat_tables(partial_counts))
            if len(partial_counts) > 1
            else partial_counts[0]
        )
        text_idx, hashes, term_counts = (
            counts[name].to_numpy() for name in ("text", "feature", "uses")
        )
        unique_idx, feature_idx = distinct(hashes)
        is_toxic = chunk["positive"].to_numpy(False)[text_idx]
        capped_counts = term_counts.clip(max=_MAX_CUE_COUNT)
        yield pa.record_batch(
            {
                "feature": hashes[unique_idx].view(np.int64),
                "examples": np.bincount(
                    feature_idx[is_toxic], minlength=len(unique_idx)
                ),
                "toxic": np.bincount(
                    feature_idx, capped_counts * is_toxic, len(unique_idx)
                ).astype(float),
                "other": np.bincount(
                    feature_idx, capped_counts * ~is_toxic, len(unique_idx)
                ).astype(float),
            }
        )


def _compute_cue_densities(cues: np.ndarray, texts: list[str]) -> CueDensities:
    """Compute cue densities per view: the full text first, then each passage if the text is longer than one."""
    lengths = np.zeros(len(texts), np.int64)
    matches = []
    for text_indices, words in iter_word_chunks(texts, is_letter):
        word_idx, hashes = _feature_occurrences(words, cues)
        segment_idx = words.owners()[word_idx]
        stride_idx = (
            lengths[text_indices[segment_idx]] + word_idx - words.offsets[segment_idx]
        ) // PASSAGE_STRIDE
        matches.append(
            [text_indices[segment_idx], stride_idx, np.searchsorted(cues, hashes)]
        )
        lengths[text_indices] += words.counts
    text_idx, stride_idx, columns = np.hstack(matches)
    view_counts = np.where(
        lengths > 2 * PASSAGE_STRIDE, -(-lengths // PASSAGE_STRIDE), 1
    )
    full_text_rows = counts_to_offsets(view_counts)[:-1]
    cell_keys = [full_text_rows[text_idx] << 32 | columns]
    for view in (stride_idx, stride_idx + 1):
        cell_keys.append(
            (cell_keys[0] + (view << 32))[(view > 0) & (view < view_counts[text_idx])]
        )
    cell_keys, counts = np.unique(np.concatenate(cell_keys), return_counts=True)
    view_lengths = np.full(view_counts.sum(), 2 * PASSAGE_STRIDE)
    view_lengths[full_text_rows] = lengths
    rows = cell_keys >> 32
    return CueDensities(
        rows,
        cell_keys & 0xFFFFFFFF,
        counts / (1 + view_lengths[rows] / _DENSITY_WORDS) ** _LENGTH_NORM_EXPONENT,
        view_counts,
    )


def _build_cue_rows(
    cues: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "text"):
        rows, columns, values, view_counts = _compute_cue_densities(
            cues, to_python_strings(chunk["text"])
        )
        arrays = [
            ragged_indices(view_counts)[1][rows].astype(np.int32),
            columns.astype(np.int32),
            values.astype(np.float32),
        ]
        cells = pa.StructArray.from_arrays(arrays, ["view", "cue", "density"])
        cells_per_text = pa.ListArray.from_arrays(
            np.searchsorted(rows, counts_to_offsets(view_counts)), cells
        )
        yield chunk.drop_columns("text").append_column(
            "views", pa.array(view_counts)
        ).append_column("cells", cells_per_text)
