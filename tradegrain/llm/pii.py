"""PII detection and masking using weak supervision (Ratner et al. 2016).

Validated email addresses, IP addresses, card numbers and international phone numbers are always treated as PII. Looser
patterns generate additional candidate spans, on which regex, gazetteer and context labelers vote. Spark counts the
vote patterns across the corpus, and expectation-maximization estimates each labeler's reliability from their
agreement. The resulting soft labels train a span classifier that also uses word shape and context features.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, isnotnull, when

from tradegrain.llm.batches import (
    iter_chunks,
    limit_arrow_batch_size,
    map_texts,
    sigmoid,
    to_python_strings,
)
from tradegrain.llm.pii_rules import (
    BASE_PATTERNS,
    KINDS,
    LABELERS,
    LOOSE_PATTERNS,
    Candidate,
    Labeler,
    base_spans,
    loose_spans,
)
from tradegrain.scratch import materialize

# Prior on labeler reliability, as pseudo-counts: 17 correct votes out of 20.
_PRIOR_RIGHT, _PRIOR_VOTES = 17, 20

_FEATURE_BUCKETS = 2**12
_FEATURES_PER_SPAN = 4

# Patterns are recompiled for every chunk, so use large chunks to amortize the cost.
_CHUNK_BYTES = 2**22


@dataclass(frozen=True)
class PiiModel:
    """A logistic regression classifier over labeler votes and hashed span features."""

    labelers: tuple[Labeler, ...]
    reliabilities: np.ndarray
    vote_weights: np.ndarray
    trait_weights: np.ndarray

    def spans(self, text: Column | str) -> Column:
        """Return the ``kind``, ``start`` and ``end`` of every PII span in the full text, sorted by kind, then start.

        Offsets are in code points, end exclusive. Base spans of different kinds may overlap; loose spans never overlap
        another span. A null or empty text has no spans, and spans exactly on the decision boundary are excluded.
        """
        span_type = pa.struct(
            [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
        )

        def detect_batch(texts: list[str]) -> pa.Array:
            return pa.array(
                [[span[:3] for span in spans] for spans in self._detect(texts)],
                pa.list_(span_type),
            )

        return map_texts(
            text,
            detect_batch,
            "array<struct<kind: string, start: long, end: long>>",
            _CHUNK_BYTES,
        )

    def masked(self, text: Column | str) -> Column:
        """Replace each PII span with its kind, e.g. ``[EMAIL]``. Overlapping spans are merged; nulls are preserved."""

        def mask_batch(texts: list[str]) -> pa.Array:
            return pa.array(map(_mask_spans, texts, self._detect(texts)), pa.string())

        return when(
            isnotnull(text), map_texts(text, mask_batch, "string", _CHUNK_BYTES)
        )

    def _detect(self, texts: list[str]) -> Iterator[list[Candidate]]:
        for text, candidates in zip(texts, find_candidates(texts)):
            covered = bytearray(len(text) if candidates else 0)
            accepted = []
            for span in candidates:
                if span.kind in BASE_PATTERNS or (
                    not any(covered[span.start : span.end]) and self._accepts(span)
                ):
                    covered[span.start : span.end] = b"\1" * (span.end - span.start)
                    accepted.append(span)
            yield sorted(
                accepted, key=lambda span: (KINDS.index(span.kind), span.start)
            )

    def _accepts(self, span: Candidate) -> bool:
        votes = [labeler(span) for labeler in self.labelers]
        return (
            1 in votes
            and self.vote_weights @ votes
            + self.trait_weights[_hash_features(span)].sum()
            > 0
        )


def fit_pii(
    docs: DataFrame, labelers: Sequence[Labeler] = LABELERS, max_examples: int = 50_000
) -> PiiModel:
    """Fit a PII model on the unlabeled ``text`` column. Other columns are ignored, and duplicate rows each count.

    Reliabilities are estimated from all candidates, as there are at most ``3 ** len(labelers)`` vote patterns. The
    classifier is trained on the ``max_examples`` most frequent combinations of votes and features. If there are no
    candidates, as with empty input, the model reduces to a majority vote.
    """
    limit_arrow_batch_size(docs.sparkSession)
    span_votes = docs.select("text").mapInArrow(
        partial(_apply_labelers, labelers), "votes array<tinyint>, traits array<int>"
    )
    examples = materialize(span_votes.groupBy("votes", "traits").count())
    vote_patterns = (
        examples.groupBy("votes").agg(F.sum("count").alias("count")).toArrow()
    )
    reliabilities = estimate_reliabilities(
        _to_matrix(vote_patterns["votes"], len(labelers)),
        vote_patterns["count"].to_numpy(),
    )

    top_examples = (
        examples.orderBy(desc("count"), "votes", "traits").limit(max_examples).toArrow()
    )
    votes = _to_matrix(top_examples["votes"], len(labelers))
    features = _to_matrix(top_examples["traits"], _FEATURES_PER_SPAN)
    weights = _fit_classifier(
        votes,
        features,
        np.log1p(top_examples["count"].to_numpy()),
        _log_odds(reliabilities),
    )
    return PiiModel(tuple(labelers), reliabilities, *weights)


def mask_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Mask PII in the ``text`` column of ``docs``, preserving all rows and other columns."""
    return docs.withColumn("text", model.masked("text"))


def find_candidates(texts: list[str]) -> list[list[Candidate]]:
    """Return each text's base spans, then its loose spans. An RE2 prefilter limits the Python scan to matching texts."""
    candidates = [[] for _ in texts]
    text_array = pa.array(texts, pa.string())
    for kind, pattern in (*BASE_PATTERNS.items(), *LOOSE_PATTERNS):
        find_spans = base_spans if kind in BASE_PATTERNS else loose_spans
        for row in pc.indices_nonzero(
            pc.match_substring_regex(text_array, pattern)
        ).to_pylist():
            candidates[row] += find_spans(kind, pattern, texts[row])
    return [list(dict.fromkeys(spans)) for spans in candidates]


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy when it does not abstain, using expectation-maximization.

    Each row of ``votes`` is a vote pattern, and ``counts`` holds the number of spans with that pattern. Labelers are
    assumed to make independent errors and to be no worse than chance.
    """
    reliabilities = np.full(votes.shape[1], _PRIOR_RIGHT / _PRIOR_VOTES)
    # Ignore single-vote patterns: they carry no information about reliability and only slow convergence.
    counts = counts * (np.count_nonzero(votes, axis=1) > 1)
    for _ in range(1000):
        pii_probabilities = sigmoid(votes @ _log_odds(reliabilities))
        expected_correct = (counts * pii_probabilities) @ (votes > 0) + (
            counts * (1 - pii_probabilities)
        ) @ (votes < 0)
        updated = (
            (expected_correct + _PRIOR_RIGHT) / (counts @ (votes != 0) + _PRIOR_VOTES)
        ).clip(0.5, 0.995)
        if np.allclose(updated, reliabilities, rtol=0, atol=1e-9):
            break
        reliabilities = updated
    return reliabilities


def _fit_classifier(
    votes: np.ndarray,
    features: np.ndarray,
    sample_weights: np.ndarray,
    log_odds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit logistic regression on soft labels, L2-regularized toward the label model so rare cases fall back to it.

    Spans with no positive vote are labeled as non-PII. Gradient steps are scaled by a bound on the curvature, so they
    never overshoot.
    """
    labels = sigmoid(votes @ log_odds) * (votes > 0).any(axis=1)
    vote_weights = log_odds.copy()
    feature_weights = np.zeros(_FEATURE_BUCKETS)

    def sum_by_feature(values: np.ndarray) -> np.ndarray:
        return np.bincount(
            features.ravel(), np.repeat(values, _FEATURES_PER_SPAN), _FEATURE_BUCKETS
        )

    curvature = (
        sample_weights * (np.count_nonzero(votes, axis=1) + _FEATURES_PER_SPAN) / 4
    )
    vote_steps = 1 / (curvature @ np.abs(votes) + 1)
    feature_steps = 1 / (sum_by_feature(curvature) + 1)
    for _ in range(500):
        errors = sample_weights * (
            sigmoid(votes @ vote_weights + feature_weights[features].sum(axis=1))
            - labels
        )
        vote_weights -= vote_steps * (errors @ votes + vote_weights - log_odds)
        feature_weights -= feature_steps * (sum_by_feature(errors) + feature_weights)
    return vote_weights, feature_weights


def _hash_features(span: Candidate) -> list[int]:
    features = (
        "",
        _word_shape(span.value),
        len(span.value).bit_length(),
        (_word_shape(span.before[-2:]), _word_shape(span.after[:1])),
    )
    return [
        zlib.crc32(f"{span.kind} {index} {feature}".encode()) % _FEATURE_BUCKETS
        for index, feature in enumerate(features)
    ]


def _word_shape(text: str) -> str:
    """Replace each alphanumeric run with ``9`` (digits), ``a`` (letters) or ``x`` (mixed)."""
    return re.sub(
        r"[^\W_]+",
        lambda match: "9" if match[0].isdigit() else "a" if match[0].isalpha() else "x",
        text,
    )


def _apply_labelers(
    labelers: Sequence[Labeler], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "text", size=_CHUNK_BYTES):
        spans = [
            span
            for candidates in find_candidates(to_python_strings(chunk["text"]))
            for span in candidates
        ]
        votes = pa.array(
            [[labeler(span) for labeler in labelers] for span in spans],
            pa.list_(pa.int8()),
        )
        yield pa.record_batch(
            {
                "votes": votes,
                "traits": pa.array(map(_hash_features, spans), pa.list_(pa.int32())),
            }
        )


def _mask_spans(text: str, spans: list[Candidate]) -> str:
    parts, position = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= position:
            parts += [text[position : span.start], f"[{span.kind.upper()}]"]
        position = max(position, span.end)
    return "".join([*parts, text[position:]])


def _to_matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().astype(np.int64).reshape(-1, width)


def _log_odds(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))
