"""Language identification by word frequencies with character n-gram backoff (Jauhiainen et al. 2016).

A word in any language's vocabulary is scored by its log frequency in each language. An out-of-vocabulary word is
scored by its longest n-grams found in the model, backing off to shorter n-grams only if none match. Each text is
assigned the language with the highest mean score over its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    element_at,
    exp,
    inline,
    lit,
    log,
    map_from_entries,
    min_by,
    monotonically_increasing_id,
    sqrt,
    struct,
    transform,
    try_element_at,
    xxhash64,
    zeroifnull,
)

from tradegrain.llm.batches import (
    iter_chunks,
    limit_arrow_batch_size,
    map_texts,
    ragged_indices,
    to_python_strings,
)
from tradegrain.llm.words import (
    Words,
    distinct,
    find_in_sorted,
    is_letter,
    iter_word_chunks,
)
from tradegrain.operators.joins import salted_inner_join
from tradegrain.scratch import materialize, materialize_with_metrics

UNDETERMINED = "und"

# Maximum number of model entries to broadcast. An entry takes about 24 bytes.
MAX_BROADCAST_ENTRIES = 2_500_000


class GainTable(NamedTuple):
    """Model gains in CSR layout: the entries for ``features[i]`` are at ``offsets[i]:offsets[i + 1]``."""

    features: np.ndarray
    offsets: np.ndarray
    languages: np.ndarray
    gains: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: ``entries`` (``feature``, ``lang``, ``gain``), also broadcast as ``table`` if small enough.

    An entry's gain is its log frequency in its language minus the log frequency assigned to unseen features.
    """

    languages: tuple[str, ...]
    max_ngram: int
    entries: DataFrame
    table: Broadcast | None

    def identify(self, docs: DataFrame, name: str = "language") -> DataFrame:
        """Add a struct column ``name`` with the predicted ``lang`` of each full ``text`` and a ``score`` from 0 to 1.

        Null texts and texts without letters get ``und`` with score 0, as does every text if the model is empty.
        Ties are broken by language in code-point order. Long texts are processed in chunks, duplicate rows get the
        same prediction, and other columns are preserved. A model that is too large to broadcast falls back to joins
        and gives the same result.
        """
        if self.table:
            return docs.withColumn(name, self.predict("text"))
        rows = materialize(
            docs.select(
                monotonically_increasing_id().alias("label"), struct("*").alias("row")
            )
        )
        unknown = struct(lit(UNDETERMINED).alias("lang"), lit(0.0).alias("score"))
        predictions = rows.join(
            self._predict_by_joins(rows.select("label", "row.text")), "label", "left"
        )
        return predictions.select(
            col("row").withField(name, coalesce("best", unknown)).alias("row")
        ).select("row.*")

    def predict(self, text: Column | str) -> Column:
        """Return the ``identify`` prediction as a column expression. Requires a broadcast model."""
        if not self.table:
            raise ValueError("the model is too large to broadcast; use identify")
        kernel = partial(_predict, self.table, self.languages, self.max_ngram)
        return map_texts(text, kernel, "lang string, score double")

    def _gains_by_joins(self, words: DataFrame) -> DataFrame:
        """Compute the ``gain`` per ``lang`` for each ``word``, identified by its ``key``."""
        features = words.mapInArrow(
            partial(_list_features, self.max_ngram), "key long, turn long, feature long"
        )
        feature_gains = self.entries.groupBy("feature").agg(
            collect_list(struct("lang", "gain")).alias("gains")
        )
        hits = materialize(
            salted_inner_join(
                materialize(features), materialize(feature_gains), ["feature"]
            )
        )
        first_level_aggs = F.min("turn").alias("turn"), min_by("count", "turn").alias(
            "hits"
        )
        first_level_hits = hits.join(
            hits.groupBy("key", "turn").count().groupBy("key").agg(*first_level_aggs),
            ["key", "turn"],
        )
        gains = first_level_hits.select("key", "hits", inline("gains")).groupBy(
            "key", "lang"
        )
        return materialize(gains.agg(F.sum(col("gain") / col("hits")).alias("gain")))

    def _predict_by_joins(self, texts: DataFrame) -> DataFrame:
        """Predict with joins, scoring each distinct word once. Salting handles skew from common features and words."""
        word_counts = texts.mapInArrow(
            _count_words, "label long, word string, count long"
        )
        word_counts = materialize(word_counts.withColumn("key", xxhash64("word")))
        scored = salted_inner_join(
            word_counts.drop("word"),
            self._gains_by_joins(word_counts.select("key", "word").distinct()),
            ["key"],
        )
        # Decimal sums are order-independent, so ties are preserved.
        total = F.sum(col("count") * col("gain").cast("decimal(14,10)")).cast("double")
        totals = scored.groupBy("label", "lang").agg(
            struct("lang", total).alias("total")
        )
        totals = totals.groupBy("label").agg(
            map_from_entries(collect_list("total")).alias("totals")
        )
        has_letter = bool_or(col("word").rlike(r"\p{L}")).alias("legible")
        lengths = word_counts.groupBy("label").agg(
            F.sum("count").alias("words"), has_letter
        )
        scorable = lengths.filter("legible").join(totals, "label", "left")

        lang_codes = lit(list(self.languages))
        logits = transform(
            lang_codes,
            lambda lang: zeroifnull(try_element_at("totals", lang)) / sqrt("words"),
        )
        with_logits = scorable.withColumn("evidence", logits).withColumn(
            "most", array_max("evidence")
        )
        sum_exp = aggregate(
            "evidence", lit(0.0), lambda acc, logit: acc + exp(logit - col("most"))
        )
        best_lang = element_at(
            lang_codes, array_position("evidence", col("most")).cast("int")
        )
        return with_logits.select(
            "label",
            struct(best_lang.alias("lang"), (1 / sum_exp).alias("score")).alias("best"),
        )


def fit_language_model(
    docs: DataFrame,
    max_ngram: int = 5,
    min_frequency: float = 2e-6,
    broadcast_entries: int = MAX_BROADCAST_ENTRIES,
) -> LanguageModel:
    """Fit a model on the word and n-gram counts of ``docs`` (``text``, ``lang``), skipping rows where either is null.

    A feature is kept if its relative frequency within its language and backoff level reaches ``min_frequency``,
    regardless of other languages; rarer features are treated as unseen. Duplicate rows are each counted, other
    columns are ignored, and empty input gives a model with no languages.
    """
    limit_arrow_batch_size(docs.sparkSession)
    labelled = docs.select(col("lang").alias("label"), "text").dropna()
    words = labelled.mapInArrow(_count_words, "label string, word string, count long")
    words = words.groupBy("label", "word").agg(F.sum("count").alias("count"))
    counts = words.mapInArrow(
        partial(_count_features, max_ngram),
        "lang string, level long, feature long, count long",
    )
    counts = materialize(
        counts.groupBy("lang", "level", "feature").agg(F.sum("count").alias("count"))
    )
    totals = counts.groupBy("lang", "level").agg(F.sum("count").alias("total"))

    frequency = col("count") / col("total")
    frequent_features = counts.join(materialize(totals), ["lang", "level"]).filter(
        frequency >= min_frequency
    )
    entries = frequent_features.select(
        "feature", "lang", log(frequency / (min_frequency / 4)).alias("gain")
    )
    entries, metrics = materialize_with_metrics(
        entries, rows=count("*"), languages=collect_set("lang")
    )
    languages = tuple(sorted(metrics["languages"]))
    table = None
    if metrics["rows"] <= broadcast_entries:
        table = docs.sparkSession.sparkContext.broadcast(
            tuple(_build_gain_table(entries.toArrow(), languages))
        )
    return LanguageModel(languages, max_ngram, entries, table)


def _build_gain_table(entries: pa.Table, languages: tuple[str, ...]) -> GainTable:
    hashes = entries["feature"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    features, starts = np.unique(hashes[order], return_index=True)
    lang_ids = pc.index_in(
        entries["lang"], pa.array(languages, pa.string())
    ).to_numpy()[order]
    gains = entries["gain"].to_numpy()[order].astype(np.float32)
    return GainTable(features, np.append(starts, len(order)), lang_ids, gains)


def _predict(
    table: Broadcast, languages: tuple[str, ...], max_ngram: int, texts: list[str]
) -> pa.Array:
    predictions = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    scorable_rows = [
        row for row, text in enumerate(texts) if any(map(str.isalpha, text))
    ]
    if languages and scorable_rows:
        totals = np.zeros((len(languages), len(scorable_rows)))
        lengths = np.zeros(len(scorable_rows))
        for rows, words in iter_word_chunks(
            [texts[row] for row in scorable_rows], is_letter
        ):
            (unique_idx, inverse), text_idx = distinct(words.hashes()), words.owners()
            word_gains = _compute_word_gains(
                GainTable(*table.value), len(languages), max_ngram, words, unique_idx
            )
            for total, gains in zip(totals, word_gains.T):
                total[rows] += np.bincount(text_idx, gains[inverse], len(rows))
            lengths[rows] += words.counts
        # Words are far from independent, so confidence grows only with the square root of the word count.
        logits = totals / np.sqrt(lengths)
        predictions[scorable_rows] = np.array(languages, object)[logits.argmax(axis=0)]
        scores[scorable_rows] = 1 / np.exp(logits - logits.max(axis=0)).sum(axis=0)
    return pa.StructArray.from_arrays(
        [pa.array(predictions, pa.string()), pa.array(scores)], ["lang", "score"]
    )


def _compute_word_gains(
    table: GainTable, languages: int, max_ngram: int, words: Words, selected: np.ndarray
) -> np.ndarray:
    """Compute each selected word's mean gain per language at the first backoff level with a matching feature."""
    gains = np.zeros((len(selected), languages))
    pending = np.arange(len(selected))
    for level in _backoff_levels(max_ngram):
        word_idx, hashes = _extract_features(words, selected[pending], level)
        feature_idx, is_known = find_in_sorted(hashes, table.features)
        word_idx = pending[word_idx[is_known]]
        feature_idx = feature_idx[is_known]
        hits = np.bincount(word_idx, minlength=len(selected))
        hit_idx, entry_offsets = ragged_indices(
            table.offsets[feature_idx + 1] - table.offsets[feature_idx]
        )
        entry_idx = table.offsets[feature_idx[hit_idx]] + entry_offsets
        rows = word_idx[hit_idx]
        flat_idx = rows * languages + table.languages[entry_idx]
        gains += np.bincount(
            flat_idx, table.gains[entry_idx] / hits[rows], gains.size
        ).reshape(gains.shape)
        pending = pending[hits[pending] == 0]
    return gains


def _backoff_levels(max_ngram: int) -> tuple[int, ...]:
    """Return the n-gram lengths in backoff order; 0 denotes the whole word."""
    return 0, *range(max_ngram, 0, -1)


def _extract_features(
    words: Words, selected: np.ndarray, level: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices into ``selected`` and feature hashes: whole words at level 0, otherwise space-padded n-grams."""
    starts = words.starts[selected]
    ends = words.ends[selected]
    if level == 0:
        return np.arange(len(selected)), ~words.hash(starts, ends)
    word_idx, offsets = ragged_indices(np.maximum(ends - starts + 3 - level, 0))
    ngram_starts = starts[word_idx] - 1 + offsets
    return word_idx, words.hash(ngram_starts, ngram_starts + level)


def _encode_labels(chunk: pa.RecordBatch) -> np.ndarray:
    return chunk["label"].dictionary_encode().indices.to_numpy().astype(np.uint64)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "text", size=2**20):
        for rows, words in iter_word_chunks(
            to_python_strings(chunk["text"]), is_letter
        ):
            text_idx = rows[words.owners()]
            unique_idx, inverse = distinct(
                words.hashes() + _encode_labels(chunk)[text_idx]
            )
            word_strings = pa.array(words.spelled(unique_idx), pa.string())
            arrays = [
                chunk["label"].take(text_idx[unique_idx]),
                word_strings,
                np.bincount(inverse),
            ]
            yield pa.record_batch(arrays, ["label", "word", "count"])


def _list_features(
    max_ngram: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "word"):
        words = Words(to_python_strings(chunk["word"]), is_letter)
        for backoff_step, level in enumerate(_backoff_levels(max_ngram)):
            word_idx, hashes = _extract_features(words, np.arange(len(chunk)), level)
            arrays = [
                chunk["key"].take(word_idx),
                np.full(len(word_idx), backoff_step),
                hashes.view(np.int64),
            ]
            yield pa.record_batch(arrays, ["key", "turn", "feature"])


def _count_features(
    max_ngram: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "word", size=2**22):
        words = Words(to_python_strings(chunk["word"]), is_letter)
        lang_ids = _encode_labels(chunk)
        for level in _backoff_levels(max_ngram):
            word_idx, hashes = _extract_features(words, np.arange(len(chunk)), level)
            unique_idx, inverse = distinct(hashes + lang_ids[word_idx])
            yield pa.record_batch(
                {
                    "lang": chunk["label"].take(word_idx[unique_idx]),
                    "level": np.full(len(unique_idx), level),
                    "feature": hashes[unique_idx].view(np.int64),
                    "count": np.bincount(
                        inverse, chunk["count"].to_numpy()[word_idx]
                    ).astype(np.int64),
                }
            )
