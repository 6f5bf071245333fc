"""Tests for toxicity classification with positive-unlabelled (PU) learning."""

from __future__ import annotations

import math
import random
import zlib
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from tests.llm.texts import documents, with_conflicting_columns, words
from tests.support import collect_as_pandas
from tradegrain.llm import jobs, toxicity
from tradegrain.llm.corpus import is_held_out, train_toxicity_model
from tradegrain.llm.toxicity import (
    CueDensities,
    ToxicitySettings,
    drop_toxic,
    fit_toxicity,
    minimise_pu_risk,
)
from tradegrain.llm.words import Words, is_letter
from tradegrain.sources.literals import literal_table

# Synthetic placeholder words used instead of real insults.
INSULTS = ["zorgax", "zorgaxen", "vexwyz", "quazzy"]
VOCABULARY = words("vocabulary", 500)


def make_text(doc_id):
    rng = random.Random(doc_id)
    clean_words = rng.choices(VOCABULARY, k=rng.randint(20, 200))
    return " ".join(clean_words + rng.choices(INSULTS, k=3) * (doc_id % 4 == 0))


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on a corpus where a quarter of the documents are toxic and only a third of those are labelled."""
    rows = [(n, make_text(n)) for n in range(600)] + [
        (None, "no id"),
        (601, None),
        (602, ""),
        (12, make_text(12)),
    ]
    positive_ids = literal_table(
        spark, [(None,), (0,), *zip(range(0, 600, 12))], "doc_id long"
    )
    docs = with_conflicting_columns(documents(spark, rows))
    return fit_toxicity(docs, positive_ids, 0.25, ToxicitySettings(max_unlabelled=500))


def test_model_is_robust_to_unlabelled_positives(spark, model):
    docs = with_conflicting_columns(
        documents(spark, [(n, make_text(n)) for n in range(900)])
    )
    clean_rows = drop_toxic(docs, model).select("doc_id", "score").collect()
    assert {row.score for row in clean_rows} == {"my score"}
    assert (
        len({row.doc_id for row in clean_rows} ^ {n for n in range(900) if n % 4}) <= 5
    )


def test_scores_edge_case_texts_without_truncation(spark, model):
    clean_text = " ".join(VOCABULARY * 300)
    texts = [
        None,
        "",
        "!!! 123",
        clean_text,
        f"{clean_text} {'QUAZZY zorgax ' * 3000}",
        "you zorgaxish vexwyz",
    ]
    scores = [
        score
        for (score,) in documents(spark, enumerate(texts))
        .select(model.score("text"))
        .collect()
    ]
    assert (
        0
        <= scores[0]
        == scores[1]
        == scores[2]
        <= scores[3]
        < 0.5
        <= min(scores[4:])
        <= max(scores)
        <= 1
    )


def test_detects_toxic_passage_in_long_clean_text(spark, model):
    clean_texts = [
        " ".join(random.Random(n).choices(VOCABULARY, k=2500 + 37 * n))
        for n in range(20)
    ]
    texts = [
        f"{padding} {make_text(1000 + 4 * n)} {padding}"
        for n, padding in enumerate(clean_texts)
    ]
    scores = [
        score
        for (score,) in documents(spark, enumerate(texts + clean_texts))
        .select(model.score("text"))
        .collect()
    ]
    assert max(scores[20:]) < 0.5 <= min(scores[:20])


def test_score_is_max_over_full_text_and_sliding_windows():
    tokenized = Words(["zorgax"], is_letter)
    cues = tokenized.hash(tokenized.starts, tokenized.starts + [4, 7])
    model = toxicity.ToxicityModel(
        np.sort(cues), np.array([0.3, 0.5])[np.argsort(cues)], -2.0
    )

    def reference_score(tokens):
        def logit(window, size):
            weight_sum = sum(
                0.3 * word.startswith("zorg") + 0.5 * (word == "zorgax")
                for word in window
            )
            return weight_sum / (1 + size / 100) ** 0.75 - 2

        window_logits = [
            logit(tokens[start : start + 256], 256)
            for start in range(0, len(tokens) - 128, 128)
        ]
        return 1 / (1 + math.exp(-max([logit(tokens, len(tokens)), *window_logits])))

    rng = random.Random(2)
    sizes = [0, 1, 200, 256, 257, 384, 385, 5000, 120_000]
    texts = [
        rng.choices(
            ["zorgax", "zorgaxen", "zor", "calm"], [1, 1, 1, 20 + size / 50], k=size
        )
        for size in sizes
    ]
    assert model._scores(list(map(" ".join, texts))).to_pylist() == pytest.approx(
        list(map(reference_score, texts))
    )


def test_cue_count_is_not_capped(spark):
    insults = list(map("".join, product("jqvwxyzäö", repeat=3)))[:700]
    rows = [
        (n, f"{make_text(4 * n + 1)} {f'{insults[n // 4 % 700]} ' * 3 * (n % 4 == 0)}")
        for n in range(11_200)
    ]
    docs = documents(spark, rows)
    model = fit_toxicity(docs, docs.where("doc_id % 4 = 0"), 0.25)
    unseen_docs = documents(
        spark,
        enumerate(f"{make_text(1)} {insult} {insult} {insult}" for insult in insults),
    )
    assert len(model.cues) >= 700 and drop_toxic(unseen_docs, model).isEmpty()


def test_pu_risk_applies_non_negative_correction():
    """Each positive has a unique cue, so an uncorrected model would overfit and predict all unlabelled texts clean."""
    is_positive = np.arange(400) < 40
    toxic_indices = np.flatnonzero(is_positive | (np.arange(400) % 4 == 0))
    rows = np.append(toxic_indices, np.arange(40))
    columns = np.append(np.full(len(toxic_indices), 40), np.arange(40))
    densities = CueDensities(rows, columns, np.ones(len(rows)), views=np.ones(400, int))
    weights, bias = minimise_pu_risk(densities, 41, is_positive, ~is_positive, 0.25)
    assert bias < 0 < bias + weights[40]


def test_empty_training_set_yields_zero_scores(spark):
    empty_docs = documents(spark, [])
    model = fit_toxicity(empty_docs, empty_docs, 0.1)
    assert drop_toxic(empty_docs, model).collect() == []
    assert documents(spark, [(1, "zorgax")]).select(model.score("text")).first()[0] == 0


def test_held_out_rows_are_excluded_from_training(spark):
    docs = documents(spark, [(n, make_text(n)) for n in range(200)])
    labels = docs.select("doc_id", (col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    corrupted_labels = labels.withColumn(
        "toxic", when(is_held_out(), 1).otherwise(col("toxic"))
    )
    first = train_toxicity_model(docs, labels)
    second = train_toxicity_model(
        docs.where(~is_held_out()).repartition(3), corrupted_labels
    )
    assert len(first.cues) and list(first.weights) == list(second.weights)


def test_held_out_accuracy_on_corpus(spark, medium_dir):
    scored = collect_as_pandas(jobs.toxicity_scores(spark, medium_dir))
    assert list(scored["held_out"]) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scored["doc_id"]
    ]
    held_out = scored[scored["held_out"]].merge(
        pd.read_parquet(f"{medium_dir}/labels.parquet")
    )
    positive_rates = held_out.groupby("toxic")["predicted"].mean()
    assert positive_rates[0] <= 0.03 and positive_rates[1] >= 0.8
