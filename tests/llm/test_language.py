"""Test language identification against a pure-Python backoff reference and on held-out documents."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from tests.llm.texts import documents, with_conflicting_columns, words
from tests.support import assert_same_rows, collect_as_pandas
from tradegrain.llm import jobs
from tradegrain.llm.language import MAX_BROADCAST_ENTRIES, fit_language_model

ALPHABETS = {"aa": "abcdeio", "bb": "cdefgouü", "cc": "абвгдеo"}
TRAINING_ROWS = [
    (" ".join(words(n, 80, letters)), lang)
    for lang, letters in ALPHABETS.items()
    for n in (1, 2, 2)
]


def features(word, level):
    return (
        [f" {word} "[start : start + level] for start in range(len(word) + 3 - level)]
        if level
        else [word]
    )


def reference_prediction(text, threshold):
    counts = defaultdict(Counter)
    for training_text, lang in TRAINING_ROWS:
        for level in range(4):
            counts[lang, level].update(
                feature
                for word in training_text.split()
                for feature in features(word, level)
            )

    def score_feature(feature, level):
        frequencies = (
            counts[lang, level][feature] / counts[lang, level].total()
            for lang in ALPHABETS
        )
        return [
            math.log(4 * freq / threshold) if freq >= threshold else 0
            for freq in frequencies
        ]

    def score_word(word):
        for level in (0, 3, 2, 1):
            if known_scores := [
                scores
                for feature in features(word, level)
                if any(scores := score_feature(feature, level))
            ]:
                return np.mean(known_scores, axis=0)

    logits = sum(map(score_word, text.split())) / math.sqrt(len(text.split()))
    return list(ALPHABETS)[logits.argmax()], float(
        1 / np.exp(logits - logits.max()).sum()
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (None, *row)
        for row in [
            *TRAINING_ROWS,
            (None, "dd"),
            ("", "dd"),
            ("123", "dd"),
            ("no label", None),
        ]
    ]
    return fit_language_model(
        with_conflicting_columns(documents(spark, rows, "lang string")),
        3,
        min_frequency=0.005,
    )


def collect_predictions(spark, model, texts):
    return [
        tuple(pred)
        for (pred,) in documents(spark, enumerate(texts))
        .select(model.predict("text"))
        .collect()
    ]


def test_prefers_known_words_and_backs_off_to_ngrams(spark, model):
    texts = [
        *TRAINING_ROWS[1][0].split()[:20],
        *words("new", 40, "abcdefgвгz"),
        " ".join(words("mix", 6, "cdeo")),
        "zzz",
    ]
    assert_same_rows(
        collect_predictions(spark, model, texts),
        [reference_prediction(text, 0.005) for text in texts],
        1e-5,
    )


def test_handles_edge_case_texts(spark, model):
    long_text = " ".join(
        words(3, 20_000, ALPHABETS["aa"]) + words(4, 150_000, ALPHABETS["cc"])
    )
    predictions = collect_predictions(
        spark, model, [None, "", "12 + 3!", "́", long_text, TRAINING_ROWS[3][0].upper()]
    )
    assert predictions[:4] == [("und", 0)] * 4 and [
        lang for lang, _ in predictions[4:]
    ] == ["cc", "bb"]


@pytest.mark.parametrize("broadcast_entries", [MAX_BROADCAST_ENTRIES, 0])
def test_breaks_language_ties_alphabetically(spark, broadcast_entries):
    tied_df = documents(
        spark,
        [(1, TRAINING_ROWS[0][0], "y"), (2, TRAINING_ROWS[0][0], "x")],
        "lang string",
    )
    model = fit_language_model(tied_df, broadcast_entries=broadcast_entries)
    assert model.identify(documents(spark, [(1, "abc")])).first().language == ("x", 0.5)


def test_language_entries_are_independent_of_language_count(spark):
    def fit_entries(num_other_langs):
        rows = [
            (0, " ".join(words("rich", 30_000)), "rich"),
            *[(n, "few words", f"l{n}") for n in range(num_other_langs)],
        ]
        return (
            fit_language_model(documents(spark, rows, "lang string"))
            .entries.where("lang = 'rich'")
            .toArrow()
        )

    assert fit_entries(3).sort_by("feature") == fit_entries(99).sort_by("feature")


def test_join_fallback_matches_broadcast_predictions(spark, model):
    texts = [None, "", "12", chr(0x301), "zzz", "zzz", *words("new", 40, "abcdefgвгz")]
    texts += [text for text, _ in TRAINING_ROWS]
    docs = with_conflicting_columns(documents(spark, [(None, text) for text in texts]))
    joined_df = replace(model, table=None).identify(docs)
    assert joined_df.columns == [*docs.columns, "language"]
    assert_same_rows(
        joined_df.select("text", "language.*"),
        model.identify(docs).select("text", "language.*"),
        1e-5,
    )


def test_empty_training_set_predicts_undetermined(spark):
    assert collect_predictions(
        spark, fit_language_model(documents(spark, [], "lang string")), ["word"]
    ) == [("und", 0)]


def test_held_out_accuracy_on_corpus(spark, medium_dir):
    predictions = collect_as_pandas(jobs.document_languages(spark, medium_dir)).merge(
        pd.read_parquet(f"{medium_dir}/documents.parquet")
    )
    held_out = predictions[predictions["held_out"]]
    assert (
        len(predictions) == 1000
        and (held_out["lang_pred"] == held_out["lang"]).mean() >= 0.97
    )
