"""Tests for PII detection and masking. All names, addresses, numbers and credentials are synthetic."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import documents, make_prose, with_conflicting_columns
from tests.support import assert_same_rows
from tradegrain.llm import jobs, pii

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

MASKING_CASES = {
    "Mail ann.lee@mail.example.org or 192.0.2.7.": "Mail [EMAIL] or [IP].",
    "\U0001f332 4111 1111 1111 1111 and +1 (202) 555-0143": "\U0001f332 [CARD] and [PHONE]",
    "both 4111111111111111@example.com": "both [EMAIL]",
    "run together: 4111111111111111 192.0.2.7": "run together: [ACCOUNT] [IP]",
    "write to ann [at] example [dot] org today": "write to [MASKED_EMAIL] today",
    "ask for Mrs. Quillfeather or for Maria Schmidt": "ask for Mrs. [NAME] or for [NAME]",
    "call 202-555-0143, born 03/04/1985": "call [LOCAL_PHONE], born [BIRTH_DATE]",
    "SSN 123-45-6789 at 12 Imaginary Lane": "SSN [NATIONAL_ID] at [ADDRESS]",
    "pay GB82 WEST 1234 5698 7654 32 now": "pay [IBAN] now",
    'token = "0a1b2c3d4e5f6a7b8c9d" and password=hunter2hunter2': 'token = "[SECRET]" and password=[SECRET]',
}
PII_FREE_TEXTS = [
    "Licensed under the Apache License, Version 2.0.",
    "The The The The spam from New Harbour, released on 2020-01-31",
    "order 4111111111111112 of ISBN 978-3-16-148410-0 at 999.1.1.1",
    "password: required",
    make_prose(1, 500),
]


def is_valid(kind, value):
    digits = [int(char) for char in value if char in "0123456789"]
    checksum = sum(digits[::-1][::2]) + sum(
        2 * digit - 9 * (digit > 4) for digit in digits[::-1][1::2]
    )
    if kind == "ip":
        return max(map(int, value.split("."))) <= 255
    if kind == "card":
        return 13 <= len(digits) <= 19 and checksum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def reference_spans(text):
    matches = (
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span())
        for kind, match in matches
        if is_valid(kind, match.group())
    ]


@pytest.fixture(scope="module")
def model(spark):
    return pii.fit_pii(
        with_conflicting_columns(
            documents(
                spark,
                [(None, t) for t in [*MASKING_CASES, *PII_FREE_TEXTS, None, ""] * 3],
            )
        )
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a_@.+- (é٣",
                "b.c",
                "a@b.c",
                "1",
                "0255",
                "256",
                "1.2.",
                "4111",
                "411111111111",
            ]
        )
    )
)
def test_base_spans_match_reference_patterns(parts):
    text = "".join(parts)
    assert [
        span[:3]
        for span in pii.find_candidates([text])[0]
        if span.kind in REFERENCE_PATTERNS
    ] == reference_spans(text)


def test_reliabilities_are_recovered_without_labels():
    rng = np.random.default_rng(1)
    true_reliabilities = np.array([0.95, 0.85, 0.75, 0.6])
    true_labels = rng.choice([-1, 1], (40_000, 1))
    votes = np.where(
        rng.random((40_000, 4)) < true_reliabilities, true_labels, -true_labels
    )
    votes *= rng.random((40_000, 4)) < 0.6
    estimated = pii.estimate_reliabilities(
        *np.unique(votes, axis=0, return_counts=True)
    )
    assert estimated == pytest.approx(true_reliabilities, abs=0.02)


def test_classifier_matches_ridge_logistic_regression_on_soft_labels():
    rng = np.random.default_rng(2)
    votes = rng.integers(-1, 2, (60, 3))
    features = rng.integers(0, 2, (60, 4)) + [0, 2, 4, 6]
    log_odds = np.array([2.0, 1.0, 0.5])
    sample_weights = rng.uniform(0.5, 2, 60)
    labels = (votes > 0).any(axis=1) / (1 + np.exp(-votes @ log_odds))
    design_matrix = np.hstack([votes, np.eye(8)[features].sum(axis=1)])
    prior_mean = np.append(log_odds, np.zeros(8))
    weights = prior_mean.copy()
    for _ in range(5000):
        errors = sample_weights * (1 / (1 + np.exp(-design_matrix @ weights)) - labels)
        weights -= 0.01 * (errors @ design_matrix + weights - prior_mean)
    vote_weights, feature_weights = pii._fit_classifier(
        votes, features, sample_weights, log_odds
    )
    assert [*vote_weights, *feature_weights[:8]] == pytest.approx(weights, abs=1e-4)


def test_masks_pii_and_preserves_other_text(spark, model):
    expected = [
        *MASKING_CASES.items(),
        *((text, text) for text in [*PII_FREE_TEXTS, None, "", ""]),
    ]
    docs = with_conflicting_columns(
        documents(
            spark, [(None, text, text) for text, _ in expected], "original string"
        )
    )
    masked = pii.mask_pii(docs, model)
    assert masked.columns == docs.columns
    assert_same_rows(masked.select("original", "text"), expected)


def test_long_character_runs_are_fully_scanned_in_linear_time(spark, model):
    texts = [
        f"{unit * 300_000} ann@example.org 192.0.2.7" for unit in ("a", "7", "1-", "+")
    ]
    actual = documents(spark, enumerate(texts)).select(model.spans("text")).collect()
    for text, (spans,) in zip(texts, actual):
        assert spans == [
            ("email", len(text) - 25, len(text) - 10),
            ("ip", len(text) - 9, len(text)),
        ]


def test_empty_training_set_falls_back_to_majority_vote(spark):
    model = pii.fit_pii(documents(spark, []))
    assert pii.mask_pii(documents(spark, []), model).collect() == []
    assert (
        pii.mask_pii(documents(spark, [(1, "for John Smith")]), model).first().text
        == "for [NAME]"
    )


def test_report_counts_and_hashes_base_spans_per_document(spark, medium_dir):
    expected = []
    for doc in pd.read_parquet(f"{medium_dir}/documents.parquet").itertuples():
        spans = reference_spans(doc.text)
        digest = hashlib.sha256(
            ",".join(":".join(map(str, span)) for span in spans).encode()
        ).hexdigest()
        expected.append(
            (
                doc.doc_id,
                *(
                    sum(span[0] == kind for span in spans)
                    for kind in REFERENCE_PATTERNS
                ),
                digest,
            )
        )
    assert_same_rows(
        jobs.personal_data_report(spark, medium_dir).drop("spans", "n_spans"), expected
    )
