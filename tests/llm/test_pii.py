"""Test PII detection by exact patterns and weak supervision, and that clean text is unchanged.

All names, numbers and addresses here are synthetic test data.
"""

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.llm.pii import find_personal_data, train_span_classifiers
from tallyloom.llm.pii_labelers import find_high_confidence_spans
from tallyloom.llm.queries import personal_data_report
from tallyloom.llm.weak_supervision import Classifier, LabelModel
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_stored_rows,
    write_corpus,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = [
    *"a@.- +()1",
    "b.c",
    "a@b.c",
    "0255",
    "256",
    "1.2.3",
    "+4930123456",
    "4111111111111111",
]

REDACTIONS = {
    "🙂\nWrite to ann@example.com or +1 (202) 555-0143.": "🙂\nWrite to <EMAIL> or <PHONE>.",
    "From 192.0.2.1, not 192.0.2.256.": "From <IP>, not 192.0.2.256.",
    "192.0.2.1@example.com": "<EMAIL>",
    "+1 (202) 555-0143 4111111111111111": "<PHONE> <CARD>",
    "Please call 202-555-0143 now": "Please call <PHONE> now",
    "Dear John Smith, hello": "Dear <NAME>, hello",
    "We met Maria García there": "We met <NAME> there",
    "SSN 078-05-1120, born 1970-01-31": "SSN <SSN>, born <BIRTH_DATE>",
    "Pay GB82 WEST 1234 5698 7654 32 soon": "Pay <IBAN> soon",
    "She lives at 12 Maple Street": "She lives at <ADDRESS>",
    "ann [at] example [dot] com": "<EMAIL>",
}
NON_PII_TEXTS = (
    "The release of 2021-03-04 has order 123-456-7890 and serial 000-12-3456",
    "In New Zealand the Apache License costs 4111 1111 1111 1112 cents",
)


def is_valid_match(kind, value):
    digits = [int(char) for char in reversed(value) if char.isdigit()]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_digits = "".join(
            str(digit * (1 + pos % 2)) for pos, digit in enumerate(digits)
        )
        return 14 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def reference_spans(text):
    matches = (
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span())
        for kind, match in matches
        if is_valid_match(kind, match[0])
    ]


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_linear_time_patterns_match_reference_patterns(line):
    assert list(find_high_confidence_spans(line)) == reference_spans(line)


def test_report_counts_and_hashes_high_confidence_spans(spark, medium_tables):
    texts = dict(read_stored_rows(medium_tables, "documents", "doc_id", "text"))
    rows = personal_data_report(spark, medium_tables).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = sorted(reference_spans(texts[row.doc_id]), key=lambda span: span[1])
        span_strings = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(span_strings).encode()).hexdigest()
        )
        assert set(span_strings) <= set(row.spans.split(",")) and bool(
            span_strings
        ) == bool(row.spans)


def test_redacts_pii_and_preserves_other_text(spark):
    titles = [generate_text(seed, 9).title() for seed in range(100)]
    texts = [*REDACTIONS, *NON_PII_TEXTS, *EDGE_CASE_TEXTS, *titles]
    docs_df = documents(spark, [*enumerate(texts), (0, texts[0]), (None, texts[1])])
    rows = find_personal_data(docs_df, train_span_classifiers(docs_df)).collect()
    assert len(rows) == len(texts) + 2
    assert {
        row.text: row.redacted for row in rows if row.text != row.redacted
    } == REDACTIONS
    first_doc_spans = next(row.pii for row in rows if row.doc_id == 0)
    assert first_doc_spans == [
        ("email", 11, 26, 1.0, True),
        ("phone", 30, 47, 1.0, True),
    ]


def test_empty_table(spark, tmp_path):
    assert personal_data_report(spark, write_corpus(tmp_path)).collect() == []


def test_expectation_maximisation_recovers_labeler_accuracy_without_labels():
    rng = np.random.default_rng(0)
    sensitivity = np.array([0.95, 0.6, 0.8, 0.55])
    specificity = np.array([0.7, 0.97, 0.85, 0.55])
    is_positive = rng.random((40_000, 1)) < 0.3
    is_positive_vote = rng.random((40_000, 4)) < np.where(
        is_positive, sensitivity, 1 - specificity
    )
    votes = np.where(is_positive_vote, 1, -1) * (rng.random((40_000, 4)) < 0.9)
    prior = LabelModel(0.5, np.full(4, 0.75), np.full(4, 0.75))
    model = prior.refined(*np.unique(votes, axis=0, return_counts=True))
    assert model.prevalence == pytest.approx(0.3, abs=0.05)
    assert model.sensitivity == pytest.approx(sensitivity, abs=0.06)
    assert model.specificity == pytest.approx(specificity, abs=0.06)


def test_classifier_uses_features_when_labelers_disagree():
    label_model = LabelModel(0.5, np.full(2, 0.8), np.full(2, 0.8))
    classifier = Classifier.train(label_model, [([1, 1], [5]), ([-1, -1], [6])] * 50)
    positive, negative, unseen = (
        classifier.probability([1, -1], [feature]) for feature in (5, 6, 7)
    )
    assert positive > 0.65 and negative < 0.35 and unseen == pytest.approx(0.5)
