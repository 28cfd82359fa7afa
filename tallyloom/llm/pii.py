"""Detect and redact PII using high-confidence rules, and weak supervision for ambiguous spans.

Regex, gazetteer and context labelers vote on every candidate span in the corpus. For each PII kind,
expectation-maximisation estimates labeler accuracy from their agreement, and the resulting
probabilistic labels train the final classifier. Texts are read twice and never shuffled.
"""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, posexplode

from tallyloom.llm.pii_labelers import (
    KINDS,
    LABELERS,
    LINE_FILTER,
    generate_candidates,
    find_high_confidence_spans,
)
from tallyloom.llm.tasks import apply_in_chunks
from tallyloom.llm.texts import find_matching_lines, sanitize_text
from tallyloom.llm.weak_supervision import Classifier, LabelModel
from tallyloom.operators.sampling import bounded_sample
from tallyloom.storage.scratch import workspace

SpanClassifiers = Mapping[str, Classifier]

_PRIOR_LABEL_MODEL = LabelModel(
    prevalence=0.5,
    sensitivity=np.array([labeler.sensitivity for labeler in LABELERS.values()]),
    specificity=np.array([labeler.specificity for labeler in LABELERS.values()]),
)
_KIND_ORDER = {kind: index for index, kind in enumerate(KINDS)}
_CANDIDATE_VOTES_TYPE = (
    "array<struct<kind: string, votes: array<tinyint>, features: array<int>>>"
)
_SPAN_TYPE = "struct<kind: string, start: long, end: long, probability: double, certain: boolean>"


class _Span(NamedTuple):
    kind: str
    start: int
    end: int
    probability: float = 1.0
    certain: bool = True


def train_span_classifiers(
    docs: DataFrame, max_training_spans: int = 50_000
) -> SpanClassifiers:
    """Train a classifier for each PII kind on the unlabelled corpus.

    Labeler accuracies are estimated from all candidates, aggregated into counts of the few possible
    vote patterns. A kind without candidates keeps the prior accuracies.

    Args:
        max_training_spans: Maximum number of weakly labelled spans sampled to train the word
            feature weights.
    """
    doc_votes = docs.select(
        "doc_id",
        apply_in_chunks(_apply_labelers, sanitize_text(), _CANDIDATE_VOTES_TYPE).alias(
            "spans"
        ),
    )
    with workspace(docs.sparkSession) as store:
        exploded = doc_votes.select("doc_id", posexplode("spans"))
        spans = store(exploded.select("doc_id", "pos", "col.*"))
        pattern_counts = sorted(spans.groupBy("kind", "votes").count().collect())
        sample = bounded_sample(spans, max_training_spans, "doc_id", "pos").collect()

    classifiers = {}
    for kind in KINDS:
        kind_patterns = [row for row in pattern_counts if row.kind == kind]
        votes = np.reshape([row.votes for row in kind_patterns], (-1, len(LABELERS)))
        label_model = _PRIOR_LABEL_MODEL.refined(
            votes, np.array([row["count"] for row in kind_patterns])
        )
        examples = [(row.votes, row.features) for row in sample if row.kind == kind]
        classifiers[kind] = Classifier.train(label_model, examples)
    return classifiers


def find_personal_data(docs: DataFrame, classifiers: SpanClassifiers) -> DataFrame:
    """Add the detected PII spans as `pii` and the redacted text as `redacted`.

    A span has its `kind`, its `start` and exclusive `end` in code points, its `probability`, and is
    `certain` if a high-confidence rule matched it. Spans are sorted by start, then in `KINDS`
    order. A classified span is dropped if high-confidence spans fully cover it. In `redacted`,
    each span or group of overlapping spans is replaced with a tag such as `<EMAIL>`.

    Null or empty text has no spans and is unchanged. Each row is scanned in full and independently.
    """
    broadcast_classifiers = docs.sparkSession.sparkContext.broadcast(dict(classifiers))
    schema = f"struct<spans: array<{_SPAN_TYPE}>, redacted: string>"
    pii_col = apply_in_chunks(
        lambda texts: _detect_and_redact(texts, broadcast_classifiers.value),
        sanitize_text(),
        schema,
    )
    output_cols = {
        "pii": col("pii.spans"),
        "redacted": coalesce("pii.redacted", "text"),
    }
    return docs.withColumn("pii", pii_col).withColumns(output_cols)


def _apply_labelers(texts: pa.Array) -> list[list[tuple]]:
    doc_votes = [[] for _ in range(len(texts))]
    for text_idx, _, line in find_matching_lines(texts, LINE_FILTER):
        doc_votes[text_idx] += [
            (span.kind, span.votes(), span.features())
            for span in generate_candidates(line)
        ]
    return doc_votes


def _detect_and_redact(texts: pa.Array, classifiers: SpanClassifiers) -> list[tuple]:
    spans_by_text = [[] for _ in range(len(texts))]
    for text_idx, offset, line in find_matching_lines(texts, LINE_FILTER):
        spans_by_text[text_idx] += [
            span._replace(start=offset + span.start, end=offset + span.end)
            for span in _find_line_spans(line, classifiers)
        ]
    return [
        (spans, _redact_spans(text.as_py(), spans) if spans else None)
        for text, spans in zip(texts, spans_by_text)
    ]


def _find_line_spans(line: str, classifiers: SpanClassifiers) -> list[_Span]:
    spans = [_Span(*match) for match in find_high_confidence_spans(line)]
    covered = {position for span in spans for position in range(span.start, span.end)}
    for candidate in generate_candidates(line):
        if not covered.issuperset(range(candidate.start, candidate.end)):
            probability = classifiers[candidate.kind].probability(
                candidate.votes(), candidate.features()
            )
            if probability > 0.5:
                spans.append(
                    _Span(
                        candidate.kind,
                        candidate.start,
                        candidate.end,
                        probability,
                        certain=False,
                    )
                )
    return sorted(
        spans, key=lambda span: (span.start, _KIND_ORDER[span.kind], span.end)
    )


def _redact_spans(text: str, spans: list[_Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
