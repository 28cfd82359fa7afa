"""Test the quality classifier's held-out accuracy and that scores depend only on the text."""

import numpy as np

from tallyloom.llm.quality import score_quality, train_quality_model
from tallyloom.llm.queries import quality_scores
from tests.llm.support import (
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_stored_rows,
    write_corpus,
)
from tests.support import make_df, get_physical_plan, collect_sorted


def test_predicts_held_out_labels_without_leakage(spark, tmp_path, medium_tables):
    labels = dict(read_stored_rows(medium_tables, "labels", "doc_id", "quality"))
    rows = collect_sorted(quality_scores(spark, medium_tables))
    held_out = {
        doc_id: predicted for doc_id, is_held_out, _, predicted in rows if is_held_out
    }
    for label in (0, 1):
        predictions = [held_out[n] for n in held_out if labels.get(n) == label]
        assert len(predictions) > 5 and np.mean(np.equal(predictions, label)) > 0.95

    flipped_labels = [
        (n, 1 - label if n in held_out else label) for n, label in labels.items()
    ]
    doc_rows = read_stored_rows(medium_tables, "documents", "doc_id", "text")[::-1]
    data_dir = write_corpus(tmp_path, documents=doc_rows, labels=flipped_labels)
    assert collect_sorted(quality_scores(spark, data_dir)) == rows


def test_size_capped_model_scores_edge_cases_and_duplicates_without_shuffle(spark):
    # Synthesise low-quality examples by upper-casing the text and adding exclamation marks.
    texts = [
        (
            generate_text(n, 60)
            if n % 2
            else generate_text(n, 60).upper().replace(" ", "!! ")
        )
        for n in range(90)
    ]
    labels_df = make_df(
        spark,
        LABELS_SCHEMA,
        [*((n, n % 2) for n in range(80)), (80, None), (81, 7), (999, 1)],
    )
    model = train_quality_model(
        documents(spark, enumerate(texts)), labels_df, max_examples=50
    )
    assert len(model.labels) == 50

    rows = [
        *enumerate([*texts[80:], *EDGE_CASE_TEXTS]),
        (None, texts[81]),
        (1, texts[81]),
    ]
    scored_df = score_quality(
        make_df(spark, "doc_id long, text string, score string", rows), model
    )
    assert "Exchange" not in get_physical_plan(scored_df) and scored_df.count() == len(
        rows
    )
    distinct_rows = set(collect_sorted(scored_df, "text", "score", "predicted"))
    scores = {text: score for text, score, _ in distinct_rows}
    assert len(scores) == len(distinct_rows) and scores[None] == scores[""]
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, score, predicted in distinct_rows
    )
    assert [round(scores[text]) for text in texts[80:]] == [0, 1] * 5


def test_handles_single_label_no_labels_and_no_documents(spark, tmp_path):
    def compute_scores(**tables):
        scored_df = quality_scores(spark, write_corpus(tmp_path, **tables))
        return collect_sorted(scored_df, "score", "predicted")

    doc_rows = [(0, "some words"), (1, None)]
    assert compute_scores(documents=doc_rows, labels=[(0, 0)]) == [(0.0, 0)] * 2
    assert compute_scores(documents=doc_rows) == [(0.5, 1)] * 2
    assert compute_scores(labels=[(0, 0)]) == []
