"""Test high-recall secret candidate detection and random forest filtering of false positives.

All credentials here are synthetic test data.
"""

import random
import string

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count

from tallyloom.llm.queries import secret_findings
from tallyloom.llm.secret_scan import find_candidates, scan_secrets, train_secret_model
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import make_df, collect_sorted

FINDINGS_SCHEMA = (
    "path string, before string, value string, after string, is_secret boolean"
)


def finding(seed):
    """Generate a labelled finding. Each negative differs from a secret in only one attribute."""
    rng = random.Random(seed)
    token = "".join(
        rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 40))
    )
    words = (
        generate_text(seed, 20).lower().replace(".", "").replace(" ", "")[: len(token)]
    )
    path, prefix, value, is_secret = [
        ("config/prod.env", "api_key=", token, True),
        ("app/client.py", 'password = "', token, True),
        ("app/client.py", 'commit = "', token, False),
        ("tests/fixtures.py", "api_key=", token, False),
        ("config/prod.env", "api_key=", words, False),
    ][seed % 5]
    return (
        path,
        f"{generate_text(seed + 1, 4)} {prefix}",
        value,
        f" {generate_text(seed + 2, 4)}",
        is_secret,
    )


@pytest.fixture(scope="module")
def model(spark):
    rows_with_nulls = [(None, None, None, None, False), ("a", "b", "c", "d", None)]
    findings_df = make_df(
        spark, FINDINGS_SCHEMA, [*map(finding, range(600)), *rows_with_nulls]
    )
    return train_secret_model(findings_df, max_findings=500)


def test_candidates_have_exact_offsets_and_do_not_overlap(spark):
    text = f"🙂 short=abc\nurl db://me:hunter22@host, \"token\": \"{'ab12' * 6}\"\n{'Z9' * 10} end"
    rows = sorted(
        find_candidates(documents(spark, [(1, text)])).collect(), key=lambda r: r.start
    )
    assert [(row.kind, row.value) for row in rows] == [
        ("url_password", "hunter22"),
        ("assignment", "ab12" * 6),
        ("token", "Z9" * 10),
    ]
    assert all(text[row.start : row.end] == row.value for row in rows)
    assert (rows[0].before, rows[2].after, rows[2].path) == ("url db://me:", " end", "")


def test_finds_assignments_regardless_of_whitespace_padding(spark):
    # A config file with synthetic passwords.
    lines = [
        "password        = hunter20",
        "password\t=\thunter21",
        f"password:{' ' * 300}'hunter22'",
        '"password" \t => \t "hunter23"',
        "production:      password = hunter24",
    ]
    text = "\n".join(lines)
    rows = (
        find_candidates(documents(spark, [(1, text)]))
        .where("value LIKE 'hunter%'")
        .collect()
    )
    assert sorted(row.value for row in rows) == [f"hunter2{n}" for n in range(5)]
    assert all(
        text[row.start : row.end] == row.value and "password" in row.before
        for row in rows
    )


def test_padding_does_not_change_prediction(spark, model):
    path, _, value, *_ = finding(5000)
    paddings = ["", "\t", " " * 60, " \t" * 200]
    files = [(n, f"api_key{pad}={pad}{value}", path) for n, pad in enumerate(paddings)]
    scanned_df = scan_secrets(documents(spark, files), model, path="source")
    predictions = collect_sorted(scanned_df, "kind", "is_secret", "probability")
    assert predictions == [("assignment", True, predictions[0][2])] * len(paddings)


def test_model_classifies_unseen_findings_by_value_context_and_path(spark, model):
    unseen = [finding(seed) for seed in range(1000, 1200)]
    files = [(n, "".join(parts), path) for n, (path, *parts, _) in enumerate(unseen)]
    scanned_df = scan_secrets(documents(spark, files), model, path="source")
    predictions = collect_sorted(scanned_df, "doc_id", "is_secret")
    is_correct = [predicted == unseen[doc_id][-1] for doc_id, predicted in predictions]
    assert np.reshape(is_correct, (40, 5)).mean(axis=0).min() >= 0.95


def test_handles_edge_cases_duplicate_rows_and_empty_table(spark, model):
    path, *parts, _ = finding(5000)
    rows = [*enumerate(EDGE_CASE_TEXTS), *[(None, "".join(parts), path)] * 2]
    findings = scan_secrets(documents(spark, rows), model, "source").collect()
    assert (
        sorted(len(row.value) for row in findings) == [len(parts[1])] * 2 + [30_000] * 2
    )
    assert [row.is_secret for row in findings if row.doc_id is None] == [True, True]
    assert scan_secrets(documents(spark, []), model).collect() == []


def test_model_works_after_session_uses_observation(spark, model):
    spark.range(1).observe(Observation(), count("*")).collect()
    assert (
        len(scan_secrets(documents(spark, [(1, "name=harmless")]), model).collect())
        == 1
    )


def test_flags_all_candidates_when_training_data_lacks_a_class(spark):
    docs_df = documents(spark, [(1, "name=harmless")])
    for training_rows in ([], [finding(2)]):
        findings_df = secret_findings(
            docs_df, make_df(spark, FINDINGS_SCHEMA, training_rows)
        )
        assert collect_sorted(findings_df, "start", "end", "is_secret") == [
            (5, 13, True)
        ]
        assert "value" not in findings_df.columns
