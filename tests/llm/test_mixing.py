"""Test that source mixing is deterministic and meets target sizes within the upsampling cap."""

from collections import Counter

import pytest

from tallyloom.llm.mixing import mix, compute_sampling_rates, compute_source_sizes
from tallyloom.llm.queries import source_mix
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_statement,
    documents,
    write_corpus,
)
from tests.support import assert_same_rows, make_df, collect_sorted

SOURCES_SCHEMA = "source string, source_size long, weight double"


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    rows = [("a", 10, 5), ("b", 70, 1), ("c", 420, 1), ("d", 400, 2)]
    rows += [("e", 0, 9), (None, 100, None)]
    rates = collect_sorted(
        compute_sampling_rates(make_df(spark, SOURCES_SCHEMA, rows)),
        "source",
        "target",
        "rate",
    )
    capped_or_zero = [
        (None, 0.0, 0.0),
        ("a", 30.0, 3.0),
        ("b", 210.0, 3.0),
        ("e", 0.0, 0.0),
    ]
    assert_same_rows(
        rates,
        [*capped_or_zero, ("c", 760 / 3, 760 / 1260), ("d", 1520 / 3, 1520 / 1200)],
    )


def test_excess_budget_is_unused_when_all_sources_are_capped(spark):
    rates_df = compute_sampling_rates(
        make_df(spark, SOURCES_SCHEMA, [("a", 1, 1), ("b", 9, 1)]), scale=5
    )
    assert collect_sorted(rates_df, "target", "rate") == [(3.0, 3.0), (27.0, 3.0)]


def test_document_counts_match_sampling_rates(spark):
    rows = [(n, "two words", "small" if n < 1000 else "large") for n in range(5000)]
    docs_df = documents(spark, [*rows, (None, None, "small"), (5000, "", "unweighted")])
    weights_df = make_df(
        spark, "source string, weight int", [("small", 1), ("large", 1)]
    )
    rates_df = compute_sampling_rates(
        compute_source_sizes(docs_df).join(weights_df, "source")
    )
    mixed_df = mix(docs_df, rates_df)
    assert mixed_df.dtypes == docs_df.dtypes

    def count_ids(df):
        return Counter(doc_id for doc_id, in collect_sorted(df, "doc_id"))

    counts = count_ids(mixed_df)
    small = [counts[n] for n in (None, *range(1000))]
    large = [counts[n] for n in range(1000, 5000)]
    assert set(small) == {2, 3} and set(large) == {0, 1} and counts[5000] == 0
    assert [sum(small), sum(large)] == pytest.approx([2500, 2500], rel=0.04)
    assert (
        count_ids(mix(docs_df.union(docs_df).repartition(5), rates_df))
        == counts + counts
    )
    assert count_ids(mix(docs_df, rates_df, seed=1)) != counts


def test_report_matches_reference_sql(spark, tmp_path, medium_tables):
    sources = [None, "", "B", "a", "é", "\uffff", "🙂"]
    edge_case_rows = [
        (n, text, sources[n % 7]) for n, text in enumerate(EDGE_CASE_TEXTS * 2)
    ]
    assert_matches_statement(
        spark, source_mix, write_corpus(tmp_path / "odd", documents=edge_case_rows)
    )
    assert_matches_statement(spark, source_mix, write_corpus(tmp_path / "empty"))
    assert_matches_statement(spark, source_mix, medium_tables)
