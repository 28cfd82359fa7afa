"""Test that the Jaccard join's groups and link counts exactly match an all-pairs comparison."""

import itertools
import random
from fractions import Fraction
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.llm.jaccard_join import drop_near_duplicates, group_by_jaccard_similarity
from tallyloom.llm.queries import shingle_groups
from tallyloom.llm.set_trie import RankedSets, SetTrie
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_statement,
    documents,
    generate_text,
    min_reachable_ids,
)
from tests.support import assert_same_rows, collect_sorted


def are_similar(left, right, threshold):
    return bool(left) and len(left & right) >= Fraction(str(threshold)) * len(
        left | right
    )


def reference_groups(texts, words, threshold):
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {
            tuple(tokens[start : start + words])
            for start in range(max(len(tokens) - words, 0) + 1)
        }
        - {()}
        for tokens in tokenized
    ]
    adjacency = np.array(
        [
            [are_similar(left, right, threshold) for right in shingle_sets]
            for left in shingle_sets
        ]
    )
    np.fill_diagonal(adjacency, False)
    ids = range(len(texts))
    return list(
        zip(
            ids,
            map(len, shingle_sets),
            min_reachable_ids(ids, adjacency),
            adjacency.sum(axis=1),
        )
    )


def apply_random_edits(text, n_edits, seed):
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice([[], [f"new{seed}"], ["same", words[pos]]])
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    """Build exact and near duplicates, a similarity chain, a shared passage and threshold pairs."""
    base = generate_text(1, 120)
    chain = generate_text(2, 200).split()
    passage = generate_text(3, 60)
    numbered_words = [f"w{i}" for i in range(24)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "TWO WORDS",
        *[generate_text(4, 50)] * 20,
        *(apply_random_edits(base, seed % 6, seed) for seed in range(70)),
        *(" ".join(chain[start : start + 80]) for start in range(0, 120, 6)),
        *(f"{passage} {generate_text(seed, seed % 25)}" for seed in range(10, 50)),
        *(" ".join(numbered_words[:count]) for count in (24, 20, 16)),
    ]
    random.Random(0).shuffle(texts)
    return texts


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sets(st.sampled_from(range(0, 200, 20)), min_size=1), min_size=1, max_size=12
    ),
    st.sampled_from([0.3, 0.5, 0.8, 1.0]),
)
def test_trie_join_matches_brute_force(sets, threshold):
    owner_ids, ranks = np.array(
        [(set_id, rank) for set_id, members in enumerate(sets) for rank in members]
    ).T
    set_ids = np.arange(len(sets))
    trie = SetTrie(
        RankedSets(owner_ids, ranks, np.array(list(map(len, sets)))), set_ids
    )
    actual = [
        (a, b)
        for a, matches in trie.join(set_ids, Fraction(str(threshold)))
        for b in matches
    ]
    pairs = itertools.product(set_ids, set_ids)
    assert sorted(actual) == [
        (a, b) for a, b in pairs if are_similar(sets[a], sets[b], threshold)
    ]


def test_groups_and_link_counts_match_reference_with_split_buckets(
    spark, texts, as_if_huge
):
    with patch("tallyloom.llm.jaccard_join.BLOCK_SETS", 8):
        groups_df = group_by_jaccard_similarity(documents(spark, enumerate(texts)))
    assert collect_sorted(groups_df) == reference_groups(texts, 5, 0.8)


def test_groups_match_reference_without_link_counting(spark, texts):
    with patch("tallyloom.llm.jaccard_join.BLOCK_SETS", 8):
        groups_df = group_by_jaccard_similarity(
            documents(spark, enumerate(texts)), 4, 0.85, count_links=False
        )
    assert collect_sorted(groups_df) == [
        row[:3] for row in reference_groups(texts, 4, 0.85)
    ]


def test_shingle_groups_match_reference_sql(spark, medium_tables):
    assert_matches_statement(spark, shingle_groups, medium_tables)


def test_dedup_keeps_one_row_per_group_and_preserves_schema(spark):
    text = generate_text(1, 99)
    rows = [
        (7, text, "a"),
        (3, f"{text} more", "b"),
        (3, f"{text} more", "b"),
        (None, text, "c"),
    ]
    docs_df = documents(spark, [*rows, (8, None, "d"), (9, None, "e")])
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert collect_sorted(deduped_df, "doc_id", "source") == [
        (3, "b"),
        (8, "d"),
        (9, "e"),
    ]


def test_dedup_keeps_dissimilar_texts_with_null_or_duplicate_ids(spark):
    ids = [None, None, None, -1, 4, 4, 4]
    distinct_rows = [
        (doc_id, generate_text(seed, 99)) for seed, doc_id in enumerate(ids)
    ]
    duplicates = [(9, f"{text} more") for _, text in distinct_rows[4:]] + [
        (None, distinct_rows[3][1])
    ]
    deduped_df = drop_near_duplicates(
        documents(spark, [*distinct_rows, *duplicates, distinct_rows[0]])
    )
    assert_same_rows(collect_sorted(deduped_df, "doc_id", "text"), distinct_rows)


def test_dedup_keeps_one_row_per_group_when_near_duplicates_share_an_id(spark):
    groups = list(enumerate([None, None, 4, 4]))
    rows = [
        (doc_id, generate_text(n, 99) + suffix, str(n))
        for n, doc_id in groups
        for suffix in ("", " more")
    ]
    deduped_df = drop_near_duplicates(documents(spark, rows))
    assert collect_sorted(deduped_df, "source", "doc_id") == [
        (str(n), doc_id) for n, doc_id in groups
    ]


def test_rejects_invalid_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        group_by_jaccard_similarity(documents(spark, []), threshold=0)
