"""Test that Hamming-radius probing is exact and nearest-neighbour search has high recall."""

import numpy as np
import pytest

from tallyloom.llm.neighbours import MultiIndex, find_nearest_neighbours
from tallyloom.llm.queries import embedding_neighbours
from tests.llm.support import (
    pairwise_cosines,
    directions,
    embeddings,
    read_stored_rows,
    random_vectors_at_cosine,
    make_invalid_vectors,
    write_corpus,
)
from tests.support import collect_sorted


def compute_recall(result_df, vectors, query_ids):
    """Return recall@5, asserting that all scores are exact and correctly ordered."""
    cosines = pairwise_cosines(vectors)
    np.fill_diagonal(cosines, -2)
    rows = collect_sorted(result_df)
    assert [row[:2] for row in rows] == [
        (query_id, n + 1) for query_id in query_ids for n in range(5)
    ]
    assert rows == sorted(rows, key=lambda row: (row[0], -row[3], row[2]))
    assert [row[3] for row in rows] == pytest.approx(
        [cosines[r[0], r[2]] for r in rows], abs=1e-14
    )
    top5_cutoffs = np.sort(cosines, axis=1)[:, -5]
    return np.mean(
        [score >= top5_cutoffs[query_id] - 1e-14 for query_id, _, _, score in rows]
    )


@pytest.mark.parametrize("radius", [0, 3, 17, 30, 70])
def test_probing_matches_brute_force_hamming_search(radius):
    rng = np.random.default_rng(radius)
    codes = rng.random((700, 70)) < 0.5
    queries = codes[:40] ^ (rng.random((40, 70)) < np.linspace(0, 0.3, 40)[:, None])
    expected = np.nonzero((queries[:, None] != codes).sum(axis=2) <= radius)
    assert np.array_equal(MultiIndex(codes).within(queries, radius), expected)


def test_recall_holds_for_unaudited_queries(spark, monkeypatch):
    monkeypatch.setattr("tallyloom.llm.neighbours.MAX_TASK_VECTORS", 300)
    vectors = (directions(1, 1500) * np.linspace(0.1, 9, 1500)[:, None]).tolist()
    embeddings_df = embeddings(spark, enumerate(vectors))
    result_df = find_nearest_neighbours(
        embeddings_df, embeddings_df.where("vec_id % 3 = 0"), audited_queries=40
    )
    assert compute_recall(result_df, vectors, range(0, 1500, 3)) >= 0.9


def test_recall_on_stored_embeddings(spark, medium_tables):
    _, vectors = zip(
        *sorted(read_stored_rows(medium_tables, "embeddings", "vec_id", "embedding"))
    )
    result_df = embedding_neighbours(spark, medium_tables)
    assert compute_recall(result_df, vectors, range(0, len(vectors), 50)) >= 0.9


def test_outlier_query_retries_until_it_has_enough_neighbours(spark):
    clusters = random_vectors_at_cosine(np.repeat(directions(1, 3), 60, axis=0), 0.95)
    vectors = np.vstack([clusters, directions(2, 1)]).tolist()
    embeddings_df = embeddings(spark, enumerate(vectors))
    assert (
        compute_recall(
            find_nearest_neighbours(embeddings_df, embeddings_df), vectors, range(181)
        )
        >= 0.9
    )


def test_handles_ties_duplicates_invalid_rows_and_too_few_candidates(spark, tmp_path):
    x_axis, y_axis = [[1.0, 0.0] + [0.0] * 30, [0.0, 2.0] + [0.0] * 30]
    invalid_rows = [
        (50 * i, vector) for i, vector in enumerate(make_invalid_vectors(), 1)
    ]
    rows = [
        (0, x_axis),
        (0, x_axis),
        (9, y_axis),
        (4, y_axis),
        (4, y_axis),
        (7, x_axis),
        (None, x_axis),
        *invalid_rows,
    ]
    result_df = embedding_neighbours(spark, write_corpus(tmp_path, embeddings=rows))
    assert collect_sorted(result_df) == [(0, 1, 7, 1.0), (0, 2, 4, 0.0), (0, 3, 9, 0.0)]


def test_empty_table(spark, tmp_path):
    result_df = embedding_neighbours(spark, write_corpus(tmp_path))
    assert (
        result_df.columns == ["query_id", "rank", "vec_id", "score"]
        and result_df.isEmpty()
    )
