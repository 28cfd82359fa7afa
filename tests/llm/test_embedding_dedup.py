"""Test that graph search finds the same links as brute force, and none below the threshold."""

import logging
from unittest.mock import patch

import numpy as np

from tallyloom.llm.embedding_dedup import (
    GraphIndex,
    _fit_centres,
    _find_nearest_shards,
    group_similar_embeddings,
)
from tallyloom.llm.link_audit import Audit
from tallyloom.llm.pruned_graph import build_graph, find_medoids, range_search
from tallyloom.llm.queries import embedding_duplicates
from tests.llm.support import (
    pairwise_cosines,
    directions,
    embeddings,
    min_reachable_ids,
    random_vectors_at_cosine,
    make_invalid_vectors,
    write_corpus,
)
from tests.support import collect_sorted


def reference_adjacency_matrix(vectors):
    adjacency = pairwise_cosines(vectors) >= 0.9
    np.fill_diagonal(adjacency, False)
    return adjacency


def test_range_search_from_medoids_has_high_recall_and_skips_most_nodes():
    cluster = random_vectors_at_cosine(
        np.repeat(directions(1, 1, 12), 100, axis=0), 0.99
    )
    vectors = np.vstack([directions(2, 1500, 12), cluster]).astype(np.float32)
    queries = random_vectors_at_cosine(vectors[::10], 0.95, seed=3).astype(np.float32)
    adjacency = build_graph(vectors, degree=12, alpha=1.2)
    assert adjacency.sum(axis=1).max() <= 12 and not adjacency.diagonal().any()
    entry_mask = np.zeros((len(queries), len(vectors)), bool)
    entry_mask[:, find_medoids(vectors, 8)] = True
    scores = range_search(
        vectors, adjacency | adjacency.T, queries, entry_mask, beam=8, reach=0.8
    )
    assert np.isfinite(scores[queries @ vectors.T >= 0.9]).mean() > 0.99
    assert np.isfinite(scores).mean() < 0.3


def test_groups_match_brute_force_with_clusters_chains_and_invalid_rows(
    spark, as_if_huge
):
    base = directions(1, 300)
    angles = np.linspace(0, 2, 7)[:, None]
    chain = np.cos(angles) * base[0] + np.sin(angles) * random_vectors_at_cosine(
        base[:1], 0
    )
    cluster = random_vectors_at_cosine(np.repeat(base[1:2], 300, axis=0), 0.99)
    above_threshold = random_vectors_at_cosine(base[10:50], 0.97)
    below_threshold = random_vectors_at_cosine(base[50:90], 0.899)
    vectors = np.vstack(
        [
            base,
            chain,
            cluster,
            above_threshold,
            below_threshold,
            5 * base[2:5],
            [base[5]] * 40,
        ]
    ).tolist()
    ids = np.random.default_rng(0).permutation(len(vectors)).tolist()
    ids = [*ids, ids[99]]
    vectors = [*vectors, vectors[99]]
    invalid_rows = list(enumerate(make_invalid_vectors() * 2, 1000))
    rows = [*zip(ids, vectors), *invalid_rows, (None, directions(7, 1)[0].tolist())]

    groups_df = group_similar_embeddings(
        embeddings(spark, rows), index=GraphIndex(shard_size=100)
    )

    adjacency = reference_adjacency_matrix(vectors)
    reference_rows = zip(ids, adjacency.sum(axis=1), min_reachable_ids(ids, adjacency))
    expected = sorted((*row, row[0] == row[2]) for row in reference_rows)
    singletons = [(vec_id, 0, vec_id, True) for vec_id, _ in invalid_rows]
    assert collect_sorted(groups_df) == [(None, 0, None, True), *expected, *singletons]


def test_audit_expands_search_when_recall_is_low(spark, caplog):
    base = directions(1, 300)
    vectors = np.vstack([base, random_vectors_at_cosine(base, 0.905)]).tolist()
    with caplog.at_level(logging.INFO, "tallyloom.llm"):
        index = GraphIndex(shard_size=64, overlap=1)
        groups_df = group_similar_embeddings(
            embeddings(spark, enumerate(vectors)), index=index
        )
    assert len(caplog.records) > 1
    counts = np.array(
        [count for _, count in collect_sorted(groups_df, "vec_id", "n_links")]
    )
    assert counts.max() == 1 and counts.mean() >= 0.95


def compute_link_counts(spark, vectors, index):
    groups_df = group_similar_embeddings(
        embeddings(spark, enumerate(vectors.tolist())), index=index
    )
    return np.array(
        [count for _, count in collect_sorted(groups_df, "vec_id", "n_links")]
    )


def test_finds_links_too_rare_for_audit_sample(spark):
    base = directions(2, 6000, 64)
    vectors = np.vstack([random_vectors_at_cosine(base[:20], 0.901), base])
    counts = compute_link_counts(
        spark, vectors, GraphIndex(shard_size=64, overlap=1, audited_rows=64)
    )
    assert counts[:40].mean() >= 0.95 and counts.max() == 1 and not counts[40:].any()


def test_dense_cluster_does_not_mask_low_recall_for_other_vectors(spark):
    base = directions(1, 400, 64)
    cluster = random_vectors_at_cosine(np.repeat(base[-1:], 1200, axis=0), 0.9999)
    vectors = np.vstack([random_vectors_at_cosine(base[:20], 0.901), base, cluster])
    with patch("tallyloom.llm.embedding_dedup._fit_centres") as mock_fit:
        # These centroids keep the cluster in one shard, so the first pass finds all its links.
        mock_fit.return_value = [base[-8:], 0.1 * base[-16:-8]]
        counts = compute_link_counts(spark, vectors, GraphIndex(overlap=1))
    assert counts[:40].mean() >= 0.95 and (counts[-1201:] == 1200).all()


def test_audit_sample_grows_until_enough_rows_are_outside_dense_clusters(spark):
    base = directions(1, 60)
    vectors = np.vstack(
        [base, random_vectors_at_cosine(np.repeat(base[:1], 540, axis=0), 0.99)]
    ).tolist()
    nodes_df = embeddings(spark, enumerate(vectors)).selectExpr(
        "vec_id AS node", "string(vec_id) AS fingerprint", "1L AS copies", "embedding"
    )
    audit = Audit.of(nodes_df, 0.9, 64)
    assert audit.sample["is_crowded"].to_pylist().count(False) >= 32
    assert audit.recall(nodes_df.selectExpr("node", "540L AS n_links")) == 0


def test_dense_clusters_do_not_skew_sharding_of_other_vectors(spark):
    base = directions(1, 6000, 64)
    index = GraphIndex(shard_size=64)
    vectors = np.vstack(
        [base, random_vectors_at_cosine(np.repeat(base[:4], 400, axis=0), 0.999)]
    ).tolist()
    nodes_df = embeddings(spark, enumerate(vectors)).selectExpr(
        "vec_id", "string(vec_id) AS fingerprint", "embedding"
    )
    base_embeddings = nodes_df.where("vec_id < 6000").toArrow()["embedding"]
    shard_sizes = np.bincount(
        np.ravel(
            _find_nearest_shards(_fit_centres(nodes_df, index), 6, base_embeddings)
        )
    )
    assert np.average(shard_sizes, weights=shard_sizes) < 2 * index.shard_size


def test_empty_table(spark, tmp_path):
    result_df = embedding_duplicates(spark, write_corpus(tmp_path))
    assert (
        result_df.columns == ["vec_id", "n_links", "component_id", "kept"]
        and result_df.isEmpty()
    )
