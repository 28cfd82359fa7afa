"""A flat neighbour graph with robust pruning (Subramanya et al., 2019), over one block of vectors.

All vectors must be L2-normalized, so that their dot product equals their cosine similarity.
"""

import numpy as np

from tallyloom.llm.vectors import compute_paired_dot_products

_RANDOM_CANDIDATES = 8


def build_graph(vectors: np.ndarray, degree: int, alpha: float) -> np.ndarray:
    """Build the adjacency matrix of a neighbour graph with maximum out-degree `degree`.

    Each node's candidates are its nearest neighbours plus a few random nodes for long-range edges.
    """
    n_nodes = len(vectors)
    distances = np.sqrt(np.maximum(2 - 2 * vectors @ vectors.T, 0))
    np.fill_diagonal(distances, np.inf)
    pool_size = min(2 * degree, n_nodes)
    nearest_nodes = np.argpartition(distances, pool_size - 1, axis=1)[:, :pool_size]
    random_nodes = np.random.default_rng(0).integers(
        n_nodes, size=(n_nodes, _RANDOM_CANDIDATES)
    )
    return _robust_prune(
        distances, np.hstack([nearest_nodes, random_nodes]), degree, alpha
    )


def _robust_prune(
    distances: np.ndarray, candidates: np.ndarray, degree: int, alpha: float
) -> np.ndarray:
    """Select up to `degree` neighbours per node and return the adjacency matrix.

    Each step selects the nearest remaining candidate, then prunes the candidates that are at least
    `alpha` times closer to it than to the node.
    """
    nodes = np.arange(len(distances))
    candidate_distances = np.take_along_axis(distances, candidates, axis=1)
    adjacency = np.zeros(distances.shape, bool)
    for _ in range(degree):
        nearest_idx = candidate_distances.argmin(axis=1)
        selected = candidates[nodes, nearest_idx]
        adjacency[nodes, selected] |= np.isfinite(
            candidate_distances[nodes, nearest_idx]
        )
        is_pruned = (
            alpha * distances[selected[:, None], candidates] <= candidate_distances
        )
        candidate_distances[is_pruned | (candidates == selected[:, None])] = np.inf
    return adjacency


def find_medoids(vectors: np.ndarray, n_clusters: int) -> np.ndarray:
    """Return the medoids of up to `n_clusters` clusters seeded by farthest-point sampling.

    A single entry point could trap the search in a tight cluster with no outgoing edges.
    """
    seeds = [0]
    for _ in range(n_clusters - 1):
        seeds.append((vectors @ vectors[seeds].T).max(axis=1).argmin())
    cluster_ids = (vectors @ vectors[seeds].T).argmax(axis=1)
    is_member = cluster_ids == np.unique(cluster_ids)[:, None]
    centrality = (is_member.astype(vectors.dtype) @ vectors) @ vectors.T
    return np.where(is_member, centrality, -np.inf).argmax(axis=1)


def range_search(
    vectors: np.ndarray,
    adjacency: np.ndarray,
    queries: np.ndarray,
    entry_mask: np.ndarray,
    beam: int,
    reach: float,
) -> np.ndarray:
    """Return each query's cosine similarity to the nodes its search visits, and -inf elsewhere.

    Greedy beam search expands the `beam` best visited nodes until they stop changing. It also
    expands every node with a similarity of at least `reach`, so a range of any size is explored.

    Args:
        entry_mask: Boolean query-by-node matrix marking the entry points of each search.
    """
    packed_edges = np.packbits(adjacency, axis=1)
    similarities = np.full(entry_mask.shape, -np.inf, vectors.dtype)
    expanded = np.zeros(entry_mask.shape, bool)
    cutoff_idx = max(len(vectors) - beam, 0)
    active_queries = np.arange(len(queries))
    frontier = entry_mask
    while len(active_queries):
        scores = similarities[active_queries]
        rows, nodes = np.nonzero(frontier & np.isinf(scores))
        scores[rows, nodes] = compute_paired_dot_products(
            queries, active_queries[rows], vectors, nodes
        )
        similarities[active_queries] = scores
        threshold = np.partition(scores, cutoff_idx, axis=1)[:, [cutoff_idx]].clip(
            -2, reach
        )
        rows, nodes = np.nonzero((scores >= threshold) & ~expanded[active_queries])
        expanded[active_queries[rows], nodes] = True
        active_queries, group_starts = np.unique(
            active_queries[rows], return_index=True
        )
        neighbours = np.bitwise_or.reduceat(packed_edges[nodes], group_starts, axis=0)
        frontier = np.unpackbits(neighbours, axis=1, count=len(vectors)).view(bool)
    return similarities
