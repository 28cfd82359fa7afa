"""Group near-duplicate embeddings using range search on a sharded nearest-neighbour graph.

1. Deduplicate identical vectors into nodes and assign each to the shards of its nearest centroids.
2. Build a graph per shard with robust pruning, then merge each node's adjacency lists.
3. Query each node against its shards, starting from their medoids, and verify every candidate.
4. Estimate recall on a sample, using brute-force comparison and synthetic probes at the threshold
   (`link_audit`). Increase shard overlap and beam width until the recall target is met.
"""

import logging
import math
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    inline,
    monotonically_increasing_id,
    struct,
    when,
)

from tallyloom.llm.link_audit import PROBE, Audit
from tallyloom.llm.linking import (
    build_all_tiles,
    apply_to_tiles,
    assign_blocks,
    label_groups,
    link_tiles,
    build_diagonal_tiles,
)
from tallyloom.llm.pruned_graph import build_graph, find_medoids, range_search
from tallyloom.llm.tasks import apply_in_chunks, lengths_to_offsets, iter_row_slices
from tallyloom.llm.vectors import Vectors, is_valid_embedding, infer_embedding_dimension
from tallyloom.operators.sampling import bounded_sample
from tallyloom.storage.scratch import Store, materialize, workspace

logger = logging.getLogger(__name__)

_SINGLE_PRECISION_ERROR = 1e-4
_SAMPLES_PER_CENTROID = 256
_CLUSTERING_ITERATIONS = 8


@dataclass(frozen=True)
class GraphIndex:
    """Graph construction and search parameters. These affect recall and cost, never precision.

    Attributes:
        shard_size: Average nodes per shard. Shards twice this size are split into blocks.
        overlap: Initial number of shards per node. The recall audit may increase it.
        degree: Maximum number of edges per node within a shard.
        alpha: Pruning factor. Values above 1 retain more long-range edges.
        entry_points: Number of medoids used as search entry points.
        beam: Beam width: the number of top candidates expanded outside the search radius.
        max_training_rows: Maximum sample size for fitting the centroids.
        audited_rows: Approximate number of nodes per brute-force audit sample.
    """

    shard_size: int = 512
    overlap: int = 6
    degree: int = 12
    alpha: float = 1.2
    entry_points: int = 8
    beam: int = 8
    max_training_rows: int = 32_768
    audited_rows: int = 1024


def group_similar_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.9,
    min_recall: float = 0.95,
    index: GraphIndex = GraphIndex(),
) -> DataFrame:
    """Link vectors with cosine similarity >= `threshold` and find the connected components.

    Returns one row per input row with `vec_id`, `n_links` (the number of other rows linked to it),
    `component_id` (the smallest id in its component) and `kept` (whether the two ids are equal).

    No link is below the threshold. Mean recall on audited vectors is at least `min_recall`, for
    both real links and synthetic probes at the threshold. This also holds for those outside dense
    near-duplicate clusters. A vector has no links if it is null or zero, has a null or non-finite
    element, or differs from the most common dimension. Duplicate rows link to each other. A null
    id is used as `component_id` only if the component has no other id.
    """
    dimension, _ = infer_embedding_dimension(embeddings)
    hash_expr = "concat_ws(':', hex(xxhash64(embedding)), hex(xxhash64(1, embedding)))"
    fingerprint = when(is_valid_embedding(dimension), expr(hash_expr)).alias(
        "fingerprint"
    )
    with workspace(embeddings.sparkSession, free_shuffles=True) as store:
        rows = store(
            embeddings.select(expr("bigint(vec_id) AS id"), "embedding", fingerprint)
        )
        agg_exprs = [
            "first(embedding) AS embedding",
            "count(*) AS copies",
            "min(id) AS first_id",
        ]
        by_fingerprint = rows.dropna(subset="fingerprint").groupBy("fingerprint")
        nodes = store(_assign_node_ids(by_fingerprint.agg(*map(expr, agg_exprs))))
        links = _find_links_with_recall_audit(
            nodes, threshold, min_recall, index, store
        )
        groups = label_groups(rows.drop("embedding"), nodes, links, store)
        kept_expr = "id <=> component_id AS kept"
        return materialize(
            groups.selectExpr("id AS vec_id", "n_links", "component_id", kept_expr)
        )


def _assign_node_ids(nodes: DataFrame) -> DataFrame:
    """Add `node` ids in fingerprint order so that the graph does not depend on partitioning."""
    return nodes.orderBy("fingerprint").withColumn(
        "node", monotonically_increasing_id()
    )


def _find_links_with_recall_audit(
    nodes: DataFrame,
    threshold: float,
    min_recall: float,
    index: GraphIndex,
    store: Store,
) -> DataFrame:
    if nodes.isEmpty():
        return nodes.selectExpr("node", "node AS root", "0L AS n_links")
    audit = Audit.of(nodes, threshold, index.audited_rows)
    centroids = _fit_centres(nodes, index)
    # Split the allowed recall loss evenly between sharding and graph search.
    index = _tune_shard_overlap(index, centroids, audit, (1 + min_recall) / 2)
    nodes_with_probes = audit.with_probes(nodes)
    while True:
        links = store(
            _search_graph(nodes_with_probes, centroids, threshold, index, store)
        )
        recall = audit.recall(links)
        logger.info(
            "recall is at least %.3f on %d audited vectors", recall, len(audit.sample)
        )
        if (
            recall >= min_recall
            or min(index.shard_size, index.beam) >= nodes_with_probes.count()
        ):
            return links.where(col("node") < PROBE)
        overrides = {
            name: 2 * getattr(index, name) for name in ("shard_size", "overlap", "beam")
        }
        index = replace(index, entry_points=2 * index.entry_points, **overrides)


def _tune_shard_overlap(
    index: GraphIndex, centroids: list[np.ndarray], audit: Audit, least: float
) -> GraphIndex:
    """Increase overlap until the fraction of probes co-located with their node reaches `least`.

    This only compares shard assignments, so no graph search is needed.
    """
    while True:
        find_shards = partial(_find_nearest_shards, centroids, index.overlap)
        shard_pairs = zip(
            find_shards(audit.sample["embedding"]), find_shards(audit.probes)
        )
        recall = audit.least_share(
            np.array([bool(set(a) & set(b)) for a, b in shard_pairs])
        )
        logger.info(
            "at least %.3f of the probes are met with overlap %d", recall, index.overlap
        )
        if recall >= least or index.overlap >= math.prod(map(len, centroids)):
            return index
        overlap = index.overlap + max(index.overlap // 8, 1)
        shard_size = math.ceil(index.shard_size * overlap / index.overlap)
        index = replace(index, overlap=overlap, shard_size=shard_size)


def _search_graph(
    nodes: DataFrame,
    centroids: list[np.ndarray],
    threshold: float,
    index: GraphIndex,
    store: Store,
) -> DataFrame:
    """Build and search the graph, replicating vectors to shards only in those steps' shuffles."""
    assigned = store(
        nodes.join(_assign_shard_blocks(nodes, centroids, index, store), "node")
    )
    blocks = assigned.select("node", "embedding", inline("places"))
    neighbours = (
        apply_to_tiles(
            build_diagonal_tiles(blocks),
            partial(_build_block_edges, index),
            "node long, ends array<long>",
        )
        .groupBy("node")
        .agg(expr("array_distinct(flatten(collect_list(ends))) AS neighbours"))
    )
    merged_graph = assigned.join(neighbours, "node").selectExpr(
        "node",
        "copies",
        "embedding",
        "neighbours",
        "places.bucket AS buckets",
        "inline(places)",
    )
    return link_tiles(
        build_all_tiles(merged_graph),
        partial(_search_tile, threshold=threshold, index=index),
    )


def _assign_shard_blocks(
    nodes: DataFrame, centroids: list[np.ndarray], index: GraphIndex, store: Store
) -> DataFrame:
    """Return each node's shard (`bucket`) and block assignments in a `places` array."""
    find_shards = partial(_find_nearest_shards, centroids, index.overlap)
    shards = apply_in_chunks(find_shards, col("embedding"), "array<long>").alias(
        "shards"
    )
    members = store(nodes.select("node", "fingerprint", shards)).selectExpr(
        "node", "fingerprint", "explode(shards) AS bucket"
    )
    blocks = assign_blocks(
        members, f"1 / {2 * index.shard_size}", store, by="fingerprint"
    )
    assignment = struct("bucket", "block", "n_open", "n_blocks")
    return blocks.groupBy("node").agg(collect_list(assignment).alias("places"))


def _fit_centres(nodes: DataFrame, index: GraphIndex) -> list[np.ndarray]:
    """Fit coarse k-means centroids, then fine centroids on the residuals.

    Each shard centroid is the sum of a coarse and a fine centroid. Two levels yield millions of
    shards from a model and a training sample of a few thousand rows.
    """
    n_centroids = math.ceil(math.sqrt(nodes.count() * index.overlap / index.shard_size))
    sample_size = min(n_centroids * _SAMPLES_PER_CENTROID, index.max_training_rows)
    sample = (
        bounded_sample(nodes, sample_size, "fingerprint").select("embedding").toArrow()
    )
    points = Vectors.of(sample["embedding"]).directions(np.float32)
    levels = []
    for _ in range(2):
        centroids = _init_centroids(points[:n_centroids])
        for _ in range(_CLUSTERING_ITERATIONS):
            chunks = iter_row_slices(points, len(centroids))
            labels = np.concatenate(
                [
                    _compute_squared_distances(chunk, centroids).argmin(axis=1)
                    for chunk in chunks
                ]
            )
            for label in np.unique(labels):
                centroids[label] = points[labels == label].mean(axis=0)
        levels.append(centroids)
        points = (points - centroids[labels])[::-1]
    return levels


def _init_centroids(points: np.ndarray) -> np.ndarray:
    """Initialize unit-norm centroids so that the first assignment depends only on direction.

    In high dimensions, a centroid with a much smaller norm, such as a residual from a dense
    cluster, is nearest to almost every point. Those points would stay assigned to it, producing
    skewed shards that grow with the table.
    """
    seeds = np.where(points.any(axis=1, keepdims=True), points, 1).astype(np.float64)
    return (seeds / np.linalg.norm(seeds, axis=1, keepdims=True)).astype(points.dtype)


def _compute_squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances, with centroids along the last axis."""
    squared_norms = (points * points).sum(axis=-1, keepdims=True)
    return (
        squared_norms - 2 * points @ centroids.T + (centroids * centroids).sum(axis=1)
    )


def _find_nearest_shards(
    levels: list[np.ndarray], overlap: int, embeddings: pa.Array
) -> list:
    coarse, fine = levels
    shards = []
    for points in iter_row_slices(
        Vectors.of(embeddings).directions(), overlap * len(fine)
    ):
        coarse_ids = np.argsort(
            _compute_squared_distances(points, coarse), axis=1, stable=True
        )[:, :overlap]
        distances = _compute_squared_distances(
            points[:, None] - coarse[coarse_ids], fine
        ).reshape(len(points), -1)
        coarse_ranks, fine_ids = np.divmod(
            np.argsort(distances, axis=1, stable=True)[:, :overlap], len(fine)
        )
        shards += (
            np.take_along_axis(coarse_ids, coarse_ranks, axis=1) * len(fine) + fine_ids
        ).tolist()
    return shards


def _build_block_edges(index: GraphIndex, block: pa.Table) -> pa.Table:
    vectors = Vectors.of(block["embedding"]).directions(np.float32)
    adjacency = build_graph(vectors, index.degree, index.alpha)
    targets = block["node"].to_numpy()[np.nonzero(adjacency)[1]]
    adjacency_lists = pa.ListArray.from_arrays(
        lengths_to_offsets(adjacency.sum(axis=1)), targets
    )
    return pa.table({"node": block["node"], "ends": adjacency_lists})


def _search_tile(
    tile: pa.Table,
    stored: np.ndarray,
    queries: np.ndarray,
    threshold: float,
    index: GraphIndex,
) -> np.ndarray:
    """Range-search one block's subgraph of the merged graph with another block's vectors."""
    exact_vectors = Vectors.of(tile["embedding"])
    vectors = exact_vectors.directions(np.float32)
    block = tile.take(stored)
    targets = pc.index_in(pc.list_flatten(block["neighbours"]), block["node"])
    sources = pc.list_parent_indices(block["neighbours"]).filter(targets.is_valid())
    adjacency = np.zeros((len(stored), len(stored)), bool)
    adjacency[sources.to_numpy(), targets.drop_null().to_numpy()] = True

    entry_mask = queries[:, None] == stored
    entry_mask[:, find_medoids(vectors[stored], index.entry_points)] = True
    # A path between matching vectors may leave the search radius, so explore twice the angle.
    expansion_threshold = (
        math.cos(min(2 * math.acos(threshold), math.pi)) - _SINGLE_PRECISION_ERROR
    )
    scores = range_search(
        vectors[stored],
        adjacency | adjacency.T,
        vectors[queries],
        entry_mask,
        index.beam,
        expansion_threshold,
    )
    rows, columns = np.nonzero(scores.T >= threshold - _SINGLE_PRECISION_ERROR)
    linked = np.zeros((len(stored), len(queries)), bool)
    linked[rows, columns] = (
        exact_vectors.cosines(stored[rows], exact_vectors, queries[columns])
        >= threshold
    )
    # Link each probe only to its source node so that it cannot merge two components.
    nodes = tile["node"].to_numpy()
    is_real = nodes < PROBE
    is_own_probe = (nodes[stored, None] ^ PROBE) == nodes[queries]
    return linked & is_real[stored, None] & is_real[
        queries
    ] | is_own_probe & np.isfinite(scores.T)
