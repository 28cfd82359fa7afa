"""Nearest neighbour search using multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Each vector gets a binary code from learned rotations (iterative quantization; Gong and Lazebnik,
2011). Codes are split into m substrings, each with its own hash table. Two codes within Hamming
distance r have a substring that differs in at most r / m bits, so probing that far finds every
code within the radius. These candidates are then reranked by exact cosine similarity.

The index is sharded by id, so that large groups of identical vectors do not cause data skew.
"""

import logging
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, row_number
from pyspark.sql.pandas.types import from_arrow_schema

from tallyloom.llm.tasks import (
    lengths_to_offsets,
    positions_in_runs,
    iter_row_slices,
    prepare_workers,
)
from tallyloom.llm.vectors import Vectors, is_valid_embedding, infer_embedding_dimension
from tallyloom.operators.aggregates import union_by_name
from tallyloom.operators.sampling import bounded_sample
from tallyloom.session import shuffle_partitions
from tallyloom.storage.scratch import materialize

logger = logging.getLogger(__name__)

# Approximate maximum size of an index shard or query block. A task holds one of each in memory.
MAX_TASK_VECTORS = 32_768

_MIN_SHARD_VECTORS = 256
_ROTATION_ITERATIONS = 20
_RESULT_ARROW_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
        "distance": pa.int64(),
    }
)
_RESULT_SCHEMA = from_arrow_schema(_RESULT_ARROW_SCHEMA)


@dataclass(frozen=True)
class BinaryCoder:
    """Encodes a unit vector as the sign bits of its centred and rotated coordinates."""

    centre: np.ndarray
    projection: np.ndarray

    @classmethod
    def fit(cls, sample: Vectors, bits: int) -> "BinaryCoder":
        """Fit a rotation of the principal components that minimizes quantization error.

        Multiple rotations are concatenated if there are fewer components than `bits`.
        """
        centre = sample.directions().mean(axis=0)
        points = sample.directions() - centre
        axes = np.linalg.eigh(points.T @ points).eigenvectors[:, -bits:]
        points, n_axes = points @ axes, axes.shape[1]
        projections = []
        for seed in range(math.ceil(bits / n_axes)):
            rotation = np.linalg.qr(
                np.random.default_rng(seed).normal(size=(n_axes, n_axes))
            ).Q
            for _ in range(_ROTATION_ITERATIONS):
                u, _, vt = np.linalg.svd(points.T @ np.sign(points @ rotation))
                rotation = u @ vt
            projections.append(axes @ rotation)
        return cls(centre, np.hstack(projections)[:, :bits])

    def codes(self, vectors: Vectors) -> np.ndarray:
        """Return the binary codes as a boolean matrix with one row per vector."""
        return (vectors.directions() - self.centre) @ self.projection > 0


class MultiIndex:
    """Index of binary codes with one hash table per substring and about one bucket per code."""

    def __init__(self, codes: np.ndarray):
        n_codes, bits = codes.shape
        n_tables = math.ceil(bits / max(n_codes.bit_length() - 1, 4))
        self._substrings = np.array_split(np.arange(bits), n_tables)
        self._words = _words(codes)
        self._tables = []
        for substring in self._substrings:
            keys = _keys(codes, substring)
            sizes = np.bincount(keys, minlength=2 ** len(substring))
            self._tables.append((sizes, lengths_to_offsets(sizes), np.argsort(keys)))

    def within(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and code indices of all pairs within Hamming distance `radius`."""
        query_words = _words(queries)
        n_codes = self._words.shape[1]
        pairs = []
        for table_idx, (sizes, offsets, members) in enumerate(self._tables):
            # If every substring exceeded its probe radius, the whole code would exceed `radius`.
            probe_radius = (radius - table_idx) // len(self._tables)
            flip_masks = np.flatnonzero(
                np.bitwise_count(np.arange(len(sizes))) <= probe_radius
            )
            buckets = _keys(queries, self._substrings[table_idx])[:, None] ^ flip_masks
            hits = sizes[buckets]
            query_idx = np.repeat(np.arange(len(queries)), hits.sum(axis=1))
            candidate_idx = members[
                np.repeat(offsets[buckets], hits.ravel())
                + positions_in_runs(hits.ravel())
            ]
            distances = np.zeros(len(candidate_idx), np.int32)
            for query_word, indexed_word in zip(query_words, self._words):
                distances += np.bitwise_count(
                    query_word[query_idx] ^ indexed_word[candidate_idx]
                )
            pairs.append((query_idx * n_codes + candidate_idx)[distances <= radius])
        sorted_pairs = np.sort(np.concatenate(pairs))
        return np.divmod(sorted_pairs[np.diff(sorted_pairs, prepend=-1) > 0], n_codes)


def _keys(codes: np.ndarray, substring: np.ndarray) -> np.ndarray:
    return codes[:, substring] @ 2 ** np.arange(len(substring))


def _words(codes: np.ndarray) -> np.ndarray:
    """Pack the codes into 64-bit words, with one column per code."""
    padded = np.pad(codes, [(0, 0), (0, -codes.shape[1] % 64)])
    return np.ascontiguousarray(np.packbits(padded, axis=1)).view(np.uint64).T.copy()


def find_nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 5,
    bits: int = 128,
    recall: float = 0.98,
    max_training_rows: int = 8192,
    audited_queries: int = 256,
) -> DataFrame:
    """Find up to `k` approximate nearest neighbours for each query by cosine similarity.

    Returns `query_id`, a 1-based `rank`, `vec_id` and the double-precision similarity as `score`.
    Ties go to the smaller id, and self-matches are excluded. Rows are ignored if their id is null,
    or their vector is null or zero, has a null or non-finite component, or does not have the most
    common dimension. Rows are deduplicated by id.

    Args:
        queries: Rows with the same columns as `embeddings`.
        bits: Binary code length. Longer codes leave fewer candidates to rank.
        recall: Target recall on the audited queries, used to calibrate the Hamming radius.
        max_training_rows: Maximum number of rows sampled to fit the rotations.
        audited_queries: Maximum number of queries sampled for brute-force ground truth.
    """
    spark = embeddings.sparkSession
    dimension, n_indexed = infer_embedding_dimension(embeddings.dropna(subset="vec_id"))
    indexed, pending = (
        df.where(is_valid_embedding(dimension))
        .selectExpr("bigint(vec_id) AS vec_id", "embedding")
        .dropna()
        for df in (embeddings, queries)
    )
    pending = materialize(pending)
    audited = bounded_sample(pending, audited_queries, "vec_id").toArrow()
    if not len(audited):
        return spark.createDataFrame(
            [], "query_id long, rank int, vec_id long, score double"
        )

    prepare_workers(spark)
    training_sample = bounded_sample(indexed, max_training_rows, "vec_id").toArrow()
    coder = BinaryCoder.fit(Vectors.of(training_sample["embedding"]), bits)
    ground_truth = _rank_top_k(
        indexed.mapInArrow(
            partial(_scan_exact_neighbours, audited, coder, k), _RESULT_SCHEMA
        ),
        k,
    ).collect()
    radius = int(
        np.quantile(
            [row.distance for row in ground_truth] or [bits], recall, method="higher"
        )
    )

    # Queries in sparse regions have too few candidates, so retry them with a larger radius.
    partial_results = []
    while (n_pending := pending.count()) > 0:
        search = partial(_search_shard, coder, radius, k)
        top_k = materialize(
            _rank_top_k(
                _search_all_shards(indexed, n_indexed, pending, n_pending, search), k
            )
        )
        completed_ids = top_k.where(f"rank = {k if radius < bits else 1}").select(
            "query_id"
        )
        partial_results.append(top_k.join(completed_ids, "query_id", "left_semi"))
        if radius == bits:
            break
        pending = materialize(
            pending.join(completed_ids.toDF("vec_id"), "vec_id", "left_anti")
        )
        radius = min(radius + radius // 2 + 4, bits)
    result = union_by_name(partial_results).select(
        "query_id", "rank", "vec_id", "score"
    )
    _log_recall(result, {(row.query_id, row.vec_id) for row in ground_truth})
    return result


def _log_recall(result: DataFrame, ground_truth: set[tuple[int, int]]) -> None:
    audited = result.where(
        col("query_id").isin(sorted({query_id for query_id, _ in ground_truth}))
    )
    hits = ground_truth.intersection(
        map(tuple, audited.select("query_id", "vec_id").collect())
    )
    logger.info(
        "found %d of the audited queries' %d true neighbours",
        len(hits),
        len(ground_truth),
    )


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return candidates.withColumn("rank", row_number().over(rank_window)).where(
        f"rank <= {k}"
    )


def _search_all_shards(
    indexed: DataFrame,
    n_indexed: int,
    queries: DataFrame,
    n_queries: int,
    search: Callable,
) -> DataFrame:
    """Run `search` on every combination of index shard and query block."""
    n_partitions = shuffle_partitions(indexed.sparkSession)
    n_blocks = math.ceil(n_queries / MAX_TASK_VECTORS)
    n_shards = max(
        math.ceil(n_indexed / MAX_TASK_VECTORS),
        min(n_partitions // n_blocks, n_indexed // _MIN_SHARD_VECTORS),
    )
    bucket_expr = "pmod(hash(vec_id), {})".format
    replicate_expr = "explode(sequence(0, {} - 1))".format
    sides = (
        indexed.selectExpr(
            "*",
            f"{bucket_expr(n_shards)} AS shard",
            f"{replicate_expr(n_blocks)} AS block",
        ),
        queries.selectExpr(
            "*",
            f"{replicate_expr(n_shards)} AS shard",
            f"{bucket_expr(n_blocks)} AS block",
        ),
    )
    group_keys = ["shard", "block"]
    shards, blocks = (
        df.repartition(n_partitions, *group_keys).groupBy(*group_keys) for df in sides
    )
    return shards.cogroup(blocks).applyInArrow(
        lambda shard, block: search(shard, block), _RESULT_SCHEMA
    )


@dataclass(frozen=True)
class _Coded:
    """Vectors and their binary codes, deduplicated and sorted by id."""

    ids: np.ndarray
    vectors: Vectors
    codes: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch, coder: BinaryCoder) -> "_Coded":
        order = np.argsort(
            Vectors.of(rows["embedding"]).directions() @ coder.projection[:, 0]
        )
        ids, first_idx = np.unique(rows["vec_id"].to_numpy()[order], return_index=True)
        vectors = Vectors.of(rows["embedding"].take(order[first_idx]))
        return cls(ids, vectors, coder.codes(vectors))

    def best(
        self,
        query_idx: np.ndarray,
        indexed: "_Coded",
        candidate_idx: np.ndarray,
        k: int,
    ) -> pa.Table:
        """Return each query's top `k` candidates by cosine similarity, excluding self-matches."""
        is_not_self = self.ids[query_idx] != indexed.ids[candidate_idx]
        query_idx = query_idx[is_not_self]
        candidate_idx = candidate_idx[is_not_self]
        scores = self.vectors.cosines(query_idx, indexed.vectors, candidate_idx)
        order = np.lexsort([candidate_idx, -scores, query_idx])
        order = order[positions_in_runs(np.bincount(query_idx)) < k]
        query_idx = query_idx[order]
        candidate_idx = candidate_idx[order]
        distances = (self.codes[query_idx] != indexed.codes[candidate_idx]).sum(axis=1)
        columns = [
            self.ids[query_idx],
            indexed.ids[candidate_idx],
            scores[order],
            distances,
        ]
        return pa.table(columns, schema=_RESULT_ARROW_SCHEMA)


def _search_shard(
    coder: BinaryCoder, radius: int, k: int, shard: pa.Table, block: pa.Table
) -> pa.Table:
    if not len(shard) or not len(block):
        return _RESULT_ARROW_SCHEMA.empty_table()
    indexed = _Coded.of(shard, coder)
    queries = _Coded.of(block, coder)
    index, results = MultiIndex(indexed.codes), []
    for chunk in iter_row_slices(np.arange(len(queries.ids)), 4 * len(shard)):
        query_idx, candidate_idx = index.within(queries.codes[chunk], radius)
        results.append(queries.best(chunk[query_idx], indexed, candidate_idx, k))
    return pa.concat_tables(results)


def _scan_exact_neighbours(
    audited: pa.Table, coder: BinaryCoder, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the exact nearest neighbours of the audited queries within each chunk of rows."""
    queries = _Coded.of(audited, coder)
    for chunk in (
        chunk for batch in batches for chunk in iter_row_slices(batch, len(audited))
    ):
        indexed = _Coded.of(chunk, coder)
        similarities = queries.vectors.directions() @ indexed.vectors.directions().T
        candidate_idx = np.argsort(-similarities, axis=1, stable=True)[:, : k + 1]
        query_idx = np.repeat(np.arange(len(candidate_idx)), candidate_idx.shape[1])
        yield from queries.best(
            query_idx, indexed, candidate_idx.ravel(), k
        ).to_batches()
