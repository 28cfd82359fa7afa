"""Estimate the recall of a vector similarity search.

A sample of nodes is compared with all others to get ground-truth links. These may be absent or too
easy to find, so each sampled node also gets a *probe*: a synthetic neighbour at the similarity
threshold, indexed and searched like any other node. A dense cluster of near-duplicates could still
dominate, so the sample grows until enough nodes lie outside such clusters, and that subset is also
evaluated separately.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from tallyloom.llm.tasks import prepare_workers, iter_row_slices
from tallyloom.llm.vectors import Vectors

# A probe's id is its node's id with this bit set, so probes sort after all real nodes.
PROBE = 2**62

_MIN_DENSE_CLUSTER_SIZE = 16
_STANDARD_ERRORS = 2


@dataclass(frozen=True)
class Audit:
    """Sampled nodes with their exact `n_links`, dense-cluster flag (`is_crowded`) and probes."""

    sample: pa.Table
    probes: pa.Array

    @classmethod
    def of(cls, nodes: DataFrame, threshold: float, block_size: int) -> "Audit":
        """Build an audit by sampling non-empty `nodes` in blocks of about `block_size`."""
        sample = _sample_audit_nodes(nodes, threshold, max(block_size, 1))
        probes = _rotate_to_cosine(
            Vectors.of(sample["embedding"]).directions(), threshold
        )
        return cls(sample, pa.array(list(probes)))

    def with_probes(self, nodes: DataFrame) -> DataFrame:
        """Union `nodes` with the probes, which have zero copies and so don't affect link counts."""
        probe_table = self.sample.select(["node", "fingerprint"]).append_column(
            "embedding", self.probes
        )
        element_type = (
            "float" if dict(nodes.dtypes)["embedding"] == "array<float>" else "double"
        )
        probes = nodes.sparkSession.createDataFrame(probe_table).selectExpr(
            f"node + {PROBE} AS node",
            "concat(fingerprint, ':probe') AS fingerprint",
            f"CAST(embedding AS array<{element_type}>) AS embedding",
            "0L AS copies",
        )
        return nodes.select(*probes.columns).unionByName(probes)

    def recall(self, links: DataFrame) -> float:
        """Return the lower of probe recall and true-link recall, as estimated by `least_share`."""
        sample_ids, expected_counts = (
            self.sample[name].to_numpy() for name in ("node", "n_links")
        )
        query_ids = np.append(sample_ids, sample_ids + PROBE).tolist()
        links_by_node = links.where(
            f"node IN ({', '.join(map(str, query_ids))})"
        ).groupBy("node")
        link_counts = dict(links_by_node.sum("n_links").collect())
        sample_counts, probe_counts = np.reshape(
            [link_counts.get(node, 0) for node in query_ids], (2, -1)
        )
        node_recalls = sample_counts / np.where(
            expected_counts > 0, expected_counts, np.nan
        )
        return self.least_share(probe_counts > 0, node_recalls)

    def least_share(self, *metrics: np.ndarray) -> float:
        """Return the smallest lower confidence bound on any metric's mean.

        Each metric holds one ratio per sampled node, or NaN where it does not apply, and is
        evaluated both on the full sample and outside dense clusters.
        """
        is_sparse = ~self.sample["is_crowded"].to_numpy()
        subsets = [*metrics, *(metric[is_sparse] for metric in metrics)]
        valid_subsets = filter(len, (subset[~np.isnan(subset)] for subset in subsets))
        return min(
            x.mean() - _STANDARD_ERRORS * x.std() / math.sqrt(len(x))
            for x in valid_subsets
        )


def _sample_audit_nodes(
    nodes: DataFrame, threshold: float, block_size: int
) -> pa.Table:
    """Sample one block, then add nodes outside dense clusters until they total half a block."""
    n_nodes = nodes.count()
    n_blocks = math.ceil(n_nodes / block_size)
    # Salt the hash so that the sample is independent of the nodes used to train an index.
    block = pmod(xxhash64(lit("audit"), "fingerprint"), n_blocks)
    samples, n_sparse = [], 0
    for block_index in range(n_blocks):
        sample = (
            nodes.where(block == block_index)
            .select("node", "fingerprint", "embedding")
            .toArrow()
        )
        if not len(sample):
            continue
        n_links, n_neighbours = _count_links_exactly(nodes, sample, threshold)
        # A cluster with fewer members than there are blocks rarely appears twice in one block.
        is_dense = n_neighbours >= max(n_blocks, _MIN_DENSE_CLUSTER_SIZE)
        sample = sample.append_column("n_links", [n_links]).append_column(
            "is_crowded", [is_dense]
        )
        samples.append(sample.filter(~is_dense) if samples else sample)
        n_sparse += np.count_nonzero(~is_dense)
        if 2 * n_sparse >= block_size:
            break
    sort_keys = [("is_crowded", "ascending"), ("fingerprint", "ascending")]
    return pa.concat_tables(samples).sort_by(sort_keys).combine_chunks()


def _count_links_exactly(
    nodes: DataFrame, sample: pa.Table, threshold: float
) -> np.ndarray:
    """Count the rows and the nodes linked to each sampled node by brute-force comparison."""
    sample_ids = sample["node"].to_numpy()
    unit_vectors = Vectors.of(sample["embedding"]).directions()

    def count_partition_links(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        row_counts, neighbour_counts = np.zeros((2, len(sample_ids)), np.int64)
        for batch in batches:
            for chunk in iter_row_slices(batch, len(sample_ids)):
                similarities = (
                    unit_vectors @ Vectors.of(chunk["embedding"]).directions().T
                )
                is_linked = (similarities >= threshold) & (
                    sample_ids[:, None] != chunk["node"].to_numpy()
                )
                row_counts += is_linked @ chunk["copies"].to_numpy()
                neighbour_counts += np.count_nonzero(is_linked, axis=1)
        yield pa.record_batch(
            {"node": sample_ids, "n": row_counts, "partners": neighbour_counts}
        ).filter(row_counts > 0)

    prepare_workers(nodes.sparkSession)
    schema = "node long, n long, partners long"
    counts = nodes.select("node", "copies", "embedding").mapInArrow(
        count_partition_links, schema
    )
    totals = {
        node: sums
        for node, *sums in counts.groupBy("node").sum("n", "partners").collect()
    }
    return np.array([totals.get(node, [0, 0]) for node in sample_ids.tolist()]).T


def _rotate_to_cosine(unit_vectors: np.ndarray, cosine: float) -> np.ndarray:
    """Rotate each unit vector towards the previous one, to similarity `cosine` with its original.

    Real neighbours and shards both differ along the axes on which the data varies. A random
    rotation would be mostly orthogonal to those axes, making the probe too easy to find. The noise
    only handles the degenerate case of parallel vectors.
    """
    if unit_vectors.shape[1] == 1:
        return unit_vectors
    noise = np.random.default_rng(0).normal(scale=1e-6, size=unit_vectors.shape)
    orthogonal = np.roll(unit_vectors, 1, axis=0) + noise
    orthogonal -= (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal
