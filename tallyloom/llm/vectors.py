"""Validate embeddings and compute their cosine similarities in double precision."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, expr, size

_IS_FINITE_NONZERO = (
    "forall(embedding, x -> (abs(double(x)) < double('inf')) IS TRUE)"
    " AND exists(embedding, x -> x != 0)"
)
_ELEMENTS_PER_BATCH = 2**16


def infer_embedding_dimension(embeddings: DataFrame) -> tuple[int, int]:
    """Return the most common dimension of finite, non-zero embeddings and its count, or (0, 0)."""
    counts_df = (
        embeddings.where(_IS_FINITE_NONZERO)
        .groupBy(size("embedding").alias("length"))
        .count()
    )
    return tuple(counts_df.orderBy(desc("count"), "length").first() or (0, 0))


def is_valid_embedding(dimension: int) -> Column:
    """Check that `embedding` has the given dimension, is finite and is not all zeros."""
    return expr(f"(size(embedding) = {dimension} AND {_IS_FINITE_NONZERO}) IS TRUE")


def compute_paired_dot_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the dot product of each given row pair. Equal pairs give exactly equal results."""
    products = np.empty(len(left_rows), left.dtype)
    batch_size = _ELEMENTS_PER_BATCH // left.shape[1] + 1
    for start in range(0, len(products), batch_size):
        batch = slice(start, start + batch_size)
        products[batch] = (left[left_rows[batch]] * right[right_rows[batch]]).sum(
            axis=1
        )
    return products


@dataclass(frozen=True)
class Vectors:
    """Valid embeddings stored as the rows of a float64 matrix, with their L2 norms."""

    values: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, embeddings: pa.Array | pa.ChunkedArray) -> "Vectors":
        """Load one or more embeddings, scaling each by a power of two so squares can't overflow."""
        values = np.asarray(pc.list_flatten(embeddings), np.float64).reshape(
            len(embeddings), -1
        )
        _, exponents = np.frexp(np.abs(values).max(axis=1, keepdims=True))
        values = np.ldexp(values, -exponents)
        return cls(values, np.sqrt((values * values).sum(axis=1)))

    def directions(self, dtype: type = np.float64) -> np.ndarray:
        """Return the vectors normalised to unit length."""
        return (self.values / self.norms[:, None]).astype(dtype, copy=False)

    def cosines(
        self, rows: np.ndarray, other: "Vectors", other_rows: np.ndarray
    ) -> np.ndarray:
        """Compute the cosine similarity of each given pair of rows from `self` and `other`."""
        products = compute_paired_dot_products(
            self.values, rows, other.values, other_rows
        )
        return products / (self.norms[rows] * other.norms[other_rows])
