"""Test data builders, edge cases and reference implementations for the LLM operators."""

import os
import random
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyloom.statements import build_statement
from tests.support import make_arrow_table, assert_same_rows, make_df, collect_sorted

# Extra columns whose names collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "score, predicted, size, copies, rate, key, doc, row, id, node, bucket, digest, fingerprint,"
    " word, ids, pii, redacted, licences, n_words, n_tokens, rank, path, value, `a.b`"
).replace(",", " string,") + " string"

DOCUMENTS_SCHEMA = (
    f"doc_id long, text string, source string, n_chars long, {CONFLICTING_COLUMNS}"
)
EMBEDDINGS_SCHEMA = (
    f"vec_id long, embedding array<float>, label int, {CONFLICTING_COLUMNS}"
)
LABELS_SCHEMA = "doc_id long, quality int"

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n",
    "one",
    "Two\x0bwords",
    "nul\x00inside and\x1fseparators\x85or\xa0wide\u3000spaces",
    "Ünïcode İstanbul 漢字 🙂🙂 e\u0301 ½ ٣",
    "it's   they'll  \n\n  end  ",
    "before <|endoftext|> after",
    "x" * 30_000,
    "7" * 30_000,
    " ".join(f"long{number % 977}" for number in range(150_000)),
)


def tokenizer_path(name: str) -> str:
    """Return the path of a public tokenizer file in `TOKENIZER_DIR`."""
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def generate_text(seed: int, words: int) -> str:
    """Generate synthetic sentences with almost no repeated word n-grams."""
    rng = random.Random(seed)
    syllables = [
        "an",
        "ble",
        "er",
        "ing",
        "ko",
        "ly",
        "mi",
        "on",
        "ra",
        "st",
        "th",
        "ue",
    ]
    tokens = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    ]
    sentences = (" ".join(tokens[start : start + 9]) for start in range(0, words, 9))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a three-partition DataFrame from (doc_id, text[, source]) rows."""
    return make_df(spark, DOCUMENTS_SCHEMA, rows).repartition(3)


def embeddings(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a three-partition DataFrame from (vec_id, embedding) rows."""
    return make_df(spark, EMBEDDINGS_SCHEMA, rows).repartition(3)


def write_corpus(data_dir: Path, **rows: Iterable[Sequence]) -> str:
    """Write `documents`, `embeddings` and `labels` to `data_dir`; omitted tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for name, ddl in {
        "documents": DOCUMENTS_SCHEMA,
        "embeddings": EMBEDDINGS_SCHEMA,
        "labels": LABELS_SCHEMA,
    }.items():
        table = make_arrow_table(StructType.fromDDL(ddl), rows.get(name, []))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as row tuples, without Spark."""
    table = pq.read_table(
        Path(data_dir, f"{table_name}.parquet"), columns=list(columns)
    )
    return list(zip(*table.to_pydict().values()))


def assert_matches_statement(
    spark: SparkSession, query: Callable, data_dir: str
) -> None:
    """Assert that the query matches the same-named SQL file run in DuckDB on the documents."""
    with duckdb.connect() as conn:
        conn.register("documents", pq.read_table(Path(data_dir, "documents.parquet")))
        expected = conn.sql(build_statement(query.__name__))
        result_df = query(spark, data_dir)
        assert result_df.columns == expected.columns
        assert_same_rows(collect_sorted(result_df), expected.fetchall())


def min_reachable_ids(ids: Sequence[int], adjacency: np.ndarray) -> list[int]:
    """Return the minimum id in each node's connected component; `adjacency` must be symmetric."""
    labels = np.array(ids)
    while (
        (min_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1))
        < labels
    ).any():
        labels = np.minimum(labels, min_labels)
    return labels.tolist()


def directions(seed: int, count: int, dim: int = 32) -> np.ndarray:
    """Generate random unit vectors."""
    return _l2_normalize(np.random.default_rng(seed).normal(size=(count, dim)))


def random_vectors_at_cosine(
    vectors: np.ndarray, cosine: float, seed: int = 99
) -> np.ndarray:
    """For each unit vector, generate a random one with the given cosine similarity to it."""
    orthogonal = directions(seed, *vectors.shape)
    orthogonal = _l2_normalize(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def pairwise_cosines(vectors: Sequence) -> np.ndarray:
    """Compute pairwise cosine similarities in float64, after casting to the stored float32."""
    unit_vectors = _l2_normalize(np.array(vectors, np.float32).astype(np.float64))
    return unit_vectors @ unit_vectors.T


def make_invalid_vectors(dim: int = 32) -> list:
    """Return vectors that are null or zero, contain null/NaN/inf, or have the wrong dimension."""
    non_finite = (
        [value] + [1.0] * (dim - 1) for value in (None, np.nan, np.inf, -np.inf)
    )
    return [None, [0.0] * dim, *non_finite, [], [1.0] * (dim + 1)]


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
