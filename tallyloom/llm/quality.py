"""Score document quality with a k-nearest-neighbours classifier.

Each text is represented as a bag of terms: bytes, hashed words, word shapes and repetitions.
A truncated SVD of the training examples' term features defines a low-dimensional latent space. The
examples' latent vectors are broadcast, and every document is compared with all of them.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from tallyloom.llm.tasks import apply_in_chunks, iter_row_slices
from tallyloom.llm.texts import (
    Words,
    build_byte_class_table,
    get_bytes_and_offsets,
    hash_ngrams,
    sanitize_text,
)
from tallyloom.operators.sampling import bounded_sample

# A word's shape is its length bin and the classes of its first and last byte.
# Bytes not listed here share one extra class.
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    string.punctuation,
)
_LENGTH_BINS = (2, 4, 8, 16)
_WORD_TERMS = 256

_CLASS_OF_BYTE = build_byte_class_table(_BYTE_CLASSES)

# Coordinates are quantized to this step so that dot products are exact in any summation order.
_QUANTIZATION_STEP = 2.0**-24


@dataclass(frozen=True)
class QualityModel:
    """Labelled examples in a latent space, and the projection of term features into that space."""

    centre: np.ndarray
    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray

    def scores(
        self, texts: pa.Array, n_neighbours: int, weight_exponent: float
    ) -> np.ndarray:
        """Return the similarity-weighted mean label of each text's nearest examples."""
        cutoff_idx = max(len(self.examples) - n_neighbours, 0)
        scores = []
        for chunk in iter_row_slices(texts, max(len(self.examples), len(self.centre))):
            similarities = (
                _normalize_and_quantize(
                    (_extract_term_features(chunk) - self.centre) @ self.projection
                )
                @ self.examples.T
            )
            rows, neighbour_idx = np.nonzero(
                similarities
                >= np.partition(similarities, cutoff_idx, axis=1)[:, [cutoff_idx]]
            )
            weights = (
                np.maximum(similarities[rows, neighbour_idx], 0) ** weight_exponent
                + _QUANTIZATION_STEP
            )
            positive_weights = np.bincount(rows, weights * self.labels[neighbour_idx])
            scores.append(positive_weights / np.bincount(rows, weights))
        return np.concatenate(scores)


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 4096, dimensions: int = 32
) -> QualityModel | None:
    """Train a model on the documents whose `quality` in `labels` is 1 (good) or 0 (bad).

    Other labels, including null, are ignored, and a document with both labels counts as bad.
    Returns None if no document has a valid label.

    Args:
        max_examples: Maximum number of labelled documents sampled for the model.
        dimensions: Number of latent dimensions.
    """
    valid_labels = labels.selectExpr("doc_id", "int(quality) AS label").where(
        "label IN (0, 1)"
    )
    deduplicated_labels = valid_labels.groupBy("doc_id").agg(
        expr("min(label) AS label")
    )
    matched_labels = deduplicated_labels.join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = broadcast(bounded_sample(matched_labels, max_examples, "doc_id"))
    terms = apply_in_chunks(
        lambda texts: list(_extract_term_features(texts)),
        sanitize_text(),
        "array<float>",
    )
    examples = (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .select("doc_id", "label", terms.alias("terms"))
        .groupBy("doc_id", "label")
        .agg(expr("min(terms) AS terms"))
        .toArrow()
        .sort_by("doc_id")
    )
    if not len(examples):
        return None
    features = pc.list_flatten(examples["terms"]).to_numpy().reshape(len(examples), -1)
    return _fit(features.astype(np.float64), examples["label"].to_numpy(), dimensions)


def score_quality(
    docs: DataFrame,
    model: QualityModel | None,
    n_neighbours: int = 15,
    weight_exponent: float = 4.0,
) -> DataFrame:
    """Add `score`, from 0 to 1, and `predicted`, which is 1 (good) if the score is at least 0.5.

    The score depends only on the document's full text. Null text is scored as an empty string,
    which gets no special handling. Without a model, every score is 0.5.

    Args:
        n_neighbours: Number of nearest examples that vote. Ties at the cutoff are included.
        weight_exponent: Each vote is weighted by its cosine similarity raised to this power.
    """
    score = lit(0.5)
    if model is not None:
        broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
        score = apply_in_chunks(
            lambda texts: broadcast_model.value.scores(
                texts, n_neighbours, weight_exponent
            ),
            sanitize_text(),
            "double",
        )
    return docs.withColumn("score", score).withColumn(
        "predicted", expr("int(score >= 0.5)")
    )


def _fit(features: np.ndarray, labels: np.ndarray, dimensions: int) -> QualityModel:
    """Fit a truncated SVD to the standardized features, weighted by correlation with the label.

    Without the weights, the top components would capture language and topic rather than quality.
    """
    centre = features.mean(axis=0)
    scale = features.std(axis=0) + 0.01
    standardized = (features - centre) / scale
    relevance = np.abs((labels - labels.mean()) @ standardized) / len(labels) + 0.001
    weighted = standardized * relevance
    axes = np.linalg.eigh(weighted.T @ weighted).eigenvectors[
        :, -min(dimensions, len(features)) :
    ]
    projection = axes * (relevance / scale)[:, None]
    return QualityModel(
        centre, projection, _normalize_and_quantize(weighted @ axes), labels
    )


def _normalize_and_quantize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return (
        np.round(vectors / np.maximum(norms, _QUANTIZATION_STEP) / _QUANTIZATION_STEP)
        * _QUANTIZATION_STEP
    )


def _extract_term_features(texts: pa.Array) -> np.ndarray:
    """Return one row per text with the square root of each term's frequency within its group."""

    def compute_frequencies(
        text_idx: np.ndarray, term_ids: np.ndarray, n_terms: int
    ) -> np.ndarray:
        flat_idx = text_idx * n_terms + term_ids
        counts = np.bincount(flat_idx, minlength=len(texts) * n_terms).reshape(
            -1, n_terms
        )
        return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    words = Words.of(texts)
    text_idx = words.text_numbers()
    hashes = words.hashes()
    content, offsets = get_bytes_and_offsets(texts)
    feature_groups = [
        compute_frequencies(
            np.repeat(np.arange(len(texts)), np.diff(offsets)), content, 256
        ),
        compute_frequencies(
            text_idx, (hashes % _WORD_TERMS).astype(np.int64), _WORD_TERMS
        ),
        compute_frequencies(text_idx, *_encode_word_shapes(words)),
        *(
            compute_frequencies(*repeats, 2)
            for repeats in _extract_repetition_features(text_idx, hashes)
        ),
    ]
    return np.sqrt(np.hstack(feature_groups), dtype=np.float32)


def _encode_word_shapes(words: Words) -> tuple[np.ndarray, int]:
    """Return each word's shape id and the number of possible shapes."""
    content = np.frombuffer(words.content, np.uint8)
    first_class = _CLASS_OF_BYTE[content[words.starts]]
    last_class = _CLASS_OF_BYTE[content[words.ends - 1]]
    length_bin = sum(words.ends - words.starts >= length for length in _LENGTH_BINS)
    n_classes = len(_BYTE_CLASSES) + 1
    n_bins = len(_LENGTH_BINS) + 1
    return (
        first_class * n_classes + last_class
    ) * n_bins + length_bin, n_classes * n_classes * n_bins


def _extract_repetition_features(
    text_idx: np.ndarray, hashes: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return two per-bigram features, each as a pair of text indices and boolean flags.

    The first flags bigrams of two identical words; the second flags repeats of a bigram in a text.
    """
    is_same_text = text_idx[1:] == text_idx[:-1]
    bigram_text_idx = text_idx[1:][is_same_text]
    bigram_keys = np.sort(
        (bigram_text_idx << 40)
        | (hash_ngrams(hashes, 2)[is_same_text] >> 24).astype(np.int64)
    )
    return [
        (bigram_text_idx, (hashes[1:] == hashes[:-1])[is_same_text]),
        (bigram_text_idx, np.diff(bigram_keys, prepend=-1) == 0),
    ]
