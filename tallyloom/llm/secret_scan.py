"""Detect credentials in documents and identify false positives with a random forest.

Regexes extract assigned values, URL passwords and long tokens as candidates. Most are harmless:
hashes, ids, placeholders and long words. A random forest trained on triaged findings classifies
them using the value's length, characters and dictionary words, plus its path and surrounding text.
"""

import re
import string
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, inline, lit, struct

from tallyloom.llm.tasks import apply_in_chunks
from tallyloom.llm.texts import (
    build_byte_class_table,
    find_matching_lines,
    sanitize_text,
)
from tallyloom.operators.sampling import bounded_sample
from tallyloom.storage.scratch import materialize

# The columns that describe a finding. Labelled findings need these plus `is_secret`.
EVIDENCE_COLUMNS = ("path", "before", "value", "after")

# Earlier patterns take precedence when values overlap. The capture group is the value.
PATTERNS = {
    "url_password": r"://[^\s:/@]{1,64}:([^\s:/@]{4,})@",
    "assignment": r"""\b["']?[ \t]*(?::=|=>|[:=])[ \t]*["']?([^\s"'`,;/:=][^\s"'`,;]{5,})""",
    "token": r"([A-Za-z0-9+/_-]{20,}={0,2})",
}

# Keywords near the value or in the path that make a secret more or less likely.
CREDENTIAL_WORDS = "auth bearer credential key pass passwd password pwd secret token"
CHECKSUM_WORDS = (
    "checksum commit digest etag hash id integrity md revision sha uuid version"
)
PLACEHOLDER_WORDS = (
    "changeme dummy example fake here placeholder redacted sample test xxxx your"
)
CONFIG_PATH_WORDS = (
    "conf config credentials deploy env ini prod properties secrets settings yaml yml"
)
GENERATED_PATH_WORDS = "dist lock min sum vendor"
EXAMPLE_PATH_WORDS = "doc docs example examples fixtures md readme sample test tests"

_CHARACTER_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits)
_CONTEXT_CHARACTERS = 40
_WORD_HASH_BUCKETS = 16
_TRAINING_TASKS = 4

_CLASS_OF_BYTE = build_byte_class_table(_CHARACTER_CLASSES)
_COMPILED_PATTERNS = {
    kind: re.compile(pattern, re.ASCII) for kind, pattern in PATTERNS.items()
}
# A run of spaces or tabs counts as one character, so padding can't push a name out of the context.
_LEADING_CONTEXT = re.compile(rf"(?:[ \t]+|.){{0,{_CONTEXT_CHARACTERS}}}")
_CANDIDATE_FIELDS = (
    "kind: string, start: long, end: long, before: string, value: string, after: string"
)


def find_candidates(docs: DataFrame, path: str = "path") -> DataFrame:
    """Return one row per candidate secret, ready to be triaged or scored.

    Each row has the document's `doc_id` and `path`, the pattern `kind`, the `start` and exclusive
    `end` in code points, and the `value` with the text `before` and `after` it on the same line.
    Null or empty text has no candidates, a null path is treated as empty, and duplicate input rows
    produce duplicate candidates.

    Args:
        path: Name of the column holding the document's source path.
    """
    candidates = apply_in_chunks(
        _extract_candidates, sanitize_text(), f"array<struct<{_CANDIDATE_FIELDS}>>"
    )
    path_col = coalesce(col(path).cast("string"), lit("")).alias("path")
    scanned_df = docs.select("doc_id", path_col, candidates.alias("found"))
    return scanned_df.select("doc_id", "path", inline("found"))


def _extract_candidates(texts: pa.Array) -> list[list[tuple]]:
    candidates = [[] for _ in range(len(texts))]
    for text_index, offset, line in find_matching_lines(
        texts, "|".join(PATTERNS.values())
    ):
        reversed_line = line[::-1]
        for start, end, kind in sorted(_find_line_candidates(line)):
            context = _LEADING_CONTEXT.match(reversed_line, len(line) - start)
            boundaries = (
                len(line) - context.end(),
                start,
                end,
                end + _CONTEXT_CHARACTERS,
            )
            parts = (line[left:right] for left, right in pairwise(boundaries))
            candidates[text_index].append((kind, offset + start, offset + end, *parts))
    return candidates


def _find_line_candidates(line: str) -> Iterator[tuple[int, int, str]]:
    is_matched = np.zeros(len(line), bool)
    for kind, pattern in _COMPILED_PATTERNS.items():
        for start, end in (match.span(1) for match in pattern.finditer(line)):
            if not is_matched[start:end].any():
                is_matched[start:end] = True
                yield start, end, kind


def _words(text: str) -> list[str]:
    """Split prose, paths and identifiers of any case style into lowercase words."""
    return [word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+(?![a-z])", text)]


class FeatureExtractor:
    """Extracts numeric features from findings using a dictionary and its bigram frequencies."""

    def __init__(self, dictionary: Iterable[str]):
        self._dictionary = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        bigram_counts = np.ones((256, 256), np.float32)
        for word in sorted(dictionary):
            self._dictionary.add_word(word)
            word_bytes = np.frombuffer(word.encode(), np.uint8)
            np.add.at(bigram_counts, (word_bytes[:-1], word_bytes[1:]), 1)
        self._dictionary.make_automaton()
        self._surprise = -np.log2(
            bigram_counts / bigram_counts.sum(axis=1, keepdims=True)
        )

    def describe(self, path: str, before: str, value: str, after: str) -> list[float]:
        """Return the feature vector for one finding."""
        name_words = _words(before)[-2:]
        context_words = _words(before)[-4:] + _words(after)[:2]
        return [
            len(value),
            *self._characters(value),
            self._coverage(value),
            any(word in value.lower() for word in PLACEHOLDER_WORDS.split()),
            before.rstrip(" \t\"'")[-1:] in ("=", ":", ">"),
            *_compute_keyword_flags(name_words, CREDENTIAL_WORDS, CHECKSUM_WORDS),
            *_compute_keyword_flags(
                context_words, CREDENTIAL_WORDS, CHECKSUM_WORDS, PLACEHOLDER_WORDS
            ),
            *_compute_keyword_flags(
                _words(path),
                CONFIG_PATH_WORDS,
                GENERATED_PATH_WORDS,
                EXAMPLE_PATH_WORDS,
            ),
            *_hash_word_features(context_words),
            *_hash_word_features(_words(path)),
        ]

    def _characters(self, value: str) -> list[float]:
        """Return entropy, mean bigram surprisal and character class transition frequencies."""
        value_bytes = np.frombuffer(value.encode(), np.uint8)
        lower_bytes = np.frombuffer(value.encode().lower(), np.uint8)
        freqs = np.unique(value_bytes, return_counts=True)[1] / max(len(value_bytes), 1)
        classes = _CLASS_OF_BYTE[value_bytes]
        n_classes = len(_CHARACTER_CLASSES) + 1
        transitions = np.bincount(
            classes[:-1] * n_classes + classes[1:], minlength=n_classes**2
        )
        surprisal = self._surprise[lower_bytes[:-1], lower_bytes[1:]].sum()
        n_bigrams = max(len(value_bytes) - 1, 1)
        return [
            -freqs @ np.log2(freqs),
            surprisal / n_bigrams,
            *(transitions / n_bigrams),
        ]

    def _coverage(self, value: str) -> float:
        """Return the fraction of the value's characters covered by dictionary words."""
        covered = np.zeros(max(len(value.lower()), 1), bool)
        for end_index, length in self._dictionary.iter(value.lower()):
            covered[end_index + 1 - length : end_index + 1] = True
        return covered.mean()

    def features(self) -> Column:
        """Build the `features` vector column from `EVIDENCE_COLUMNS`."""

        def extract_features(findings: pa.Array) -> list[np.ndarray]:
            return [
                np.array(self.describe(**finding), float)
                for finding in findings.to_pylist()
            ]

        feature_array = apply_in_chunks(
            extract_features, struct(*EVIDENCE_COLUMNS), "array<double>"
        )
        return array_to_vector(feature_array).alias("features")


def _compute_keyword_flags(words: list[str], *keyword_lists: str) -> list[bool]:
    return [not set(words).isdisjoint(keywords.split()) for keywords in keyword_lists]


def _hash_word_features(words: list[str]) -> list[bool]:
    buckets = {zlib.crc32(word.encode()) % _WORD_HASH_BUCKETS for word in words}
    return [bucket in buckets for bucket in range(_WORD_HASH_BUCKETS)]


@dataclass(frozen=True)
class SecretModel:
    """A random forest and the feature extractor it was trained with."""

    describer: FeatureExtractor
    forest: RandomForestClassificationModel


def train_secret_model(
    findings: DataFrame, max_findings: int = 4000, n_trees: int = 40, max_depth: int = 8
) -> SecretModel | None:
    """Train a model on findings that have `EVIDENCE_COLUMNS` and the label `is_secret`.

    Unlabelled rows are ignored, and null text is treated as empty. The dictionary is built from the
    words around the findings. Returns None unless both classes are present.

    Args:
        max_findings: Size limit for the sample of labelled findings used for training.
    """
    spark = findings.sparkSession
    labelled_df = (
        findings.selectExpr(*EVIDENCE_COLUMNS, "double(is_secret) AS label")
        .fillna("")
        .dropna()
    )
    sample = bounded_sample(labelled_df, max_findings, *EVIDENCE_COLUMNS).toArrow()
    if len(sample["label"].unique()) < 2:
        return None
    corpus = [
        *sample["before"].to_pylist(),
        *sample["after"].to_pylist(),
        PLACEHOLDER_WORDS,
    ]
    extractor = FeatureExtractor(
        {word for text in corpus for word in _words(text) if len(word) >= 4}
    )
    train_df = spark.createDataFrame(sample).repartition(
        _TRAINING_TASKS, *EVIDENCE_COLUMNS
    )
    sorted_df = train_df.sortWithinPartitions(*train_df.columns)
    classifier = RandomForestClassifier(numTrees=n_trees, maxDepth=max_depth, seed=0)
    forest = classifier.fit(
        materialize(sorted_df.select("label", extractor.features()))
    )
    # Copying drops the training summary, whose session cannot always be serialized for executors.
    return SecretModel(extractor, forest.copy())


def scan_secrets(
    docs: DataFrame, model: SecretModel | None, path: str = "path"
) -> DataFrame:
    """Score the rows from `find_candidates`, adding `probability` and `is_secret`.

    A probability of at least 0.5 counts as a secret. Without a model, every candidate does.
    """
    candidates_df = find_candidates(docs, path)
    if model is None:
        scored_df = candidates_df.withColumn("probability", lit(1.0))
    else:
        predictions_df = model.forest.transform(
            candidates_df.select("*", model.describer.features())
        )
        probability = vector_to_array(col("probability"))[1].alias("probability")
        scored_df = predictions_df.select(*candidates_df.columns, probability)
    return scored_df.withColumn("is_secret", col("probability") >= 0.5)
