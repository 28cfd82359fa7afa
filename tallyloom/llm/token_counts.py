"""Count tokens, encoding only texts that have no cached count for the same tokenizer."""

import hashlib
import logging
import os
import re
from collections.abc import Callable, Sequence
from functools import lru_cache
from importlib.metadata import version
from itertools import repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, octet_length

from tallyloom.llm.pre_tokens import pre_tokens
from tallyloom.llm.tasks import apply_in_chunks, lengths_to_offsets
from tallyloom.llm.texts import sanitize_text
from tallyloom.operators.skew import skew_aware_join
from tallyloom.storage.files import exists
from tallyloom.storage.scratch import materialize, workspace

logger = logging.getLogger(__name__)

# Maps each tokenizer file extension to the library that reads it.
TOKENIZER_LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}

_CACHE_SCHEMA = "digest string, n_tokens long"
_MAX_CACHED_WORDS = 2**19
_MAX_CACHED_WORD_LENGTH = 32


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    cache_root: str,
    normalise: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8 size) and `n_tokens` for every row.

    Texts are encoded without truncation, added special tokens or padding. Null text is treated as
    empty. Texts are deduplicated so that each is encoded only once.

    Args:
        tokenizer_file: A local `tokenizers` `.json` file or `sentencepiece` `.model` file.
        cache_root: A shared cache directory, created if missing, that new counts are appended to.
            Counts are keyed by two SHA-256 hashes: one of the text, and one of the tokenizer file
            and library version.
        normalise: A transformation applied to each text before sizing, cache lookup and encoding.
    """
    spark = docs.sparkSession
    path = Path(tokenizer_file)
    if path.suffix not in TOKENIZER_LIBRARIES:
        raise ValueError(
            f"{path.name} does not end in {' or '.join(TOKENIZER_LIBRARIES)}"
        )
    library = TOKENIZER_LIBRARIES[path.suffix]
    definition = path.read_bytes()
    fingerprint = hashlib.sha256(
        f"{library} {version(library)}\n".encode() + definition
    ).hexdigest()
    cache_dir = f"{cache_root}/tokenizer={fingerprint}"

    text = normalise(sanitize_text()) if normalise else sanitize_text()
    texts_df = docs.select("doc_id", text.alias("text")).selectExpr(
        "*", "sha2(text, 256) AS digest", "coalesce(doc_id, -1) AS holder"
    )
    n_bytes = octet_length("text").cast("long")
    metadata_df = materialize(texts_df.withColumn("n_bytes", n_bytes).drop("text"))
    with workspace(spark) as store:
        digests_df = metadata_df.groupBy("digest").agg(expr("min(holder) AS holder"))
        misses_df = store(
            digests_df.join(
                _read_cached_counts(spark, cache_dir), "digest", "left_anti"
            )
        )
        n_misses = misses_df.count()
        logger.info("%d distinct texts are not in the cache yet", n_misses)
        if n_misses:
            # Include `holder` in the join key to avoid skew from heavily duplicated texts.
            join_keys = ["digest", "holder"]
            uncached_df = texts_df.join(
                misses_df, join_keys, "left_semi"
            ).dropDuplicates(join_keys)
            _compute_token_counts(uncached_df, library, definition).write.mode(
                "append"
            ).parquet(cache_dir)
    counts_df = skew_aware_join(
        metadata_df, _read_cached_counts(spark, cache_dir), "digest", "left"
    )
    return counts_df.select("doc_id", "n_bytes", "n_tokens")


def _read_cached_counts(spark: SparkSession, cache_dir: str) -> DataFrame:
    """Read and deduplicate the cached counts, since concurrent runs may append identical rows."""
    if not exists(spark, cache_dir):
        return spark.createDataFrame([], _CACHE_SCHEMA).limit(0)
    return (
        spark.read.schema(_CACHE_SCHEMA).parquet(cache_dir).dropDuplicates(["digest"])
    )


def _compute_token_counts(
    texts_df: DataFrame, library: str, definition: bytes
) -> DataFrame:
    definition_bc = texts_df.sparkSession.sparkContext.broadcast(definition)
    n_tokens = apply_in_chunks(
        lambda chunk: _load_token_counter(library, definition_bc.value)(chunk),
        col("text"),
        "long",
    )
    return texts_df.select("digest", n_tokens.alias("n_tokens"))


@lru_cache(maxsize=1)
def _load_token_counter(
    library: str, definition: bytes
) -> Callable[[pa.Array], Sequence[int]]:
    """Load a token counter once per worker. It runs single-threaded, as each task has one core."""
    if library == "sentencepiece":
        processor = sentencepiece.SentencePieceProcessor(model_proto=definition)
        return lambda texts: list(
            map(len, processor.encode(texts.to_pylist(), num_threads=1))
        )
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _TokenCounter(tokenizers.Tokenizer.from_buffer(definition)).count


class _TokenCounter:
    """Counts tokens with `tokenizers`, using a per-word cache when that gives identical counts."""

    def __init__(self, tokenizer: tokenizers.Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        pre_tokenizer = tokenizer.pre_tokenizer
        self._adds_up_words = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._added_token = "|".join(re.escape(token.content) for token in added_tokens)
        self._known: dict[str, int] = {}

    def count(self, texts: pa.Array) -> Sequence[int]:
        """Return the number of tokens in each text."""
        if not self._adds_up_words:
            return self._encoded_lengths(texts.to_pylist())
        words = pre_tokens(texts)
        encoded = words.flatten().dictionary_encode()
        tokens_per_word = self._remembered_lengths(
            encoded.dictionary.to_numpy(zero_copy_only=False)
        )
        counts = np.diff(
            lengths_to_offsets(tokens_per_word[encoded.indices])[words.offsets]
        )
        if self._added_token:
            # Added tokens are extracted before pre-tokenization, so encode these texts whole.
            fallback_rows = np.flatnonzero(
                pc.match_substring_regex(texts, self._added_token)
            )
            counts[fallback_rows] = self._encoded_lengths(
                texts.take(fallback_rows).to_pylist()
            )
        return counts

    def _remembered_lengths(self, words: np.ndarray) -> np.ndarray:
        lengths = np.fromiter(map(self._known.get, words, repeat(-1)), np.int64)
        new_words = words[lengths < 0].tolist()
        lengths[lengths < 0] = new_lengths = self._encoded_lengths(new_words)
        if len(self._known) < _MAX_CACHED_WORDS:
            entries = zip(new_words, new_lengths)
            self._known.update(
                entry for entry in entries if len(entry[0]) <= _MAX_CACHED_WORD_LENGTH
            )
        return lengths

    def _encoded_lengths(self, texts: list[str]) -> list[int]:
        return list(
            map(len, self._tokenizer.encode_batch_fast(texts, add_special_tokens=False))
        )
