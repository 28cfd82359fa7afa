"""Byte-level BPE tokenization that encodes each distinct word in a corpus only once.

Texts are split into words (pre-tokens), and merges never cross word boundaries. The words are
exploded with their positions, deduplicated and encoded. The token ids are then joined back and
each text is reassembled by position.

Word frequencies are heavily skewed, so the most frequent words would be hot keys in the shuffle.
These words, capped in count and length, use a broadcast lookup and are shuffled only as small
integer indices. They are selected from a sample, and the selection never affects the output.
"""

import base64
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, inline, octet_length, struct

from tallyloom.llm.pre_tokens import SPLIT_PATTERN, pre_tokens
from tallyloom.llm.tasks import (
    BATCH_BYTES,
    apply_in_chunks,
    lengths_to_offsets,
    iter_chunks,
)
from tallyloom.llm.texts import (
    get_bytes_and_offsets,
    row_key,
    hash_slices,
    sanitize_text,
)
from tallyloom.llm.varints import pack_varints, unpack_varints
from tallyloom.operators.skew import skew_aware_join
from tallyloom.session import estimate_input_bytes
from tallyloom.storage.scratch import new_scratch_path, store_in, workspace

# Cap the fraction: sampling all of a small corpus would make every word common and add a third scan.
_SAMPLED_BYTES, _SAMPLED_SHARE = 64 * 2**20, 0.25
_MAX_COMMON_WORD_BYTES = 32


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """A mapping from token bytes to ids (also the merge ranks), plus the pre-tokenization regex."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def read(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a local file with one Base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, max_common_words: int = 2**19
) -> DataFrame:
    """Tokenize the full text of each row, returning `doc_id` and token `ids`.

    Null or empty text produces no ids. Special tokens are not recognized and are encoded as plain
    text. Duplicate rows and rows with a null id are encoded normally.

    Args:
        max_common_words: Maximum number of words to broadcast. If 0, all words are shuffled.
    """
    spark = docs.sparkSession
    vocabulary_bc = spark.sparkContext.broadcast(vocabulary)
    word_ids = apply_in_chunks(
        lambda chunk: list(
            map(_build_word_encoder(vocabulary_bc.value), chunk.to_pylist())
        ),
        col("word"),
        "array<int>",
    )
    pre_tokenize = partial(pre_tokens, pattern=vocabulary.pattern)
    common = _find_common_words(docs, pre_tokenize, max_common_words, word_ids)
    common_words_bc = spark.sparkContext.broadcast(
        _WordIndex(common["word"].combine_chunks())
    )
    common_ids_bc = spark.sparkContext.broadcast(common["ids"].combine_chunks())

    def apply_with_word_index(function: Callable, return_type: str) -> Column:
        return apply_in_chunks(
            lambda texts: function(pre_tokenize(texts), common_words_bc.value),
            sanitize_text(),
            return_type,
        )

    with workspace(spark) as store:
        rare_words = apply_with_word_index(
            _extract_rare_words, "array<struct<position: int, word: string>>"
        )
        rare_words_df = store(
            docs.select(row_key().alias("row"), rare_words.alias("rare"))
        )
        occurrences_df = rare_words_df.select("row.*", inline("rare"))
        encoded_df = (
            occurrences_df.select("word").distinct().withColumn("ids", word_ids)
        )
        joined_df = skew_aware_join(occurrences_df, encoded_df, "word", "inner").drop(
            "word"
        )
        rare_ids_df = store_in(
            new_scratch_path(spark, "rare-words"), joined_df, free_shuffles=True
        )

    rare_by_doc_df = rare_ids_df.groupBy("id", "text").agg(
        expr("collect_set((position, ids)) AS rare")
    )
    packed_indices = apply_with_word_index(_pack_word_indices, "binary").alias(
        "outline"
    )
    packed_df = docs.select("doc_id", row_key().alias("row"), packed_indices)
    parts_df = packed_df.select("doc_id", "row.*", "outline").join(
        rare_by_doc_df, ["id", "text"], "left"
    )
    ids = apply_in_chunks(
        lambda chunk: _assemble_token_ids(chunk, common_ids_bc.value),
        struct("outline", "rare"),
        "array<int>",
    )
    return parts_df.select("doc_id", ids.alias("ids"))


def decode_ids(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `ids` into a binary `decoded` column using a broadcast token lookup table.

    The result is null if `ids` is null or contains a null or unknown id.
    """
    tokens_by_id = {rank: token for token, rank in vocabulary.ranks.items()}
    lookup = pa.array(map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.binary())
    lookup_bc = encoded_df.sparkSession.sparkContext.broadcast(lookup)

    def decode(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = lookup_bc.value.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(lookup_bc.value)))
        )
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0))
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=id_lists.is_null()), b""
        )

    return encoded_df.withColumn(
        "decoded", apply_in_chunks(decode, col("ids"), "binary")
    )


@lru_cache(maxsize=1)
def _build_word_encoder(vocabulary: Vocabulary) -> Callable[[str], list[int]]:
    """Build an encoder that applies BPE merges to a single word without splitting it again."""
    settings = {
        "pat_str": "(?s).+",
        "mergeable_ranks": vocabulary.ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("one word", **settings).encode_ordinary


def _find_common_words(
    docs: DataFrame, pre_tokenize: Callable, max_words: int, word_ids: Column
) -> pa.Table:
    """Return the most frequent short words in a sample with their `ids`, by descending count."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in iter_chunks(batch["text"], BATCH_BYTES):
                counts = pre_tokenize(texts).flatten().value_counts()
                yield pa.record_batch(counts.flatten(), ["word", "n"])

    fraction = min(_SAMPLED_BYTES / max(estimate_input_bytes(docs), 1), _SAMPLED_SHARE)
    return (
        docs.sample(fraction, seed=0)
        .select(sanitize_text().alias("text"))
        .mapInArrow(count_words, "word string, n long")
        .where(octet_length("word") <= _MAX_COMMON_WORD_BYTES)
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
        .orderBy(desc("n"), "word")
        .limit(max_words)
        .repartition(docs.sparkSession.sparkContext.defaultParallelism)
        .withColumn("ids", word_ids)
        .toArrow()
        .sort_by([("n", "descending")])
    )


class _WordIndex:
    """Maps words to 1-based indices using a hash table that is reused across lookups."""

    def __init__(self, words: pa.Array):
        hashes, first_indices = np.unique(self._hashes(words), return_index=True)
        self._table = pd.Index(hashes)
        self._numbers = np.append(first_indices + 1, 0).astype(np.int32)
        self._words = pa.concat_arrays([pa.array([""], words.type), words])

    def numbers(self, words: pa.Array) -> np.ndarray:
        """Return the 1-based index of each word, or 0 if it is not found."""
        indices = self._numbers[self._table.get_indexer(self._hashes(words))]
        return indices * np.asarray(pc.equal(self._words.take(indices), words))

    @staticmethod
    def _hashes(words: pa.Array) -> np.ndarray:
        content, offsets = get_bytes_and_offsets(words)
        return hash_slices(content.tobytes(), offsets[:-1], offsets[1:])


def _pack_word_indices(texts: pa.ListArray, common: _WordIndex) -> pa.Array:
    """Encode each word list as varint-packed indices, about a third of the text's size."""
    return pack_varints(common.numbers(texts.flatten()), texts.offsets.to_numpy())


def _extract_rare_words(texts: pa.ListArray, common: _WordIndex) -> pa.Array:
    """Return the words in each list that are not in `common`, with their positions."""
    rare_indices = np.flatnonzero(common.numbers(texts.flatten()) == 0)
    offsets = texts.offsets.to_numpy()
    rare_offsets = np.searchsorted(rare_indices, offsets)
    positions = rare_indices - np.repeat(offsets[:-1], np.diff(rare_offsets))
    occurrences = pa.record_batch(
        {"position": positions, "word": texts.flatten().take(rare_indices)}
    )
    return pa.ListArray.from_arrays(rare_offsets, occurrences.to_struct_array())


def _assemble_token_ids(parts: pa.StructArray, common_ids: pa.Array) -> pa.Array:
    """Build each text's token sequence by merging common-word and rare-word ids by position."""
    word_indices, offsets = unpack_varints(parts.field("outline"))
    rare = parts.field("rare").flatten()
    starts = np.repeat(offsets[:-1], parts.field("rare").value_lengths().fill_null(0))
    lookup_rows = word_indices - 1
    lookup_rows[starts + rare.field("position").to_numpy()] = len(
        common_ids
    ) + np.arange(len(rare))
    ids = pa.concat_arrays([common_ids, rare.field("ids").cast(common_ids.type)]).take(
        lookup_rows
    )
    return pa.ListArray.from_arrays(ids.offsets.take(offsets), ids.values)
