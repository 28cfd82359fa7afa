"""Vectorized word and line operations on batches of texts, without a Python object per word."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

from tallyloom.llm.tasks import lengths_to_offsets, positions_in_runs

NON_WHITESPACE = r"[^\x20\x09-\x0D]"

_PREFIX_BYTE_MASKS = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def sanitize_text() -> Column:
    """Return the `text` column, replacing null with "" and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def row_key() -> Column:
    """Build a compact, non-null document key, shared by rows with the same id and text."""
    doc_id = coalesce(col("doc_id").cast("long"), lit(-1))
    return struct(doc_id.alias("id"), xxhash64("text").alias("text"))


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, content = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_byte_class_table(classes: Sequence[str]) -> np.ndarray:
    """Map each byte to the index of the first ASCII class containing it, or to `len(classes)`."""
    return np.argmax(
        [[chr(b) in chars for chars in classes] + [True] for b in range(256)], 1
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_slices(content: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each slice of `content` by summing its 8-byte block hashes."""
    uint64_windows = np.ndarray(len(content), "<u8", content + bytes(8), strides=1)

    def hash_blocks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        blocks = uint64_windows[starts] & _PREFIX_BYTE_MASKS.take(
            remaining, mode="clip"
        )
        return mix64(blocks + remaining.view(np.uint64) * _HASH_MULTIPLIER)

    lengths = ends - starts
    hashes = hash_blocks(starts, lengths)
    long_slices = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_slices] - 1) // 8
    slice_ids = np.repeat(long_slices, extra_blocks)
    offsets = 8 + 8 * positions_in_runs(extra_blocks)
    np.add.at(
        hashes,
        slice_ids,
        hash_blocks(starts[slice_ids] + offsets, lengths[slice_ids] - offsets),
    )
    return hashes


def hash_ngrams(words: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every n-gram of `ngram_size` consecutive word hashes."""
    n_ngrams = max(len(words) - ngram_size + 1, 0)
    hashes = words[:n_ngrams]
    for offset in range(1, ngram_size):
        hashes = hashes * _HASH_MULTIPLIER + words[offset : offset + n_ngrams]
    return mix64(hashes)


@dataclass(frozen=True)
class Words:
    """Word boundaries for a batch of texts.

    Attributes:
        content: The bytes of all texts, each followed by a space.
        starts, ends: The byte offsets of each word in `content`.
        offsets: Text i has the words from `offsets[i]` up to `offsets[i + 1]`.
    """

    content: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, char_class: str = NON_WHITESPACE) -> "Words":
        """Split texts into words, defined as runs of the regex class `char_class`.

        The class must exclude the space and may only exclude ASCII characters.
        """
        padded_texts = pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        content, text_offsets = get_bytes_and_offsets(padded_texts)
        content = content.tobytes()
        lookup_table = bytes(
            bool(re.match(char_class, chr(byte))) for byte in range(256)
        )
        in_word = np.frombuffer(content.translate(lookup_table), bool)
        starts, ends = (
            np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
        )
        return cls(content, starts, ends, np.searchsorted(starts, text_offsets))

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word after lowercasing ASCII letters."""
        return hash_slices(self.content.lower(), self.starts, self.ends)


def find_matching_lines(
    texts: pa.Array, pattern: str
) -> Iterator[tuple[int, int, str]]:
    """Return (text index, code point offset, line) for each line containing an RE2 match.

    RE2 skips non-matching lines many times faster than a backtracking regex engine.
    """
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    match_indices = np.flatnonzero(pc.match_substring_regex(lines, pattern))
    line_starts = lengths_to_offsets(pc.utf8_length(lines).to_numpy() + 1)
    first_lines = lines_per_text.offsets.to_numpy()
    text_indices = np.searchsorted(first_lines, match_indices, "right") - 1
    offsets = line_starts[match_indices] - line_starts[first_lines[text_indices]]
    return zip(
        text_indices.tolist(), offsets.tolist(), lines.take(match_indices).to_pylist()
    )
