"""Pre-tokenization for byte-level BPE. Merges never cross pre-token boundaries."""

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken

from tallyloom.llm.texts import get_bytes_and_offsets

# Matches contractions; letters, digits or symbols with an optional leading space; and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTION = regex.compile(rb"'(?:s|t|re|ve|m|ll|d)")
_WHITESPACE_CLASS = 1
_CLASS_PATTERNS = {_WHITESPACE_CLASS: r"\s", 2: r"\p{L}", 3: r"\p{N}"}


def pre_tokens(texts: pa.Array, pattern: str = SPLIT_PATTERN) -> pa.ListArray:
    """Split each text into pre-tokens, the non-empty matches of `pattern`.

    The default pattern uses a fast path that splits on character class changes, which is about
    20 times faster than running the regex.
    """
    if pattern != SPLIT_PATTERN:
        matches_by_text = (regex.finditer(pattern, text) for text in texts.to_pylist())
        return pa.array(
            [[m[0] for m in matches if m[0]] for matches in matches_by_text],
            pa.list_(pa.string()),
        )
    content, offsets = get_bytes_and_offsets(texts)
    boundaries = np.flatnonzero(_is_word_boundary(content, offsets)).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(content)
    )
    return pa.ListArray.from_arrays(np.searchsorted(boundaries, offsets), words)


def _is_word_boundary(content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of pre-token boundaries over all byte offsets, including the end offset."""
    classes = _classify_bytes(content)
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[offsets] = True
    class_changes = (classes[1:] != classes[:-1]) & ~is_boundary[1:-1]
    # Split off the last whitespace character before a word. If it is a space, it prefixes the word.
    is_boundary[1:-1] |= class_changes & (content[:-1] != ord(" "))
    last_whitespace = np.flatnonzero(
        class_changes & (classes[:-1] == _WHITESPACE_CLASS)
    )
    for _ in range(2):
        last_whitespace -= _is_continuation(content[last_whitespace])
    is_boundary[last_whitespace] = True

    apostrophes = np.flatnonzero(is_boundary[:-1] & (content == ord("'")))
    text_ends = offsets[np.searchsorted(offsets, apostrophes, "right")]
    for apostrophe, text_end in zip(apostrophes.tolist(), text_ends.tolist()):
        if contraction := _CONTRACTION.match(content, apostrophe, text_end):
            is_boundary[apostrophe + 1], is_boundary[contraction.end()] = False, True
    return is_boundary


def _is_continuation(content: np.ndarray) -> np.ndarray:
    return content >> 6 == 0b10


def _classify_bytes(content: np.ndarray) -> np.ndarray:
    """Map each UTF-8 byte to the class of the character it belongs to."""
    table = _build_character_class_table()
    classes = np.frombuffer(
        bytearray(content).translate(table[:256].tobytes()), np.uint8
    )
    non_ascii = np.flatnonzero(content >= 0x80)
    code_points = _decode_code_points(content[non_ascii].tobytes())
    classes[non_ascii] = table[code_points][
        np.cumsum(~_is_continuation(content[non_ascii])) - 1
    ]
    return classes


@cache
def _build_character_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class.

    Uses tiktoken's own regex engine, since Unicode versions differ between engines.
    """
    table = np.zeros(sys.maxunicode + 1, np.uint8)
    all_chars = (
        np.arange(len(table), dtype="<u4").tobytes().decode("utf-32-le", "ignore")
    )
    encoding_kwargs = {
        "mergeable_ranks": {bytes([n]): n for n in range(256)},
        "special_tokens": {},
    }
    for class_id, pattern in _CLASS_PATTERNS.items():
        matched_bytes = tiktoken.Encoding(
            "", pat_str=pattern, **encoding_kwargs
        ).encode_ordinary(all_chars)
        table[_decode_code_points(bytes(matched_bytes))] = class_id
    return table


def _decode_code_points(content: bytes) -> np.ndarray:
    return np.frombuffer(content.decode().encode("utf-32-le"), "<u4")
