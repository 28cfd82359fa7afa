"""Varint encoding for integer lists: 7 bits per byte, low bits first, plus a continuation bit."""

import numpy as np
import pyarrow as pa

from tallyloom.llm.tasks import lengths_to_offsets
from tallyloom.llm.texts import get_bytes_and_offsets

_CONTINUATION_BIT = 0x80


def pack_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode non-negative 32-bit integers as one binary value per list delimited by `offsets`."""
    byte_offsets = lengths_to_offsets(
        1 + sum(values >= 1 << bits for bits in (7, 14, 21, 28))
    )
    content = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(values):
        has_more = values >= _CONTINUATION_BIT
        content[positions] = (values & (_CONTINUATION_BIT - 1)) | (
            has_more * np.uint8(_CONTINUATION_BIT)
        )
        positions, values = positions[has_more] + 1, values[has_more] >> 7
    buffers = [
        None,
        pa.py_buffer(byte_offsets[offsets].astype(np.int32)),
        pa.py_buffer(content),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_varints(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode varint lists into a flat array of integers and the list offsets."""
    content, offsets = get_bytes_and_offsets(packed)
    end_indices = np.flatnonzero(content < _CONTINUATION_BIT)
    lengths = np.diff(end_indices, prepend=-1)
    values = content[end_indices].astype(np.int64)
    for step in range(1, lengths.max(initial=0)):
        pending = np.flatnonzero(lengths > step)
        values[pending] = (values[pending] << 7) | (
            content[end_indices[pending] - step] & (_CONTINUATION_BIT - 1)
        )
    return values, np.searchsorted(end_indices, offsets)
