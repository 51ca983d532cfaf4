"""Encode integer arrays as compact binary values to reduce the rows and bytes in a shuffle."""

import numpy as np
import pyarrow as pa
import zstandard

from moodmix.llm.batches import flatten_strings


def pack(values: np.ndarray, dtype: type) -> bytes:
    """Compress values as ``dtype`` byte planes, which works well for small or sorted values."""
    planes = (
        np.ascontiguousarray(values, dtype)
        .view(np.uint8)
        .reshape(-1, dtype().itemsize)
        .T
    )
    return zstandard.compress(planes.tobytes(), 1)


def unpack(packed: bytes, dtype: type) -> np.ndarray:
    """Decode an array encoded by ``pack``."""
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(
        dtype().itemsize, -1
    )
    return np.ascontiguousarray(planes.T).reshape(-1).view(dtype)


def pack_rows(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each slice between consecutive ``offsets`` as a binary value, with no per-row loop."""
    buffers = map(pa.py_buffer, [(offsets * values.itemsize).astype(np.int32), values])
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, *buffers])


def unpack_rows(rows: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Decode any rows produced by ``pack_rows`` into values and offsets."""
    data, offsets = flatten_strings(rows)
    return data.copy().view(dtype), offsets // dtype().itemsize
