"""Conversions between Arrow record batches and NumPy arrays inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def pixel_matrix(arr: pa.Array, width: int) -> np.ndarray:
    """(rows, width) uint8 matrix from a binary column whose values all hold ``width`` bytes."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    n = len(arr)
    if n == 0:
        return np.zeros((0, width), dtype=np.uint8)
    if arr.null_count:
        raise ValueError("null pixels in training or scoring input")
    off_type = np.int64 if pa.types.is_large_binary(arr.type) else np.int32
    bufs = arr.buffers()
    offsets = np.frombuffer(bufs[1], dtype=off_type)[arr.offset : arr.offset + n + 1]
    if not np.all(np.diff(offsets) == width):
        raise ValueError(f"ragged pixels: every image must hold {width} bytes")
    data = np.frombuffer(bufs[2], dtype=np.uint8)
    return data[offsets[0] : offsets[-1]].reshape(n, width)


def list_array(mat: np.ndarray) -> pa.Array:
    """ARRAY<DOUBLE> Arrow column from a (rows, k) matrix."""
    n, k = mat.shape
    offsets = pa.array(np.arange(0, n * k + 1, k, dtype=np.int32))
    return pa.ListArray.from_arrays(offsets, pa.array(mat.reshape(-1).astype(np.float64)))
