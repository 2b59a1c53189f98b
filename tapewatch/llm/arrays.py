"""Conversions between Arrow batches and flat NumPy arrays inside a task.

Variable-length sequences are stored as a flat array of values and an array of *offsets*: sequence
`i` is `values[offsets[i]:offsets[i + 1]]`.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def from_binary(column: pa.Array, dtype: str = "u1") -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a string or binary column, which must not contain nulls."""
    column = column.cast(pa.large_binary())
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data_buffer[offsets[0] : offsets[-1]], dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column with one entry per sequence. It shares memory with `values`."""
    offset_buffer = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    buffers = [None, offset_buffer, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def rebatch(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches, emitting each as soon as `column` reaches `target_bytes`.

    Each row adds a small fixed overhead, so long runs of empty values are also split.
    """
    pending, remaining_bytes = [], target_bytes
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch[column]).to_numpy() + 8)
        start = 0
        while start < len(batch):
            end = min(
                np.searchsorted(offsets, offsets[start] + remaining_bytes), len(batch)
            )
            pending.append(batch[start:end])
            remaining_bytes -= offsets[end] - offsets[start]
            start = end
            if remaining_bytes <= 0:
                yield pa.concat_batches(pending)
                pending, remaining_bytes = [], target_bytes
    if pending:
        yield pa.concat_batches(pending)


def pack_integers(values: np.ndarray, dtype: str = "<u8") -> bytes:
    """Compress integers with zstd, byte-shuffling them first so that small values compress well."""
    values = np.ascontiguousarray(values, dtype)
    return zstandard.compress(
        values.view("u1").reshape(-1, values.itemsize).T.tobytes(), 1
    )


def unpack_integers(packed: bytes, dtype: str = "<u8") -> np.ndarray:
    """Decompress integers written by `pack_integers`."""
    byte_planes = np.frombuffer(zstandard.decompress(packed), "u1")
    width = np.dtype(dtype).itemsize
    return byte_planes.reshape(width, len(byte_planes) // width).T.flatten().view(dtype)
