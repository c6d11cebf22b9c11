"""NumPy and Arrow helpers for ragged arrays: variable-length sequences stored in one flat array."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask that selects the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split an array at ``offsets`` into Arrow binary values, which Spark transfers as opaque bytes."""
    byte_offsets = (np.asarray(offsets) * values.itemsize).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(
        pa.large_binary(), len(byte_offsets) - 1, buffers
    ).cast(pa.binary())


def from_binary(
    binary_array: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of :func:`to_binary` into a flat array of values and their offsets."""
    binary_array = binary_array.cast(pa.large_binary())
    if isinstance(binary_array, pa.ChunkedArray):
        binary_array = binary_array.combine_chunks()
    if not len(binary_array):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, byte_offsets, data = binary_array.buffers()
    byte_offsets = np.frombuffer(
        byte_offsets, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    values = np.frombuffer(data, np.uint8)[byte_offsets[0] : byte_offsets[-1]].view(
        dtype
    )
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize
