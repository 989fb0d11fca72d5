"""Ragged array utilities for variable-length sequences stored contiguously in one NumPy array."""

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sum(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each sequence along the last axis. Empty sequences sum to zero."""
    dtype = np.result_type(values.dtype, np.int64)
    totals = np.zeros((*values.shape[:-1], len(lengths)), dtype)
    non_empty = lengths > 0
    if non_empty.any():
        totals[..., non_empty] = np.add.reduceat(
            values, lengths_to_offsets(lengths)[:-1][non_empty], -1, dtype
        )
    return totals


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value lengths of a string or binary array without nulls."""
    binary = values.cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, binary.offset * 8)
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], np.diff(
        offsets
    )


def to_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow binary array in which each value holds one sequence's raw bytes."""
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per sequence."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and per-string counts of a string array without nulls."""
    data, lengths = flatten_bytes(strings)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<i4")
    return code_points, segment_sum(data & 0xC0 != 0x80, lengths)
