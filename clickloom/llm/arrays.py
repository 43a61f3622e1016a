"""NumPy and Arrow helpers for ragged arrays: many short segments stored in one flat array.

n segments have n + 1 `offsets`: the start of each segment, followed by the end of the last.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_VARINT_LIMITS = np.array([1 << bits for bits in range(7, 64, 7)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the half-open integer ranges into one array."""
    lengths = ends - starts
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def ranges_to_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length `size` marking positions in any of the half-open ranges."""
    max_ends = np.zeros(size + 1, np.int64)
    np.maximum.at(max_ends, starts, ends)
    return np.maximum.accumulate(max_ends[:size]) > np.arange(size)


def reduce_segments(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each segment with `ufunc` (e.g. add or maximum). Empty segments yield zero."""
    non_empty = np.diff(offsets) > 0
    results = np.zeros(len(non_empty), np.int64)
    results[non_empty] = ufunc.reduceat(values, offsets[:-1][non_empty], dtype=np.int64)
    return results


def count_per_segment(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the positions in each segment. `positions` must be sorted in ascending order."""
    return np.diff(np.searchsorted(positions, offsets))


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Slice items into batches whose total size exceeds `limit` by at most their last item."""
    batch_offsets = find_run_offsets(lengths_to_offsets(sizes)[:-1] // limit)
    return (slice(start, end) for start, end in pairwise(batch_offsets.tolist()))


def get_lengths(column: pa.Array) -> np.ndarray:
    """Return the byte length of each string or the element count of each list; zero for null."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(column.type) else pc.binary_length
    )
    return length_fn(column).fill_null(0).to_numpy()


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one entry per segment, without copying the values."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_binary_array(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary column, treating null as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def encode_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Varint-encode each segment of 64-bit integers: 7 data bits + 1 continuation bit per byte."""
    values = values.astype(np.uint64)
    lengths = np.ones(len(values), np.int64)
    multibyte_idx = np.flatnonzero(values > 0x7F)
    lengths[multibyte_idx] += np.searchsorted(
        _VARINT_LIMITS, values[multibyte_idx], "right"
    )
    byte_offsets = lengths_to_offsets(lengths)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(values):
        data[positions] = values.astype(np.uint8)
        multibyte_idx = np.flatnonzero(values > 0x7F)
        data[positions[multibyte_idx]] |= 0x80
        values = values[multibyte_idx] >> 7
        positions = positions[multibyte_idx] + 1
    return to_binary_array(data, byte_offsets[offsets])


def decode_varints(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode a column produced by `encode_varints` into integers and offsets."""
    data, offsets = from_binary_array(column)
    last_byte_idx = np.flatnonzero(data <= 0x7F)
    values = data[last_byte_idx].astype(np.int64)
    multibyte_idx = np.flatnonzero(data[last_byte_idx - 1] > 0x7F)
    positions = last_byte_idx[multibyte_idx] - 1
    while len(multibyte_idx):
        values[multibyte_idx] = values[multibyte_idx] << 7 | data[positions] & 0x7F
        has_more = data[positions - 1] > 0x7F
        multibyte_idx = multibyte_idx[has_more]
        positions = positions[has_more] - 1
    return values, np.searchsorted(last_byte_idx, offsets)
