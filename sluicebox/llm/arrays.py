"""NumPy helpers for ragged arrays, stored as flat values plus row offsets."""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

ELEMENT_BITS = 56
_ROWS_PER_SORT = 1 << (64 - ELEMENT_BITS)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers to unsigned values with a bijective bit mixer."""
    values = values.view(np.uint64)
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def combine(hashes: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Combine hashes and integers element-wise into new hashes."""
    return mix64(hashes.view(np.uint64) + numbers.astype(np.uint64) * GOLDEN_RATIO_64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    result = np.repeat(starts - offsets[:-1], lengths)
    result += np.arange(offsets[-1])
    return result


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first position and each position where any column changes."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets that split the columns into runs of equal values."""
    return np.append(np.flatnonzero(is_run_start(*columns)), len(columns[0]))


def reduce_rows(ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Reduce each row to a single value with ``ufunc``. Empty rows yield 0."""
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    reduced = ufunc.reduceat(values, offsets[nonempty_rows])
    result = np.zeros(len(offsets) - 1, reduced.dtype)
    result[nonempty_rows] = reduced
    return result


def sorted_unique_per_row(
    elements: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each row, returning the elements and their new offsets.

    Elements must fit in ``ELEMENT_BITS`` bits. The high bits hold a row tag so that many rows can
    be sorted in one call.
    """
    row_tags = np.arange(len(offsets) - 1, dtype=np.uint64) << ELEMENT_BITS
    sort_keys = np.repeat(row_tags, np.diff(offsets)) | elements
    for chunk in np.split(sort_keys, offsets[_ROWS_PER_SORT::_ROWS_PER_SORT]):
        chunk.sort()
    unique_mask = is_run_start(sort_keys)
    unique_mask[offsets[offsets < len(sort_keys)]] = True
    unique_idx = np.flatnonzero(unique_mask)
    return sort_keys[unique_idx] & np.uint64((1 << ELEMENT_BITS) - 1), np.searchsorted(
        unique_idx, offsets
    )


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert 64-bit values and row offsets to an ``array<bigint>`` column."""
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), values.view(np.int64)
    )


def from_list_array(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return column.flatten().to_numpy(), lengths_to_offsets(
        column.value_lengths().to_numpy()
    )


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return the raw bytes of each row as a ``binary`` column."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data]
    )


def from_binary(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary column, treating nulls as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = column.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
