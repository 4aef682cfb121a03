"""Compact integer sequences that support vectorized lookups without decompression.

Each is encoded as a single array of 64-bit words, which can be memory-mapped from a file.
"""

import numpy as np

from sluicebox.llm.arrays import lengths_to_offsets

_ONE = np.uint64(1)

# For each byte, the positions of its set bits, lowest first.
_SET_BIT_POSITIONS = np.argsort(
    1 - (np.arange(256)[:, None] >> np.arange(8) & 1), kind="stable"
)


class PackedInts:
    """A bit-packed array of fixed-width unsigned integers."""

    def __init__(self, encoded: np.ndarray):
        self.width = int(encoded[0])
        self._cells = encoded[1:]

    @staticmethod
    def encode(values: np.ndarray, width: int | None = None) -> np.ndarray:
        values = values.astype(np.uint64)
        width = int(values.max(initial=0)).bit_length() if width is None else width
        encoded = np.zeros(len(values) * width // 64 + 3, np.uint64)
        cell, shift = _cell_and_shift(np.arange(len(values)) * width)
        np.add.at(encoded, cell + 1, values << shift)
        np.add.at(encoded, cell + 2, values >> (63 - shift) >> _ONE)
        encoded[0] = width
        return encoded

    def take(self, indices: np.ndarray) -> np.ndarray:
        cell, shift = _cell_and_shift(indices * self.width)
        bits = (
            self._cells[cell] >> shift | self._cells[cell + 1] << (63 - shift) << _ONE
        )
        return bits & np.uint64((1 << self.width) - 1)


class EliasFano:
    """A sequence of n non-decreasing integers below u, in about 2 + log2(u / n) bits each.

    The low bits of each value are bit-packed. The high bits are unary-coded, with a one for each
    value and a zero for each increment.
    """

    def __init__(self, encoded: np.ndarray):
        end = 1 + int(encoded[0])
        self._highs = encoded[1:end]
        self._lows = PackedInts(encoded[end:])
        self._ones_before = lengths_to_offsets(
            np.bitwise_count(self._highs).astype(np.int64)
        )
        self._zeros_before = 64 * np.arange(end) - self._ones_before

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        values = values.astype(np.uint64)
        width = max(
            (int(values.max(initial=0)) // max(len(values), 1)).bit_length() - 1, 0
        )
        set_bits = (values >> np.uint64(width)).view(np.int64) + np.arange(len(values))
        highs = np.zeros(set_bits.max(initial=0) // 64 + 2, np.uint64)
        cell, shift = _cell_and_shift(set_bits)
        np.add.at(highs, cell, _ONE << shift)
        lows = PackedInts.encode(values & np.uint64((1 << width) - 1), width)
        return np.concatenate([np.array([len(highs)], np.uint64), highs, lows])

    def take(self, indices: np.ndarray) -> np.ndarray:
        cell = np.searchsorted(self._ones_before, indices, "right") - 1
        bit = 64 * cell + _nth_set_bit(
            self._highs[cell], indices - self._ones_before[cell]
        )
        highs = (bit - indices).view(np.uint64)
        return highs << np.uint64(self._lows.width) | self._lows.take(indices)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        targets = targets.astype(np.uint64)
        width = self._lows.width
        highs = np.minimum(
            targets >> np.uint64(width), np.uint64(self._zeros_before[-1] - 1)
        )
        highs = highs.view(np.int64)
        lows = targets & np.uint64((1 << width) - 1)
        starts = np.where(highs > 0, self._count_up_to(np.maximum(highs - 1, 0)), 0)
        ends = self._count_up_to(highs)
        is_match = np.zeros(len(targets), bool)

        # Binary search among the values that share the target's high bits.
        active = np.flatnonzero(starts < ends)
        start = starts[active]
        end = ends[active]
        low = lows[active]
        while len(active):
            mid = (start + end) >> 1
            mid_low = self._lows.take(mid)
            is_match[active[mid_low == low]] = True
            is_less = mid_low < low
            start = np.where(is_less, mid + 1, start)
            end = np.where(is_less, end, mid)
            starts[active] = start
            pending = np.flatnonzero(start < end)
            active = active[pending]
            start = start[pending]
            end = end[pending]
            low = low[pending]
        return starts, is_match

    def _count_up_to(self, highs: np.ndarray) -> np.ndarray:
        """Count the values whose high bits are <= each entry of ``highs``."""
        cell = np.searchsorted(self._zeros_before, highs, "right") - 1
        bit = 64 * cell + _nth_set_bit(
            ~self._highs[cell], highs - self._zeros_before[cell]
        )
        return bit - highs


def _cell_and_shift(bit_offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return bit_offsets >> 6, (bit_offsets & 63).view(np.uint64)


def _nth_set_bit(cells: np.ndarray, n: np.ndarray) -> np.ndarray:
    offset = np.zeros(len(cells), np.uint8)
    n = n.astype(np.uint8)
    for width in (32, 16, 8):
        lower_popcount = np.bitwise_count(cells >> offset & np.uint64((1 << width) - 1))
        in_upper_half = n >= lower_popcount
        n -= lower_popcount * in_upper_half
        offset += np.uint8(width) * in_upper_half
    return offset + _SET_BIT_POSITIONS[(cells >> offset).astype(np.uint8), n]
