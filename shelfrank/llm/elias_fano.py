"""Elias-Fano encoding: stores a monotone sequence in about 2 + log2(mean gap) bits per value, searchable in place."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

# Lookup table from each byte value to the positions of its set bits, in ascending order.
_SET_BITS = np.array(
    [sorted(range(8), key=lambda bit: not byte >> bit & 1) for byte in range(256)],
    np.uint8,
)
# When queries are at least this dense, one scan of their range is cheaper than a search per query.
_SCAN_VALUES_PER_QUERY = 8
_SCAN_BITS_PER_QUERY = 32


@dataclass(frozen=True)
class EliasFano:
    """A compressed non-decreasing sequence of non-negative integers. All lookups are vectorised over query arrays.

    Attributes:
        low_bits: number of low bits of each value that are stored verbatim.
        lows: the low bits, packed into 64-bit words.
        highs: the high bits in unary: a 0 for each possible high part, followed by a 1 for every value that has it.
    """

    low_bits: int
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        """Encode a non-empty sorted array."""
        low_bits = max(0, (int(values[-1]) // len(values)).bit_length() - 1)
        # Each block of 64 values fills exactly ``low_bits`` words, so the i-th value has the same offset in every block.
        lows = np.zeros((len(values) // 64 + 1) * low_bits + 2, np.uint64)
        for i in range(64 if low_bits else 0):
            low, (word, shift) = values[i::64].astype(np.uint64) & (
                2**low_bits - 1
            ), divmod(i * low_bits, 64)
            lows[word::low_bits][: len(low)] |= low << shift
            lows[word + 1 :: low_bits][: len(low)] |= low >> 1 >> 63 - shift

        set_positions = (values >> low_bits) + np.arange(1, len(values) + 1)
        highs = np.zeros((int(set_positions[-1]) // 64 + 2) * 64, dtype=bool)
        highs[set_positions] = True
        return cls(low_bits, lows, np.packbits(highs, bitorder="little").view("<u8"))

    def at(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at the given indices."""
        high = _select(self.highs, self._ones_before, indices) - indices - 1
        return high << self.low_bits | self._lows_at(indices)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        if len(targets):
            (start, _), (_, stop) = self._buckets(
                np.array([targets.min(), targets.max()])
            )
            if 0 < stop - start <= _SCAN_VALUES_PER_QUERY * len(targets):
                decoded = self.at(np.arange(start, stop))
                indices = decoded.searchsorted(targets)
                return start + indices, decoded.take(indices, mode="clip") == targets
        return self._searched(targets)

    def _buckets(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and stop indices of the values that share each target's high bits."""
        high = np.minimum(targets >> self.low_bits, self._zeros_before[-1] - 2)
        start, stop = (
            _select(self._inverted, self._zeros_before, rank) - rank
            for rank in (high, high + 1)
        )
        return start, stop

    def _searched(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute :meth:`successor` by binary search within each target's bucket."""
        (start, stop), low = self._buckets(targets), targets & (2**self.low_bits - 1)
        is_equal = np.zeros(len(targets), dtype=bool)
        active = np.flatnonzero(start < stop)
        while active.size:
            mid = start[active] + stop[active] >> 1
            diff = self._lows_at(mid) - low[active]
            is_equal[active[diff == 0]] = True
            start[active] = np.where(diff < 0, mid + 1, start[active])
            stop[active] = np.where(diff < 0, stop[active], mid)
            active = active[start[active] < stop[active]]
        return start, is_equal

    def _lows_at(self, indices: np.ndarray) -> np.ndarray:
        bit_offset = indices * self.low_bits
        word = bit_offset >> 6
        shift = (bit_offset & 63).view(np.uint64)
        combined = self.lows[word] >> shift | self.lows[word + 1] << 1 << 63 - shift
        return (combined & (2**self.low_bits - 1)).view(np.int64)

    @cached_property
    def _inverted(self) -> np.ndarray:
        return ~self.highs

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return np.append(0, np.cumsum(np.bitwise_count(self.highs), dtype=np.int64))

    @cached_property
    def _zeros_before(self) -> np.ndarray:
        return 64 * np.arange(len(self.highs) + 1) - self._ones_before


def _select(
    words: np.ndarray, ones_before: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Return the positions of the set bits with the given ranks."""
    if len(ranks):
        first, last = ones_before.searchsorted([ranks.min(), ranks.max()], "right") - 1
        if 64 * (last + 1 - first) <= _SCAN_BITS_PER_QUERY * len(ranks):
            bits = np.unpackbits(
                words[first : last + 1].view(np.uint8), bitorder="little"
            )
            return (
                np.flatnonzero(bits.view(bool)).take(ranks - ones_before[first])
                + 64 * first
            )
    return _select_sparse(words, ones_before, ranks)


def _select_sparse(
    words: np.ndarray, ones_before: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Compute :func:`_select` for sparse ranks: find the word, bisect to a byte, then use the lookup table."""
    index = ones_before.searchsorted(ranks, "right") - 1
    word = words[index]
    rank = (ranks - ones_before[index]).astype(np.uint8)
    shift = np.zeros(len(ranks), np.uint8)
    for width in (32, 16, 8):
        lower_popcount = np.bitwise_count(word >> shift & (2**width - 1))
        in_upper_half = rank >= lower_popcount
        rank -= lower_popcount * in_upper_half
        shift += np.uint8(width) * in_upper_half
    return 64 * index + shift + _SET_BITS[(word >> shift).astype(np.uint8), rank]
