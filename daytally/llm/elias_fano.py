"""Compact integer sequences that support vectorised queries without decompression."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

# For each byte value, the positions of its set bits in ascending order, then of its unset bits.
_NTH_SET_BIT = np.argsort(
    ~np.arange(256)[:, None] >> np.arange(8) & 1, axis=1, kind="stable"
)


@dataclass(frozen=True)
class PackedInts:
    """Non-negative integers bit-packed at ``width`` bits each."""

    width: int
    data: np.ndarray

    @classmethod
    def build(cls, values: np.ndarray, width: int | None = None) -> PackedInts:
        """Pack the lowest ``width`` bits of each value. The default width fits the largest value."""
        width = int(values.max(initial=0)).bit_length() if width is None else width
        as_bytes = values.astype("<u8").view(np.uint8).reshape(-1, 8)
        bits = np.unpackbits(as_bytes, axis=1, count=width, bitorder="little")
        packed = np.packbits(bits, bitorder="little")
        # Pad the buffer because every read loads two words, even a read just past the last value.
        return cls(width, np.pad(packed, (0, 16 - len(packed) % 8)).view("<u8"))

    @classmethod
    def read(cls, arrays: Iterator[np.ndarray]) -> PackedInts:
        return cls(int(next(arrays)[0]), next(arrays))

    def arrays(self) -> list[np.ndarray]:
        return [np.array([self.width]), self.data]

    def __getitem__(self, indexes: np.ndarray) -> np.ndarray:
        bit_offsets = indexes * self.width
        word_indexes = bit_offsets >> 6
        shifts = (bit_offsets & 63).view(np.uint64)
        values = self.data[word_indexes] >> shifts | self.data[1:][word_indexes] << (
            64 - shifts
        )
        return values.view(np.int64) & (2**self.width - 1)


@dataclass(frozen=True)
class EliasFano:
    """A non-decreasing sequence of ``n`` values up to ``u`` in about ``3 + log2(u / n)`` bits each.

    ``lows`` holds the packed low bits. Value ``i`` with high part ``h`` sets bit ``h + i`` of
    ``highs``, and ``ones_before`` counts the set bits before each word of ``highs``.
    """

    lows: PackedInts
    highs: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def build(cls, values: np.ndarray) -> EliasFano:
        max_value = int(values.max(initial=0))
        width = (max_value // max(len(values), 1)).bit_length()
        # Leave two zeros after the last set bit so that a search past the maximum stays in bounds.
        bits = np.zeros(
            ((max_value >> width) + len(values) + 2) // 64 * 64 + 64, dtype=bool
        )
        bits[(values >> width) + np.arange(len(values))] = True
        highs = np.packbits(bits, bitorder="little").view("<u8")
        ones_before = np.cumulative_sum(
            np.bitwise_count(highs), dtype=np.int64, include_initial=True
        )
        count_dtype = np.min_scalar_type(len(values))
        return cls(
            PackedInts.build(values, width), highs, ones_before.astype(count_dtype)
        )

    @classmethod
    def read(cls, arrays: Iterator[np.ndarray]) -> EliasFano:
        return cls(PackedInts.read(arrays), next(arrays), next(arrays))

    def arrays(self) -> list[np.ndarray]:
        return [*self.lows.arrays(), self.highs, self.ones_before]

    @cached_property
    def zeros_before(self) -> np.ndarray:
        return 64 * np.arange(len(self.ones_before)) - self.ones_before.astype(np.int64)

    def __len__(self) -> int:
        return int(self.ones_before[-1])

    def __getitem__(self, indexes: np.ndarray) -> np.ndarray:
        highs = self._select(indexes, ones=True) - indexes
        return highs << self.lows.width | self.lows[indexes]

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        highs = np.minimum(targets >> self.lows.width, int(self.zeros_before[-1]) - 1)
        lows = targets & (2**self.lows.width - 1)
        # Values with the same high part form a bucket between two consecutive zeros.
        bucket_ends = self._select(highs, ones=False) - highs
        starts = np.where(
            highs, self._select(np.maximum(highs - 1, 0), ones=False) - highs + 1, 0
        )
        ends = bucket_ends.copy()
        active = np.flatnonzero(starts < bucket_ends)
        while len(active):
            lower, upper = starts[active], ends[active]
            middle = (lower + upper) >> 1
            is_below = self.lows[middle] < lows[active]
            lower = starts[active] = lower + is_below * (middle + 1 - lower)
            upper = ends[active] = middle + is_below * (upper - middle)
            active = active[np.flatnonzero(lower < upper)]
        return starts, (starts < bucket_ends) & (self.lows[starts] == lows)

    def _select(self, ranks: np.ndarray, ones: bool) -> np.ndarray:
        """Return the position in ``highs`` of the set (or unset) bit with each zero-based rank."""
        word_ranks = self.ones_before if ones else self.zeros_before
        word_indexes = (
            np.searchsorted(word_ranks, ranks.astype(word_ranks.dtype), side="right")
            - 1
        )
        bits = self.highs[word_indexes] if ones else ~self.highs[word_indexes]
        remaining = (ranks - word_ranks[word_indexes]).astype(np.uint8)
        bit_offsets = np.zeros(len(ranks), np.uint8)
        for half_width in (32, 16, 8):
            count = np.bitwise_count(bits >> bit_offsets & np.uint64(2**half_width - 1))
            in_upper_half = remaining >= count
            remaining -= count * in_upper_half
            bit_offsets += np.uint8(half_width) * in_upper_half
        byte = (bits >> bit_offsets).view(np.int64) & 255
        return 64 * word_indexes + bit_offsets + _NTH_SET_BIT.take(8 * byte + remaining)
