"""Vectorised word splitting and 64-bit hashing for blocks of texts, without a string per word."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

WHITESPACE = b" \t\n\x0b\x0c\r"

# Maps each byte to a class. A word is a maximal run of one class; class 0 marks separators.
IS_NON_WHITESPACE = bytes(byte not in WHITESPACE for byte in range(256))

_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * count) - 1 for count in range(9)], dtype=np.uint64
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash ordered pairs of 64-bit values."""
    return mix64(first.view(np.uint64) * GOLDEN_RATIO_64 + second.view(np.uint64))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive ranges of these lengths, plus the end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def expand_ranges(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the range index and within-range position of every element of consecutive ranges."""
    range_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        range_indices,
        np.arange(len(range_indices)) - lengths_to_offsets(lengths)[range_indices],
    )


def flatten_to_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    _, offsets, data = (binary := texts.cast(pa.large_binary())).buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return data[bounds[0] : bounds[-1]].to_pybytes(), bounds - bounds[0]


def hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each byte span in eight-byte chunks."""
    windows = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    hashes = mix64(windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    span_indices, chunk_indices = expand_ranges((lengths[long_spans] - 1) // 8)
    span_indices = long_spans[span_indices]
    chunk_offsets = 8 * (chunk_indices + 1)
    chunks = windows[starts[span_indices] + chunk_offsets]
    chunks &= _LOW_BYTE_MASKS[np.minimum(lengths[span_indices] - chunk_offsets, 8)]
    np.add.at(hashes, span_indices, combine_hashes(chunk_offsets, chunks))
    return combine_hashes(lengths, hashes)


def hash_strings(strings: Iterable[str]) -> np.ndarray:
    """Hash each string as a single word, consistent with :meth:`WordSpans.hashes`."""
    data, bounds = flatten_to_bytes(pa.array(list(strings), pa.string()))
    return hash_spans(data, bounds[:-1], np.diff(bounds))


@dataclass(frozen=True)
class WordSpans:
    """A block's words as spans of ``data``. Text ``i`` has words ``bounds[i]:bounds[i + 1]``."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array, byte_classes: bytes = IS_NON_WHITESPACE
    ) -> WordSpans:
        return cls.split_bytes(*flatten_to_bytes(texts), byte_classes)

    @classmethod
    def split_bytes(
        cls, data: bytes, offsets: np.ndarray, byte_classes: bytes
    ) -> WordSpans:
        classes = np.frombuffer(data.translate(byte_classes), np.uint8)
        is_boundary = np.ones(len(data) + 1, dtype=bool)
        is_boundary[1:-1] = classes[1:] != classes[:-1]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(classes[boundaries[:-1]])
        starts = boundaries[word_runs]
        return cls(
            data,
            starts,
            boundaries[word_runs + 1] - starts,
            np.searchsorted(starts, offsets),
        )

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def text_numbers(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.lengths)

    def lowercase_hashes(self) -> np.ndarray:
        """Hash the words after lowercasing ASCII letters."""
        return hash_spans(self.data.lower(), self.starts, self.lengths)

    def flags(self, byte_flags: bytes) -> np.ndarray:
        """Return the bitwise OR of each word's byte flags. Separators must have no flags set."""
        flags = np.frombuffer(self.data.translate(byte_flags), np.uint8)
        return np.bitwise_or.reduceat(flags, self.starts)

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word ``values`` for each text."""
        return np.bincount(self.text_numbers, values, len(self.counts))
