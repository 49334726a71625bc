"""Bit sketches (about two bits per character) that rule out most dissimilar line pairs.

Each character 4-gram flips one bit of its line's sketch. Lines that only share a sentence differ
in too many bits and are pruned from their bucket before any text is shuffled or compared.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa

from daytally.llm.segments import EditLimit
from daytally.llm.words import lengths_to_offsets

# Larger buckets skip sketch filtering and keep all their lines.
MAX_SIFTED_LINES = 4096

_GRAM_CHARS = 4

# A substitution removes the n-grams that overlap it and adds the same number of new ones.
_BITS_CHANGED_PER_EDIT = 2 * _GRAM_CHARS

_MIN_BITS_PER_GRAM = 1.5
_MIN_BITS = 128
_MULTIPLIER = np.uint32(0x9E3779B1)

_CHARACTER_BINS = 32


def sketches_of(lines: Sequence[str]) -> pa.ListArray:
    """Return each line's sketch as 64-bit cells, sized to a power of two to allow folding."""
    padding = _GRAM_CHARS - 1
    code_points = np.frombuffer(
        ("\n" * padding).join(["", *lines, ""]).encode("utf-32-le"), np.uint32
    )
    ngram_counts = np.array([len(line) + padding for line in lines], np.int64)
    widths = 1 << np.ceil(
        np.log2(np.maximum(_MIN_BITS_PER_GRAM * ngram_counts, _MIN_BITS))
    ).astype(int)
    hashes = np.zeros(len(code_points) - padding, np.uint32)
    for offset in range(_GRAM_CHARS):
        hashes += code_points[offset : offset + len(hashes)]
        hashes *= _MULTIPLIER
    hashes ^= hashes >> 16
    hashes &= np.repeat((widths - 1).astype(np.uint32), ngram_counts)
    bit_offsets = lengths_to_offsets(widths)
    bit_positions = np.repeat(bit_offsets[:-1], ngram_counts)
    flip_counts = np.zeros(bit_offsets[-1], np.uint8)
    bit_positions += hashes
    np.add.at(flip_counts, bit_positions, np.uint8(1))
    cells = np.packbits(flip_counts & 1).view(np.int64)
    return pa.ListArray.from_arrays(bit_offsets // 64, cells)


def candidate_pair_mask(
    left: Sequence[str], right: Sequence[str], limit: EditLimit
) -> np.ndarray:
    """Return a boolean matrix of pairs that may be within ``limit``, with no false negatives."""
    line_to_index: dict[str, int] = {}
    rows = [
        line_to_index.setdefault(line, len(line_to_index)) for line in (*left, *right)
    ]
    left_count = len(left)
    lines = list(line_to_index)
    sketches = sketches_of(lines)
    edit_limits = np.array([limit.of(len(line)) for line in lines])[rows]
    cells = _fold_sketches(sketches, sketches.value_lengths().to_numpy().min())[rows]
    hamming_distances = np.array(
        [
            np.bitwise_count(row ^ cells[left_count:]).sum(1)
            for row in cells[:left_count]
        ]
    )
    pair_limits = np.maximum.outer(edit_limits[:left_count], edit_limits[left_count:])
    # Repeated n-grams cancel out in a sketch, but each character missing from a line costs an edit.
    char_counts = np.array([_character_counts(line) for line in lines], np.int32)[rows]
    surplus = np.array(
        [
            np.maximum(row - char_counts[left_count:], 0).sum(1)
            for row in char_counts[:left_count]
        ]
    )
    deficit = surplus - np.subtract.outer(
        char_counts[:left_count].sum(1), char_counts[left_count:].sum(1)
    )
    has_similar_counts = np.maximum(surplus, deficit) <= pair_limits
    return has_similar_counts & (
        hamming_distances <= _BITS_CHANGED_PER_EDIT * pair_limits
    )


def have_similar_character_counts(
    pairs: Sequence[tuple[str, str]], edit_limits: np.ndarray
) -> np.ndarray:
    """Return False for each pair whose character counts imply more edits than its limit allows."""
    char_counts = {line: _character_counts(line) for line in set().union(*pairs)}
    count_diffs = np.array(
        [char_counts[left] - char_counts[right] for left, right in pairs], np.int64
    )
    count_diffs = count_diffs.reshape(-1, _CHARACTER_BINS)
    return abs(count_diffs).sum(1) + abs(count_diffs.sum(1)) <= 2 * edit_limits


def may_have_match(
    buckets: np.ndarray,
    sketches: pa.ListArray,
    edit_limits: np.ndarray,
    should_compare: Callable[[np.ndarray, np.ndarray], np.ndarray] = np.not_equal,
) -> np.ndarray:
    """Return a mask of lines that may match another line in their bucket, with no false negatives.

    ``buckets`` must be sorted. ``should_compare`` selects the pairs to check by their row indices.
    """
    _, bucket_starts, bucket_sizes = np.unique(
        buckets, return_index=True, return_counts=True
    )
    widths = np.repeat(
        np.minimum.reduceat(sketches.value_lengths().to_numpy(), bucket_starts),
        bucket_sizes,
    )
    remaining_in_bucket = np.repeat(
        bucket_starts + bucket_sizes - 1, bucket_sizes
    ) - np.arange(len(buckets))
    keep_mask = np.repeat(bucket_sizes > MAX_SIFTED_LINES, bucket_sizes)
    for width in np.unique(widths[~keep_mask]).tolist():
        rows = np.flatnonzero(~keep_mask & (widths == width))
        cells = _fold_sketches(sketches.take(rows), width)
        hamming_limits = _BITS_CHANGED_PER_EDIT * edit_limits[rows]
        active, step = np.arange(len(rows)), 1
        while len(active := active[remaining_in_bucket[rows[active]] >= step]):
            left = active[should_compare(rows[active], rows[active] + step)]
            right = left + step
            diff_bits = cells.take(left, axis=0) ^ cells.take(right, axis=0)
            hamming_distances = np.bitwise_count(diff_bits).sum(axis=1, dtype=np.int64)
            is_candidate = hamming_distances <= np.maximum(
                hamming_limits[left], hamming_limits[right]
            )
            keep_mask[rows[left[is_candidate]]] = keep_mask[
                rows[right[is_candidate]]
            ] = True
            step += 1
    return keep_mask


def _character_counts(line: str) -> np.ndarray:
    code_points = np.frombuffer(line.encode("utf-32-le"), np.uint32)
    return np.bincount(code_points & _CHARACTER_BINS - 1, minlength=_CHARACTER_BINS)


def _fold_sketches(sketches: pa.ListArray, width: int) -> np.ndarray:
    """XOR-fold each sketch down to ``width`` cells, returning one row per sketch."""
    sizes = sketches.value_lengths().to_numpy()
    cells = np.empty((len(sketches), width), np.int64)
    for size in np.unique(sizes).tolist():
        rows = np.flatnonzero(sizes == size)
        unfolded = (
            sketches.take(rows).flatten().to_numpy().reshape(len(rows), -1, width)
        )
        cells[rows] = np.bitwise_xor.reduce(unfolded, axis=1)
    return cells.view(np.uint64)
