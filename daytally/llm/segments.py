"""Segment-based join keys for matching lines within a length-dependent edit distance.

A line that allows k edits is split into k + 1 segments, so any near duplicate of equal or shorter
length contains one of them unchanged. Lines in a length class share a segment width, and adjacent
segments of a long line share an index zone. Probe count is thus linear in length rather than cubic.

Dissimilar lines often share a segment by chance. However, if the segments are treated as circular,
some unchanged segment is followed by one with at most one edit (the pigeonring principle of Qin and
Xiao, 2018). Each key therefore combines a segment with one half of the next.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from daytally.llm.words import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    combine_hashes,
    expand_ranges,
    flatten_to_bytes,
)

# Lines share a length class if their edit limits match in this many leading bits.
_CLASS_BITS = 3

_GOLDEN_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 2**64))

# Entry layout: the segment hash in the high bits, then the hashes of the next segment's halves.
_HALF_BITS = 12
_SECOND_HALF_MASK = np.uint64(2**_HALF_BITS - 1)
_FIRST_HALF_MASK = _SECOND_HALF_MASK << _HALF_BITS
_SEGMENT_MASK = ~(_FIRST_HALF_MASK | _SECOND_HALF_MASK)

_BLOCK_ENTRIES = 2**15

# Repetitive lines match their own segments many times. Fewer hits are not worth deduplicating.
_MIN_THINNED_HITS = 1024

# Takes a length class's minimum length and an array of keys; returns a mask of the keys to keep.
KeyPredicate = Callable[[int, np.ndarray], np.ndarray]


class LengthClass(NamedTuple):
    shortest: int
    longest: int
    width: int


@dataclass(frozen=True)
class EditLimit:
    """Maximum edit distance: ``percent`` of the longer line's length, but at least ``edits``."""

    edits: int
    percent: int

    def of(self, length: int) -> int:
        return max(self.edits, length * self.percent // 100)

    def of_each(self, lengths: np.ndarray) -> np.ndarray:
        return np.maximum(self.edits, lengths.astype(np.int64) * self.percent // 100)

    def of_column(self, length: Column) -> Column:
        return F.greatest(
            F.lit(self.edits), F.floor(length.cast("long") * self.percent / 100)
        )

    def length_class(self, length: int) -> LengthClass:
        edits = self.of(length)
        if edits == self.edits:
            return LengthClass(length, length, length // (edits + 1))
        step = 2 ** max(edits.bit_length() - _CLASS_BITS, 0)
        min_edits = max(edits // step * step, self.edits + 1)
        next_min_edits = (edits // step + 1) * step
        min_length, next_min_length = (
            -(-100 * count // self.percent) for count in (min_edits, next_min_edits)
        )
        return LengthClass(min_length, next_min_length - 1, self.width_from(min_edits))

    def width_from(self, min_edits: int) -> int:
        """Return a segment width that fits all lines where ``percent`` allows ``min_edits``."""
        return 100 * min_edits // (self.percent * (min_edits + 1))

    def partner_classes(self, length: int) -> Iterator[LengthClass]:
        """Yield the length classes that can contain near duplicates of equal or greater length."""
        candidate_length = length
        while candidate_length - self.of(candidate_length) <= length:
            yield (candidate_class := self.length_class(candidate_length))
            candidate_length = candidate_class.longest + 1


def iter_equal_runs(values: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each maximal run of equal values. Values must be non-negative."""
    boundaries = np.flatnonzero(np.diff(values, prepend=-1, append=-1))
    return (slice(start, stop) for start, stop in pairwise(boundaries.tolist()))


def iter_index_entries(
    lines: pa.Array, limit: EditLimit
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield index entries, one per segment, keyed by their length class's minimum length."""
    for run in _Run.each_of(lines):
        yield limit.length_class(run.length).shortest, run.entries(limit).ravel()


def segments_of(entries: np.ndarray) -> np.ndarray:
    """Extract the segment hash from each entry."""
    return entries & _SEGMENT_MASK


def keys_of(entries: np.ndarray) -> np.ndarray:
    """Return two keys per entry: its segment combined with each half of the next segment."""
    return np.concatenate(
        [entries & ~_SECOND_HALF_MASK, entries & ~_FIRST_HALF_MASK], axis=-1
    )


def find_duplicate_keys(entries: np.ndarray) -> np.ndarray:
    """Return duplicate keys in sorted entries. Only entries with the same segment can share one."""
    matches_next = np.zeros(len(entries), bool)
    for start in range(0, len(entries), _BLOCK_ENTRIES):
        block = segments_of(entries[start : start + _BLOCK_ENTRIES + 1])
        matches_next[start : start + len(block) - 1] = block[1:] == block[:-1]
    candidates = entries[matches_next | np.roll(matches_next, 1)]
    keys = keys_of(candidates)
    keys.sort()
    keys = keys[1:][keys[1:] == keys[:-1]]
    return np.concatenate([keys[:1], keys[1:][keys[1:] != keys[:-1]]])


def _keep_all(_: int, keys: np.ndarray) -> np.ndarray:
    return np.ones(len(keys), bool)


def indexed_keys(
    lines: pa.Array, limit: EditLimit, keep: KeyPredicate = _keep_all
) -> tuple[np.ndarray, np.ndarray]:
    """Return the segment keys of all lines as a flat array, with per-line offsets."""
    matches = []
    for run in _Run.each_of(lines):
        keys = keys_of(run.entries(limit))
        key_indices = np.flatnonzero(
            keep(limit.length_class(run.length).shortest, keys.ravel())
        )
        matches.append(
            (run.first + key_indices // keys.shape[1], keys.take(key_indices))
        )
    return _group_keys_by_line(matches, len(lines))


def probing_keys(
    lines: pa.Array,
    limit: EditLimit,
    keep: KeyPredicate = _keep_all,
    with_indexed: bool = True,
    keep_segment: KeyPredicate = _keep_all,
) -> tuple[np.ndarray, np.ndarray]:
    """Return keys and per-line offsets for substrings that could match a near duplicate's segment.

    ``keep_segment`` prefilters segment hashes before their keys are built. If ``with_indexed`` is
    false, the positions at which the line itself is indexed are skipped.
    """
    matches = []
    for run in _Run.each_of(lines):
        for spans, is_indexed in _build_probe_spans(run.length, limit):
            min_length = spans.lengths.shortest
            segment_hashes = run.segments(spans)
            hits = np.flatnonzero(keep_segment(min_length, segment_hashes.ravel()))
            rows, columns = np.divmod(hits, len(spans.starts))
            halves = run.halves(
                rows, spans.following[columns], spans.lengths.width, (0, -1, 1)
            )
            is_unindexed = ~is_indexed[columns]
            hashes = segment_hashes.take(hits)
            if np.count_nonzero(is_unindexed) >= _MIN_THINNED_HITS:
                rows, is_unindexed, hashes, *halves = _approx_deduplicate(
                    rows, is_unindexed, hashes, *halves
                )
            unindexed_hits = np.flatnonzero(is_unindexed)
            for half, is_shifted in zip(
                halves, (False, False, True, True), strict=True
            ):
                selection = (
                    slice(None) if with_indexed or is_shifted else unindexed_hits
                )
                keys = hashes[selection] | half[selection]
                key_indices = np.flatnonzero(keep(min_length, keys))
                matches.append(
                    (run.first + rows[selection][key_indices], keys[key_indices])
                )
    return _group_keys_by_line(matches, len(lines))


def _approx_deduplicate(*columns: np.ndarray) -> list[np.ndarray]:
    """Drop most duplicate rows in a single hash table pass, preserving every distinct row."""
    row_count = len(columns[0])
    slots = np.zeros(row_count, np.uint64)
    slot_bits = row_count.bit_length()
    for column in columns:
        slots += column.astype(np.uint64, copy=False)
        slots *= GOLDEN_RATIO_64
    slots = (slots >> 64 - slot_bits).view(np.int64)
    table = np.empty(2**slot_bits, np.int64)
    row_indices = np.arange(row_count)
    table[slots] = row_indices
    stored_indices = table.take(slots)
    is_duplicate = stored_indices != row_indices
    for column in columns:
        is_duplicate &= column.take(stored_indices) == column
    keep_indices = np.flatnonzero(~is_duplicate)
    return [column.take(keep_indices) for column in columns]


def _group_keys_by_line(
    matches: list[tuple[np.ndarray, np.ndarray]], line_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Group and deduplicate keys by line, since repetitive lines emit the same keys many times."""
    line_indices, keys = map(np.concatenate, zip(*matches, strict=True))
    order = np.argsort(keys)
    order = order[
        np.argsort(
            line_indices.astype(np.min_scalar_type(line_count))[order], kind="stable"
        )
    ]
    line_indices = line_indices[order]
    keys = keys[order].view(np.int64)
    is_first = (np.diff(line_indices, prepend=-1) != 0) | (
        np.diff(keys, prepend=0) != 0
    )
    return keys[is_first], lengths_to_offsets(
        np.bincount(line_indices[is_first], minlength=line_count)
    )


class _Spans(NamedTuple):
    """Start offsets of substrings and their next segments, with hashes of length class and zone."""

    lengths: LengthClass
    starts: np.ndarray
    following: np.ndarray
    marks: np.ndarray


class _Run:
    """Consecutive lines of equal length. Any substring can be hashed from two prefix sums."""

    def __init__(self, first: int, code_points: np.ndarray):
        self.first = first
        self.length = code_points.shape[1]
        self._points = code_points

    @cached_property
    def _sums(self) -> np.ndarray:
        terms = np.empty((len(self._points), self.length + 1), np.uint64)
        terms[:, 0], terms[:, 1:] = 0, self._points
        terms *= _powers(GOLDEN_RATIO_64, self.length + 1)
        return terms.cumsum(axis=1)

    @cached_property
    def _scales(self) -> np.ndarray:
        return _powers(_GOLDEN_INVERSE, self.length + 1)

    @classmethod
    def each_of(cls, lines: pa.Array) -> Iterator["_Run"]:
        for run in iter_equal_runs(pc.utf8_length(lines).to_numpy()):
            utf32 = flatten_to_bytes(lines[run])[0].decode().encode("utf-32-le")
            yield cls(
                run.start,
                np.frombuffer(utf32, np.uint32).reshape(run.stop - run.start, -1),
            )

    def entries(self, limit: EditLimit) -> np.ndarray:
        """Build index entries. Indexed segments do not overlap, so halves are hashed directly."""
        spans = _build_index_spans(self.length, limit)
        count = len(spans.starts)
        width = spans.lengths.width
        midpoint = width // 2
        powers = _powers(GOLDEN_RATIO_64, width + 1)

        def polynomial_hash(code_points: np.ndarray) -> np.ndarray:
            return np.vecdot(code_points, powers[1 : code_points.shape[-1] + 1])

        segments = (
            self._points[:, : count * width].astype(np.uint64).reshape(-1, count, width)
        )
        first_half = polynomial_hash(segments[..., :midpoint])
        second_half = polynomial_hash(segments[..., midpoint:])
        segment_hashes = first_half + second_half * powers[midpoint]
        segment_hashes[:, -1] = polynomial_hash(self._points[:, -width:])
        halves = (first_half >> 64 - _HALF_BITS << _HALF_BITS) | (
            second_half >> 64 - _HALF_BITS
        )
        return ((segment_hashes + spans.marks) & _SEGMENT_MASK) | np.roll(
            halves, -1, axis=1
        )

    def segments(self, spans: _Spans) -> np.ndarray:
        hashes = self._sums.take(
            spans.starts + spans.lengths.width, axis=1, mode="wrap"
        )
        hashes -= self._sums.take(spans.starts, axis=1, mode="wrap")
        hashes *= self._scales[spans.starts]
        hashes += spans.marks
        hashes &= _SEGMENT_MASK
        return hashes

    def halves(
        self, rows: np.ndarray, starts: np.ndarray, width: int, shifts: tuple[int, ...]
    ) -> list[np.ndarray]:
        """Return hash bits for the segments' first halves, then second halves at each shift."""
        midpoint = width // 2
        offsets = rows * (self.length + 1)

        def hash_range(begin: int, end: int) -> np.ndarray:
            low, high = (
                np.minimum(starts + max(step, 0), self.length) for step in (begin, end)
            )
            sums = self._sums.take(offsets + high) - self._sums.take(offsets + low)
            return sums * self._scales.take(low) >> 64 - _HALF_BITS

        second_halves = [
            hash_range(midpoint + shift, width + shift) for shift in shifts
        ]
        return [hash_range(0, midpoint) << _HALF_BITS, *second_halves]


def _powers(base: np.uint64, count: int) -> np.ndarray:
    """Return the first ``count`` powers of ``base``, starting with ``base**0``."""
    factors = np.full(count, base)
    factors[0] = 1
    return factors.cumprod()


@lru_cache(1)
def _build_index_spans(length: int, limit: EditLimit) -> _Spans:
    length_class = limit.length_class(length)
    indices = np.arange(limit.of(length))
    return _build_spans(
        length_class,
        indices // _segments_per_zone(length_class, limit),
        indices * length_class.width,
        length,
    )


@lru_cache(1)
def _build_probe_spans(
    length: int, limit: EditLimit
) -> list[tuple[_Spans, np.ndarray]]:
    """Return the probe spans for each length class, with a mask of the line's own index spans.

    Consider the last segment preceded by as many edits as segments. It is unchanged, it is followed
    by no more edits than segments, and the next segment has at most one. If there is no next and
    the first has several edits, the same holds for the last segment preceded by one extra edit.
    """
    probe_spans = []
    index_spans = _build_index_spans(length, limit)
    for candidate_class in limit.partner_classes(length):
        edits = limit.of(candidate_class.longest)
        zone_size = _segments_per_zone(candidate_class, limit)
        min_length_diff = max(candidate_class.shortest - length, 0)
        max_length_diff = candidate_class.longest - length
        first = np.arange(0, edits, zone_size)
        last = np.minimum(first + zone_size, edits) - 1
        low = first * candidate_class.width - np.minimum(
            first + 1, max_length_diff + edits - first
        )
        high = last * candidate_class.width + np.minimum(
            last + 1, edits - last - min_length_diff
        )
        low = np.maximum(low, 0)
        high = np.minimum(high, length - candidate_class.width)
        zones, offsets = expand_ranges(np.maximum(high - low + 1, 0))
        spans = _build_spans(candidate_class, zones, low[zones] + offsets, length)
        probe_spans.append(
            (
                spans,
                np.isin(
                    _span_position_keys(spans),
                    _span_position_keys(index_spans),
                    kind="sort",
                ),
            )
        )
    return probe_spans


def _segments_per_zone(lengths: LengthClass, limit: EditLimit) -> int:
    """Return the zone size. Segments share a zone once the maximum shift reaches their width."""
    return 1 + 3 * (limit.of(lengths.longest) // lengths.width)


def _build_spans(
    lengths: LengthClass, zones: np.ndarray, starts: np.ndarray, length: int
) -> _Spans:
    """Build the given spans plus the final segment, which only matches at the end of the line."""
    zones = np.append(zones, -1)
    return _Spans(
        lengths,
        np.append(starts, length - lengths.width),
        np.append(starts + lengths.width, 0),
        combine_hashes(np.full_like(zones, lengths.shortest), zones),
    )


def _span_position_keys(spans: _Spans) -> np.ndarray:
    return spans.marks + spans.starts.view(np.uint64)
