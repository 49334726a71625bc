"""Merge the many blocking keys shared by near-duplicate lines into a few candidate buckets.

Variants of one paragraph share hundreds of keys, and one bucket per key would shuffle and compare
the same texts repeatedly. Buckets with nearly the same lines are therefore merged first. Each
line's sketch is shuffled with its keys, so the same task can prune lines that cannot match any
other line in their bucket. Neither step separates a pair of near-duplicates.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.llm import line_sketches
from daytally.llm.segments import EditLimit, iter_equal_runs
from daytally.llm.sharded_filter import partition_by_shard
from daytally.llm.tasks import Columns, unpack_hash_lists, map_arrow_batches
from daytally.llm.words import lengths_to_offsets, combine_hashes
from daytally.operators.skew import get_shuffle_partitions

# Merging a shard uses about 100 bytes per key.
KEYS_PER_SHARD = 2**19

# A key is frequent if at least this many sampled lines have it. The sample is one shard in size.
MIN_SAMPLED_LINES = 16

_NO_PRIMARY_BUCKET = np.iinfo(np.int32).max

# A prefix filter on this many bits rules out most infrequent keys without a binary search.
_LEADING_BITS = 20

# "home" is the line's primary (first frequent) bucket. "keys" and "cells" are element counts.
_HEADER_DTYPE = np.dtype(
    [
        ("line", "<i8"),
        ("chars", "<i4"),
        ("home", "<i4"),
        ("keys", "<i4"),
        ("cells", "<i4"),
        ("is_indexed", "?"),
    ]
)
_PACKED_LINES_SCHEMA = "group long, shard long, heads binary, keys binary, cells binary"


def assign_line_buckets(keyed_lines: DataFrame, limit: EditLimit) -> DataFrame:
    """Return (``bucket``, ``line``) rows for near-duplicate candidates; rows may repeat.

    ``keyed_lines`` is a materialized table with ``line`` (a hash ID), ``chars`` (its length),
    ``sketch``, ``keys`` and ``is_indexed`` (true for index keys, false for probe keys). Two
    near-duplicates share a bucket if one is indexed by a key of the other. Keys and sketches are
    arrays of longs, optionally packed as binary.
    """
    group_sizes, total_keys = Counter(), 0
    is_packed = ("keys", "binary") in keyed_lines.dtypes
    key_count = F.floor(F.length("keys") / 8) if is_packed else F.size("keys")
    for length, count in keyed_lines.groupBy("chars").agg(F.sum(key_count)).collect():
        group_sizes.update(
            {
                length_class.shortest: count
                for length_class in limit.partner_classes(length)
            }
        )
        total_keys += count
    shard_counts = {
        group: -(-size // KEYS_PER_SHARD) for group, size in group_sizes.items()
    }
    frequent_keys = _FrequentKeys.find(keyed_lines, total_keys)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            _pack_lines_by_shard(batch, frequent_keys, limit, shard_counts)
            for batch in filter(len, batches)
        )

    def merge_shard(shard: pa.Table) -> pa.Table:
        group = shard["group"][0].as_py()
        headers = _unpack_buffers(shard["heads"], _HEADER_DTYPE)
        if group < 0 and frequent_keys.shard_counts[~group] > 1:
            lines = np.unique(headers["line"])
            return pa.table({"bucket": np.full(len(lines), group), "line": lines})
        keys, cells = (
            _unpack_buffers(shard[name], np.int64) for name in ("keys", "cells")
        )
        buckets, lines = _prune_buckets(headers, keys, cells, limit)
        return pa.table({"bucket": buckets, "line": lines})

    return (
        map_arrow_batches(keyed_lines, pack_batches, _PACKED_LINES_SCHEMA)
        .repartition(get_shuffle_partitions(keyed_lines), "group", "shard")
        .groupBy("group", "shard")
        .applyInArrow(merge_shard, "bucket long, line long")
    )


def merge_buckets(
    keys: np.ndarray, lines: np.ndarray, is_indexed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted buckets and their lines; all lines sharing an indexed key share a bucket."""
    _, keys = np.unique(keys, return_inverse=True)
    line_ids, lines = np.unique(lines, return_inverse=True)
    line_count = len(line_ids)
    is_indexed_key = np.bincount(keys, is_indexed) > 0
    keys, lines = _distinct_pairs(keys, lines, line_count)
    is_shared = is_indexed_key[keys] & (np.bincount(keys)[keys] > 1)
    keys, lines = keys[is_shared], lines[is_shared]
    buckets, lines = _distinct_pairs(
        _merge_keys(keys, lines, line_count), lines, line_count
    )
    return buckets, line_ids[lines]


@dataclass(frozen=True)
class _FrequentKeys:
    """Sorted frequent ``keys``, their merged ``buckets``, and the shard count of each bucket.

    Keys are merged before the shuffle, so a line in a large near-duplicate cluster is shuffled once
    rather than once per key. Sampling only affects partitioning: every line with a frequent key
    goes to that key's bucket. Buckets too large for sketch filtering span multiple shards.
    """

    keys: np.ndarray
    buckets: np.ndarray
    shard_counts: np.ndarray

    @classmethod
    def find(cls, keyed_lines: DataFrame, key_count: int) -> Self:
        sample_modulus = key_count // KEYS_PER_SHARD + 1
        sample = (
            keyed_lines.where(F.col("line") % sample_modulus == 0)
            .select("line", "keys")
            .toArrow()
        )
        key_rows, keys = _flatten_keys(
            unpack_hash_lists(sample["keys"].combine_chunks())
        )
        unique_keys, keys = np.unique(keys, return_inverse=True)
        _, lines = np.unique(sample["line"].to_numpy(), return_inverse=True)
        keys, lines = _distinct_pairs(keys, lines[key_rows], len(sample))
        is_frequent = np.bincount(keys)[keys] >= MIN_SAMPLED_LINES
        keys = keys[is_frequent]
        lines = lines[is_frequent]

        _, buckets = np.unique(
            _merge_keys(keys, lines, len(sample)), return_inverse=True
        )
        estimated_sizes = sample_modulus * np.bincount(
            _distinct_pairs(buckets, lines, len(sample))[0]
        )
        largest_first = np.argsort(-estimated_sizes, kind="stable")
        keys, first_indices = np.unique(keys, return_index=True)
        return cls(
            unique_keys[keys],
            np.argsort(largest_first)[buckets[first_indices]],
            -(-estimated_sizes[largest_first] // line_sketches.MAX_SIFTED_LINES),
        )

    def buckets_of(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's bucket, or ``_NO_PRIMARY_BUCKET`` if the key is not frequent."""
        prefix_filter = np.zeros(2**_LEADING_BITS, bool)
        buckets = np.full(len(keys), _NO_PRIMARY_BUCKET)
        prefix_filter[self.keys >> 64 - _LEADING_BITS] = True
        candidates = np.flatnonzero(prefix_filter[keys >> 64 - _LEADING_BITS])
        positions = np.searchsorted(self.keys[:-1], keys[candidates])
        buckets[candidates] = np.where(
            self.keys[positions] == keys[candidates],
            self.buckets[positions],
            _NO_PRIMARY_BUCKET,
        )
        return buckets


def _merge_keys(keys: np.ndarray, lines: np.ndarray, line_count: int) -> np.ndarray:
    """Return the bucket of each distinct (key, line) pair, given as zero-based indices.

    Keys that get the same label from minimum line index propagation are merged, unless merging
    would increase the number of candidate pairs.
    """
    labels = _min_per_group(keys, _min_per_group(lines, _min_per_group(keys, lines)))
    merged_sizes = np.bincount(_distinct_pairs(labels, lines, line_count)[0])
    should_merge = merged_sizes * (merged_sizes - 1) <= np.bincount(
        labels, np.bincount(keys)[keys] - 1
    )
    return np.where(should_merge[labels], labels, line_count + keys)


def _prune_buckets(
    headers: np.ndarray, keys: np.ndarray, cells: np.ndarray, limit: EditLimit
) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's buckets, keeping only lines that may match another line in the bucket.

    Pairs with the same primary bucket are compared there and skipped here. A bucket's ID is its
    minimum line ID. That is a hash, so buckets in different shards share an ID with a probability
    roughly equal to their Jaccard similarity.
    """
    key_rows = np.repeat(np.arange(len(headers)), headers["keys"])
    buckets, lines = merge_buckets(
        keys, headers["line"][key_rows], headers["is_indexed"][key_rows]
    )
    order = np.lexsort((headers["home"], headers["line"]))
    rows = order[np.searchsorted(headers["line"][order], lines)]
    primary_buckets = headers["home"][rows]
    lengths = headers["chars"][rows]
    edit_limits = limit.of_each(lengths)

    def should_compare(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        has_similar_length = abs(lengths[left] - lengths[right]) <= np.maximum(
            edit_limits[left], edit_limits[right]
        )
        return has_similar_length & (
            (primary_buckets[left] != primary_buckets[right])
            | (primary_buckets[left] == _NO_PRIMARY_BUCKET)
        )

    sketches = pa.ListArray.from_arrays(
        lengths_to_offsets(headers["cells"]), cells
    ).take(rows)
    keep_mask = line_sketches.may_have_match(
        buckets, sketches, edit_limits, should_compare
    )
    line_ids, lines = np.unique(lines[keep_mask], return_inverse=True)
    buckets, lines = _distinct_pairs(
        _min_per_group(buckets[keep_mask], lines), lines, len(line_ids)
    )
    return line_ids[buckets], line_ids[lines]


def _pack_lines_by_shard(
    batch: pa.RecordBatch,
    frequent_keys: _FrequentKeys,
    limit: EditLimit,
    shard_counts: dict[int, int],
) -> Columns:
    """Pack lines by group and shard. A group is a length class, or ``~bucket`` for frequent keys.

    Infrequent keys go to their line's own length class; probes also go to the longer classes.
    """
    headers = np.empty(len(batch), _HEADER_DTYPE)
    packed_columns = defaultdict(list)
    for name in ("line", "chars"):
        headers[name] = batch[name].to_numpy()
    sketches = unpack_hash_lists(batch["sketch"])
    headers["cells"] = sketches.value_lengths().to_numpy()

    def append_packed_row(
        group: int, shard: int, key_rows: np.ndarray, keys: np.ndarray
    ) -> None:
        rows, counts = np.unique(key_rows, return_counts=True)
        headers["keys"][rows] = counts
        packed_columns["group"].append(group)
        packed_columns["shard"].append(shard)
        packed_columns["heads"].append(headers[rows].tobytes())
        packed_columns["keys"].append(keys.tobytes())
        packed_columns["cells"].append(
            sketches.take(rows).flatten().to_numpy().tobytes()
        )

    key_rows, keys = _flatten_keys(unpack_hash_lists(batch["keys"]))
    key_buckets = frequent_keys.buckets_of(keys)
    is_rare = key_buckets == _NO_PRIMARY_BUCKET
    buckets, members = _distinct_pairs(
        key_buckets[~is_rare], key_rows[~is_rare], len(batch)
    )
    headers["home"], headers["is_indexed"] = _NO_PRIMARY_BUCKET, True
    for run in iter_equal_runs(buckets):
        bucket = int(buckets[run.start])
        line_ids = headers["line"][members[run]].view(np.uint64)
        for shard, in_shard in partition_by_shard(
            line_ids, int(frequent_keys.shard_counts[bucket])
        ):
            append_packed_row(
                ~bucket, shard, members[run][in_shard], buckets[run][in_shard]
            )

    np.minimum.at(headers["home"], members, buckets.astype(np.int32))
    headers["is_indexed"] = batch["is_indexed"].to_numpy(zero_copy_only=False)
    key_rows, keys, indices_by_class = (
        key_rows[is_rare],
        keys[is_rare],
        defaultdict(list),
    )
    lengths = headers["chars"][key_rows]
    is_probe = ~headers["is_indexed"][key_rows]
    for run in iter_equal_runs(lengths):
        key_indices = np.arange(run.start, run.stop)
        for length_class in limit.partner_classes(int(lengths[run.start])):
            indices_by_class[length_class.shortest].append(key_indices)
            if not len(key_indices := key_indices[is_probe[key_indices]]):
                break
    for group, runs in indices_by_class.items():
        key_indices = np.concatenate(runs)
        for shard, in_shard in partition_by_shard(
            keys[key_indices].view(np.uint64), shard_counts[group]
        ):
            append_packed_row(
                group,
                shard,
                key_rows[key_indices[in_shard]],
                keys[key_indices[in_shard]],
            )
    return packed_columns


def _flatten_keys(key_lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten key lists into parallel arrays of row indices and keys."""
    key_rows = np.repeat(
        np.arange(len(key_lists)), key_lists.value_lengths().to_numpy()
    )
    return key_rows, key_lists.flatten().to_numpy()


def _unpack_buffers(buffers: pa.ChunkedArray, kind: np.dtype | type) -> np.ndarray:
    return np.frombuffer(b"".join(buffer.as_buffer() for buffer in buffers), kind)


def _distinct_pairs(
    groups: np.ndarray, members: np.ndarray, member_count: int
) -> tuple[np.ndarray, np.ndarray]:
    packed = np.sort(groups * member_count + members)
    return np.divmod(packed[np.diff(packed, prepend=-1) > 0], member_count)


def _min_per_group(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return, for each value, the minimum of its group."""
    group_mins = np.full(groups.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(group_mins, groups, values)
    return group_mins[groups]
