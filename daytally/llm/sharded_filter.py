"""Bloom filters that scale with key count: one per key group, split into shards of bounded size.

Tasks write shards to the shared folder and load only those of the groups they query. The driver
collects only the file names.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame

from daytally.llm.storage import map_file, new_file
from daytally.llm.tasks import Columns
from daytally.llm.words import GOLDEN_RATIO_64, lengths_to_offsets, mix64

SHARDED_KEYS_SCHEMA = "group long, shard long, keys binary"

_MAX_OPEN_GROUPS = 4
_BLOCK_KEYS = 2**15

# Each key sets one of these precomputed masks, of up to five bits, in a single 64-bit cell.
_PATTERN_BITS = 13
_PATTERNS = np.bitwise_or.reduce(
    1 << (mix64(np.arange(5 << _PATTERN_BITS, dtype=np.uint64)) >> 58).reshape(5, -1)
)


def pack_keys_by_shard(
    grouped_keys: Iterable[tuple[int, np.ndarray]], shard_counts: Mapping[int, int]
) -> Columns:
    """Pack each group's hashed keys into one row per shard, keeping at most two copies of a key."""
    columns = {"group": [], "shard": [], "keys": []}
    for group, keys in grouped_keys:
        keys = np.sort(keys)
        keys = np.concatenate([keys[:2], keys[2:][keys[2:] != keys[:-2]]])
        for shard, key_indices in partition_by_shard(keys, shard_counts[group]):
            columns["group"].append(group)
            columns["shard"].append(shard)
            columns["keys"].append(keys[key_indices].tobytes())
    return columns


def write_shard(
    folder_uri: str, key_blocks: Iterable[np.ndarray], cell_count: int
) -> str:
    """Write a Bloom filter shard of ``cell_count`` cells containing all keys and return its URI."""
    cells = np.zeros(cell_count, np.uint64)
    for keys in key_blocks:
        indices, masks = _hash_to_cells(keys, cell_count)
        # Indexed assignment keeps one write per cell. Redo the few lost ones with slower ufunc.at.
        cells[indices] = cells.take(indices) | masks
        lost_writes = np.flatnonzero(cells.take(indices) & masks != masks)
        np.bitwise_or.at(cells, indices[lost_writes], masks[lost_writes])
    with new_file(folder_uri, ".bloom") as (name, stream):
        stream.write(cells.data.cast("B"))
    return f"{folder_uri}/{name}"


@dataclass(frozen=True)
class ShardedFilter:
    """A Bloom filter defined by each group's shard count and the files of its non-empty shards."""

    shard_counts: Mapping[int, int]
    files: Mapping[int, Mapping[int, str]]

    @classmethod
    def of(cls, manifest: DataFrame, shard_counts: Mapping[int, int]) -> ShardedFilter:
        files: dict[int, dict[int, str]] = {}
        for group, shard, uri in manifest.select("group", "shard", "file").collect():
            files.setdefault(group, {})[shard] = uri
        return cls(shard_counts, files)

    def open(self) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return a per-group membership test with few false positives and no false negatives."""

        @lru_cache(_MAX_OPEN_GROUPS)
        def load_shards(group: int) -> dict[int, np.ndarray]:
            files = self.files.get(group, {})
            return {
                shard: np.frombuffer(map_file(uri), np.uint64)
                for shard, uri in files.items()
            }

        def might_contain(group: int, keys: np.ndarray) -> np.ndarray:
            shards = load_shards(group)
            is_match = np.zeros(len(keys), bool)
            for shard, key_indices in partition_by_shard(
                keys, self.shard_counts.get(group, 1)
            ):
                if shard in shards:
                    is_match[key_indices] = _shard_might_contain(
                        shards[shard], keys[key_indices]
                    )
            return is_match

        return might_contain


def partition_by_shard(
    keys: np.ndarray, shard_count: int
) -> list[tuple[int, np.ndarray | slice]]:
    """Partition keys by their top 16 bits and return each non-empty shard with its key indices."""
    if shard_count == 1:
        return [(0, slice(None))]
    shard_ids = ((keys >> 48) * min(shard_count, 2**16) >> 16).astype(np.uint16)
    order = np.argsort(shard_ids, kind="stable")
    sizes = np.bincount(shard_ids)
    offsets = lengths_to_offsets(sizes)
    return [
        (i, order[offsets[i] : offsets[i + 1]]) for i in np.flatnonzero(sizes).tolist()
    ]


def split_key_blocks(keys: np.ndarray) -> list[np.ndarray]:
    """Split keys into blocks that fit in the CPU cache, always returning at least one block."""
    return [
        keys[start : start + _BLOCK_KEYS]
        for start in range(0, len(keys) or 1, _BLOCK_KEYS)
    ]


def _shard_might_contain(cells: np.ndarray, keys: np.ndarray) -> np.ndarray:
    lookups = (_hash_to_cells(block, len(cells)) for block in split_key_blocks(keys))
    return np.concatenate(
        [cells.take(indices) & masks == masks for indices, masks in lookups]
    )


def _hash_to_cells(keys: np.ndarray, cell_count: int) -> tuple[np.ndarray, np.ndarray]:
    hashes = keys * GOLDEN_RATIO_64
    hashes >>= 38 - _PATTERN_BITS
    masks = _PATTERNS.take(hashes.view(np.int64) & len(_PATTERNS) - 1)
    hashes >>= _PATTERN_BITS
    hashes *= cell_count
    hashes >>= 26
    return hashes.view(np.int64), masks
