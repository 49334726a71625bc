"""Generate join keys for near-duplicate lines without shuffling keys that have no match.

A line has about one probe per character, and almost none of them match. The join is therefore
prefiltered on both sides: a Bloom filter on the index drops unmatched probes, and a Bloom filter on
the remaining probes drops index keys that no other line looks up. Neither drops a key shared by two
lines. Each length class has its own filters, so a task with few distinct lengths opens few of them.
"""

from collections import Counter
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.llm import segments
from daytally.llm.line_buckets import assign_line_buckets
from daytally.llm.line_sketches import sketches_of
from daytally.llm.segments import EditLimit
from daytally.llm.sharded_filter import (
    SHARDED_KEYS_SCHEMA,
    ShardedFilter,
    pack_keys_by_shard,
    split_key_blocks,
    write_shard,
)
from daytally.llm.tasks import (
    Columns,
    unpack_hash_lists,
    extend_schema,
    pack_hash_lists,
    map_arrow_batches,
    iter_text_blocks,
)
from daytally.llm.workspace import Workspace
from daytally.operators.skew import get_shuffle_partitions

# A shard uses eight bytes per segment.
SEGMENTS_PER_SHARD = 2**22

# Every probe looks up its segment, but few go on to look up keys. Segments therefore get a separate
# filter, which is smaller than the full shard by this factor and mostly stays in the CPU cache.
_SEGMENTS_PER_CELL = 4

# There is about one probe per character, so blocks must be small to fit in the CPU cache.
_BLOCK_BYTES = 2**17


def shared_buckets(lines: DataFrame, limit: EditLimit, work: Workspace) -> DataFrame:
    """Return ``place``, ``digest`` and ``buckets`` such that near-duplicate lines share a bucket.

    ``lines`` must be materialized and also contain ``text`` and its length, ``chars``. This is most
    efficient when the texts are deduplicated and clustered by length.
    """
    lines = lines.withColumn("line", F.xxhash64("digest"))
    shard_counts = _compute_shard_counts(lines, limit)
    probe_key_fn = partial(segments.probing_keys, limit=limit, with_indexed=False)
    with Workspace(lines.sparkSession) as filter_workspace:
        index_shards = _build_index_shards(lines, limit, shard_counts, filter_workspace)
        segment_filter, key_filter = (
            ShardedFilter.of(index_shards.withColumnRenamed(name, "file"), shard_counts)
            for name in ("segment_file", "key_file")
        )
        probes = work.store(
            _filter_candidate_keys(
                lines, probe_key_fn, keep_segment=segment_filter, keep=key_filter
            )
        )
        duplicate_keys = index_shards.select("group", "shard", "keys")
        lookup_keys = duplicate_keys.union(
            _partition_probes(probes, limit, shard_counts)
        )
        probe_filter = ShardedFilter.of(
            _build_probe_filter_shards(lookup_keys, work), shard_counts
        )
    index_key_fn = partial(segments.indexed_keys, limit=limit)
    indexed_lines = work.store(
        _filter_candidate_keys(lines, index_key_fn, keep=probe_filter)
    )

    keyed_lines = indexed_lines.withColumn("is_indexed", F.lit(True)).union(
        probes.withColumn("is_indexed", F.lit(False))
    )
    buckets = (
        assign_line_buckets(keyed_lines, limit)
        .groupBy("line")
        .agg(F.sort_array(F.collect_set("bucket")).alias("buckets"))
    )
    return lines.join(buckets.hint("merge"), "line").select(
        "place", "digest", "buckets"
    )


def _compute_shard_counts(lines: DataFrame, limit: EditLimit) -> dict[int, int]:
    """Return the shard count for each length class, keyed by its minimum length."""
    segment_counts = Counter()
    for length, count in lines.groupBy("chars").count().collect():
        segment_counts[limit.length_class(length).shortest] += count * (
            limit.of(length) + 1
        )
    return {
        group: -(-size // SEGMENTS_PER_SHARD) for group, size in segment_counts.items()
    }


def _build_index_shards(
    lines: DataFrame, limit: EditLimit, shard_counts: dict[int, int], work: Workspace
) -> DataFrame:
    """Write index shards and return their ``segment_file``, ``key_file`` and duplicate ``keys``."""
    folder_uri = work.new_uri()

    def partition_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            yield pack_keys_by_shard(
                segments.iter_index_entries(block["text"], limit), shard_counts
            )

    def write_filters(entries: np.ndarray) -> Columns:
        entries.sort()
        blocks = split_key_blocks(entries)
        segment_cells = len(entries) // _SEGMENTS_PER_CELL + 1
        key_cells = segment_cells * (_SEGMENTS_PER_CELL - 1)
        return {
            "segment_file": [
                write_shard(
                    folder_uri, map(segments.segments_of, blocks), segment_cells
                )
            ],
            "key_file": [
                write_shard(folder_uri, map(segments.keys_of, blocks), key_cells)
            ],
            "keys": [segments.find_duplicate_keys(entries).tobytes()],
        }

    entries = map_arrow_batches(
        lines.select("text"), partition_entries, SHARDED_KEYS_SCHEMA
    )
    added_schema = "segment_file string, key_file string, keys binary"
    return work.store(_aggregate_shards(entries, write_filters, added_schema))


def _partition_probes(
    probes: DataFrame, limit: EditLimit, shard_counts: dict[int, int]
) -> DataFrame:
    def iter_keys_by_class(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        lengths = batch["chars"].to_numpy()
        key_lists = unpack_hash_lists(batch["keys"])
        for run in segments.iter_equal_runs(lengths):
            keys = key_lists[run].flatten().to_numpy().view(np.uint64)
            for candidate_class in limit.partner_classes(int(lengths[run.start])):
                if candidate_class.shortest in shard_counts:
                    yield candidate_class.shortest, keys

    def partition_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            pack_keys_by_shard(iter_keys_by_class(batch), shard_counts)
            for batch in batches
        )

    return map_arrow_batches(
        probes.select("chars", "keys"), partition_keys, SHARDED_KEYS_SCHEMA
    )


def _build_probe_filter_shards(lookup_keys: DataFrame, work: Workspace) -> DataFrame:
    folder_uri = work.new_uri()

    def write_filter(keys: np.ndarray) -> Columns:
        keys = pc.unique(keys).to_numpy()
        return {
            "file": [
                write_shard(folder_uri, split_key_blocks(keys), len(keys) // 2 + 1)
            ]
        }

    return work.store(_aggregate_shards(lookup_keys, write_filter, "file string"))


def _aggregate_shards(
    df: DataFrame, aggregate_fn: Callable[[np.ndarray], Columns], added_schema: str
) -> DataFrame:
    """Return one row per shard, with the columns that ``aggregate_fn`` computes from its keys."""

    def aggregate_shard(shard: pa.Table) -> pa.Table:
        keys = np.frombuffer(
            bytearray().join(row.as_buffer() for row in shard["keys"]), np.uint64
        )
        return pa.table(
            {name: shard[name][:1] for name in ("group", "shard")} | aggregate_fn(keys)
        )

    return (
        df.repartition(get_shuffle_partitions(df), "group", "shard")
        .groupBy("group", "shard")
        .applyInArrow(aggregate_shard, f"group long, shard long, {added_schema}")
    )


def _filter_candidate_keys(
    lines: DataFrame, key_fn: Callable, **filters: ShardedFilter
) -> DataFrame:
    """Return lines with keys that pass the Bloom filters, adding those ``keys`` and a ``sketch``.

    Each filter's predicate is passed to ``key_fn`` by name. Both new columns are binary.
    """
    keep_cols = ["line", "chars"]

    def compute_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        predicates = {
            name: bloom_filter.open() for name, bloom_filter in filters.items()
        }
        for batch in filter(len, batches):
            blocks = iter_text_blocks([batch.select(["text"])], _BLOCK_BYTES)
            matches = (key_fn(block["text"], **predicates) for block in blocks)
            key_lists = pa.concat_arrays(
                [pa.ListArray.from_arrays(offsets, keys) for keys, offsets in matches]
            )
            row_indices = np.flatnonzero(key_lists.value_lengths().to_numpy())
            if len(row_indices):
                candidates = batch.take(row_indices)
                texts = (
                    block["text"].to_pylist()
                    for block in iter_text_blocks([candidates], _BLOCK_BYTES)
                )
                sketches = pa.concat_arrays([*map(sketches_of, texts)])
                added_cols = {"keys": key_lists.take(row_indices), "sketch": sketches}
                packed_cols = {
                    name: pack_hash_lists(column) for name, column in added_cols.items()
                }
                yield {name: candidates[name] for name in keep_cols} | packed_cols

    schema = extend_schema(lines, keep_cols, "keys binary, sketch binary")
    return map_arrow_batches(
        lines.select(*keep_cols, "text"), compute_signatures, schema
    )
