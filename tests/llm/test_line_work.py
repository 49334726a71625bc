"""The line join runs in a few large batches. All lines are synthetic, and some are then corrupted."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from daytally.llm import line_dedup, linking, segments
from daytally.llm.edit_distance import each_within_edits
from daytally.llm.segments import EditLimit
from daytally.llm.sharded_filter import ShardedFilter, split_key_blocks, write_shard
from daytally.llm.tasks import unpack_hash_lists, pack_hash_lists
from daytally.llm.words import mix64
from daytally.llm.workspace import tuned
from tests.llm.corpora import documents, apply_random_edits, generate_text


@pytest.mark.parametrize(("bundle_bytes", "call_count"), [(2**23, 1), (1, 20)])
def test_small_tiles_are_compared_in_batches_but_linked_independently(
    monkeypatch, bundle_bytes, call_count
):
    monkeypatch.setattr(linking, "BUNDLE_BYTES", bundle_bytes)
    calls = []

    class SpyMatcher(line_dedup.EditMatcher):
        def matches_each(self, pairs):
            calls.append(pairs)
            return super().matches_each(pairs)

    rng = random.Random(0)
    all_true = np.ones(100, bool)
    tile_ids = np.arange(100) // 5
    rows = pa.table(
        {
            "bucket": tile_ids // 4,
            "tile_row": tile_ids // 2 % 2,
            "tile_column": tile_ids % 2,
        }
        | {
            "root": range(100),
            "text": [
                apply_random_edits(generate_text(1, 80), rng, 3) for _ in all_true
            ],
        }
        | {"is_main": ~all_true, "is_row": all_true, "is_column": all_true}
    )
    matcher, root_by_node = SpyMatcher(2, 5), {}
    tiles = (
        linking._Tile(table, matcher)
        for table in linking._iter_tiles(rows.to_batches(7))
    )
    for bundle in linking._bundle_tiles(tiles):
        edges = linking._link_bundle(bundle, matcher)
        root_by_node.update(zip(edges["node"], edges["root"], strict=True))
    assert root_by_node == {n: n - n % 5 for n in range(100) if n % 5}
    assert len(calls) == call_count


def test_long_lines_with_dissimilar_characters_are_rejected_before_edit_distance(
    monkeypatch,
):
    compared_pairs = []

    def spy_each_within_edits(pairs, limits):
        compared_pairs.extend(pairs)
        return each_within_edits(pairs, limits)

    monkeypatch.setattr(line_dedup, "each_within_edits", spy_each_within_edits)
    line = "cat " * 250
    similar = ["x" * 50 + line[50:], line[50:]]
    dissimilar = ["x" * 51 + line[51:], line[51:], "dog " * 250]
    is_match = line_dedup.EditMatcher(2, 5).matches_each(
        [(line, other) for other in similar + dissimilar]
    )
    assert is_match.tolist() == [True, True, False, False, False]
    assert compared_pairs == [(line, other) for other in similar]


def test_counting_lines_prunes_text_column(spark, monkeypatch, capsys):
    original_shared_buckets = line_dedup.shared_buckets

    def spy_shared_buckets(lines_df, *args):
        lines_df.groupBy("chars").count().explain("formatted")
        return original_shared_buckets(lines_df, *args)

    monkeypatch.setattr(line_dedup, "shared_buckets", spy_shared_buckets)
    line_dedup.deduplicate_lines(documents(spark, [(1, generate_text(1, 20))]))
    (read_schema,) = (
        line for line in capsys.readouterr().out.splitlines() if "ReadSchema" in line
    )
    assert "text:string" not in read_schema


def test_repeated_word_needs_few_key_lookups_and_loses_no_keys(monkeypatch):
    lines = pa.array(["again " * 2000, "often " * 2000])
    queried_keys = []

    def spy_key_filter(_, keys):
        queried_keys.extend(keys)
        return np.ones(len(keys), bool)

    actual = segments.probing_keys(lines, EditLimit(2, 5), spy_key_filter)
    assert len(queried_keys) < 12_000
    monkeypatch.setattr(segments, "_MIN_THINNED_HITS", 10**9)
    assert all(
        map(np.array_equal, actual, segments.probing_keys(lines, EditLimit(2, 5)))
    )


def test_finds_duplicate_keys_across_blocks(monkeypatch):
    monkeypatch.setattr(segments, "_BLOCK_ENTRIES", 3)
    segment, first, second = (
        np.random.default_rng(0).integers(1, [150, 4, 4], (300, 3)).T
    )
    entries = np.sort(segment << 24 | first << 12 | second).view(np.uint64)
    counts = Counter(segments.keys_of(entries).tolist())
    expected = sorted(key for key, count in counts.items() if count > 1)
    assert segments.find_duplicate_keys(entries).tolist() == expected


def test_filter_has_no_false_negatives_when_keys_collide(tmp_path):
    keys = mix64(np.arange(70_000, dtype=np.uint64))
    shard = write_shard(tmp_path.as_uri(), split_key_blocks(keys), 10_000)
    might_contain = ShardedFilter({0: 1}, {0: {0: shard}}).open()
    assert might_contain(0, keys).all()
    assert might_contain(0, keys[:0]).tolist() == []


@pytest.mark.parametrize("characters", [254, 255, 256, 257])
def test_edit_distance_handles_alphabet_sizes_near_byte_boundary(characters):
    line = "".join(map(chr, range(0x100, 0x100 + characters)))
    pairs = [(line, line[shift:] + line[:shift]) for shift in range(-20, 21)]
    expected = [abs(shift) <= 6 for shift in range(-20, 21)]
    assert each_within_edits(pairs, [12] * len(pairs)).tolist() == expected


def test_hash_lists_round_trip_through_packing():
    hash_lists = pa.array([[1], [2, 3], [], [-(2**63), 2**63 - 1], [4]])
    assert (
        unpack_hash_lists(pack_hash_lists(hash_lists[1:])[1:3]).to_pylist()
        == hash_lists[2:4].to_pylist()
    )


def test_previously_unset_config_is_unset_after_override(spark):
    with tuned(spark, {"parquet.enable.dictionary": "false"}):
        assert spark.conf.get("parquet.enable.dictionary") == "false"
    assert spark.conf.get("parquet.enable.dictionary", None) is None
