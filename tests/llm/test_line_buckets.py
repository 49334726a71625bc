"""Merging buckets of synthetic keys preserves all candidate pairs and produces few buckets."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from daytally.llm import line_buckets, line_sketches
from daytally.llm.line_buckets import merge_buckets
from daytally.llm.segments import EditLimit
from daytally.llm.workspace import create_local_table
from tests.llm.corpora import apply_random_edits, generate_text
from tests.llm.test_line_sketches import make_lines_with_common_prefix


def get_merged_groups(entries) -> list[list[int]]:
    keys, lines, is_indexed = np.array(entries, np.int64).T
    lines_by_bucket = defaultdict(set)
    for bucket, line in zip(*merge_buckets(keys, lines, is_indexed > 0), strict=True):
        lines_by_bucket[bucket].add(line)
    return sorted(map(sorted, lines_by_bucket.values()))


def members(spark, lines, keys) -> list[tuple[int, int]]:
    sketches = line_sketches.sketches_of(lines).to_pylist()
    rows = [(n, len(line), keys[n], sketches[n], True) for n, line in enumerate(lines)]
    schema = (
        "line long, chars int, keys array<long>, sketch array<long>, is_indexed boolean"
    )
    return line_buckets.assign_line_buckets(
        create_local_table(spark, rows, schema), EditLimit(2, 5)
    ).collect()


def test_lines_sharing_hundreds_of_keys_merge_into_one_bucket():
    entries = [
        (key, line, 1) for key in range(300) for line in range(40) if (key + line) % 4
    ]
    assert get_merged_groups(entries) == [list(range(40))]


def test_buckets_sharing_only_one_line_are_not_merged():
    entries = [(key, line, 1) for key in range(1, 30) for line in (0, key)]
    assert get_merged_groups(entries) == [[0, line] for line in range(1, 30)]


def test_single_line_and_probe_only_keys_produce_no_buckets():
    assert get_merged_groups([(1, 5, 1), (1, 5, 0), (2, 6, 0), (2, 7, 0)]) == []


@pytest.mark.parametrize("line_count", [5, 60, 600])
def test_lines_sharing_an_indexed_key_share_a_bucket(line_count):
    rng = np.random.default_rng(0)
    entries = rng.integers([0, -line_count, 0], [200, line_count, 2], (600, 3)).tolist()
    expected = {
        (left, right)
        for (left_key, left, left_indexed), (
            right_key,
            right,
            right_indexed,
        ) in combinations(sorted(entries), 2)
        if left_key == right_key and left != right and (left_indexed or right_indexed)
    }
    assert expected <= {
        pair for lines in get_merged_groups(entries) for pair in combinations(lines, 2)
    }


@pytest.mark.parametrize("max_sifted_lines", [50, 4096])
def test_near_duplicates_produce_one_row_per_line_not_per_key(
    spark, monkeypatch, max_sifted_lines
):
    monkeypatch.setattr(line_sketches, "MAX_SIFTED_LINES", max_sifted_lines)
    monkeypatch.setattr(line_buckets, "KEYS_PER_SHARD", 1000)
    rng = random.Random(0)
    lines = [apply_random_edits(generate_text(1, 80), rng, 3) for _ in range(400)]
    shared_keys = [rng.getrandbits(64) - 2**63 for _ in range(16)]
    assignments = members(spark, lines, [rng.sample(shared_keys, 12) for _ in lines])
    assert sorted(line for _, line in assignments) == list(range(400))
    assert len({bucket for bucket, _ in assignments}) == 1


@pytest.mark.parametrize("lines_per_key", [10, 101])
def test_dissimilar_lines_are_pruned_in_the_bucketing_task(spark, lines_per_key):
    lines = make_lines_with_common_prefix(100)
    keys = [[n % 100 // lines_per_key] for n in range(101)]
    assert sorted(members(spark, [*lines, lines[7][20:]], keys)) == [(7, 7), (7, 100)]
