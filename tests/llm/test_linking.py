"""Synthetic texts and edges are clustered with few comparisons and few passes."""

import random

import numpy as np
import pyarrow as pa
import pytest

from daytally.llm import line_dedup, linking
from daytally.llm.workspace import Workspace, create_local_table
from daytally.operators import components
from tests.llm.corpora import classes, apply_random_edits, generate_text


def collect_component_roots(spark, edges) -> dict[int, int]:
    with Workspace(spark) as workspace:
        edges_df = create_local_table(spark, edges, "node long, pivot long")
        return dict(linking.find_connected_components(edges_df, workspace).collect())


def test_near_duplicates_in_tile_are_linked_without_comparing_all_pairs():
    comparisons = []

    class SpyMatcher(line_dedup.EditMatcher):
        def matches_each(self, pairs):
            comparisons.extend(pairs)
            return super().matches_each(pairs)

        def matches_among(self, texts, left_indices, right_indices):
            comparisons.extend(left_indices)
            return super().matches_among(texts, left_indices, right_indices)

    rng = random.Random(0)
    all_true = np.ones(100, bool)
    texts = [apply_random_edits(generate_text(1, 80), rng, 3) for _ in all_true]
    flag_columns = {"is_main": ~all_true, "is_row": all_true, "is_column": all_true}
    tile = pa.table({"root": range(100), "text": texts} | flag_columns)
    edges = linking._link_tile(tile, SpyMatcher(2, 5))
    assert edges.sort_by("node").to_pydict() == {
        "node": list(range(1, 100)),
        "root": [0] * 99,
    }
    assert len(comparisons) <= 2 * len(texts)


def test_near_duplicates_with_outlier_pivot_do_not_trigger_bucket_split(
    spark, monkeypatch
):
    monkeypatch.setattr(linking, "TILE_TEXTS", 8)
    monkeypatch.setattr(
        line_dedup.EditMatcher, "split", lambda *_: pytest.fail("they were split")
    )
    rows = [(n, n, [], [1], f"{generate_text(1, 40)} {n}") for n in range(200)]
    rows.append((200, 200, [1], [], generate_text(2, 40)))
    schema = (
        "place long, digest long, indexed array<long>, probes array<long>, text string"
    )
    texts_df = create_local_table(spark, rows, schema)
    matcher = line_dedup.EditMatcher(2, 5)
    with Workspace(spark) as workspace:
        actual = linking.with_cluster_representative(
            texts_df.drop("text"), texts_df, matcher, workspace
        ).collect()
    assert dict(actual) == dict.fromkeys(range(200), 0) | {200: 200}


def test_chain_within_one_task_resolves_in_single_pass(spark, monkeypatch):
    monkeypatch.setattr(
        components, "_large_star", lambda *_: pytest.fail("a further pass ran")
    )
    nodes = random.Random(0).sample(range(5000), 5000)
    assert collect_component_roots(
        spark, zip(nodes[1:], nodes[:-1], strict=True)
    ) == dict.fromkeys(nodes, 0)


def test_components_match_reference_when_edges_span_multiple_tasks(spark, monkeypatch):
    monkeypatch.setattr(linking, "LINKS_PER_TASK", 10)
    rng = random.Random(0)
    edges = {tuple(rng.sample(range(60), 2)) for _ in range(35)}
    roots = classes(60, lambda *pair: pair in edges or pair[::-1] in edges)
    assert collect_component_roots(spark, edges) == {
        node: roots[node] for edge in edges for node in edge
    }
