"""Splitting oversized buckets of synthetic texts keeps all matching pairs and few false candidates."""

import random
from collections import defaultdict
from itertools import combinations

import pytest

from daytally.llm import crowds
from daytally.llm.line_dedup import EditMatcher
from daytally.llm.near_dedup import JaccardMatcher
from daytally.llm.workspace import Workspace, create_local_table
from tests.llm.corpora import apply_random_edits, generate_text


def get_candidate_pairs(spark, matcher, texts, roots=None) -> set[tuple[int, int]]:
    rows = zip(range(len(texts)), roots or range(len(texts)), texts, strict=True)
    buckets = defaultdict(set)
    with Workspace(spark) as workspace:
        bucket_df = create_local_table(spark, rows, "node long, root long, text string")
        for row in matcher.split(bucket_df, workspace).collect():
            buckets[row.bucket] |= {row.pivot, row.node}
    return {
        pair for nodes in buckets.values() for pair in combinations(sorted(nodes), 2)
    }


def find_matching_pairs(matcher, texts) -> set[tuple[int, int]]:
    prepared = [matcher.prepare(text) for text in texts]
    pairs = combinations(range(len(prepared)), 2)
    return {
        (left, right)
        for left, right in pairs
        if matcher.matches(prepared[left], prepared[right])
    }


@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_repeated_splits_preserve_matching_line_pairs(spark, monkeypatch, max_edits):
    monkeypatch.setattr(crowds, "MAX_UNLIKE_LINES", 4)
    rng = random.Random(max_edits)
    matcher = EditMatcher(max_edits)
    bases = ["order nº 4711", "xxxxxxxxxx", "x😀x😀x😀x😀x"]
    lines = sorted(
        {
            apply_random_edits(base, rng, edits % 5)
            for base in bases
            for edits in range(120)
        }
    )
    expected = find_matching_pairs(matcher, lines)
    assert len(expected) > len(lines)
    assert expected <= get_candidate_pairs(spark, matcher, lines)


def test_templated_lines_are_split_by_variable_content(spark):
    rng = random.Random(0)
    lines = [
        f"This page was generated for the session with the number {rng.randbytes(8).hex()} today"
        for _ in range(3000)
    ]
    candidates = get_candidate_pairs(spark, EditMatcher(2), [*lines, f"> {lines[7]}"])
    assert (7, 3000) in candidates
    assert len(candidates) < len(lines)


def test_long_templated_lines_are_split_without_losing_matches(spark):
    rng, matcher = random.Random(0), EditMatcher(2, 5)
    lines = [f"{generate_text(1, 8)} {rng.randbytes(40).hex()}" for _ in range(300)]
    bases = [lines[0][:59], lines[1][:61], lines[2]]
    lines += [
        apply_random_edits(base, rng, edits) for base in bases for edits in range(8)
    ]
    expected = find_matching_pairs(matcher, lines)
    candidates = get_candidate_pairs(spark, matcher, lines)
    assert find_matching_pairs(EditMatcher(2), lines) < expected <= candidates
    assert len(candidates) < 3 * len(lines)


def test_lines_in_same_cluster_are_not_compared_again(spark):
    lines = [f"This is the page with the number {number}" for number in range(10)]
    assert get_candidate_pairs(spark, EditMatcher(2), lines, roots=[0] * 10) == set()


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_split_preserves_matching_document_pairs(spark, percent):
    rng = random.Random(percent)
    words = generate_text(1, 60).split()
    texts = [
        " ".join(
            [
                *words[rng.randrange(8) : rng.randrange(9, 60)],
                generate_text(n % 40, n % 9),
            ]
        )
        for n in range(300)
    ]
    texts += [texts[0].replace("a", "A"), "one two", "One\ttwo"]
    matcher = JaccardMatcher(5, percent)
    expected = find_matching_pairs(matcher, texts)
    assert (
        {(0, 300), (301, 302)} <= expected <= get_candidate_pairs(spark, matcher, texts)
    )


def test_shared_boilerplate_adds_no_candidate_pairs(spark):
    def make_page(page_id: int, unique_word_count: int) -> str:
        return " ".join(
            [
                generate_text(1, 100),
                *(f"w{page_id}.{n}" for n in range(unique_word_count)),
            ]
        )

    # The first two pages have a Jaccard similarity of exactly 80%. All other pairs have 71% to 78%.
    texts = [
        make_page(0, 12),
        make_page(1, 12),
        *(make_page(n, 15 + n % 5) for n in range(2, 1000)),
    ]
    assert get_candidate_pairs(spark, JaccardMatcher(5, 80), texts) == {(0, 1)}


@pytest.mark.parametrize("matcher", [EditMatcher(2), JaccardMatcher(5, 80)])
def test_empty_input_produces_no_buckets(spark, matcher):
    assert get_candidate_pairs(spark, matcher, []) == set()
