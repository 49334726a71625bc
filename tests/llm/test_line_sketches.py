"""Check on synthetic and edited lines that sketches prune dissimilar lines without false negatives."""

import random

import numpy as np
import pytest

from daytally.llm import line_sketches
from daytally.llm.line_dedup import EditMatcher
from daytally.llm.line_sketches import may_have_match, sketches_of
from daytally.llm.segments import EditLimit


def get_candidate_mask(lines, limit) -> list[bool]:
    edit_limits = np.array([limit.of(len(line)) for line in lines])
    return may_have_match(
        np.zeros(len(lines)), sketches_of(lines), edit_limits
    ).tolist()


def make_lines_with_common_prefix(count: int) -> list[str]:
    rng = random.Random(0)
    syllables = "th he in er an re on at en nd ti es or te of ed".split()
    suffixes = ("".join(rng.choices([*syllables, " "], k=300)) for _ in range(count))
    return [
        f"All of these lines begin with the same sentence. {suffix}"
        for suffix in suffixes
    ]


@pytest.mark.parametrize("limit", [EditLimit(2, 5), EditLimit(1, 0), EditLimit(9, 30)])
def test_lines_at_edit_limit_remain_candidates_at_any_length(limit):
    rng = random.Random(0)
    matcher = EditMatcher(limit.edits, limit.percent)
    for length in [*range(12, 1100), 4100, 70_000]:
        line = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz é😀", k=length))
        edited_chars, edit_templates = list(line), rng.choice(
            [[""], ["#"], ["#{}"], ["", "#", "#{}"]]
        )
        for pos in rng.sample(range(length), limit.of(length)):
            edited_chars[pos] = rng.choice(edit_templates).format(line[pos])
        assert get_candidate_mask([line, "".join(edited_chars)], limit) == [
            True,
            True,
        ], length
        assert matcher.plausible([line], ["".join(edited_chars)]).all(), length


def test_lines_sharing_only_a_prefix_are_pruned_from_bucket():
    lines = make_lines_with_common_prefix(100)
    candidate_mask = get_candidate_mask([*lines, lines[7][20:]], EditLimit(2, 5))
    assert np.flatnonzero(candidate_mask).tolist() == [7, 100]


def test_lines_sharing_only_a_prefix_are_not_compared_in_tile():
    lines = make_lines_with_common_prefix(100)
    assert not EditMatcher(2, 5).plausible(lines[:50], lines[50:]).any()


def test_oversized_bucket_skips_sketch_pruning(monkeypatch):
    monkeypatch.setattr(line_sketches, "MAX_SIFTED_LINES", 9)
    assert all(get_candidate_mask(make_lines_with_common_prefix(10), EditLimit(2, 5)))


def test_lines_repeating_different_words_are_not_compared_in_tile():
    left = "the " * 200 + "cat " * 200
    right = "the " * 200 + "dog " * 200
    assert not EditMatcher(2, 5).plausible([left], [right]).any()
