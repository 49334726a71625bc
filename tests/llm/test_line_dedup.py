"""Compare line deduplication with a brute-force pairwise edit distance reference."""

import random

import numpy as np
import pyarrow as pa
import pytest

from daytally.llm import line_buckets, line_sketches
from daytally.llm.edit_distance import (
    each_within_edits,
    is_within_edit_distance,
    is_within_edit_distance_batch,
)
from daytally.llm.line_dedup import deduplicate_lines, drop_duplicate_lines
from daytally.llm.segments import EditLimit, indexed_keys, probing_keys
from tests.llm.corpora import (
    make_edge_case_rows,
    to_multiset,
    classes,
    documents,
    apply_random_edits,
    generate_text,
)


def make_corpus() -> list[tuple]:
    rng = random.Random(0)
    bases = [
        generate_text(seed, 20)[:length]
        for seed, length in enumerate([8, 29, 31, 33, 50, 80])
    ]
    lines = [
        apply_random_edits(rng.choice(bases), rng, rng.randrange(2, 6))
        for _ in range(360)
    ]
    rows = [(n, "\n".join(lines[n::90])) for n in range(90)]
    # These lines share two of their three segments, but few are within two edits of each other.
    templated_lines = [
        f"Posted by the editors of the site, no {rng.randrange(10**5):05}" for _ in rows
    ]
    return rows + [
        (100 + n, f"{line}\n\nHome") for n, line in enumerate(templated_lines)
    ]


def reference_line_dedup(rows, max_edits, min_chars, percent=5):
    occurrences = [
        (doc_id, line_number, line)
        for doc_id, text in sorted(rows)
        for line_number, line in enumerate(text.split("\n"))
        if line.strip()
    ]

    def is_match(left, right):
        a, b = occurrences[left][2], occurrences[right][2]
        edit_limit = max(max_edits, max(len(a), len(b)) * percent // 100)
        return a == b or (
            min(len(a), len(b)) >= min_chars
            and is_within_edit_distance(a, b, edit_limit)
        )

    roots = classes(len(occurrences), is_match)
    duplicate_of = {
        occurrences[n][:2]: occurrences[root][:2]
        for n, root in enumerate(roots)
        if root != n
    }
    for doc_id, text in rows:
        lines = text.split("\n")
        retained = [
            line for n, line in enumerate(lines) if (doc_id, n) not in duplicate_of
        ]
        removed = [
            (n, *duplicate_of[doc_id, n])
            for n in range(len(lines))
            if (doc_id, n) in duplicate_of
        ]
        yield doc_id, "\n".join(retained), len(lines), len(removed), removed


def test_clusters_match_brute_force_reference(spark, any_scale):
    actual_df = deduplicate_lines(documents(spark, make_corpus()))
    assert to_multiset(actual_df.collect()) == to_multiset(
        reference_line_dedup(make_corpus(), 2, 30)
    )


def test_splitting_oversized_buckets_preserves_clusters(spark, crowded):
    actual_df = deduplicate_lines(documents(spark, make_corpus()))
    assert to_multiset(actual_df.collect()) == to_multiset(
        reference_line_dedup(make_corpus(), 2, 30)
    )


def test_small_shards_and_hot_key_spreading_preserve_clusters(spark, monkeypatch):
    monkeypatch.setattr(line_buckets, "KEYS_PER_SHARD", 500)
    monkeypatch.setattr(line_buckets, "MIN_SAMPLED_LINES", 4)
    monkeypatch.setattr(line_sketches, "MAX_SIFTED_LINES", 30)
    actual_df = deduplicate_lines(documents(spark, make_corpus()))
    assert to_multiset(actual_df.collect()) == to_multiset(
        reference_line_dedup(make_corpus(), 2, 30)
    )


@pytest.mark.parametrize(("max_edits", "min_chars"), [(0, 1), (3, 4)])
def test_custom_thresholds_match_reference(spark, max_edits, min_chars):
    actual_df = deduplicate_lines(
        documents(spark, make_corpus()[:40]), max_edits, min_chars
    )
    assert to_multiset(actual_df.collect()) == to_multiset(
        reference_line_dedup(make_corpus()[:40], max_edits, min_chars)
    )


def test_zero_edit_percent_uses_fixed_threshold(spark):
    actual_df = deduplicate_lines(documents(spark, make_corpus()), edit_percent=0)
    assert to_multiset(actual_df.collect()) == to_multiset(
        reference_line_dedup(make_corpus(), 2, 30, percent=0)
    )


def test_long_lines_match_with_changed_word_or_up_to_five_percent_edits(spark):
    # A synthetic paragraph and deliberately edited copies of it.
    line = generate_text(1, 300)[:1000]
    words = line.split(" ")
    word_replaced = " ".join([*words[:80], "otherwise", *words[81:]])
    at_limit = "".join("#" if n % 20 == 7 else c for n, c in enumerate(line))
    over_limit = "".join(
        "%" if n % 20 == 9 or n == 0 else c for n, c in enumerate(line)
    )
    rows = list(enumerate([line, word_replaced, at_limit, line[50:], over_limit]))
    actual = sorted(deduplicate_lines(documents(spark, rows)).collect())
    assert [row.text for row in actual] == [line, "", "", "", over_limit]


@pytest.mark.parametrize("limit", [EditLimit(2, 5), EditLimit(0, 7), EditLimit(9, 30)])
def test_probe_keys_overlap_indexed_keys_of_longer_match_at_any_length(limit):
    rng = random.Random(0)
    for length in [*range(30, 1300), 5000, 20_000]:
        # Build synthetic lines from distinct characters so that no segment matches by chance.
        line = "".join(map(chr, range(0x100, 0x100 + length)))
        edits = limit.of(length)
        width = limit.length_class(length).width
        edited_chars = list(line)
        edit_templates = rng.choice([[""], ["x"], ["x{}"], ["", "x", "x{}"]])
        for segment in rng.sample(range(edits + 1), edits):
            pos = segment * width + width // 2
            edited_chars[pos] = rng.choice(edit_templates).format(line[pos])
        shorter, longer = sorted(["".join(edited_chars), line], key=len)
        probes, _ = probing_keys(pa.array([shorter]), limit)
        assert set(probes) & set(indexed_keys(pa.array([longer]), limit)[0]), length


def test_batched_edit_distance_checks_match_scalar_checks():
    rng = random.Random(0)
    lines = [
        rng.choice([generate_text(n, 3 + n % 70), "x " * 15]).ljust(20)
        for n in range(4000)
    ]
    pairs = [(line, apply_random_edits(line, rng, rng.randrange(20))) for line in lines]
    pairs += [("", ""), ("", " "), (" a", "a "), ("  ab", "ab")] * 30
    limits = [rng.randrange(4 if len(left) < 20 else 16) for left, _ in pairs]
    expected = [
        is_within_edit_distance(*pair, limit)
        for pair, limit in zip(pairs, limits, strict=True)
    ]
    assert each_within_edits(pairs, limits).tolist() == expected
    assert each_within_edits([], []).tolist() == []


@pytest.mark.parametrize("limit", [0, 1, 2, 36, 37, 38, 55, 56, 57, 111, 112, 170])
@pytest.mark.parametrize("alphabet", ["ab", "abcdefgh é😀\0"])
def test_banded_edit_distance_is_exact_at_limit_for_any_band_width(limit, alphabet):
    # Remove a block from one end of a synthetic line and add one at the other to reach the band edges.
    rng = random.Random(limit)
    line = "".join(rng.choices(alphabet, k=40 + 4 * limit))
    trim_lengths = {0, 1, limit // 2, limit // 2 + 1, limit, limit + 1}
    texts = [line] + [apply_random_edits(line, rng, limit + n) for n in range(12)]
    for trim_length in trim_lengths:
        for padding in ("#" * (limit - trim_length + excess) for excess in (0, 1)):
            texts += [
                line[trim_length:] + padding,
                padding + line[: len(line) - trim_length],
            ]
    indices = np.arange(len(texts))
    expected = [is_within_edit_distance(line, text, limit) for text in texts]
    actual = is_within_edit_distance_batch(
        texts, np.zeros_like(indices), indices, np.full_like(indices, limit)
    )
    assert actual.tolist() == expected
    assert set(expected) == {False, True}


def test_drops_only_documents_emptied_by_dedup_and_preserves_columns(spark):
    rows = [
        (1, "a\nb\na"),
        (2, "b\n \na"),
        (3, "b\nc"),
        (None, "c\nd"),
        *make_edge_case_rows(),
    ]
    expected = [(1, "a\nb"), (3, "c"), (None, "d"), *make_edge_case_rows()]
    deduplicated_df = drop_duplicate_lines(documents(spark, rows))
    assert deduplicated_df.dtypes == documents(spark, []).dtypes
    assert to_multiset(deduplicated_df.drop("n_chars").collect()) == to_multiset(
        documents(spark, expected).drop("n_chars").collect()
    )
