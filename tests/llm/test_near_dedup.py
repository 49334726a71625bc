"""Compare near-duplicate clusters with a brute-force pairwise Jaccard similarity reference."""

import random

from daytally.llm import linking
from daytally.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tests.llm.corpora import (
    make_edge_case_rows,
    to_multiset,
    classes,
    documents,
    generate_text,
    split_on_whitespace,
)


def changed(text: str, rng: random.Random, replacement_count: int) -> str:
    words = text.split()
    for pos in rng.sample(range(len(words)), replacement_count):
        words[pos] = f"w{rng.random()}"
    return " ".join(words)


def make_corpus() -> list[tuple]:
    rng = random.Random(0)
    tokens = [f"n{n}" for n in range(200)]
    near_threshold = [
        changed(generate_text(n % 4, 120), rng, n % 3 + 1) for n in range(120)
    ]
    chain = [" ".join(tokens[start : start + 50]) for start in range(0, 150, 4)]
    # The second text has exactly 80% of the first's shingles. The fourth has just under 80% of the third's.
    boundary_cases = [
        " ".join(f"{letter}{n}" for n in range(shingle_count + 4))
        for letter, shingle_count in [("a", 100), ("a", 80), ("b", 100), ("b", 79)]
    ]
    short_texts = ["One two", "one\tTWO ", "one two three", "", " ", "É", "é"]
    texts = (
        near_threshold
        + chain
        + boundary_cases
        + short_texts
        + [generate_text(7, 30)] * 40
    )
    rng.shuffle(texts)
    return [*enumerate(texts), (None, generate_text(7, 30)), *make_edge_case_rows()]


def reference_duplicate_groups(rows):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    tokenized = [split_on_whitespace(text) for _, text in rows]
    shingle_sets = [
        {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1)) if words}
        for words in tokenized
    ]

    def is_match(left, right):
        a, b = shingle_sets[left], shingle_sets[right]
        return bool(a) and 100 * len(a & b) >= 80 * len(a | b)

    for (doc_id, _), shingles, root in zip(
        rows, shingle_sets, classes(len(rows), is_match), strict=True
    ):
        yield doc_id, len(shingles), rows[root][0], doc_id == rows[root][0]


def test_clusters_match_brute_force_reference(spark, any_scale):
    actual_df = find_near_duplicates(documents(spark, make_corpus()))
    assert to_multiset(actual_df.collect()) == to_multiset(
        reference_duplicate_groups(make_corpus())
    )


def test_splitting_oversized_buckets_preserves_clusters(spark, crowded):
    pages = [
        (1000 + n, f"{generate_text(50, 100)} {generate_text(100 + n, 8 + n % 20)}")
        for n in range(100)
    ]
    actual_df = find_near_duplicates(documents(spark, make_corpus() + pages))
    assert to_multiset(actual_df.collect()) == to_multiset(
        reference_duplicate_groups(make_corpus() + pages)
    )


def test_oversized_bucket_is_tiled_unsplit_when_splitting_adds_tiles(
    spark, crowded, monkeypatch
):
    rng = random.Random(0)
    tile_counts = []
    original_tile_count = linking._Tiling.tile_count

    def spy_tile_count(tiling):
        tile_counts.append(original_tile_count(tiling))
        return tile_counts[-1]

    monkeypatch.setattr(linking._Tiling, "tile_count", spy_tile_count)
    below_threshold = [changed(generate_text(1, 1000), rng, 14) for _ in range(30)]
    rows = list(
        enumerate(
            below_threshold + [changed(text, rng, 2) for text in below_threshold[:6]]
        )
    )
    actual_df = find_near_duplicates(documents(spark, rows))
    assert to_multiset(actual_df.collect()) == to_multiset(
        reference_duplicate_groups(rows)
    )
    split_count, unsplit_count = tile_counts
    assert unsplit_count < split_count


def test_large_near_duplicate_cluster_needs_no_tiles(spark, monkeypatch):
    rng = random.Random(0)
    grid_counts = []
    original_grids = linking._grids

    def spy_grids(labelled_df):
        grid_counts.append(original_grids(labelled_df).count())
        return original_grids(labelled_df)

    monkeypatch.setattr(linking, "_grids", spy_grids)
    rows = [(n, changed(generate_text(1, 200), rng, 1)) for n in range(2000)]
    actual_df = find_near_duplicates(documents(spark, rows))
    assert actual_df.select("component_id").distinct().collect() == [(0,)]
    assert grid_counts == [0]


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text(1, 100)
    rows = [
        (5, text),
        (5, text),
        (6, f"{text} more"),
        (None, text),
        (7, None),
        (8, None),
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, rows))
    assert to_multiset(deduplicated_df.collect()) == to_multiset(
        documents(spark, [rows[0], *rows[-2:]]).collect()
    )
