"""Test the executor-side array helpers against pure Python reference implementations."""

import io
from bisect import bisect_left

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from daytally.llm.edit_distance import is_within_edit_distance
from daytally.llm.elias_fano import EliasFano
from daytally.llm.ngram_trie import Level, Trie
from daytally.llm.packing import pack, unpack
from daytally.llm.similarity_sketch import Banding, sketch
from daytally.llm.tasks import iter_text_blocks
from daytally.llm.words import WordSpans, hash_strings, mix64
from tests.llm.corpora import edit_distance, split_on_whitespace

thorough_settings = settings(max_examples=300, deadline=None)
numbers = st.integers(0, 40) | st.integers(0, 2**20) | st.integers(0, 2**50)


@thorough_settings
@given(st.lists(st.text("aAbé \n\x00", max_size=30), max_size=6))
def test_word_hashes_match_iff_words_match(texts):
    words = WordSpans.split(pa.array(["sliced off", *texts], pa.string())[1:])
    expected = [word.decode() for text in texts for word in split_on_whitespace(text)]
    assert words.counts.tolist() == [len(split_on_whitespace(text)) for text in texts]
    assert words.lowercase_hashes().tolist() == hash_strings(expected).tolist()
    assert len(set(words.lowercase_hashes())) == len(set(expected))


@given(st.lists(st.lists(st.text(max_size=80), max_size=8), max_size=5))
def test_blocks_preserve_texts_and_exceed_size_limit_by_at_most_one_text(batches):
    record_batches = [
        pa.record_batch({"text": pa.array(texts, pa.string())}) for texts in batches
    ]
    blocks = [
        block["text"].to_pylist() for block in iter_text_blocks(record_batches, 100)
    ]
    assert sum(blocks, []) == sum(batches, [])
    assert all(block and len("".join(block[:-1]).encode()) < 100 for block in blocks)


@thorough_settings
@given(st.lists(st.tuples(numbers, numbers), min_size=1))
def test_pack_unpack_round_trip(rows):
    columns = np.array(rows).T
    assert np.array_equal(unpack(pack(*columns)), columns)


@thorough_settings
@given(st.lists(numbers, max_size=200), st.lists(numbers, max_size=20))
def test_elias_fano_returns_values_and_successors(values, extra_targets):
    values.sort()
    sequence = EliasFano.build(np.array(values, np.int64))
    assert sequence[np.arange(len(sequence))].tolist() == values
    targets = [*extra_targets, *values, *(value + 1 for value in values)]
    indices, is_equal = sequence.successor(np.array(targets, np.int64))
    assert indices.tolist() == [bisect_left(values, target) for target in targets]
    assert is_equal.tolist() == [target in values for target in targets]


def test_elias_fano_bits_per_value_stay_near_log2_of_mean_gap():
    values = np.cumsum(np.random.default_rng(0).integers(0, 2048, 100_000))
    stored_bits = 8 * sum(array.nbytes for array in EliasFano.build(values).arrays())
    assert stored_bits / len(values) < 10 + 4


@thorough_settings
@given(st.sets(st.tuples(*[st.integers(0, 4)] * 3), min_size=1, max_size=40))
def test_serialized_trie_finds_longest_prefix_match(paths):
    levels, parents, values = [], [()], {}
    for depth in (1, 2, 3):
        nodes = sorted({path[:depth] for path in paths})
        values |= {node: len(values) + index - 50 for index, node in enumerate(nodes)}
        columns = np.array([(parents.index(n[:-1]), n[-1], values[n]) for n in nodes]).T
        levels.append(Level.build(len(parents), *columns))
        parents = nodes
    Trie(levels).write(buffer := io.BytesIO())
    queries = list(np.ndindex(6, 6, 6))
    actual = Trie.view(pa.py_buffer(buffer.getvalue())).longest_match(
        np.array(queries).T, 999
    )
    assert actual.tolist() == [
        next((values[path[:n]] for n in (3, 2, 1) if path[:n] in values), 999)
        for path in queries
    ]


@settings(max_examples=2000, deadline=None)
@given(st.text("ab😀", max_size=12), st.text("ab😀", max_size=12), st.integers(0, 5))
def test_banded_edit_distance_matches_reference(left, right, max_distance):
    assert is_within_edit_distance(left, right, max_distance) == (
        edit_distance(left, right) <= max_distance
    )


def test_single_element_sketch_has_no_empty_bins():
    sketches = sketch(np.arange(50), mix64(np.arange(50, dtype=np.uint64)), 50, 145)
    assert (sketches != np.iinfo(np.uint64).max).all()


def test_sketches_estimate_similarity_at_least_as_well_as_independent_minhashes():
    banding = Banding.for_threshold(0.8, 1e-5)
    num_pairs = 400
    sketch_size = banding.bands * banding.width
    for union_size in (10, 100, 2000):
        elements = mix64(np.arange(num_pairs * union_size, dtype=np.uint64)).reshape(
            num_pairs, union_size
        )
        set_ids = np.repeat(np.arange(num_pairs), union_size * 9 // 10)
        left = sketch(
            set_ids, elements[:, : union_size * 9 // 10].ravel(), num_pairs, sketch_size
        )
        right = sketch(
            set_ids, elements[:, union_size // 10 :].ravel(), num_pairs, sketch_size
        )
        estimates = (left == right).mean(axis=1)
        assert abs(estimates.mean() - 0.8) < 0.01
        assert estimates.var() < 1.15 * 0.8 * 0.2 / sketch_size
        assert (banding.keys(left) == banding.keys(right)).any(axis=1).all()
