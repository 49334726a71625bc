"""Compare the trie language model with a Counter-based implementation of the same formulas."""

from collections import Counter
from math import log10

import numpy as np
import pytest

from daytally.errors import DaytallyError
from daytally.llm.language_model import LanguageModel
from daytally.llm.token_blocks import TokenBlock
from daytally.llm.trigram_estimates import QUANTISATION_STEP, compute_smoothing_strength
from tests.llm.corpora import (
    make_edge_case_rows,
    to_multiset,
    documents,
    generate_text,
    split_on_whitespace,
)

END_TOKEN = b""


def trigrams(text):
    tokens = [END_TOKEN, END_TOKEN, *split_on_whitespace(text), END_TOKEN]
    return list(zip(tokens, tokens[1:], tokens[2:], strict=False))


class ReferenceTrigramModel:
    def __init__(self, texts):
        observed = [gram for text in texts for gram in trigrams(text)]
        self.grams = Counter(gram[start:] for gram in observed for start in range(3))
        self.contexts = Counter(
            gram[start:2] for gram in observed for start in range(3)
        )
        self.words = {gram[2] for gram in observed}

    def alone(self, w):
        return (self.grams[w,] + 1) / (self.contexts[()] + len(self.words) + 1)

    def probability(self, u, v, w):
        smoothing = compute_smoothing_strength(self.contexts[v,])
        bigram_prob = (self.grams[v, w] + smoothing * self.alone(w)) / (
            self.contexts[v,] + smoothing
        )
        return (self.grams[u, v, w] + smoothing * bigram_prob) / (
            self.contexts[u, v] + smoothing
        )


def by_id_and_length(rows):
    return sorted(rows, key=lambda row: (str(row[0]), row[1], round(row[3], 6)))


def test_smoothed_probabilities_sum_to_one_per_context():
    model = ReferenceTrigramModel([generate_text(seed, 50) for seed in range(20)])
    for u, v, _ in [
        *trigrams(generate_text(3, 10)),
        (b"new", b"kaka", 0),
        (b"kaka", b"new", 0),
    ]:
        total = sum(model.probability(u, v, w) for w in [*model.words, b"unknown"])
        assert total == pytest.approx(1)


@pytest.mark.parametrize("tokens_per_shard", [10**9, 2_000])
def test_scores_match_reference_within_quantisation_error(
    spark, path, tokens_per_shard
):
    # One bigram ends a third of the trigrams, so this hot key is split when there are many shards.
    skewed = [
        (100 + n, " of the ".join(generate_text(n, 300).split())) for n in range(10)
    ]
    training = (
        [(n, generate_text(n, 30)) for n in range(60)] + skewed + make_edge_case_rows()
    )
    held_out = [
        (200 + n, f"{generate_text(500 + n, n)} Novel of the {generate_text(n, 3)}")
        for n in range(30)
    ]
    LanguageModel.train(documents(spark, training), path("model"), tokens_per_shard)
    scores_df = LanguageModel.load(spark, path("model")).score(
        documents(spark, training + held_out)
    )

    reference = ReferenceTrigramModel([text for _, text in training])
    expected = [
        (
            doc_id,
            len(grams := trigrams(text)),
            sum(w in reference.words for _, _, w in grams),
            sum(log10(reference.alone(w)) for _, _, w in grams),
            sum(log10(reference.probability(*gram)) for gram in grams),
        )
        for doc_id, text in training + held_out
    ]
    for row, expected_row in zip(
        *map(by_id_and_length, (scores_df.collect(), expected)), strict=True
    ):
        assert row[:3] == expected_row[:3]
        assert row.unigram_score == pytest.approx(expected_row[3])
        assert row.score == pytest.approx(
            expected_row[4], abs=row.n_tokens * QUANTISATION_STEP / 2
        )


def test_train_and_score_matches_training_on_subset_then_scoring_all(spark, path):
    docs_df = documents(
        spark, [(n, generate_text(n, 30)) for n in range(40)] + make_edge_case_rows()
    )
    is_training = docs_df.doc_id % 3 != 0
    _, actual_df = LanguageModel.train_and_score(docs_df, is_training, path("one"))
    expected_df = LanguageModel.train(docs_df.where(is_training), path("other")).score(
        docs_df
    )
    assert to_multiset(actual_df.collect()) == to_multiset(expected_df.collect())


def test_empty_model_has_no_vocabulary_and_is_not_overwritten(spark, path):
    model = LanguageModel.train(documents(spark, []), path("model"))
    assert model.score(documents(spark, [(1, "a b")])).collect() == [
        (1, 3, 0, 0.0, 0.0)
    ]
    with pytest.raises(DaytallyError, match="exists"):
        LanguageModel.train(documents(spark, []), path("model"))


def test_trigram_keys_round_trip_with_millions_of_distinct_words():
    vocab_size = 3_000_000
    block = TokenBlock(
        np.array([3]),
        [True],
        np.array([vocab_size - 1, vocab_size - 2, 7]),
        np.arange(vocab_size),
    )
    codes = [column.tolist() for column in block.trigram_codes(block.trigram_keys())]
    assert codes == [
        [vocab_size - 1, vocab_size - 2, 7],
        [7, vocab_size - 1, vocab_size - 2],
        [7, 7, vocab_size - 1],
    ]
