"""Smoothing for the trigram model, and its partitioning into independent shards.

For a word ``w`` after ``u v``, with counts ``c``, ``N`` tokens and vocabulary size ``V``::

    P(w)       = (c(w) + 1) / (N + V + 1)
    P(w | v)   = (c(v w)   + s(v) P(w))     / (c(v)   + s(v))
    P(w | u v) = (c(u v w) + s(v) P(w | v)) / (c(u v) + s(v))

This is hierarchical Dirichlet smoothing (MacKay and Peto, 1995). Its strength ``s(v)`` grows as a
power of ``c(v)``, like the number of distinct words that follow ``v``.

The trie stores n-grams in reverse order: ``w``, ``v``, ``u``. Its values are log probabilities with
backoff weights folded in (Heafield, Koehn and Lavie, 2012): a token's value includes the weights of
the contexts that end with it, and the next token's value cancels those that do not apply. Scoring a
token then takes one lookup, and a node's value depends only on counts in its last bigram's shard.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from daytally.llm.ngram_trie import Level, Trie
from daytally.llm.words import combine_hashes

SMOOTHING_SCALE = 4.0
SMOOTHING_POWER = 0.8

# Log10 probabilities are rounded to multiples of this, which changes a probability by at most 2%.
QUANTISATION_STEP = 1 / 64

# A bigram's trigrams are salted across shards if it could cover over 1 / BIGRAM_SPLITS of tokens.
BIGRAM_SPLITS = 1024

# No training token has this id. In the ``u`` position it marks a bigram's total count.
UNKNOWN_WORD_ID = 0


@dataclass(frozen=True)
class WordCounts:
    """Unigram counts by word id, plus the model's number of ``documents`` and ``shards``.

    Ids start at 1 in descending order of count, so counts are run-length encoded as each distinct
    count and the last id that has it. ``N`` tokens have fewer than ``sqrt(2 N)`` distinct counts.
    """

    counts: np.ndarray
    last_ids: np.ndarray
    documents: int
    shards: int

    @property
    def tokens(self) -> int:
        return int(self.counts @ np.diff(self.last_ids, prepend=0))

    @property
    def words(self) -> int:
        return int(self.last_ids.max(initial=0))

    def of(self, ids: np.ndarray) -> np.ndarray:
        return np.append(0, self.counts)[
            np.searchsorted(np.append(UNKNOWN_WORD_ID, self.last_ids), ids)
        ]

    def probability(self, counts: np.ndarray) -> np.ndarray:
        return (counts + 1) / (self.tokens + self.words + 1)

    def salts(self, counts: np.ndarray) -> np.ndarray:
        """Return the number of salt buckets for each bigram, given the count of its rarer word."""
        return 1 + counts * min(BIGRAM_SPLITS, 8 * (self.shards - 1)) // (
            self.tokens + 1
        )

    def shard(self, w: np.ndarray, v: np.ndarray, salt: np.ndarray) -> np.ndarray:
        return (
            combine_hashes(combine_hashes(w, v), salt) % np.uint64(self.shards)
        ).view(np.int64)


def compute_smoothing_strength(counts: np.ndarray) -> np.ndarray:
    return SMOOTHING_SCALE * np.maximum(counts, 1) ** SMOOTHING_POWER


def backoff(context_counts: np.ndarray, last_word_counts: np.ndarray) -> np.ndarray:
    """Return the backoff weight: the probability mass reserved for the next shorter context."""
    return 1 / (1 + context_counts / compute_smoothing_strength(last_word_counts))


def quantise(probabilities: np.ndarray) -> np.ndarray:
    return np.rint(np.log10(probabilities) / QUANTISATION_STEP).astype(np.int64)


def compute_backoff_probabilities(
    ids: np.ndarray, word_counts: WordCounts, end_id: int
) -> np.ndarray:
    """Return unigram probabilities, with backoff folded in, for words unseen in their context."""
    counts = word_counts.of(ids)
    return word_counts.probability(counts) * np.where(
        ids == end_id, 1, backoff(counts, counts)
    )


def build_shard(
    w: np.ndarray,
    v: np.ndarray,
    u: np.ndarray,
    counts: np.ndarray,
    word_counts: WordCounts,
    end_id: int,
) -> Trie:
    """Build one shard's trie from partial counts of its trigrams and its salted bigrams."""
    base = word_counts.words + 1
    words, word_indices = np.unique(w, return_inverse=True)
    bigrams, bigram_indices = np.unique(word_indices * base + v, return_inverse=True)
    bigram_parents, bigram_v = np.divmod(bigrams, base)
    is_trigram = u != UNKNOWN_WORD_ID
    trigrams, trigram_indices = np.unique(
        (bigram_indices * base + u)[is_trigram], return_inverse=True
    )
    trigram_parents, trigram_u = np.divmod(trigrams, base)
    trigram_counts = np.bincount(trigram_indices, counts[is_trigram])
    local_counts, global_counts = (
        np.bincount(bigram_indices, counts * mask) for mask in (is_trigram, ~is_trigram)
    )
    bigram_counts = np.maximum(local_counts, global_counts)

    w_counts = word_counts.of(words)[bigram_parents]
    v_counts = word_counts.of(bigram_v)
    next_backoff = backoff(w_counts, w_counts) * backoff(bigram_counts, w_counts)
    next_backoff[words[bigram_parents] == end_id] = 1
    v_strength = compute_smoothing_strength(v_counts)
    backoff_factor = next_backoff / backoff(v_counts, v_counts)
    bigram_probs = (bigram_counts + v_strength * word_counts.probability(w_counts)) / (
        v_counts + v_strength
    )
    # P(w | u v) divided by the backoff weight of u v, so c(u v) cancels out.
    scaled_trigram_probs = (
        trigram_counts / v_strength[trigram_parents] + bigram_probs[trigram_parents]
    )
    unigram_nodes = (
        np.zeros_like(words),
        words,
        quantise(compute_backoff_probabilities(words, word_counts, end_id)),
    )
    trigram_values = quantise(scaled_trigram_probs * backoff_factor[trigram_parents])
    return Trie(
        [
            Level.build(1, *unigram_nodes),
            Level.build(
                len(words),
                bigram_parents,
                bigram_v,
                quantise(bigram_probs * backoff_factor),
            ),
            Level.build(len(bigrams), trigram_parents, trigram_u, trigram_values),
        ]
    )
