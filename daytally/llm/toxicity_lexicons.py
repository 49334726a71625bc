"""Lexicons for the toxicity features: fixed word lists and a lexicon learned from labels."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.llm.tasks import BLOCK_BYTES, Columns, map_arrow_batches, iter_text_blocks
from daytally.llm.words import WordSpans, combine_hashes, flatten_to_bytes, hash_spans

# Common abusive terms in English, by category.
FIXED_LEXICONS = {
    "insult": "clown coward creep cretin disgusting dumb fool freak idiot idiots imbecile jerk "
    "loser losers moron morons pathetic scum stupid trash ugly useless worthless",
    "profanity": "ass asshole bastard bitch bullshit crap damn dick fuck fucking piss shit slut",
    "threat": "burn choke destroy hang hate hurt kill murder punch shoot stab strangle",
}

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = "you your yours yourself u ur du dich dir dein deine euch tu toi vous votre tú usted vosotros"

# Maps leetspeak digits and symbols to the letters they represent.
_LEETSPEAK_TABLE = bytes.maketrans(b"013457@$!*", b"oieastasiu")

# Prefix lengths used as stems, so that inflected forms of a word share their counts.
STEM_BYTES = (4, 6)

NUM_FOLDS = 5
MAX_LEARNED_TERMS = 50_000

# Pseudo-count that smooths each term towards the overall toxic rate, down-weighting rare terms.
_SMOOTHING_COUNT = 4

_IS_WORD_BYTE = bytes(bytes([byte]).isalnum() or byte > 127 for byte in range(256))
_IS_LETTER = bytes(bytes([byte]).isalpha() for byte in range(256))


def tokenize_deobfuscated(texts: pa.Array) -> tuple[WordSpans, np.ndarray]:
    """Return lowercase words with leetspeak decoded, and the number of substitutions per text.

    A character is substituted only if a letter follows it, as in "1d10t" but not "wow!" or "mp3".
    """
    data, offsets = flatten_to_bytes(texts)
    lowercased = np.frombuffer(data.lower(), np.uint8)
    translated = np.frombuffer(data.lower().translate(_LEETSPEAK_TABLE), np.uint8)
    is_letter = np.frombuffer(data.translate(_IS_LETTER) + bytes(1), bool).copy()
    candidates = np.flatnonzero(lowercased != translated)
    deobfuscated = lowercased.copy()
    for _ in range(2):
        is_letter[offsets] = False
        positions = candidates[is_letter[candidates + 1]]
        deobfuscated[positions], is_letter[positions] = translated[positions], True
    words = WordSpans.split_bytes(deobfuscated.tobytes(), offsets, _IS_WORD_BYTE)
    return words, np.diff(np.searchsorted(positions, offsets))


def _iter_term_hashes(words: WordSpans) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word indices and term hashes, first for whole words and then for each stem length."""
    yield np.arange(len(words.starts)), words.hashes().view(np.int64)
    for length in STEM_BYTES:
        word_indices = np.flatnonzero(words.lengths > length)
        stem_hashes = hash_spans(
            words.data, words.starts[word_indices], np.full(len(word_indices), length)
        )
        yield word_indices, ~stem_hashes.view(np.int64)


@dataclass(frozen=True)
class LearnedLexicon:
    """Words and stems that occur mostly in toxic examples, weighted by their smoothed toxic rate.

    Column ``f`` of ``weights`` is fitted without the examples of fold ``f`` to prevent label
    leakage. The last column is the mean across folds and is used for unseen texts. The last row is
    all zeros and is used for unknown terms.
    """

    terms: pd.Index
    weights: np.ndarray

    @classmethod
    def fit(cls, examples: DataFrame, toxic_rate: float) -> LearnedLexicon:
        """Fit on rows of ``text``, ``label`` and ``fold``, counting each word once per text."""

        def extract_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for block in iter_text_blocks(batches, BLOCK_BYTES):
                words, _ = tokenize_deobfuscated(block["text"])
                is_first_occurrence = ~pd.Index(
                    combine_hashes(words.text_numbers, words.hashes())
                ).duplicated()
                for word_indices, terms in _iter_term_hashes(words):
                    is_counted = is_first_occurrence[word_indices]
                    source_rows = block.drop_columns("text").take(
                        words.text_numbers[word_indices[is_counted]]
                    )
                    yield {
                        "term": terms[is_counted],
                        "label": source_rows["label"],
                        "fold": source_rows["fold"],
                    }

        def out_of_fold_weight(fold: int) -> Column:
            toxic_count, clean_count = (
                F.count_if((F.col("label") == label) & (F.col("fold") != fold))
                for label in (1, 0)
            )
            smoothed_rate = (toxic_count + _SMOOTHING_COUNT * toxic_rate) / (
                toxic_count + clean_count + _SMOOTHING_COUNT
            )
            return F.when(
                (toxic_count > 1) & (toxic_count > clean_count), smoothed_rate
            ).otherwise(0.0)

        top_terms = (
            map_arrow_batches(examples, extract_terms, "term long, label int, fold int")
            .groupBy("term")
            .agg(
                F.array([out_of_fold_weight(fold) for fold in range(NUM_FOLDS)]).alias(
                    "weights"
                )
            )
            .where(F.array_max("weights") > 0)
            .orderBy(F.array_max("weights").desc(), "term")
            .limit(MAX_LEARNED_TERMS)
            .toArrow()
        )
        fold_weights = np.array([*top_terms["weights"].to_pylist(), [0.0] * NUM_FOLDS])
        weights = np.column_stack([fold_weights, fold_weights.mean(axis=1)])
        return cls(pd.Index(top_terms["term"].to_numpy()), weights)

    def weigh(self, words: WordSpans, folds: np.ndarray) -> np.ndarray:
        """Return each word's maximum term weight; ``folds`` selects the weight column per text."""
        weights = np.zeros(len(words.starts))
        columns = folds[words.text_numbers]
        for word_indices, terms in _iter_term_hashes(words):
            term_weights = self.weights[
                self.terms.get_indexer(terms), columns[word_indices]
            ]
            weights[word_indices] = np.maximum(weights[word_indices], term_weights)
        return weights
