"""Dense features for toxicity classification, computed from the text alone."""

import string

import numpy as np
import pandas as pd
import pyarrow as pa

from daytally.llm.toxicity_lexicons import (
    FIXED_LEXICONS,
    SECOND_PERSON_PRONOUNS,
    LearnedLexicon,
    tokenize_deobfuscated,
)
from daytally.llm.words import WordSpans, flatten_to_bytes, hash_strings

# Even in a large vocabulary, few terms reach this weight by chance.
_STRONG_WEIGHT = 0.7

# With this exponent, one high-weight word contributes more than dozens of low-weight words.
_DENSITY_POWER = 8

_WORD_LISTS = {**FIXED_LEXICONS, "second_person": SECOND_PERSON_PRONOUNS}
_WORD_TO_LIST_INDEX = {
    word: index
    for index, word_list in enumerate(_WORD_LISTS.values())
    for word in word_list.split()
}


def extract_dense_features(
    texts: pa.Array, lexicon: LearnedLexicon, folds: np.ndarray
) -> dict[str, np.ndarray]:
    """Return one array per feature, with a value per text. All features of an empty text are 0."""
    words, substitution_counts = tokenize_deobfuscated(texts)
    word_counts = np.maximum(words.counts, 1)
    match_indices = pd.Index(hash_strings(_WORD_TO_LIST_INDEX)).get_indexer(
        words.hashes()
    )
    list_indices = np.array([*_WORD_TO_LIST_INDEX.values(), -1])[match_indices]
    is_in_list = {name: list_indices == index for index, name in enumerate(_WORD_LISTS)}
    weights = lexicon.weigh(words, folds)
    is_abusive = (weights >= _STRONG_WEIGHT) | (
        (match_indices >= 0) & ~is_in_list["second_person"]
    )
    max_weights = np.zeros(len(texts))
    np.maximum.at(max_weights, words.text_numbers, weights)

    data, offsets = flatten_to_bytes(texts)
    byte_counts = np.maximum(np.diff(offsets), 1)
    uppercase_counts = _count_bytes(data, offsets, string.ascii_uppercase)
    return {
        **{
            f"{name}_density": words.sum_by_text(is_in_list[name]) / word_counts
            for name in _WORD_LISTS
        },
        "learned_density": words.sum_by_text(weights**_DENSITY_POWER) / word_counts,
        "learned_peak": max_weights,
        "abusive_words": words.sum_by_text(is_abusive),
        "second_person_proximity": _compute_pronoun_proximity(
            words, is_abusive, is_in_list["second_person"]
        ),
        "capital_rate": uppercase_counts / byte_counts,
        "punctuation_rate": _count_bytes(data, offsets, string.punctuation)
        / byte_counts,
        "exclamation_rate": _count_bytes(data, offsets, "!?") / word_counts,
        "obfuscation_rate": substitution_counts / word_counts,
        "log_words": np.log(word_counts),
    }


def _count_bytes(data: bytes, offsets: np.ndarray, characters: str) -> np.ndarray:
    match_table = bytes(chr(byte) in characters for byte in range(256))
    positions = np.flatnonzero(np.frombuffer(data.translate(match_table), bool))
    return np.diff(np.searchsorted(positions, offsets))


def _compute_pronoun_proximity(
    words: WordSpans, is_abusive: np.ndarray, is_pronoun: np.ndarray
) -> np.ndarray:
    """Return each text's inverse minimum distance, in words, between an abusive word and a pronoun.

    Texts without such a pair get 0.
    """
    positions = np.flatnonzero(is_abusive | is_pronoun)
    left, right = positions[:-1], positions[1:]
    text_indices = words.text_numbers
    is_pair = (is_pronoun[left] != is_pronoun[right]) & (
        text_indices[left] == text_indices[right]
    )
    proximity = np.zeros(len(words.counts))
    np.maximum.at(proximity, text_indices[right], is_pair / (right - left))
    return proximity
