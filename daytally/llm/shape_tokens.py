"""Word-shape tokenization for scoring the form of a text rather than its topic.

Words and punctuation runs that repeat in the training data get their own tokens. Out-of-vocabulary
words map to a shape: their character classes and approximate length. Rare names then have low
surprisal, while all-caps text, symbol noise and lists without function words remain improbable.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.llm.tasks import BLOCK_BYTES, Columns, map_arrow_batches, iter_text_blocks
from daytally.llm.words import WHITESPACE, WordSpans, lengths_to_offsets, combine_hashes

START, END, STUTTER, _FIRST_SHAPE = 1, 2, 3, 4

# N-gram models give repetition high probability. Once this many consecutive tokens equal the token
# two positions back, as in "buy buy buy" or "buy! buy! buy!", the rest of the run becomes STUTTER.
REPETITION_THRESHOLD = 6

_LOWER = 1
_UPPER = 2
_DIGIT = 4
_BEYOND_ASCII = 8
_SYMBOL = 16
_LENGTH_BIN_EDGES = (2, 4, 8, 12)
_FIRST_WORD_ID = _FIRST_SHAPE + _SYMBOL * (len(_LENGTH_BIN_EDGES) + 1)


def _classify_byte(byte: bytes) -> int:
    if byte in WHITESPACE:
        return 0
    if byte.isalnum():
        return _LOWER if byte.islower() else _UPPER if byte.isupper() else _DIGIT
    return _SYMBOL if byte.isascii() else _BEYOND_ASCII


_BYTE_FLAGS = bytes(_classify_byte(bytes([byte])) for byte in range(256))
_BYTE_CLASSES = bytes(flag if flag in (0, _SYMBOL) else _LOWER for flag in _BYTE_FLAGS)


def is_placeholder(tokens: np.ndarray) -> np.ndarray:
    """Return a mask of shape and ``STUTTER`` tokens, which do not identify the original word."""
    return (tokens >= STUTTER) & (tokens < _FIRST_WORD_ID)


@dataclass(frozen=True)
class ShapeTokenizer:
    """Tokenizer that falls back to shapes for words whose hashes are not in ``vocabulary``.

    ``other_words`` is the number of distinct out-of-vocabulary words seen in training.
    """

    vocabulary: pd.Index
    other_words: int

    @classmethod
    def fit(cls, texts: DataFrame, max_vocab_size: int | None = None) -> ShapeTokenizer:
        """Fit a vocabulary of words that repeat in ``text``, optionally only the most frequent."""

        def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for block in iter_text_blocks(batches, BLOCK_BYTES):
                hashes = (
                    WordSpans.split(block["text"], _BYTE_CLASSES)
                    .hashes()
                    .view(np.int64)
                )
                unique_hashes, counts = np.unique(hashes, return_counts=True)
                yield {"word": unique_hashes, "count": counts}

        word_counts = (
            map_arrow_batches(
                texts.select("text"), count_words, "word long, count long"
            )
            .groupBy("word")
            .agg(F.sum("count").alias("count"))
        )
        frequent_words = word_counts.where(F.col("count") > 1).orderBy(
            F.desc("count"), "word"
        )
        if max_vocab_size is not None:
            frequent_words = frequent_words.limit(max_vocab_size)
        vocabulary = pd.Index(frequent_words.toArrow()["word"].to_numpy())
        return cls(vocabulary, word_counts.count() - len(vocabulary))

    @property
    def token_count(self) -> int:
        """The number of possible next tokens."""
        return _FIRST_WORD_ID + len(self.vocabulary) - END

    def tokens(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flat tokens and per-text counts, with each text wrapped in ``START``/``END``."""
        words = WordSpans.split(texts, _BYTE_CLASSES)
        hashes = words.hashes().view(np.int64)
        text_indices = words.text_numbers
        vocab_ids = self.vocabulary.get_indexer(hashes)
        shapes = (
            np.digitize(words.lengths, _LENGTH_BIN_EDGES) * _SYMBOL
            + words.flags(_BYTE_FLAGS)
            - 1
        )
        word_tokens = np.where(
            vocab_ids >= 0, _FIRST_WORD_ID + vocab_ids, _FIRST_SHAPE + shapes
        )

        positions = np.arange(len(hashes))
        is_run_start = (hashes != np.roll(hashes, 2)) | (
            positions < words.bounds[text_indices] + 2
        )
        word_tokens[
            positions - np.maximum.accumulate(positions * is_run_start)
            >= REPETITION_THRESHOLD
        ] = STUTTER

        lengths = words.counts + 2
        tokens = np.full(lengths.sum(), END)
        tokens[lengths_to_offsets(lengths)[:-1]] = START
        tokens[positions + 2 * text_indices + 1] = word_tokens
        return tokens, lengths

    def grams(self, texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`tokens`, but each row holds the n-grams of every order ending at that token.

        Unigrams are token IDs and longer n-grams are 64-bit hashes. N-grams that would begin
        before the text are left-padded with ``START``.
        """
        tokens, lengths = self.tokens(texts)
        ngrams, lagged_tokens = [tokens], tokens
        for _ in range(1, order):
            lagged_tokens = np.where(tokens == START, START, np.roll(lagged_tokens, 1))
            ngrams.append(combine_hashes(ngrams[-1], lagged_tokens).view(np.int64))
        return np.column_stack(ngrams), lengths
