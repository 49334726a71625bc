"""Encode a corpus as blocks of word IDs when the vocabulary is too large to broadcast.

Each block of documents is dictionary-encoded as its distinct words plus one code per token. Only
the distinct words are joined with the vocabulary, so a frequent word contributes one row per block
and never becomes a hot key.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.llm.packing import pack, unpack
from daytally.llm.tasks import Columns, map_arrow_batches, iter_text_blocks
from daytally.llm.words import WordSpans, lengths_to_offsets, hash_strings
from daytally.llm.workspace import Workspace

BLOCK_BYTES = 6 * 2**20

# Hash of the end-of-text token. Words are never empty, so no word has this hash.
END_TOKEN_HASH = int(hash_strings([""]).view(np.int64)[0])


def build_hashed_blocks(texts: DataFrame) -> DataFrame:
    """Build blocks of distinct hashed ``words``, with ``counts`` over rows flagged by ``trains``.

    ``block`` IDs are stable only after the result is materialized.
    """

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in iter_text_blocks(batches, BLOCK_BYTES):
            words = WordSpans.split(block["text"])
            tokens = np.insert(
                words.lowercase_hashes().view(np.int64),
                words.bounds[1:],
                END_TOKEN_HASH,
            )
            codes, hashes = pd.factorize(tokens)
            lengths = words.counts + 1
            is_training = block["trains"].to_numpy(zero_copy_only=False)
            counts = np.bincount(
                codes[np.repeat(is_training, lengths)], minlength=len(hashes)
            )
            yield {
                "doc_ids": _to_single_list_array(block["doc_id"]),
                "lengths": [pack(lengths, is_training)],
                "codes": [pack(codes)],
                "words": _to_single_list_array(hashes),
                "counts": _to_single_list_array(counts),
            }

    id_type = texts.schema["doc_id"].dataType.simpleString()
    columns_ddl = "lengths binary, codes binary, words array<long>, counts array<long>"
    blocks = map_arrow_batches(
        texts, encode_blocks, f"doc_ids array<{id_type}>, {columns_ddl}"
    )
    return blocks.withColumn("block", F.monotonically_increasing_id())


def count_hashed_words(hashed_blocks: DataFrame) -> DataFrame:
    """Return the total ``count`` of each ``word`` across hashed blocks."""
    word_counts = hashed_blocks.select(F.inline(F.arrays_zip("words", "counts"))).where(
        F.col("counts") > 0
    )
    return word_counts.groupBy(F.col("words").alias("word")).agg(
        F.sum("counts").alias("count")
    )


def with_word_ids(
    hashed_blocks: DataFrame, vocabulary: DataFrame, work: Workspace
) -> DataFrame:
    """Convert materialized hashed blocks to :class:`TokenBlock` rows. Unknown words get ID 0."""
    keep_cols = ("block", "doc_ids", "lengths")

    def remap_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row_index in range(len(batch)):
                block = batch[row_index : row_index + 1]
                [codes], matches = (
                    unpack(block["codes"][0].as_py()),
                    block["found"].flatten(),
                )
                ids = np.zeros(codes.max() + 1, np.int64)
                matched_ids, matched_codes = np.divmod(matches.to_numpy(), len(ids))
                ids[matched_codes] = matched_ids
                ids, new_codes = np.unique(ids, return_inverse=True)
                yield {name: block[name] for name in keep_cols} | {
                    "codes": [pack(new_codes[codes])],
                    "ids": [pack(np.diff(ids, prepend=0))],
                }

    vocab_matches = work.store(
        hashed_blocks.withColumn("size", F.size("words"))
        .select("block", "size", F.posexplode("words").alias("code", "word"))
        .join(vocabulary, "word")
        .repartition("block")
        .groupBy("block")
        .agg(F.collect_list(F.col("id") * F.col("size") + F.col("code")).alias("found"))
    )
    blocks = hashed_blocks.select(*keep_cols, "codes")
    schema = blocks.withColumn("ids", F.col("codes")).schema
    return map_arrow_batches(
        blocks.join(vocab_matches, "block", "left"), remap_codes, schema
    )


@dataclass(frozen=True)
class TokenBlock:
    """Dictionary-encoded documents in which token ``i`` has word ID ``ids[codes[i]]``.

    ``lengths`` holds each document's token count, and ``trains`` flags the training documents.
    """

    lengths: np.ndarray
    trains: np.ndarray
    codes: np.ndarray
    ids: np.ndarray

    @classmethod
    def of(cls, row: dict[str, Any]) -> TokenBlock:
        (lengths, is_training), [codes], [id_deltas] = map(
            unpack, (row["lengths"], row["codes"], row["ids"])
        )
        return cls(lengths, is_training.astype(bool), codes, np.cumsum(id_deltas))

    def trigram_keys(self) -> np.ndarray:
        """Return an integer key per token that sorts by its code, then by the two preceding codes.

        Each text is treated as if preceded by two end tokens.
        """
        vocab_size = len(self.ids)
        # Keys exceed 64 bits only when a single text has millions of distinct words.
        w = self.codes.astype(np.int64 if vocab_size**3 < 2**63 else object)
        v, u = np.roll(w, 1), np.roll(w, 2)
        u[lengths_to_offsets(self.lengths)[:-1]] = w[-1]
        return (w * vocab_size + v) * vocab_size + u

    def trigram_codes(self, keys: np.ndarray) -> list[np.ndarray]:
        """Decode trigram keys into the codes at positions ``i``, ``i - 1`` and ``i - 2``."""
        vocab_size = len(self.ids)
        return [
            (keys // vocab_size**power % vocab_size).astype(np.int64)
            for power in (2, 1, 0)
        ]

    def sum_by_document(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, lengths_to_offsets(self.lengths)[:-1])


def _to_single_list_array(values: pa.Array | np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)
