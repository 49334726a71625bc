"""BPE encoding and decoding of DataFrames, as map-only wrappers around the streaming transducer.

The vocabulary is broadcast; its size depends only on the vocabulary file, not on the corpus.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from daytally.llm.bpe_model import BpeModel
from daytally.llm.bpe_transducer import Decoder, Encoder
from daytally.llm.documents import text_or_empty
from daytally.llm.tasks import (
    BLOCK_BYTES,
    Columns,
    extend_schema,
    map_arrow_batches,
    iter_text_blocks,
)
from daytally.llm.words import lengths_to_offsets

_DECODE_CHUNK_SIZE = 2**16


def encode_documents(docs: DataFrame, model: BpeModel) -> DataFrame:
    """Tokenise the full text of each row and return its ``doc_id`` and ``token_ids``.

    The ids match the ``tokenizers`` library with no added tokens, truncation or padding. Null and
    empty texts produce no tokens.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encoder = Encoder(broadcast_model.value)
        for block in iter_text_blocks(batches, BLOCK_BYTES):
            packed = [
                b"".join(encoder.encode(text)) for text in block["text"].to_pylist()
            ]
            ids = np.frombuffer(b"".join(packed), np.int32)
            offsets = lengths_to_offsets(
                [len(buffer) // ids.itemsize for buffer in packed]
            )
            yield {
                "doc_id": block["doc_id"],
                "token_ids": pa.ListArray.from_arrays(offsets, ids),
            }

    texts = docs.select("doc_id", text_or_empty().alias("text"))
    return map_arrow_batches(
        texts, encode, extend_schema(texts, ["doc_id"], "token_ids array<int>")
    )


def decode_documents(
    encoded: DataFrame, model: BpeModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's ``token_ids`` into ``text``, passing through the ``keep`` columns.

    Special tokens are included in the output. Null or empty ids decode to an empty string, unknown
    ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    broadcast_model = encoded.sparkSession.sparkContext.broadcast(model)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        decoder = Decoder(broadcast_model.value)
        for batch in batches:
            texts = [_decode_ids(decoder, ids) for ids in batch["token_ids"]]
            yield {name: batch[name] for name in keep} | {"text": texts}

    projected = encoded.select(*dict.fromkeys([*keep, "token_ids"]))
    return map_arrow_batches(
        projected, decode, extend_schema(projected, keep, "text string")
    )


def _decode_ids(decoder: Decoder, ids: pa.ListScalar) -> str:
    starts = range(0, len(ids) if ids.is_valid else 0, _DECODE_CHUNK_SIZE)
    parts = [
        decoder.feed(ids.values[start : start + _DECODE_CHUNK_SIZE]) for start in starts
    ]
    return "".join(parts) + decoder.finish()
