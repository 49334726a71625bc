"""Test the streaming BPE encoder and decoder against Hugging Face ``tokenizers``."""

import os
import random
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from daytally.llm import bpe_transducer
from daytally.llm.bpe import decode_documents, encode_documents
from daytally.llm.bpe_model import DEFAULT_FILE, BpeModel, compute_lookahead
from daytally.llm.bpe_transducer import Decoder, Encoder
from tests.llm.corpora import make_edge_case_rows, to_multiset, documents

FRAGMENTS = [
    *" \n\t'!1é😀\x1c\x85࢏",
    "  ",
    "re",
    "ll",
    "s",
    "the",
    "<|endoftext|>",
    "<|",
]


@pytest.fixture(scope="module")
def model():
    return BpeModel.load()


@pytest.fixture(scope="module")
def encoder(model):
    return Encoder(model)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)))


def encode_to_ids(encoder, text):
    return np.frombuffer(b"".join(encoder.encode(text)), np.int32).tolist()


def make_toy_model(rules: list[tuple[bytes, bytes]]) -> BpeModel:
    tokens = [bytes([byte]) for byte in range(256)] + [
        left + right for left, right in rules
    ]
    merges = [
        tuple(map(tokens.index, (left, right, left + right))) for left, right in rules
    ]
    return BpeModel(tokens, merges, {}, compute_lookahead(tokens, merges))


def encode_streaming(encoder, pretoken: bytes):
    return sum(encoder.transduce(bytes([byte]) for byte in pretoken), [])


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=5)).map("".join),
    st.integers(1, 20),
)
def test_token_ids_match_reference_for_any_chunk_size(
    encoder, library, text, chunk_chars
):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(bpe_transducer, "CHUNK_CHARS", chunk_chars)
        assert (
            encode_to_ids(encoder, text)
            == library.encode(text, add_special_tokens=False).ids
        )


@pytest.mark.parametrize("alphabet", ["a", "etaoinshr", "-=", " ", "01", "ÃÂ", "漢字"])
def test_long_word_is_encoded_incrementally(model, encoder, library, alphabet):
    word = "".join(random.Random(0).choices(alphabet, k=40_000))
    assert (
        encode_to_ids(encoder, word)
        == library.encode(word, add_special_tokens=False).ids
    )
    last_chunk = np.frombuffer(
        [chunk for chunk in encoder.encode(word) if chunk][-1], np.int32
    )
    max_token_len = max(map(len, model.tokens))
    assert (
        sum(len(model.tokens[i]) for i in last_chunk) < model.lookahead + max_token_len
    )


def test_every_uncached_pretoken_passes_through_transducer(model, library, monkeypatch):
    seen, original_transduce = [], Encoder.transduce

    def spy_transduce(self, chunks):
        seen.extend(chunks := list(chunks))
        return original_transduce(self, chunks)

    monkeypatch.setattr(Encoder, "transduce", spy_transduce)
    long_word = " " + "then" * model.lookahead
    text = f"one two two{long_word}"
    assert (
        encode_to_ids(Encoder(model), text)
        == library.encode(text, add_special_tokens=False).ids
    )
    assert seen == [b"one", b" two", long_word.encode()]


def test_lookahead_covers_merge_chain_where_last_byte_determines_first_token():
    letters = [bytes([byte]) for byte in b"abcdefgh"]
    encoder = Encoder(model := make_toy_model(list(pairwise(letters))[::-1]))
    assert encoder.merge(b"abcdefg")[0] != encoder.merge(b"abcdefgh")[0]
    assert model.lookahead == 7
    assert encode_streaming(encoder, b"abcdefgh" * 3) == encoder.merge(b"abcdefgh" * 3)


@settings(max_examples=300, deadline=None)
@given(st.randoms(use_true_random=False), st.text("abc", max_size=120))
def test_lookahead_is_sufficient_for_any_merge_list(rng, text):
    vocab, rules = [b"a", b"b", b"c"], []
    for _ in range(8):
        left, right = rng.choice(vocab), rng.choice(vocab)
        if left + right not in vocab:
            vocab.append(left + right)
            rules.append((left, right))
    encoder = Encoder(make_toy_model(rules))
    assert encode_streaming(encoder, text.encode()) == encoder.merge(text.encode())


def test_rejects_unsupported_vocabularies():
    with pytest.raises(ValueError, match="out of order"):
        make_toy_model([(b"ab", b"c"), (b"a", b"b")])
    with pytest.raises(ValueError, match="not a byte-level"):
        BpeModel.load(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


def test_incremental_decoding_matches_reference(model, library):
    decoder, rng = Decoder(model), random.Random(0)
    for _ in range(300):
        ids = rng.choices(
            [*range(94, 256), 447, 8582, 50256, 60000], k=rng.randrange(12)
        )
        actual = (
            "".join(decoder.feed(pa.array([token])) for token in ids) + decoder.finish()
        )
        assert actual == library.decode(ids, skip_special_tokens=False)


def test_encode_decode_documents_round_trip(spark, model, library):
    rows = [(doc_id, text or "") for doc_id, text in make_edge_case_rows()]
    encoded_df = encode_documents(documents(spark, make_edge_case_rows()), model)
    assert to_multiset(encoded_df.collect()) == to_multiset(
        (i, library.encode(text).ids) for i, text in rows
    )
    assert to_multiset(decode_documents(encoded_df, model).collect()) == to_multiset(
        rows
    )


def test_decoding_skips_null_and_unknown_ids(spark, model):
    rows = [(1, None), (2, [64, None, -5, 10**6, 65])]
    encoded_df = spark.createDataFrame(rows, "doc_id long, token_ids array<int>")
    assert sorted(decode_documents(encoded_df, model).collect()) == [(1, ""), (2, "ab")]
