"""Load a byte-level BPE vocabulary from a ``tokenizers`` JSON file and compute its lookahead."""

from __future__ import annotations

import json
import os
import sys
import unicodedata
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import regex
from tokenizers.pre_tokenizers import ByteLevel

DEFAULT_FILE = "byte_bpe_50k.json"

# Vocabulary files map these bytes to their own code points, and the rest to U+0100 onwards.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)

Merge = tuple[int, int, int]


@dataclass(frozen=True)
class BpeModel:
    """Token bytes by id, ``merges`` (left, right, result) in rank order, and special token ids.

    ``lookahead`` is derived from the merges by :func:`compute_lookahead`. ``unknown_letters`` are
    pre-tokenised as symbols; see :func:`letters_unknown_to_tokenizers`.
    """

    tokens: Sequence[bytes]
    merges: Sequence[Merge]
    special_ids: Mapping[str, int]
    lookahead: int
    unknown_letters: str = ""

    @classmethod
    def load(cls, path: str | None = None) -> BpeModel:
        """Load a vocabulary from ``path``, defaulting to ``DEFAULT_FILE`` in ``$TOKENIZER_DIR``."""
        file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
        spec = json.loads(file.read_bytes())
        _require_plain_byte_level(spec, file)
        vocab = spec["model"]["vocab"]
        special_ids = {added["content"]: added["id"] for added in spec["added_tokens"]}
        non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        to_latin_1 = dict(enumerate(non_printable, start=0x100))
        bytes_by_id = {
            token_id: content.encode() for content, token_id in special_ids.items()
        }
        for token, token_id in vocab.items():
            if token_id not in bytes_by_id:
                bytes_by_id[token_id] = token.translate(to_latin_1).encode("latin-1")
        tokens = [
            bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)
        ]
        rules = spec["model"]["merges"]
        pairs = (rule.split(" ") if isinstance(rule, str) else rule for rule in rules)
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        lookahead = compute_lookahead(tokens, merges)
        return cls(
            tokens, merges, special_ids, lookahead, letters_unknown_to_tokenizers()
        )


def compute_lookahead(tokens: Sequence[bytes], merges: Sequence[Merge]) -> int:
    """Return how many bytes must follow a token to guarantee further input cannot change it.

    The end of the buffered input is unstable because more input may follow. With merges applied in
    rank order, instability propagates one token to the left only through a merge whose right part
    starts with a token made unstable by an earlier merge. The longest such chain, in bytes, is an
    upper bound on how far it propagates.
    """
    reach_by_left_part: dict[int, int] = {}
    left_parts: dict[int, int] = {}
    for left, right, merged in merges:
        is_defined = (
            len(tokens[part]) == 1 or part in left_parts for part in (left, right)
        )
        if merged in left_parts or not all(is_defined):
            raise ValueError(
                f"the merge that makes {tokens[merged]!r} is repeated or out of order"
            )
        max_reach, part = 0, right
        while part is not None:
            max_reach, part = max(
                max_reach, reach_by_left_part.get(part, 0)
            ), left_parts.get(part)
        reach = max_reach + len(tokens[left])
        reach_by_left_part[left] = max(reach, reach_by_left_part.get(left, 0))
        left_parts[merged] = left
    return max(reach_by_left_part.values(), default=0)


@cache
def letters_unknown_to_tokenizers() -> str:
    """Return the letters and digits that are newer than the Unicode tables in ``tokenizers``.

    That library pre-tokenises them as symbols, so we must do the same to produce identical ids.
    """
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    return "".join(
        letter
        for letter in regex.findall(r"[\p{L}\p{N}]", all_chars)
        if unicodedata.category(letter) == "Cn" and len(pre_tokenize(f"!{letter}")) == 1
    )


def _require_plain_byte_level(spec: dict, file: Path) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    is_supported = (
        model["type"] == "BPE"
        and not any(model.get(option) for option in _UNSUPPORTED_OPTIONS)
        and not spec["normalizer"]
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]
        )
    )
    if not is_supported:
        raise ValueError(
            f"{file} is not a byte-level BPE without normalisation or affixes"
        )
