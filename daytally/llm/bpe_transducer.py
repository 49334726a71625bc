"""Streaming BPE: a transducer from text to ids and an incremental decoder from ids to text.

Both keep a bounded amount of state, regardless of text or word length.
"""

import codecs
import heapq
import re
from array import array
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import pyarrow as pa
import regex

from daytally.llm.bpe_model import BpeModel
from daytally.llm.words import flatten_to_bytes

# Byte-level pre-tokenisation splits text into pieces. Merges never cross a piece boundary.
_PRETOKENIZER_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?{letter}+| ?{digit}+| ?[^\s{letter}{digit}]+|\s+(?!\S)|\s+"

CHUNK_CHARS = 8192
MAX_CACHED_PIECES = 400_000

# Pieces up to this length are cached, and merge faster with a linear scan than with a heap.
_SHORT_PIECE_LENGTH = 48


class Encoder:
    """Encodes text into token ids, emitted as packed 32-bit integers."""

    def __init__(self, model: BpeModel):
        self._model = model
        self._ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(model.merges)
        }
        self._results = [merged for _, _, merged in model.merges]
        self._byte_ids = {
            token[0]: i for i, token in enumerate(model.tokens) if len(token) == 1
        }
        self._cache = _PieceCache(self)
        longest_first = sorted(model.special_ids, key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        self._usual = regex.compile(
            _PRETOKENIZER_PATTERN.format(letter=r"\p{L}", digit=r"\p{N}")
        )
        self._unknown_letters = frozenset(model.unknown_letters)
        self._careful = (
            _compile_pattern_excluding(model.unknown_letters)
            if model.unknown_letters
            else None
        )

    def encode(self, text: str) -> Iterator[bytes]:
        """Yield the ids of a text, a few thousand at a time. Special tokens get their own ids."""
        all_letters_known = text.isascii() or self._unknown_letters.isdisjoint(text)
        pattern = self._usual if all_letters_known else self._careful
        start = 0
        for special in self._special.finditer(text):
            yield from self._encode_between(pattern, text, start, special.start())
            yield _pack_ids([self._model.special_ids[special.group()]])
            start = special.end()
        yield from self._encode_between(pattern, text, start, len(text))

    def transduce(self, chunks: Iterable[bytes]) -> Iterator[list[int]]:
        """Encode one piece from a stream of chunks, yielding ids as soon as they are stable.

        A token is stable once the model's lookahead has been read past it. No merge crosses the
        end of a stable token, so only the bytes after it stay buffered.
        """
        pending = b""
        for chunk in chunks:
            pending += chunk
            if len(pending) <= self._model.lookahead:
                continue
            ids, unstable_bytes = self.merge(pending), 0
            while unstable_bytes < self._model.lookahead:
                unstable_bytes += len(self._model.tokens[ids.pop()])
            pending = pending[len(pending) - unstable_bytes :]
            yield ids
        yield self.merge(pending)

    def merge(self, piece: bytes) -> list[int]:
        """Apply the merges to a whole piece: lowest rank first, leftmost first."""
        ids = [self._byte_ids[byte] for byte in piece]
        return (
            self._merge_by_scan(ids)
            if len(ids) <= _SHORT_PIECE_LENGTH
            else self._merge_by_heap(ids)
        )

    def _encode_between(
        self, pattern: regex.Pattern, text: str, start: int, end: int
    ) -> Iterator[bytes]:
        while end - start > CHUNK_CHARS:
            # Defer the last two pieces: the next chunk can still change them, as in ' + r + e.
            if pieces := pattern.findall(text, start, start + CHUNK_CHARS)[:-2]:
                yield b"".join(map(self._cache.__getitem__, pieces))
                start += sum(map(len, pieces))
            else:
                stop = pattern.match(text, start, end).end()
                offsets = range(start, stop, CHUNK_CHARS)
                chunks = (
                    text[pos : min(pos + CHUNK_CHARS, stop)].encode() for pos in offsets
                )
                yield from map(_pack_ids, self.transduce(chunks))
                start = stop
        yield b"".join(map(self._cache.__getitem__, pattern.findall(text, start, end)))

    def _merge_by_scan(self, ids: list[int]) -> list[int]:
        get_rank = self._ranks.get
        no_merge = len(self._results)
        ranks = [get_rank(pair, no_merge) for pair in pairwise(ids)]
        while ranks and (min_rank := min(ranks)) != no_merge:
            pos = ranks.index(min_rank)
            merged = ids[pos] = self._results[min_rank]
            del ids[pos + 1], ranks[pos]
            if pos:
                ranks[pos - 1] = get_rank((ids[pos - 1], merged), no_merge)
            if pos < len(ranks):
                ranks[pos] = get_rank((merged, ids[pos + 1]), no_merge)
        return ids

    def _merge_by_heap(self, byte_ids: list[int]) -> list[int]:
        ids: list[int | None] = [*byte_ids, None]
        next_pos = list(range(1, len(ids) + 1))
        prev_pos = list(range(-1, len(ids)))
        ranks = map(self._ranks.get, pairwise(ids))
        heap = [(rank, pos) for pos, rank in enumerate(ranks) if rank is not None]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            removed_pos = next_pos[pos]
            if self._ranks.get((ids[pos], ids[removed_pos])) != rank:
                continue
            ids[pos], ids[removed_pos] = self._results[rank], None
            next_pos[pos] = next_pos[removed_pos]
            prev_pos[next_pos[pos]] = pos
            for left, right in (prev_pos[pos], pos), (pos, next_pos[pos]):
                if (rank := self._ranks.get((ids[left], ids[right]))) is not None:
                    heapq.heappush(heap, (rank, left))
        return [token for token in ids if token is not None]


class _PieceCache(dict[str, bytes]):
    """Cache of packed ids for short pieces, cleared when full."""

    def __init__(self, encoder: Encoder):
        self._transduce = encoder.transduce

    def __missing__(self, piece: str) -> bytes:
        ids = b"".join(map(_pack_ids, self._transduce([piece.encode()])))
        if len(piece) <= _SHORT_PIECE_LENGTH:
            if len(self) >= MAX_CACHED_PIECES:
                self.clear()
            self[piece] = ids
        return ids


class Decoder:
    """Incrementally decodes token ids into text.

    A token may end mid-character, so up to three bytes are buffered between calls. Invalid UTF-8
    is replaced with U+FFFD. Null and out-of-vocabulary ids are skipped.
    """

    def __init__(self, model: BpeModel):
        self._tokens = pa.array([*model.tokens, b""], pa.large_binary())
        self._utf_8 = codecs.getincrementaldecoder("utf-8")(errors="replace")

    def feed(self, ids: pa.Array) -> str:
        """Decode the next ids and return the characters they complete."""
        empty_token_id = len(self._tokens) - 1
        indices = ids.fill_null(-1).to_numpy().astype("uint64").clip(max=empty_token_id)
        return self._utf_8.decode(flatten_to_bytes(self._tokens.take(indices))[0])

    def finish(self) -> str:
        """Flush any buffered bytes and reset the decoder for the next text."""
        return self._utf_8.decode(b"", final=True)


def _pack_ids(ids: Sequence[int]) -> bytes:
    return array("i", ids).tobytes()


def _compile_pattern_excluding(letters: str) -> regex.Pattern:
    """Compile the pre-tokeniser pattern, treating these sorted letters and digits as symbols."""
    code_points = set(map(ord, letters))
    starts = [letter for letter in letters if ord(letter) - 1 not in code_points]
    ends = [letter for letter in letters if ord(letter) + 1 not in code_points]
    ranges = "".join(
        f"{first}-{last}" for first, last in zip(starts, ends, strict=True)
    )
    letter, digit = (rf"[\p{{{category}}}--[{ranges}]]" for category in "LN")
    return regex.compile(
        _PRETOKENIZER_PATTERN.format(letter=letter, digit=digit), regex.VERSION1
    )
