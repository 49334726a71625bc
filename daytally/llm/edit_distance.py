"""Bounded edit distance checks using Hyyrö's banded bit-parallel algorithm (2003)."""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

from daytally.llm.words import lengths_to_offsets

# Batch size bounds: the maximum total band words, and the minimum pairs for batching to pay off.
_BATCH_WORDS = 2**13
_MIN_BATCH_PAIRS = 12

# Maximum number of cells in the character tables of one batch.
_BATCH_CELLS = 2**21

# Each band word reserves spare bits for a carry and for the rows added between two shifts.
_WORD_BITS = 56
_SPARE_BITS = 64 - _WORD_BITS
_WORD_MASK = np.uint64(2**_WORD_BITS - 1)

# Number of columns to process before dropping resolved pairs from the batch.
_COLUMNS_PER_STEP = 32

# Minimum number of columns to build character bitmasks for at once when comparing a single pair.
_COLUMNS_PER_CHUNK = 256


def is_within_edit_distance(left: str, right: str, limit: int) -> bool:
    """Return whether the Levenshtein distance between two strings is at most ``limit``."""
    if abs(len(left) - len(right)) > limit:
        return False
    return _is_within_band(*_strip_common_affixes(left, right), limit)


def each_within_edits(
    pairs: Sequence[tuple[str, str]], limits: Sequence[int]
) -> np.ndarray:
    """Evaluate :func:`is_within_edit_distance` for many pairs, each with its own limit."""
    text_to_id: dict[str, int] = {}
    stripped_texts = (text for pair in pairs for text in _strip_common_affixes(*pair))
    text_ids = [text_to_id.setdefault(text, len(text_to_id)) for text in stripped_texts]
    left_ids, right_ids = np.array(text_ids, np.int64).reshape(-1, 2).T
    return is_within_edit_distance_batch(
        list(text_to_id), left_ids, right_ids, np.array(limits, np.int64)
    )


def is_within_edit_distance_batch(
    texts: Sequence[str],
    left_ids: np.ndarray,
    right_ids: np.ndarray,
    limits: np.ndarray,
) -> np.ndarray:
    """Evaluate :func:`is_within_edit_distance` for pairs given as indexes into ``texts``."""
    lengths = np.array([len(text) for text in texts], np.int64)
    longer, shorter = np.where(
        lengths[left_ids] >= lengths[right_ids],
        [left_ids, right_ids],
        [right_ids, left_ids],
    )
    results = lengths[longer] <= limits
    is_unresolved = ~results & (lengths[longer] - lengths[shorter] <= limits)

    def compare_batch(batch: np.ndarray) -> None:
        text_ids, local_ids = np.unique(
            [longer[batch], shorter[batch]], return_inverse=True
        )
        num_words = _count_band_words(
            limits[batch], lengths[longer[batch]] - lengths[shorter[batch]]
        )
        if len(batch) < _MIN_BATCH_PAIRS + num_words:
            for n in batch.tolist():
                results[n] = is_within_edit_distance(
                    texts[longer[n]], texts[shorter[n]], int(limits[n])
                )
            return
        max_row_cells = _BATCH_CELLS // len(text_ids)
        if (
            len(batch) * num_words <= _BATCH_WORDS
            and lengths[text_ids].max() <= max_row_cells
        ):
            alphabet, codes = _encode_characters([texts[n] for n in text_ids.tolist()])
            if num_words * len(alphabet) <= max_row_cells:
                encoded = [
                    codes[start:stop]
                    for start, stop in pairwise(lengths_to_offsets(lengths[text_ids]))
                ]
                results[batch] = _is_within_band_batch(
                    encoded, *local_ids.reshape(2, -1), limits[batch]
                )
                return
        for half in np.array_split(batch, 2):
            compare_batch(half)

    length_buckets = np.floor(np.log2(lengths[longer] + 1))
    for bucket in np.unique(length_buckets[is_unresolved]):
        compare_batch(np.flatnonzero(is_unresolved & (length_buckets == bucket)))
    return results


def list_intact_segments(limit: int) -> list[tuple[int, int, int]]:
    """List where a string can contain an unedited segment of a near match split into ``limit + 1``.

    Each entry holds how much shorter the other string is, the segment index and the segment's shift.
    At least one intact segment has no more edits than segments before it, and likewise after it.
    """
    return [
        (length_diff, segment, shift)
        for length_diff in range(limit + 1)
        for segment in range(limit + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= limit - segment
    ]


def _strip_common_affixes(left: str, right: str) -> tuple[str, str]:
    """Strip the common prefix and suffix, which need no edits, and return the longer string first."""
    longer, shorter = sorted((left, right), key=len, reverse=True)
    # Reversing both strings preserves their edit distance.
    for _ in range(2):
        prefix_length = _common_prefix_length(longer, shorter)
        longer = longer[prefix_length:][::-1]
        shorter = shorter[prefix_length:][::-1]
    return longer, shorter


def _common_prefix_length(longer: str, shorter: str) -> int:
    return bisect_left(
        range(len(shorter)), True, key=lambda n: longer[: n + 1] != shorter[: n + 1]
    )


def _is_within_band(row_text: str, column_text: str, limit: int) -> bool:
    """Check the limit using only the ``2 * limit + 1`` reachable diagonals of the distance matrix.

    Each band column is two bit vectors marking the positive and negative deltas from the row
    above. The distance is tracked along the diagonal that ends in the matrix's last cell. It never
    decreases along that diagonal, so the scan can exit as soon as it exceeds the limit.
    """
    band_mask = 2 ** (2 * limit + 1) - 1
    distance = len(row_text) - len(column_text)
    last_diagonal = 1 << (limit + distance)
    vertical_neg = 2**limit - 1
    vertical_pos = band_mask ^ vertical_neg
    for matches in _iter_match_masks(row_text, column_text, limit):
        diagonal_zero = (
            (((matches & vertical_pos) + vertical_pos) ^ vertical_pos)
            | matches
            | vertical_neg
        ) & band_mask
        if not diagonal_zero & last_diagonal:
            distance += 1
            if distance > limit:
                return False
        shifted_zero = diagonal_zero >> 1
        horizontal_pos = vertical_neg | (band_mask ^ (diagonal_zero | vertical_pos))
        vertical_pos = (diagonal_zero & vertical_pos) | (
            band_mask ^ (shifted_zero | horizontal_pos)
        )
        vertical_neg = shifted_zero & horizontal_pos
    return True


def _iter_match_masks(row_text: str, column_text: str, limit: int) -> Iterator[int]:
    """Yield a bitmask per column marking the band rows that match its character."""
    band_mask = 2 ** (2 * limit + 1) - 1
    chunk_size = max(_COLUMNS_PER_CHUNK, 2 * limit)
    char_masks: dict[str, int] = {}
    next_row = 0
    for start in range(0, len(column_text), chunk_size):
        bit = 1 << (next_row + limit - start)
        stop = start + chunk_size
        for character in row_text[next_row : stop + limit]:
            char_masks[character] = char_masks.get(character, 0) | bit
            bit <<= 1
        for shift, character in enumerate(column_text[start:stop]):
            yield char_masks.get(character, 0) >> shift & band_mask
        char_masks = {
            key: remaining
            for key, bits in char_masks.items()
            if (remaining := bits >> chunk_size)
        }
        next_row = stop + limit


def _encode_characters(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode the concatenated texts, returning the distinct code points and the codes.

    The codes' dtype has room for one extra character.
    """
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    is_present = np.zeros(code_points.max(initial=0) + 1, bool)
    is_present[code_points] = True
    alphabet = np.flatnonzero(is_present)
    codes = np.zeros(len(is_present), np.min_scalar_type(len(alphabet)))
    codes[alphabet] = np.arange(len(alphabet))
    return alphabet, codes[code_points]


def _count_band_words(limits: np.ndarray, length_diffs: np.ndarray) -> int:
    """Return the number of machine words per band.

    A path must return to the final diagonal, so only half its spare edits can move it away.
    """
    return int(limits.max() // 2 + (limits + length_diffs).max() // 2) // _WORD_BITS + 1


def _is_within_band_batch(
    encoded: Sequence[np.ndarray],
    longer: np.ndarray,
    shorter: np.ndarray,
    limits: np.ndarray,
) -> np.ndarray:
    """Run a vectorised :func:`_is_within_band`, storing each pair's band as a column of words."""
    lengths = np.array([len(text) for text in encoded])
    distances = lengths[longer] - lengths[shorter]
    band_offset = int(limits.max()) // 2
    num_words = _count_band_words(limits, distances)

    # Right-pad all texts with the same value, which preserves their edit distances.
    padded_length = lengths.max() + _COLUMNS_PER_STEP + num_words * _WORD_BITS
    table = np.zeros((len(encoded), padded_length), encoded[0].dtype)
    for row, text in zip(table, encoded, strict=True):
        row[band_offset : band_offset + len(text)] = text
    table[:, :band_offset] = sentinel = int(table.max()) + 1
    table = np.ascontiguousarray(table.T)

    def low_mask(bit_counts: np.ndarray) -> np.ndarray:
        bits_per_word = np.clip(
            bit_counts - _WORD_BITS * np.arange(num_words)[:, None], 0, _WORD_BITS
        )
        return ((1 << bits_per_word) - 1).astype(np.uint64)

    # Bitmask of the matching band rows for each (word, text, character).
    char_masks = np.zeros(num_words * len(encoded) * (sentinel + 1), np.uint64)
    offsets = np.arange(0, len(char_masks), sentinel + 1).reshape(num_words, -1)

    def add_row(row: int, bit: int) -> None:
        char_masks[offsets + table[row::_WORD_BITS][:num_words]] |= np.uint64(1 << bit)

    for row in range(_WORD_BITS - 1):
        add_row(row, row)
    vertical_neg = low_mask(np.full(len(limits), band_offset))
    vertical_pos, last_diagonal = _WORD_MASK ^ vertical_neg, low_mask(
        band_offset + distances + 1
    ) ^ low_mask(band_offset + distances)
    active, column = np.arange(len(limits)), 0
    while len(active):
        active_offsets = offsets[:, longer[active]]
        column_text_ids = shorter[active]
        zero_sums = np.zeros_like(last_diagonal)
        for _ in range(_COLUMNS_PER_STEP // _SPARE_BITS):
            for shift in range(_SPARE_BITS):
                add_row(column + _WORD_BITS - 1, shift + _WORD_BITS - 1)
                matches = (
                    char_masks.take(
                        active_offsets
                        + table[band_offset + column].take(column_text_ids)
                    )
                    >> shift
                )
                total = (matches & vertical_pos) + vertical_pos
                for word in range(1, num_words):
                    total[word] += total[word - 1] >> _WORD_BITS
                diagonal_zero = (
                    (total ^ vertical_pos) | matches | vertical_neg
                ) & _WORD_MASK
                zero_sums += diagonal_zero & last_diagonal
                shifted_zero = diagonal_zero >> 1
                if num_words > 1:
                    shifted_zero[:-1] |= (diagonal_zero[1:] & 1) << _WORD_BITS - 1
                horizontal_pos = vertical_neg | (
                    _WORD_MASK ^ (diagonal_zero | vertical_pos)
                )
                vertical_pos = (diagonal_zero & vertical_pos) | (
                    _WORD_MASK ^ (shifted_zero | horizontal_pos)
                )
                vertical_neg = shifted_zero & horizontal_pos
                column += 1
            char_masks >>= _SPARE_BITS
        distances[active] += _COLUMNS_PER_STEP - (
            zero_sums.sum(axis=0) // last_diagonal.sum(axis=0)
        ).astype(int)
        is_unresolved = (distances[active] <= limits[active]) & (
            column < lengths[column_text_ids]
        )
        active = active[is_unresolved]
        vertical_pos, vertical_neg, last_diagonal = (
            bits.compress(is_unresolved, axis=1)
            for bits in (vertical_pos, vertical_neg, last_diagonal)
        )
    return distances <= limits
