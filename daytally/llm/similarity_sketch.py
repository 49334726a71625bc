"""Word shingles and their fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017)."""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd

from daytally.llm.words import WordSpans, combine_hashes, mix64

_EMPTY = np.iinfo(np.uint64).max
_VALUE_BITS = 48

# Band width is chosen so that a pair at the threshold matches in about this fraction of bands.
_BAND_AGREEMENT = 1 / 3
_MAX_BAND_SIMILARITY = 0.95


@dataclass(frozen=True)
class Banding:
    """LSH banding: ``bands`` bands of ``width`` coordinates. Pairs sharing one are candidates."""

    bands: int
    width: int

    @classmethod
    def for_threshold(cls, similarity: float, false_negative_rate: float) -> "Banding":
        """Choose enough bands to meet ``false_negative_rate`` for pairs at this similarity."""
        similarity = min(similarity, _MAX_BAND_SIMILARITY)
        width = max(1, round(math.log(_BAND_AGREEMENT, similarity)))
        return cls(
            math.ceil(math.log(false_negative_rate, 1 - similarity**width)), width
        )

    def keys(self, sketches: np.ndarray) -> np.ndarray:
        """Return one hash per band for each sketch."""
        keys = np.tile(np.arange(self.bands), (len(sketches), 1))
        for coordinates in np.split(sketches, self.width, axis=1):
            keys = combine_hashes(keys, coordinates)
        return keys.view(np.int64)


def distinct_shingles(words: WordSpans, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct shingle's text index and hash. A text under ``width`` is one shingle."""
    hashes = words.lowercase_hashes()
    text_indices = words.text_numbers
    remaining_words = words.bounds[text_indices + 1] - np.arange(len(hashes))
    shingles = hashes
    for offset in range(1, width):
        shingles = combine_hashes(
            shingles, np.roll(hashes, -offset) * (remaining_words > offset)
        )
    is_complete = remaining_words >= np.minimum(width, words.counts)[text_indices]
    text_indices = text_indices[is_complete]
    shingles = shingles[is_complete]
    is_first = ~pd.Index(combine_hashes(text_indices, shingles)).duplicated()
    return text_indices[is_first], shingles[is_first]


def sketch(
    set_ids: np.ndarray, elements: np.ndarray, set_count: int, size: int
) -> np.ndarray:
    """Compute a sketch of ``size`` coordinates per set; element ``i`` is in set ``set_ids[i]``.

    Each round hashes every element to a bin and a value. A bin keeps its minimum value, with
    earlier rounds taking priority. After ``size`` rounds, round ``size + b`` assigns all elements
    to bin ``b``, so no coordinate stays empty. Two sketches match in a coordinate with probability
    equal to the sets' Jaccard similarity, and the matching fraction obeys the same Chernoff bounds
    as independent MinHashes. A large set needs one or two rounds instead of ``size``.
    """
    sketches = np.full((set_count, size), _EMPTY)
    seeds = mix64(np.arange(1, 2 * size + 1, dtype=np.uint64))
    for round_index, seed in enumerate(seeds):
        if not len(elements):
            break
        hashes = mix64(elements ^ seed)
        bins = (
            (hashes % np.uint64(size)).view(np.int64)
            if round_index < size
            else round_index - size
        )
        values = np.uint64(round_index << _VALUE_BITS) | (
            hashes >> np.uint64(64 - _VALUE_BITS)
        )
        np.minimum.at(sketches.reshape(-1), set_ids * size + bins, values)
        # Later rounds cannot change a full sketch, so checking at powers of two is enough.
        if (round_index + 1).bit_count() == 1:
            has_empty_bins = (sketches == _EMPTY).any(axis=1)[set_ids]
            set_ids = set_ids[has_empty_bins]
            elements = elements[has_empty_bins]
    return sketches
