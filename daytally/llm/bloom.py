"""A size-bounded Bloom filter over a column of 64-bit keys, for vectorised NumPy lookups."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.llm.tasks import Columns, map_arrow_batches
from daytally.llm.words import mix64

# Caps the filter at 32 MB. Exceeding its capacity only raises the false positive rate.
MAX_CELLS = 2**22
KEYS_PER_CELL = 3


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter.

    Each key sets three bits in one 64-bit cell, so a lookup needs a single memory access.
    """

    cells: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, key_col: str) -> BloomFilter:
        num_cells = min(df.count() // KEYS_PER_CELL + 1, MAX_CELLS)

        def hash_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                indices, masks = _hash_to_cells(batch[key_col].to_numpy(), num_cells)
                yield {"cell": indices, "bits": masks}

        hashed = map_arrow_batches(
            df.select(key_col), hash_keys, "cell long, bits long"
        )
        cell_masks = (
            hashed.groupBy("cell").agg(F.bit_or("bits").alias("bits")).toArrow()
        )
        cells = np.zeros(num_cells, np.int64)
        cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
        return cls(cells)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Test each key for membership. False positives are possible; false negatives are not."""
        indices, masks = _hash_to_cells(keys, len(self.cells))
        return self.cells[indices] & masks == masks


def _hash_to_cells(keys: np.ndarray, num_cells: int) -> tuple[np.ndarray, np.ndarray]:
    hashed = (mix64(keys.view(np.uint64)) >> np.uint64(14)).view(np.int64)
    masks = (
        (1 << (hashed & 63)) | (1 << (hashed >> 6 & 63)) | (1 << (hashed >> 12 & 63))
    )
    return (hashed >> 18) * num_cells >> 32, masks
