"""An Elias-Fano n-gram trie (Pibiri and Venturini, 2017) that is queried without decompression.

Each level stores its nodes sorted by parent, then by word id. Monotone pointers delimit each
parent's children. A child is encoded as its word id plus the last encoded value of the preceding
parents. This makes the whole level monotone, so a word lookup is a single successor search relative
to its context.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from daytally.llm.elias_fano import EliasFano, PackedInts
from daytally.llm.words import lengths_to_offsets

# Traversal batch size, chosen so that the working arrays fit in the CPU cache.
_PATHS_PER_WALK = 2**14


@dataclass(frozen=True)
class Level:
    """A trie level. ``numbers`` starts with a sentinel 0; ``values`` are deltas from ``least_value``."""

    pointers: EliasFano
    numbers: EliasFano
    values: PackedInts
    least_value: int

    @classmethod
    def build(
        cls,
        parent_count: int,
        parents: np.ndarray,
        words: np.ndarray,
        values: np.ndarray,
    ) -> Level:
        """Build a level from distinct, integer-valued nodes sorted by parent and word."""
        pointers = lengths_to_offsets(np.bincount(parents, minlength=parent_count))
        last_words = np.append(0, words + 1)[pointers[1:]] * (np.diff(pointers) > 0)
        encoded = np.append(0, lengths_to_offsets(last_words)[parents] + words + 1)
        min_value = int(values.min(initial=0))
        packed_values = PackedInts.build(values - min_value)
        return cls(
            EliasFano.build(pointers),
            EliasFano.build(encoded),
            packed_values,
            min_value,
        )

    @classmethod
    def read(cls, arrays: Iterator[np.ndarray]) -> Level:
        pointers = EliasFano.read(arrays)
        encoded = EliasFano.read(arrays)
        return cls(pointers, encoded, PackedInts.read(arrays), int(next(arrays)[0]))

    def arrays(self) -> list[np.ndarray]:
        parts = self.pointers, self.numbers, self.values
        return [
            *(array for part in parts for array in part.arrays()),
            np.array([self.least_value]),
        ]

    def children(self, parents: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the child for each (parent, word), or -1 if absent. Fastest sorted by parent."""
        is_new = np.diff(parents, prepend=-1) != 0
        contexts = parents[is_new]
        context_indices = np.cumsum(is_new) - 1
        bases = self.numbers[self.pointers[contexts]]
        ends = self.pointers[contexts + 1]
        positions, is_equal = self.numbers.successor(bases[context_indices] + words + 1)
        return np.where(
            is_equal & (positions <= ends[context_indices]), positions - 1, -1
        )


@dataclass(frozen=True)
class Trie:
    levels: Sequence[Level]

    @classmethod
    def view(cls, buffer: pa.Buffer) -> Trie:
        """Return a zero-copy view of a serialized trie, without decoding it."""
        reader = pa.ipc.open_file(buffer)
        arrays = (column.values.to_numpy() for column in reader.get_batch(0).columns)
        return cls(
            [Level.read(arrays) for _ in range(int(reader.schema.metadata[b"levels"]))]
        )

    def write(self, stream: pa.NativeFile) -> None:
        """Write the trie as a single-row Arrow IPC file with one column per array."""
        arrays = [array for level in self.levels for array in level.arrays()]
        batch = pa.record_batch(
            {
                str(i): pa.LargeListArray.from_arrays([0, len(a)], a)
                for i, a in enumerate(arrays)
            },
            metadata={"levels": str(len(self.levels))},
        )
        with pa.ipc.new_file(stream, batch.schema) as writer:
            writer.write(batch)

    def longest_match(self, paths: Sequence[np.ndarray], default: int) -> np.ndarray:
        """Return the value of each path's longest prefix match; ``paths`` has an array per level."""
        values = np.empty(len(paths[0]), np.int64)
        # The sort order only affects performance, so overflow on very large word ids is harmless.
        order = np.argsort(paths[0] << 32 | paths[1], kind="stable")
        for start in range(0, len(order), _PATHS_PER_WALK):
            batch_indices = order[start : start + _PATHS_PER_WALK]
            values[batch_indices] = self._walk(
                [words[batch_indices] for words in paths], default
            )
        return values

    def _walk(self, paths: Sequence[np.ndarray], default: int) -> np.ndarray:
        values = np.full(len(paths[0]), default)
        active_paths = np.arange(len(values))
        nodes = np.zeros(len(values), np.int64)
        for level, words in zip(self.levels, paths, strict=True):
            words = words[active_paths]
            # Adjacent paths with a common prefix share a single lookup.
            is_new = (np.diff(nodes, prepend=-1) != 0) | (
                np.diff(words, prepend=-1) != 0
            )
            nodes = level.children(nodes[is_new], words[is_new])[np.cumsum(is_new) - 1]
            active_paths = active_paths[nodes >= 0]
            nodes = nodes[nodes >= 0]
            values[active_paths] = level.values[nodes] + level.least_value
        return values
