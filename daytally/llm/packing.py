"""Compact binary encoding of integer columns, for rows that hold thousands of values each."""

from collections.abc import Sequence

import numpy as np
import zstandard


def pack(*columns: np.ndarray) -> bytes:
    """Compress equal-length columns of non-negative integers.

    Each byte plane of a column is written as a separate block, so it gets its own entropy coding.
    """
    widths = [
        max(1, (int(column.max(initial=0)).bit_length() + 7) // 8) for column in columns
    ]
    uncompressed_size = len(columns[0]) * sum(widths)
    compressor = zstandard.ZstdCompressor(level=1).compressobj(uncompressed_size)
    chunks = [bytes([len(widths), *widths])]
    for column, width in zip(columns, widths, strict=True):
        for plane in column.astype("<i8").view(np.uint8).reshape(-1, 8).T[:width]:
            chunks.append(compressor.compress(plane.tobytes()))
            chunks.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*chunks, compressor.flush()])


def unpack(packed: bytes) -> Sequence[np.ndarray]:
    widths = packed[1 : 1 + packed[0]]
    frame = packed[1 + packed[0] :]
    planes = iter(
        np.frombuffer(zstandard.decompress(frame), np.uint8).reshape(sum(widths), -1)
    )
    return [
        sum(next(planes).astype(np.int64) << 8 * i for i in range(width))
        for width in widths
    ]
