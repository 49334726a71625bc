"""Helpers for running vectorized code on size-bounded blocks of text inside Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from pathlib import Path
from typing import Any
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import daytally
from daytally.llm.words import flatten_to_bytes
from daytally.sources.scratch import create_scratch_folder

# Sized so that the arrays derived from one block of text fit in the CPU cache.
BLOCK_BYTES = 2**20

Columns = Mapping[str, Any]

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, whether or not it is installed there."""
    if spark.sparkContext in _shipped_contexts:
        return
    package_dir = Path(daytally.__file__).parent
    archive = io.BytesIO()
    # If the library was imported from an archive, --py-files has already distributed it.
    if package_dir.is_dir():
        with zipfile.ZipFile(archive, "w") as zip_file:
            for source in package_dir.rglob("*.py"):
                zip_file.writestr(
                    str(source.relative_to(package_dir.parent)), source.read_bytes()
                )
        folder = create_scratch_folder(spark)
        name = f"{folder.name}.zip"
        folder.publish(name, archive.getvalue())
        spark.sparkContext.addPyFile((folder / name).uri)
    _shipped_contexts.add(spark.sparkContext)


def map_arrow_batches(
    df: DataFrame,
    map_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields mappings of column name to list or array."""
    ship_library(df.sparkSession)
    spark_schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    arrow_schema = to_arrow_schema(spark_schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in map_fn(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(map_partition, spark_schema)


def compute_text_columns(
    df: DataFrame,
    keep_cols: Sequence[str],
    compute_fn: Callable[[pa.Array], Columns],
    added_schema: str,
) -> DataFrame:
    """Return ``keep_cols`` plus the columns that ``compute_fn`` derives from blocks of ``text``.

    ``added_schema`` declares the new columns as a DDL string.
    """

    def add_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in iter_text_blocks(batches, BLOCK_BYTES):
            yield {name: block[name] for name in keep_cols} | dict(
                compute_fn(block["text"])
            )

    return map_arrow_batches(
        df.select(*keep_cols, "text"),
        add_columns,
        extend_schema(df, keep_cols, added_schema),
    )


def extend_schema(
    df: DataFrame, keep_cols: Sequence[str], added_schema: str
) -> StructType:
    return StructType(
        [*df.select(*keep_cols).schema, *StructType.fromDDL(added_schema)]
    )


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
    """Yield wide rows as Python dicts, converting one row at a time."""
    for batch in batches:
        for row_index in range(len(batch)):
            yield from batch[row_index : row_index + 1].to_pylist()


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into blocks, ending each with the row that brings it to ``block_bytes``."""
    pending, remaining_bytes = [], block_bytes
    for batch in batches:
        # Add a fixed per-row overhead so that blocks of empty texts are also bounded.
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy() + 16, dtype=np.int64
        )
        start, consumed_bytes = 0, 0
        while (
            stop := int(np.searchsorted(end_offsets, consumed_bytes + remaining_bytes))
            + 1
        ) <= len(batch):
            yield pa.concat_batches([*pending, batch[start:stop]])
            pending = []
            remaining_bytes = block_bytes
            start = stop
            consumed_bytes = end_offsets[stop - 1]
        if start < len(batch):
            pending.append(batch[start:])
            remaining_bytes -= end_offsets[-1] - consumed_bytes
    if pending:
        yield pa.concat_batches(pending)


def pack_hash_lists(hash_lists: pa.ListArray) -> pa.BinaryArray:
    """Pack each list of 64-bit hashes into a binary value to avoid Spark's per-element overhead."""
    offsets = hash_lists.offsets.to_numpy()
    values = pa.py_buffer(hash_lists.flatten().to_numpy())
    byte_offsets = pa.array(8 * (offsets - offsets[0]).astype(np.int64)).cast(
        pa.int32()
    )
    return pa.Array.from_buffers(
        pa.binary(), len(hash_lists), [None, byte_offsets.buffers()[1], values]
    )


def unpack_hash_lists(column: pa.Array) -> pa.ListArray:
    """Decode a column packed by :func:`pack_hash_lists`. List columns are returned unchanged."""
    if pa.types.is_list(column.type):
        return column
    data, byte_offsets = flatten_to_bytes(column)
    return pa.ListArray.from_arrays(byte_offsets // 8, np.frombuffer(data, np.int64))
