"""Intermediate tables in the cluster's shared scratch folder, deleted when an operator finishes."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daytally.operators.skew import HotKeys
from daytally.sources.scratch import create_scratch_folder

# Assumes a few fixed-width columns per row; this many rows take about 50 MB as a hash table.
MAX_BROADCAST_ROWS = 500_000

_SPARK_CONF = {
    # Spark would otherwise keep shuffle files until a garbage collection finds them unused.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Cap the batch size, since Python workers retain the memory used by their largest batches.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


class Workspace:
    """A new scratch folder, deleted on exit when used as a context manager."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folder = create_scratch_folder(spark)

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_) -> None:
        self._folder.remove()

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialise ``rows`` as a Parquet table that survives executor loss, and read it back."""
        path = (self._folder / uuid.uuid4().hex).path
        with tuned(self.spark):
            rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def new_uri(self) -> str:
        """Return the URI of a new folder for files written directly by tasks."""
        return (self._folder / uuid.uuid4().hex).uri


def store(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` as a table that is kept until the application ends."""
    return Workspace(rows.sparkSession).store(rows)


def broadcast_if_few_rows(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialised table if its row count is within the limit."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def join_lookup_table(
    rows: DataFrame, lookup: DataFrame, key: str, spread_by: str, how: str = "left"
) -> DataFrame:
    """Join a narrow, materialised lookup table: broadcast it if small, otherwise salt hot keys."""
    if lookup.count() <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup), key, how)
    return HotKeys.find(rows, key).join(rows, lookup, spread_by, how)


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], columns: str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so reading it triggers no Spark job."""
    schema = StructType.fromDDL(columns)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


@contextmanager
def tuned(
    spark: SparkSession, settings: Mapping[str, str] | None = None
) -> Iterator[None]:
    """Temporarily apply Spark config that reduces disk and memory use, plus any ``settings``."""
    overrides = {**_SPARK_CONF, **(settings or {})}
    previous_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
