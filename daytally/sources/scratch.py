"""Persist intermediate results in a way that tolerates executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from daytally.errors import DaytallyError
from daytally.sources.files import StoragePath, ManagedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise DaytallyError(
        f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
    )


def create_scratch_folder(spark: SparkSession) -> ManagedFolder:
    """Create an empty scratch directory on shared storage that is removed on application exit."""
    folder = ManagedFolder(StoragePath(spark, get_shared_folder(spark)), "daytally-")
    folder.remove_at_exit()
    return folder


def create_scratch_path(spark: SparkSession, name: str) -> str:
    """Return an unused path inside a new scratch directory."""
    return (create_scratch_folder(spark) / name).path


def materialize(rows: DataFrame, folder: ManagedFolder | None = None) -> DataFrame:
    """Write ``rows`` as Parquet to ``folder`` or a new scratch directory, and read them back.

    This truncates the lineage, enables column pruning for each reader and gives the optimizer
    accurate size statistics.
    """
    path = ((folder or create_scratch_folder(rows.sparkSession)) / "rows").path
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
