"""Helpers for small files and folders on any Hadoop file system (local, HDFS, object stores)."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession

from daytally.errors import ConcurrentRunError

Record = dict[str, Any]


class StoragePath:
    """A path to a file or folder. Only :class:`ManagedFolder` supports deletion."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.path}/{name}")

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(
            self.spark.sparkContext._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme, for use by other hosts and libraries."""
        return (
            self._file_system.makeQualified(self._hadoop_path).toUri().toASCIIString()
        )

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def count(self, pattern: str) -> int:
        """Count the entries in this folder that match a glob pattern."""
        return len(self._file_system.globStatus((self / pattern)._hadoop_path) or ())

    def names(self, pattern: str) -> list[str]:
        """List the names of the entries in this folder that match a glob pattern."""
        entries = self._file_system.globStatus((self / pattern)._hadoop_path) or ()
        return [entry.getPath().getName() for entry in entries]

    def read_json(self) -> Record:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def publish_json(self, name: str, record: Record) -> None:
        self.publish(name, json.dumps(record).encode())

    def publish(self, name: str, content: bytes) -> None:
        """Atomically write a new file in this folder, failing if it already exists."""
        temp = self / f"_draft-{uuid.uuid4().hex}"
        target = self / name
        stream = self._file_system.create(temp._hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if target.exists() or not self._file_system.rename(
            temp._hadoop_path, target._hadoop_path
        ):
            self._file_system.delete(temp._hadoop_path, False)
            raise ConcurrentRunError(f"another run has written {target.path} first")


class ManagedFolder(StoragePath):
    """A folder that this run creates with a unique random name and can therefore safely delete."""

    def __init__(self, parent: StoragePath, prefix: str):
        self.name = f"{prefix}{uuid.uuid4().hex}"
        super().__init__(parent.spark, f"{parent.path}/{self.name}")
        self._file_system.mkdirs(self._hadoop_path)

    def remove(self, entry_name: str | None = None) -> None:
        """Recursively delete the folder, or only ``entry_name`` if given."""
        self._file_system.delete(
            (self / entry_name if entry_name else self)._hadoop_path, True
        )

    def remove_at_exit(self) -> None:
        """Delete the folder when the Spark application exits."""
        self._file_system.deleteOnExit(self._hadoop_path)

    def make(self, subfolder: str) -> StoragePath:
        """Create an empty subfolder."""
        subfolder_path = self / subfolder
        self._file_system.mkdirs(subfolder_path._hadoop_path)
        return subfolder_path

    def move(self, entry_name: str, subfolder: str) -> None:
        """Move an entry of this folder into one of its subfolders."""
        source = self / entry_name
        target = self / subfolder / entry_name
        if not self._file_system.rename(source._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {source.path} to {target.path}")


class RecordLog:
    """An append-only log of small JSON records, each stored in a sequentially numbered file.

    Appends use optimistic concurrency control: a record gets the number after the last one this
    instance has seen. If another writer has already used that number, the append fails, so a record
    based on stale state is never committed.
    """

    def __init__(self, folder: StoragePath):
        self.folder = folder
        self._cache: dict[int, Record] = {}
        self._length = folder.count("[0-9]*.json")

    def refresh(self) -> None:
        """Pick up records appended by other writers."""
        while (self.folder / self._file_name(self._length)).exists():
            self._length += 1

    def append(self, record: Record) -> None:
        self.folder.publish_json(self._file_name(self._length), record)
        self._cache[self._length] = record
        self._length += 1

    def newest_first(self) -> Iterator[Record]:
        """Yield records from newest to oldest, reading each file lazily."""
        for index in reversed(range(self._length)):
            if index not in self._cache:
                self._cache[index] = (self.folder / self._file_name(index)).read_json()
            yield self._cache[index]

    def newest(self) -> Record | None:
        return next(self.newest_first(), None)

    @staticmethod
    def _file_name(index: int) -> str:
        return f"{index:012d}.json"
