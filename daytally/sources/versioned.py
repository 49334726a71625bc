"""A Parquet table with atomic commits and time travel.

Spark writes each commit's rows to a new directory; a small JSON file then publishes the commit.
Files are immutable, so a job can read a table while writing to it::

    _table.json                             schema and partitioning
    _commits/000000000007.json              one record per commit
    _retention/000000000000.json            the oldest version that is still readable
    data/write=w<random>/commit_version=7/  the data files of one commit
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import datetime, timezone
from functools import partial
from itertools import islice, takewhile
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructType

from daytally.errors import (
    ConcurrentRunError,
    DaytallyError,
    SchemaError,
    TableNotFoundError,
    UnknownVersionError,
)
from daytally.operators.history import APPEND, OVERWRITE, TableHistory
from daytally.schemas import TABLE_COMMITS, columns
from daytally.sources.files import StoragePath, ManagedFolder, Record, RecordLog

COMMIT_LOG = columns(TABLE_COMMITS, rows_written=LongType(), writer=StringType())

_TABLE_METADATA_FILE = "_table.json"
_PATH_PARTITION_COLUMNS = {"write", "commit_version"}


class IdempotencyKey(NamedTuple):
    """Identifies a write so that it is applied only once, even if retried.

    Each writer assigns increasing sequence numbers to its writes. A writer known to have no commits
    before a given version can set ``since`` to limit how far back the commit log is searched.
    """

    writer: str
    number: int
    since: int = 0


@dataclass(frozen=True)
class Commit:
    """An entry in the commit log.

    For a partitioned table, ``partitions`` lists the partition directories written. An overwrite
    may reuse partitions of earlier commits without rewriting them; these are listed in ``carried``.
    """

    commit_version: int
    committed_at: str
    operation: str
    write_mode: str
    partition_by: str
    rows_written: int
    columns: list[str]
    folder: str
    mark: IdempotencyKey | None = None
    partitions: Sequence[str] | None = None
    carried: Sequence[Commit] = ()

    @classmethod
    def from_record(cls, record: Record) -> Commit:
        mark = record["mark"] and IdempotencyKey(*record["mark"])
        carried = tuple(map(cls.from_record, record.get("carried", ())))
        return cls(**{**record, "mark": mark, "carried": carried})

    def as_log_entry(self) -> Record:
        """Return this commit as a record matching the ``COMMIT_LOG`` schema."""
        values = asdict(self) | {
            "committed_at": datetime.fromisoformat(self.committed_at).astimezone(
                timezone.utc
            ),
            "writer": self.mark and self.mark.writer,
        }
        return {name: values[name] for name in COMMIT_LOG.names}


def count_rows_written(commits: Sequence[Commit]) -> int:
    """Return the total number of rows written by the commits, according to the log."""
    return sum(commit.rows_written for commit in commits)


def expand_retained_commits(commits: Sequence[Commit]) -> list[Commit]:
    """Flatten the commits so that each is followed by the entries it carries forward."""
    return [
        entry
        for commit in commits
        for entry in (replace(commit, carried=()), *commit.carried)
    ]


def get_written_partitions(commits: Sequence[Commit]) -> set[str]:
    return {partition for commit in commits for partition in commit.partitions or ()}


def prune_commits(
    commits: Sequence[Commit], partitions: Collection[str]
) -> list[Commit]:
    """Restrict a partitioned table's commits to ``partitions``, dropping those with no match."""
    pruned = (
        replace(c, partitions=[p for p in c.partitions if p in partitions])
        for c in commits
    )
    return [commit for commit in pruned if commit.partitions]


def _version_folder(version: int) -> str:
    return f"commit_version={version}"


class VersionedTable:
    """A stored table that is written by overwrite and append commits."""

    def __init__(self, location: StoragePath, metadata: Record):
        self.spark = location.spark
        self.location = location
        self.path = location.path
        self.schema = StructType.fromJson(metadata["schema"])
        self.partition_by: list[str] = metadata["partition_by"]
        self.properties: Record = metadata["properties"]
        self.file_order: Sequence[Column] = ()
        self._log = RecordLog(location / "_commits")
        self._retention = RecordLog(location / "_retention")
        self._own_folders: dict[str, ManagedFolder] = {}

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        """Return whether a table exists at ``path``, with or without commits."""
        return (StoragePath(spark, path) / _TABLE_METADATA_FILE).exists()

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> VersionedTable:
        """Open an existing table."""
        if not cls.exists(spark, path):
            raise TableNotFoundError(f"there is no table at {path}")
        location = StoragePath(spark, path)
        return cls(location, (location / _TABLE_METADATA_FILE).read_json())

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        properties: Record | None = None,
    ) -> VersionedTable:
        """Create the table if it does not exist; otherwise open it and validate its definition."""
        if reserved_cols := _PATH_PARTITION_COLUMNS.intersection(schema.names):
            raise SchemaError(
                f"a stored table cannot have a column named {', '.join(reserved_cols)}"
            )
        location = StoragePath(spark, path)
        metadata = {
            "schema": schema.jsonValue(),
            "partition_by": list(partition_by),
            "properties": properties or {},
        }
        declared = cls(location, metadata)
        if cls.exists(spark, path):
            existing = cls.open(spark, path)
            if existing.describe() != declared.describe():
                raise SchemaError(
                    f"{path} holds {existing.describe()}, not {declared.describe()}"
                )
        elif location.count("[!_.]*"):
            raise SchemaError(
                f"{path} holds files that are not a table of this library"
            )
        else:
            location.publish_json(_TABLE_METADATA_FILE, metadata)
        return declared

    def describe(self) -> Record:
        """Return the ordered column names and types, partition columns and table properties."""
        fields = [field.simpleString() for field in self.schema]
        return {"columns": fields, "partition_by": self.partition_by, **self.properties}

    def commits(self) -> Iterator[Commit]:
        """Iterate over the commits, newest first."""
        self._log.refresh()
        return map(Commit.from_record, self._log.newest_first())

    def newest_commit(self) -> Commit | None:
        """Return the latest commit, or None if there are no commits."""
        return next(self.commits(), None)

    def next_version(self) -> int:
        """Return the version number of the next commit."""
        latest = self.newest_commit()
        return latest.commit_version + 1 if latest else 0

    def last_commit_of(self, writer: str, min_version: int = 0) -> Commit | None:
        """Return the latest commit with an :class:`IdempotencyKey` from ``writer``.

        Commits before ``min_version`` are not searched.
        """
        recent = takewhile(
            lambda commit: commit.commit_version >= min_version, self.commits()
        )
        return next((c for c in recent if c.mark and c.mark.writer == writer), None)

    def has_applied(self, mark: IdempotencyKey) -> bool:
        """Return whether this write, or a later one from the same writer, has been committed."""
        last_commit = self.last_commit_of(mark.writer, mark.since)
        return last_commit is not None and last_commit.mark.number >= mark.number

    def has_expired(self, version: int) -> bool:
        """Return whether :meth:`expire` has made a version unreadable."""
        return version < self._retained("oldest_readable")

    def live_commits(self, version: int | None = None) -> list[Commit]:
        """Return the commits that make up a version (default: latest), newest first."""
        live = []
        for commit in self.commits():
            if version is not None and commit.commit_version > version:
                continue
            live.append(commit)
            if commit.write_mode == OVERWRITE:
                break
        if version is not None:
            if not live or live[0].commit_version != version:
                raise UnknownVersionError(f"{self.path} has no version {version}")
            if self.has_expired(version):
                raise UnknownVersionError(
                    f"version {version} of {self.path} has expired"
                )
        return live

    def appends_since(
        self, version: int, end_version: int | None = None
    ) -> list[Commit] | None:
        """Return the appends after ``version`` through ``end_version``, or None if overwritten."""
        live = self.live_commits(end_version)
        if version not in [commit.commit_version for commit in live]:
            return None
        return [commit for commit in live if commit.commit_version > version]

    def read(self, version: int | None = None) -> DataFrame:
        """Read the given version (default: latest), listing only that version's directories."""
        return self.read_commits(
            expand_retained_commits(self.live_commits(version))
        ).drop("commit_version")

    def read_commits(self, commits: Sequence[Commit]) -> DataFrame:
        """Read the rows written by the given commits, each with its ``commit_version``."""
        schema = columns(columns(commit_version=LongType()), self.schema.toNullable())
        paths = [
            f.path for c in commits if c.rows_written for f in self._folders_read(c)
        ]
        if not paths:
            null_cols = [
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(0).select(null_cols).limit(0)
        reader = self.spark.read.schema(schema).option(
            "basePath", (self.location / "data").path
        )
        return reader.parquet(*paths).select(schema.names)

    def log(self, commits: Sequence[Commit] = ()) -> DataFrame:
        """Return log entries for ``commits`` (default: all retained) without reading data files."""
        return self._as_log(commits or self._kept_commits())

    def history(self) -> TableHistory:
        """Return the commit log and the rows of every retained commit, as DataFrames."""
        retained_commits = self._kept_commits()
        log_df = self._as_log(retained_commits).select(TABLE_COMMITS.names)
        retention = self._retention.newest() or {}
        return TableHistory(
            log_df,
            self.read_commits(retained_commits),
            retention.get("oldest_readable"),
        )

    def storage_report(self) -> DataFrame:
        """Report the retention status and stored row count of every commit, expired or not."""
        commits = list(self.commits())
        stored_commits = [
            commit for commit in commits if self.folder_of(commit).exists()
        ]
        stored_df = self.read_commits(
            [replace(commit, partitions=None) for commit in stored_commits]
        )
        version = F.col("commit_version")
        stored_count = F.zeroifnull("count")
        is_carried = version.isin(
            [entry.commit_version for entry in self._still_carried()]
        )
        return (
            self._as_log(commits)
            .join(stored_df.groupBy(version).count(), "commit_version", "left")
            .select(
                version,
                (version >= self._retained("oldest_readable")).alias("retained"),
                ((version >= self._retained("oldest_needed")) | is_carried).alias(
                    "data_needed"
                ),
                stored_count.alias("rows_kept"),
                (F.col("rows_written") - stored_count).alias("rows_freed"),
            )
        )

    def append(self, rows: DataFrame, mark: IdempotencyKey | None = None) -> Commit:
        """Append ``rows`` to the table."""
        return self.commit(rows, APPEND, mark)

    def overwrite(self, rows: DataFrame, mark: IdempotencyKey | None = None) -> Commit:
        """Overwrite the table with ``rows``."""
        return self.commit(rows, OVERWRITE, mark)

    def rewrite(
        self, version: int, rows: DataFrame, carried: Sequence[Commit] = ()
    ) -> None:
        """Rewrite the latest ``version`` as ``rows`` plus the ``carried`` partitions.

        Fails if another run has committed since ``version``, to avoid a lost update.
        """
        check_no_conflict = partial(self._require_next_version, version + 1)
        self.commit(rows, OVERWRITE, before_publish=check_no_conflict, carried=carried)

    def commit(
        self,
        rows: DataFrame,
        mode: str,
        mark: IdempotencyKey | None = None,
        before_publish: Callable[[], None] | None = None,
        carried: Sequence[Commit] = (),
    ) -> Commit:
        """Atomically commit ``rows`` as the next version; any failure leaves the table unchanged.

        Columns are cast to their declared types. Nullable columns may be omitted, and a null in a
        non-nullable column fails the write. If the idempotency key ``mark`` was already applied,
        the write is skipped and that writer's latest commit is returned. The ``before_publish``
        hook runs after the data files are written and can abort the commit by raising.
        """
        version = self.next_version()
        if mark and self.has_applied(mark):
            return self.last_commit_of(mark.writer)
        rows = self._conform(rows)
        folder = self._new_folder()
        try:
            rows_written = self._write(rows, folder / _version_folder(version))
            if before_publish:
                before_publish()
            self._require_next_version(version)
        except BaseException:
            folder.remove()
            raise
        commit = Commit(
            commit_version=version,
            committed_at=datetime.now(timezone.utc).isoformat(),
            operation="WRITE",
            write_mode=mode,
            partition_by=json.dumps(self.partition_by),
            rows_written=rows_written,
            columns=rows.columns,
            folder=folder.name,
            mark=mark,
            partitions=self._partitions_in(folder / _version_folder(version)),
            carried=tuple(carried),
        )
        self._log.append(asdict(commit))
        return commit

    def compact(self) -> None:
        """Compact the current version's small appends into one commit with well-sized files."""
        if len(live := self.live_commits()) > 1:
            version = live[0].commit_version
            self.rewrite(
                version, self.read(version).hint("rebalance", *self.partition_by)
            )

    def copy_history(self, history: TableHistory) -> None:
        """Copy ``history`` into a new table in one write, preserving versions and timestamps."""
        if self.newest_commit():
            raise DaytallyError(f"{self.path} already has commits of its own")
        folder = self._new_folder()
        history_df = history.listed_rows().select("commit_version", *self.schema.names)
        history_df.write.partitionBy("commit_version", *self.partition_by).parquet(
            folder.path, "append"
        )
        log_df = history.versions().orderBy("commit_version").drop("position")
        for line in log_df.toJSON().toLocalIterator():
            entry = json.loads(line)
            self._log.append(
                asdict(Commit(**entry, columns=self.schema.names, folder=folder.name))
            )

    def expire(self, retained_versions: int) -> list[str]:
        """Expire all but the latest ``retained_versions`` versions and vacuum unreferenced data.

        Only directories written by this instance are deleted. The library never deletes data from
        earlier runs, so those paths are returned for the storage owner to clean up.
        """
        if retained_versions < 1:
            raise ValueError("at least one version must be retained")
        latest_versions = [
            c.commit_version for c in islice(self.commits(), retained_versions + 1)
        ]
        if len(latest_versions) > retained_versions and latest_versions[
            -2
        ] > self._retained("oldest_readable"):
            base_version = self.live_commits(latest_versions[-2])[-1].commit_version
            self._retention.append(
                {"oldest_readable": latest_versions[-2], "oldest_needed": base_version}
            )
        oldest_needed = self._retained("oldest_needed")
        orphaned_paths = []
        carried = self._still_carried()
        for commit in (
            commit for commit in self.commits() if commit.commit_version < oldest_needed
        ):
            referenced = get_written_partitions(
                [entry for entry in carried if entry.folder == commit.folder]
            )
            unreferenced = (
                [p for p in commit.partitions if p not in referenced]
                if referenced
                else None
            )
            for folder in self._folders_read(replace(commit, partitions=unreferenced)):
                if owned_folder := self._own_folders.get(commit.folder):
                    owned_folder.remove(
                        folder.path.removeprefix(f"{owned_folder.path}/")
                    )
                elif folder.exists():
                    orphaned_paths.append(folder.path)
        return orphaned_paths

    def folder_of(self, commit: Commit) -> StoragePath:
        return (
            self.location
            / "data"
            / commit.folder
            / _version_folder(commit.commit_version)
        )

    def _folders_read(self, commit: Commit) -> list[StoragePath]:
        folder = self.folder_of(commit)
        return (
            [folder]
            if commit.partitions is None
            else [folder / p for p in commit.partitions]
        )

    def _partitions_in(self, folder: StoragePath) -> list[str] | None:
        return folder.names(f"{self.partition_by[0]}=*") if self.partition_by else None

    def _still_carried(self) -> list[Commit]:
        oldest_needed = self._retained("oldest_needed")
        retained_commits = takewhile(
            lambda commit: commit.commit_version >= oldest_needed, self.commits()
        )
        return [entry for commit in retained_commits for entry in commit.carried]

    def _kept_commits(self) -> list[Commit]:
        oldest_needed = self._retained("oldest_needed")
        retained_commits = list(
            takewhile(
                lambda commit: commit.commit_version >= oldest_needed, self.commits()
            )
        )
        if not retained_commits:
            raise TableNotFoundError(f"{self.path} has no commit log yet")
        return retained_commits

    def _as_log(self, commits: Sequence[Commit]) -> DataFrame:
        entries = [commit.as_log_entry() for commit in commits]
        arrow_table = pa.Table.from_pylist(entries, to_arrow_schema(COMMIT_LOG))
        return self.spark.createDataFrame(arrow_table, COMMIT_LOG)

    def _require_next_version(self, version: int) -> None:
        if self.next_version() != version:
            raise ConcurrentRunError(
                f"another run has written to {self.path} in the meantime"
            )

    def _retained(self, limit: str) -> float:
        self._retention.refresh()
        record = self._retention.newest()
        return record[limit] if record else float("-inf")

    def _new_folder(self) -> ManagedFolder:
        folder = ManagedFolder(self.location / "data", "write=w")
        self._own_folders[folder.name] = folder
        return folder

    def _conform(self, rows: DataFrame) -> DataFrame:
        input_cols = set(rows.columns)
        missing_cols = [
            f.name for f in self.schema if not f.nullable and f.name not in input_cols
        ]
        if missing_cols:
            raise SchemaError(f"rows for {self.path} lack {', '.join(missing_cols)}")
        return rows.to(
            StructType([f for f in self.schema.toNullable() if f.name in input_cols])
        )

    def _write(self, rows: DataFrame, folder: StoragePath) -> int:
        """Write the data files, counting rows and NOT NULL violations in the same pass."""
        required_cols = [field.name for field in self.schema if not field.nullable]
        observation = Observation()
        count_exprs = [
            F.count("*").alias("_rows"),
            *[F.count(name).alias(name) for name in required_cols],
        ]
        rows = rows.observe(observation, *count_exprs)
        if self.file_order:
            rows = rows.sortWithinPartitions(*self.partition_by, *self.file_order)
        rows.write.partitionBy(*self.partition_by).parquet(folder.path)
        metrics = observation.get
        row_count = metrics.pop("_rows")
        violations = [
            f"{row_count - n} null in {name}"
            for name, n in metrics.items()
            if n < row_count
        ]
        if violations:
            raise SchemaError(f"rows for {self.path} have {', '.join(violations)}")
        return row_count
