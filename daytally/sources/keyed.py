"""A merge-on-read table with one row per key, updated by upserts.

An upsert appends only the changed rows to a versioned table, so its cost scales with the change and
no files are rewritten. Reads deduplicate by key (last write wins). Pending changes are merged into
the base files by a separate job, :meth:`KeyedTable.compact`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StructType

from daytally.errors import SchemaError
from daytally.operators.broadcasts import ChangedKeyFilter
from daytally.operators.history import APPEND
from daytally.schemas import columns
from daytally.sources.versioned import (
    Commit,
    IdempotencyKey,
    VersionedTable,
    prune_commits,
    get_written_partitions,
    count_rows_written,
    expand_retained_commits,
)

# Optional tombstone column in upsert input: true deletes the key.
DELETED = "deleted"

_DATE, _MONTH = "transaction_date", "month"


def is_keyed_table(table: VersionedTable) -> bool:
    """Return whether a stored table was created as a :class:`KeyedTable`."""
    return "key" in table.properties


def _is_not_deleted() -> Column:
    return ~F.col(DELETED).eqNullSafe(True)


def _to_year_month(day: Column) -> Column:
    """Convert a date to a yyyymm integer, or 0 if it is null."""
    return F.zeroifnull(F.year(day) * 100 + F.month(day))


class KeyedTable:
    """A table with one row per key, backed by a versioned table. Key matching is null-safe."""

    def __init__(self, versions: VersionedTable):
        if not is_keyed_table(versions):
            raise SchemaError(f"the table at {versions.path} has no key")
        self.versions = versions
        self.path = versions.path
        self.key: list[str] = versions.properties["key"]
        internal_cols = (DELETED, *versions.partition_by)
        self.schema = StructType(
            [field for field in versions.schema if field.name not in internal_cols]
        )
        self.values = [name for name in self.schema.names if name not in self.key]
        self._by_month = bool(versions.partition_by)
        if self._by_month:
            versions.file_order = [F.col(self.key[0]), *map(F.desc, self.key[1:])]

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Open an existing table."""
        return cls(VersionedTable.open(spark, path))

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key_cols: Sequence[str],
        by_month: bool = False,
    ) -> Self:
        """Create the table if it does not exist; otherwise open it and validate its definition.

        With ``by_month``, the table is partitioned by the month of its ``transaction_date`` key
        column. Within a partition, rows are clustered by the first key column and sorted descending
        by the remaining key columns.
        """
        partition_cols = {_MONTH: IntegerType()} if by_month else {}
        storage_schema = columns(schema, **{DELETED: BooleanType()}, **partition_cols)
        return cls(
            VersionedTable.create(
                spark,
                path,
                storage_schema,
                list(partition_cols),
                {"key": list(key_cols)},
            )
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table at the given version (default: latest).

        Partitions without pending changes are scanned directly. In the others, only the changed
        keys are shuffled, provided the change set is small.
        """
        pending, affected, unaffected = self._parts(version)
        unaffected_df = self._visible(
            self.versions.read_commits(unaffected), unaffected
        )
        return (
            unaffected_df.unionByName(self._merged(pending, affected))
            if pending
            else unaffected_df
        )

    def read_where(
        self,
        condition: Column | None = None,
        first: date | None = None,
        last: date | None = None,
    ) -> DataFrame:
        """Read rows whose key matches ``condition`` and is dated ``first`` to ``last``, inclusive.

        Predicates are pushed down to each commit's scan, so only matching rows are merged and no
        broadcast is needed.
        """
        commits = self._filled_commits(None)
        df = self.versions.read_commits(commits)
        if condition is not None:
            df = df.where(condition)
        if first or last:
            date_bounds = F.lit(first or date.min), F.lit(last or date.max)
            df = df.where(F.col(_DATE).between(*date_bounds))
            if self._by_month:
                df = df.where(F.col(_MONTH).between(*map(_to_year_month, date_bounds)))
        return self._last_writes(df, commits)

    def read_near(self, keys_df: DataFrame) -> DataFrame:
        """Read rows with a key in ``keys_df``. May include other rows from the same months."""
        commits = self._filled_commits(None)
        df = self.versions.read_commits(commits)
        if self._by_month:
            row_count, months = keys_df.agg(
                F.count("*"), F.collect_set(_to_year_month(F.col(_DATE)))
            ).first()
            df = df.where(F.col(_MONTH).isin(months))
        else:
            row_count = keys_df.count()
        return self._last_writes(self.keys_of(keys_df, row_count).touched(df), commits)

    def keys_of(self, changes_df: DataFrame, changed_rows: int) -> ChangedKeyFilter:
        """Build a filter on the keys in ``changes_df``, which has at most ``changed_rows`` rows."""
        table_row_count = count_rows_written(self._filled_commits(None))
        return ChangedKeyFilter.of(changes_df, self.key, changed_rows, table_row_count)

    def read_touched(
        self, key_filter: ChangedKeyFilter, version: int | None = None
    ) -> DataFrame:
        """Read the rows of a version that match ``key_filter``. May include other rows."""
        commits = self._filled_commits(version)
        return self._last_writes(
            key_filter.touched(self.versions.read_commits(commits)), commits
        )

    def upsert(
        self,
        changes_df: DataFrame,
        mark: IdempotencyKey | None = None,
        before_publish: Callable[[], None] | None = None,
    ) -> Commit:
        """Atomically upsert ``changes_df``, which must have one row per key.

        Columns missing from ``changes_df`` keep their stored value and are null for new keys.
        """
        missing_cols = [name for name in self.key if name not in changes_df.columns]
        if missing_cols:
            raise SchemaError(f"changes to {self.path} lack {', '.join(missing_cols)}")
        if DELETED in changes_df.columns:
            value_cols = [name for name in self.values if name in changes_df.columns]
            changes_df = changes_df.withColumns(
                {name: F.when(_is_not_deleted(), F.col(name)) for name in value_cols}
            )
        if self._by_month:
            changes_df = changes_df.withColumn(
                _MONTH, _to_year_month(F.col(_DATE))
            ).repartition(self.key[0])
        return self.versions.commit(changes_df, APPEND, mark, before_publish)

    def replace(self, rows: DataFrame, mark: IdempotencyKey | None = None) -> Commit:
        """Overwrite the table with ``rows``, which must have one row per key."""
        return self.versions.overwrite(self._laid_out(rows), mark)

    def compact(self) -> None:
        """Merge pending changes into the base files without rewriting unchanged partitions."""
        if latest := self.versions.newest_commit():
            pending, affected, unaffected = self._parts(latest.commit_version)
            if pending:
                read = self.versions.read_commits
                carried = [
                    replace(commit, rows_written=read([commit]).count())
                    for commit in unaffected
                ]
                compacted_df = self._laid_out(self._merged(pending, affected))
                self.versions.rewrite(latest.commit_version, compacted_df, carried)

    def _filled_commits(self, version: int | None) -> list[Commit]:
        return [
            c
            for c in expand_retained_commits(self.versions.live_commits(version))
            if c.rows_written
        ]

    def _parts(
        self, version: int | None
    ) -> tuple[list[Commit], list[Commit], list[Commit]]:
        """Split a version into pending upserts, affected base commits and unaffected ones."""
        live = [
            c
            for c in self.versions.live_commits(version)
            if c.rows_written or c.carried
        ]
        pending = live[:-1]
        base = expand_retained_commits(live[-1:])
        if not self._by_month:
            return (pending, base, []) if pending else ([], [], base)
        months = get_written_partitions(pending)
        return (
            pending,
            prune_commits(base, months),
            prune_commits(base, get_written_partitions(base) - months),
        )

    def _merged(self, pending: Sequence[Commit], base: Sequence[Commit]) -> DataFrame:
        read = self.versions.read_commits
        commits = [*pending, *base]
        key_filter = self.keys_of(read(pending), count_rows_written(pending))
        merged_df = self._last_writes(key_filter.touched(read(commits)), commits)
        return key_filter.untouched(self._visible(read(base), base)).unionByName(
            merged_df
        )

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        """Range-partition rows so Parquet statistics narrow a lookup to one file per month."""
        if not self._by_month:
            return rows
        with_month_df = rows.withColumn(_MONTH, _to_year_month(F.col(_DATE)))
        return with_month_df.repartitionByRange(_MONTH, self.key[0])

    def _visible(self, rows: DataFrame, commits: Sequence[Commit]) -> DataFrame:
        if any(DELETED in commit.columns for commit in commits):
            rows = rows.where(_is_not_deleted())
        return rows.select(self.schema.names)

    def _last_writes(self, rows: DataFrame, commits: Sequence[Commit]) -> DataFrame:
        """Deduplicate by key, keeping each column's last written value, and drop deleted keys."""
        version = F.col("commit_version")

        def get_latest_value(name: str) -> Column:
            write_versions = [
                commit.commit_version for commit in commits if name in commit.columns
            ]
            # A tombstone clears every column, including those missing from its commit.
            is_written = version.isin(write_versions) | F.col(DELETED)
            return F.max_by(name, F.when(is_written, version)).alias(name)

        if len(commits) > 1:
            is_deleted = F.max_by(DELETED, version).alias(DELETED)
            rows = rows.groupBy(*self.key).agg(
                *map(get_latest_value, self.values), is_deleted
            )
        return self._visible(rows, commits)
