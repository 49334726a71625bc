"""Time travel over a table represented by a commit log and the rows written by each commit.

A version's snapshot contains the rows of all logged commits from the last overwrite at or before
it (or the first commit if there is none) through that version. The log has one row per commit, so
windows over it do not grow with data volume.
"""

from dataclasses import dataclass, replace
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daytally.errors import UnknownVersionError
from daytally.operators.broadcasts import broadcast_if_small

OVERWRITE = "Overwrite"
APPEND = "Append"


@dataclass(frozen=True)
class VersionRange:
    """The inclusive commit range of a snapshot; both bounds are None before the first commit.

    ``may_have_gaps`` is false if the logged versions in the range are known to be contiguous.
    """

    first: int | None = None
    last: int | None = None
    may_have_gaps: bool = True

    def holds_row(self) -> Column:
        """Return a range predicate on ``commit_version`` that can be pushed down to the scan."""
        if self.last is None:
            return F.lit(False)
        return F.col("commit_version").between(self.first, self.last)


def _is_overwrite() -> Column:
    return F.col("write_mode") == OVERWRITE


@dataclass(frozen=True)
class TableHistory:
    """A commit log and all written rows, each tagged with its ``commit_version``.

    Versions before ``oldest_readable`` have expired. Their rows may still appear in later
    snapshots, but requesting an expired version by number or timestamp raises an error.
    """

    commits: DataFrame
    rows: DataFrame
    oldest_readable: int | None = None

    def highest_version(self, condition: Column | None = None) -> int | None:
        """Return the highest version among commits matching ``condition``, or None."""
        commits = self.commits if condition is None else self.commits.where(condition)
        latest_commit = (
            commits.select("commit_version").orderBy(F.desc("commit_version")).first()
        )
        return latest_commit and latest_commit[0]

    def version_at(self, timestamp: datetime) -> int | None:
        """Return the version as of ``timestamp``, which must be timezone-aware."""
        if timestamp.tzinfo is None:
            raise ValueError("the instant needs a time zone")
        return self._unless_expired(
            self.highest_version(F.col("committed_at") <= F.lit(timestamp))
        )

    def version_before(self, version: int | None) -> int | None:
        """Return the previous logged version, or None if there is none or ``version`` is None."""
        if version is None:
            return None
        return self._unless_expired(
            self.highest_version(F.col("commit_version") < version)
        )

    def last_overwrite(self) -> int | None:
        """Return the version of the latest overwrite, or None if the table only has appends."""
        return self.highest_version(_is_overwrite())

    def range_of(self, version: int | None) -> VersionRange:
        """Return the commit range of a version's snapshot. None means the initial empty table."""
        if version is None:
            return VersionRange(may_have_gaps=False)
        self._unless_expired(version)
        version_range = self._range_of_newest(
            self.commits.where(F.col("commit_version") <= version)
        )
        if version_range.last != version:
            raise UnknownVersionError(f"the commit log has no version {version}")
        return version_range

    def current_range(self) -> VersionRange:
        """Return the commit range of the latest snapshot."""
        return self._range_of_newest(self.commits)

    def versions_in(self, version_range: VersionRange) -> list[int]:
        """Return the logged versions in a range, in ascending order."""
        logged_versions = self.commits.where(version_range.holds_row()).select(
            "commit_version"
        )
        return sorted(version for (version,) in logged_versions.collect())

    def listed_rows(self) -> DataFrame:
        """Return rows whose commit is in the log, excluding those from incomplete writes."""
        logged_versions = broadcast_if_small(self.commits.select("commit_version"))
        return self.rows.join(logged_versions, "commit_version", "left_semi")

    def rows_in(self, *ranges: VersionRange) -> DataFrame:
        """Return committed rows in any of the ranges, using a plain scan if there are no gaps."""
        has_gaps = any(version_range.may_have_gaps for version_range in ranges)
        rows = self.listed_rows() if has_gaps else self.rows
        return rows.where(
            reduce(or_, [version_range.holds_row() for version_range in ranges])
        )

    def snapshot(self, version: int | None) -> DataFrame:
        """Return the table as of ``version``, including each row's ``commit_version``."""
        return self.rows_in(self.range_of(version))

    def current_snapshot(self) -> DataFrame:
        """Return the live rows: the last overwrite and all subsequent appends."""
        return self.rows_in(self.current_range())

    def part(self, version_range: VersionRange) -> "TableHistory":
        """Restrict the history to a range, which must start at a snapshot's base commit."""
        in_range = version_range.holds_row()
        return replace(
            self, commits=self.commits.where(in_range), rows=self.rows.where(in_range)
        )

    def timeline(self) -> DataFrame:
        """Return the commit log with sequence numbers and snapshot boundaries.

        ``step`` numbers the commits from 1. A commit's snapshot starts at ``base_step``, and its
        rows are live until ``end_step`` (exclusive).
        """
        version_window = Window.orderBy("commit_version")
        cumulative_window = version_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        step = F.col("step")
        return (
            self.commits.withColumn("step", F.row_number().over(version_window))
            .withColumn(
                "base_step",
                F.max(F.when(_is_overwrite(), step).otherwise(1)).over(
                    cumulative_window
                ),
            )
            .withColumn(
                "end_step", F.max(step).over(Window.partitionBy("base_step")) + 1
            )
        )

    def row_counts(self) -> DataFrame:
        """Return the timeline with per-version ``rows_written``, ``live_rows`` and ``stored_rows``."""
        total_written = F.sum("rows_written")
        return self._with_rows_written(self.timeline()).withColumns(
            {
                "live_rows": total_written.over(
                    Window.partitionBy("base_step").orderBy("step")
                ),
                "stored_rows": total_written.over(Window.orderBy("step")),
            }
        )

    def versions(self) -> DataFrame:
        """Return the commits, newest first, with ``rows_written`` and a 1-based ``position``."""
        position = F.row_number().over(Window.orderBy(F.desc("commit_version")))
        ranked_commits = self._with_rows_written(self.commits).withColumn(
            "position", position
        )
        return ranked_commits.orderBy("position")

    def _unless_expired(self, version: int | None) -> int | None:
        """Return ``version``, raising if it has expired.

        None, the initial empty table, counts as expired once any version has expired.
        """
        if self.oldest_readable is not None and (
            version is None or version < self.oldest_readable
        ):
            raise UnknownVersionError(
                f"the versions before {self.oldest_readable} have expired"
            )
        return version

    def _with_rows_written(self, commits: DataFrame) -> DataFrame:
        counts = self.rows.groupBy("commit_version").agg(
            F.count("*").alias("rows_written")
        )
        return commits.join(counts, "commit_version", "left").fillna(
            {"rows_written": 0}
        )

    @staticmethod
    def _range_of_newest(commits: DataFrame) -> VersionRange:
        version = F.col("commit_version")
        base_version = F.coalesce(
            F.max(F.when(_is_overwrite(), version)), F.min(version)
        )
        is_contiguous = F.try_subtract(F.max(version), F.min(version)).eqNullSafe(
            F.count("*") - 1
        )
        return VersionRange(
            *commits.agg(base_version, F.max(version), ~is_contiguous).first()
        )
