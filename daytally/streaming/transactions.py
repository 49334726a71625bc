"""Streaming jobs that incrementally update transaction tables.

Per-ID state is held by Spark's built-in aggregation, which collapses duplicates before the shuffle.
Each batch writes only the affected IDs. No watermark is set, as late records are always accepted.
"""

import time
from collections.abc import Callable
from dataclasses import replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, TimestampType

from daytally.errors import RunStopped
from daytally.operators.dedup import keep_latest, parse_times
from daytally.operators.history import APPEND, TableHistory
from daytally.plans.ingest import JsonLineIngestor
from daytally.schemas import (
    COMMIT_ROWS,
    INCOMING_RECORDS,
    LANDED_LINES,
    PARSED_TRANSACTIONS,
    columns,
)
from daytally.sources.keyed import KeyedTable
from daytally.sources.versioned import IdempotencyKey, VersionedTable
from daytally.streaming.feed import Feed

LATEST_STATES = columns(
    PARSED_TRANSACTIONS, records_seen=LongType(), first_received_at=TimestampType()
)
REPLICA = columns(
    PARSED_TRANSACTIONS, first_version=LongType(), last_version=LongType()
)


def ingest_lines(feed: Feed, records_path: str, quarantine_path: str) -> VersionedTable:
    """Append each incoming JSON line exactly once to either the records or the quarantine table."""
    ingestor = JsonLineIngestor(feed.spark, records_path, quarantine_path)
    feed.run(
        feed.read(LANDED_LINES),
        lambda df, idempotency_key: ingestor.take(df, APPEND, idempotency_key),
    )
    return ingestor.records


def track_latest(feed: Feed, path: str) -> KeyedTable:
    """Maintain the latest row for each transaction, by event time rather than arrival time."""
    table = KeyedTable.create(feed.spark, path, LATEST_STATES, ["transaction_id"])
    latest_df = keep_latest(
        parse_times(feed.read(INCOMING_RECORDS)),
        records_seen=F.count("*"),
        first_received_at=F.min("received_at"),
    )
    feed.keep_current(latest_df, table)
    return table


def replicate_commits(
    feed: Feed, read_log: Callable[[], DataFrame], path: str
) -> KeyedTable:
    """Maintain a deduplicated replica of a versioned table whose committed rows arrive in ``feed``.

    A row's version comes from its column or a ``commit_version=N`` partition directory; a missing
    version fails the query. ``read_log`` returns the commit log, which must list a commit before
    its rows arrive. Rows from overwritten commits are ignored regardless of arrival time. A query's
    filter is fixed at startup, so the log is reread before each batch and a new commit restarts
    the query.
    """
    table = KeyedTable.create(feed.spark, path, REPLICA, ["transaction_id"])
    path_version = F.regexp_extract(
        "_metadata.file_path", r"/commit_version=(-?\d+)/", 1
    )
    missing_version_error = F.raise_error(
        F.concat(F.lit("no commit_version in "), "_metadata.file_path")
    )
    version = F.coalesce(
        "commit_version", path_version.try_cast("long"), missing_version_error
    )
    stream_df = feed.read(COMMIT_ROWS).withColumn("commit_version", version)
    available_now_feed = replace(feed, interval_seconds=None)
    while True:
        if _sync_replica(
            available_now_feed, lambda: TableHistory(read_log(), stream_df), table
        ):
            if not feed.interval_seconds:
                return table
            time.sleep(feed.interval_seconds)


def replicate_table(
    source: VersionedTable, path: str, interval_seconds: int | None
) -> KeyedTable:
    """Sync a deduplicated replica of a :class:`VersionedTable`, once or at an interval.

    The source writes data files before committing them, and some may never be committed.
    Replication therefore follows the commit log instead of streaming the directory.
    """
    table = KeyedTable.create(source.spark, path, REPLICA, ["transaction_id"])
    while True:
        if latest_commit := source.newest_commit():
            _copy_commits(source, latest_commit.commit_version, table)
        if not interval_seconds:
            return table
        time.sleep(interval_seconds)


def _copy_commits(source: VersionedTable, version: int, table: KeyedTable) -> None:
    idempotency_key = IdempotencyKey("follow", version)
    last_sync = table.versions.last_commit_of("follow")
    appends = last_sync and source.appends_since(last_sync.mark.number, version)
    if appends is None:
        table.replace(
            _build_replica_rows(source.read_commits(source.live_commits(version))),
            idempotency_key,
        )
    elif appends:
        appended_df = source.read_commits(appends)
        updates_df = _build_replica_rows(appended_df)
        merged_df = keep_latest(
            updates_df.unionByName(
                table.read_near(appended_df).join(updates_df, table.key, "left_semi")
            ),
            first_version=F.min("first_version"),
            last_version=F.max("last_version"),
        )
        table.upsert(merged_df, idempotency_key)


def _build_replica_rows(df: DataFrame) -> DataFrame:
    return keep_latest(
        parse_times(df.where(F.isnotnull("transaction_id"))),
        first_version=F.min("commit_version"),
        last_version=F.max("commit_version"),
    )


def _sync_replica(
    feed: Feed, read_history: Callable[[], TableHistory], table: KeyedTable
) -> bool:
    """Apply the available rows to the replica; return False if a new commit interrupts the sync.

    Each overwrite truncates the replica and uses a new checkpoint, so no stale state remains.
    """
    history = read_history()
    version_range = history.current_range()
    if version_range.first is None:
        return True

    def has_new_commit() -> bool:
        return read_history().highest_version() != version_range.last

    def check_no_new_commit() -> None:
        if has_new_commit():
            raise RunStopped(
                f"the commit log has moved on from version {version_range.last}"
            )

    table.replace(table.read().limit(0), IdempotencyKey("reset", version_range.first))
    range_feed = replace(
        feed, checkpoint=f"{feed.checkpoint}/from-{version_range.first}"
    )
    try:
        range_feed.keep_current(
            _build_replica_rows(history.rows_in(version_range)),
            table,
            check_no_new_commit,
        )
    except StreamingQueryException:
        if has_new_commit():
            return False
        raise
    return True
