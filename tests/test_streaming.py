"""Tests for streaming jobs under crashes, restarts and out-of-order records."""

import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from daytally import schemas
from daytally.sources.inputs import read_stored_table
from daytally.sources.versioned import VersionedTable
from daytally.streaming import monitors, totals, transactions
from tests.tables import (
    NEW_YEAR,
    at,
    to_multiset,
    make_df,
    make_timestamp,
    january,
    write_landing_file,
    collect_rows,
)


def land_records(feed, received_at, rows):
    write_landing_file(
        feed, schemas.INCOMING_RECORDS, [(0, received_at, False, *row) for row in rows]
    )


def crash_after_first_commit(monkeypatch, run_stream):
    """Run a stream and fail it after its first table commit, before Spark checkpoints the batch."""
    original_commit = VersionedTable.commit

    def commit_then_fail(*args, **kwargs):
        original_commit(*args, **kwargs)
        raise OSError("power cut")

    with monkeypatch.context() as patch:
        patch.setattr(VersionedTable, "commit", commit_then_fail)
        with pytest.raises(StreamingQueryException, match="power cut"):
            run_stream()


def test_lines_are_ingested_exactly_once_after_crash(spark, feed, path, monkeypatch):
    def run_stream():
        return transactions.ingest_lines(feed, path("records"), path("quarantine"))

    valid_payload = (
        '{"transaction_id": "t", "customer_id": "C", "amount": 1, "timestamp": ""}'
    )
    write_landing_file(
        feed, schemas.LANDED_LINES, [(1, NEW_YEAR, valid_payload), (2, NEW_YEAR, "{")]
    )
    crash_after_first_commit(monkeypatch, run_stream)
    write_landing_file(feed, schemas.LANDED_LINES, [(3, NEW_YEAR, valid_payload)])
    assert collect_rows(run_stream().read(), "line_no") == to_multiset((1,), (3,))
    assert collect_rows(
        read_stored_table(spark, path("quarantine")), "line_no", "payload"
    ) == to_multiset((2, "{"))


def test_state_recovers_after_crash_and_keeps_latest_record(feed, path, monkeypatch):
    def run_stream():
        return transactions.track_latest(feed, path("latest"))

    land_records(feed, make_timestamp(5), [("t", "C", 2.0, at(4))] * 2)
    crash_after_first_commit(monkeypatch, run_stream)
    land_records(feed, make_timestamp(9), [("t", "C", 1.0, at(1))])
    actual_rows = collect_rows(
        run_stream().read(), "amount", "records_seen", "first_received_at"
    )
    assert actual_rows == to_multiset((2.0, 3, make_timestamp(5)))


def test_stream_with_trigger_interval_runs_until_stopped(spark, feed, path):
    interval_feed = replace(feed, interval_seconds=1, state_partitions=2)
    with ThreadPoolExecutor() as pool:
        future = pool.submit(transactions.track_latest, interval_feed, path("latest"))
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            for day in (1, 2):
                land_records(feed, make_timestamp(day), [("t", "C", day, at(day))])
                while (
                    sum(progress.numInputRows for progress in query.recentProgress)
                    < day
                ):
                    query.processAllAvailable()
        finally:
            query.stop()
    assert collect_rows(
        future.result().read(), "amount", "records_seen"
    ) == to_multiset((2.0, 2))


def test_batches_from_new_checkpoint_are_not_skipped_as_already_applied(feed, path):
    land_records(feed, make_timestamp(1), [("a", "C", 1.0, at(1))])
    transactions.track_latest(feed, path("latest"))
    land_records(feed, make_timestamp(2), [("b", "C", 1.0, at(2))])
    table = transactions.track_latest(
        replace(feed, checkpoint=path("fresh")), path("latest")
    )
    assert collect_rows(table.read(), "transaction_id", "records_seen") == to_multiset(
        ("a", 1), ("b", 1)
    )


def test_totals_move_between_serving_table_and_quarantine(
    spark, feed, path, monkeypatch
):
    def run_stream():
        totals.maintain_totals(feed, path("serving"), path("quarantine"))
        output_dfs = [
            read_stored_table(spark, path(name)) for name in ("serving", "quarantine")
        ]
        return [collect_rows(df, "customer_id", "daily_total") for df in output_dfs]

    write_landing_file(
        feed, schemas.TRANSACTIONS, [("a", None, 1.0, at(1)), ("b", "B", 2.0, at(1))]
    )
    assert run_stream() == [to_multiset(("B", 2.0)), to_multiset((None, 1.0))]
    write_landing_file(
        feed,
        schemas.TRANSACTIONS,
        [("a", "A", 1.0, at(2)), ("b", "B", 0.004, at(1, "13:00:00"))],
    )
    crash_after_first_commit(monkeypatch, run_stream)
    assert run_stream() == [to_multiset(("A", 1.0)), to_multiset(("B", 0.0))]


def test_late_batch_does_not_overwrite_newer_total(spark, feed, path):
    write_landing_file(
        feed,
        schemas.LOAD_BATCHES,
        [(5, "C", january(1), 5.0), (6, "C", january(1), 0.0)],
    )
    write_landing_file(feed, schemas.LOAD_BATCHES, [(4, "C", january(1), 4.0)])
    per_file_feed = replace(feed, max_bytes_per_batch=1)
    table = totals.upsert_totals(per_file_feed, path("serving"), path("quarantine"))
    assert len(table.versions.live_commits()) == 2
    assert collect_rows(table.read(), "daily_total", "last_batch_no") == to_multiset(
        (5.0, 5)
    )
    rejected_rows = collect_rows(
        read_stored_table(spark, path("quarantine")), "batch_no", "reason"
    )
    assert rejected_rows == to_multiset((6, "non_positive_total"))


def test_overwrite_resets_replica_and_discards_overwritten_rows(spark, feed, path):
    commits = [(0, NEW_YEAR, "WRITE", "Overwrite", "[]")]

    def run_stream():
        table = transactions.replicate_commits(
            feed,
            lambda: make_df(spark, commits, schemas.TABLE_COMMITS),
            path("replica"),
        )
        return collect_rows(table.read(), "transaction_id", "amount", "first_version")

    write_landing_file(
        feed,
        schemas.COMMIT_ROWS,
        [(0, "a", "C", 9.0, at(9)), (0, "b", "C", 1.0, at(1))],
    )
    assert run_stream() == to_multiset(("a", 9.0, 0), ("b", 1.0, 0))
    commits.append((1, NEW_YEAR, "WRITE", "Overwrite", "[]"))
    assert run_stream() == to_multiset()
    write_landing_file(
        feed,
        schemas.COMMIT_ROWS,
        [(1, "a", "C", 2.0, at(2)), (0, "late", "C", 1.0, at(1))],
    )
    assert run_stream() == to_multiset(("a", 2.0, 1))


def test_concurrent_commit_after_log_read_is_replicated(spark, feed, path):
    commits = [(0, NEW_YEAR, "WRITE", "Overwrite", "[]")]

    def read_log_with_concurrent_commit():
        commit_log_df = make_df(spark, commits, schemas.TABLE_COMMITS)
        if len(commits) == 1:
            commits.append((1, NEW_YEAR, "WRITE", "Append", "[]"))
            write_landing_file(feed, schemas.COMMIT_ROWS, [(1, "b", "C", 1.0, at(1))])
        return commit_log_df

    write_landing_file(feed, schemas.COMMIT_ROWS, [(0, "a", "C", 1.0, at(1))])
    for _ in range(2):
        table = transactions.replicate_commits(
            feed, read_log_with_concurrent_commit, path("replica")
        )
    assert collect_rows(table.read(), "transaction_id", "last_version") == to_multiset(
        ("a", 0), ("b", 1)
    )


def test_replication_infers_commit_version_from_partition_directory_or_fails(
    spark, feed, path
):
    def run_stream():
        commit_log_df = make_df(
            spark, [(7, NEW_YEAR, "WRITE", "Overwrite", "[]")], schemas.TABLE_COMMITS
        )
        return transactions.replicate_commits(
            feed, lambda: commit_log_df, path("replica")
        )

    transactions_df = make_df(spark, [("a", "C", 1.0, at(1))])
    transactions_df.write.parquet(f"{feed.folder}/commit_version=7")
    assert collect_rows(
        run_stream().read(), "transaction_id", "last_version"
    ) == to_multiset(("a", 7))
    transactions_df.write.parquet(f"{feed.folder}/stray")
    with pytest.raises(StreamingQueryException, match="no commit_version"):
        run_stream()


def test_closed_totals_are_written_per_batch_for_affected_keys_only(spark, feed, path):
    initial_rows = [("moved", "A", 1.0, at(1)), ("idle", "B", 2.0, at(1))]
    land_records(feed, make_timestamp(1), initial_rows)
    land_records(
        feed, make_timestamp(5), [("moved", "A", 4.0, at(2)), ("late", "C", 8.0, at(1))]
    )
    land_records(feed, make_timestamp(6), [("late", "C", 0.0, at(1, "13:00:00"))])
    table = monitors.maintain_closed_totals(
        replace(feed, max_bytes_per_batch=1), path("totals")
    )
    jan_1, jan_2 = january(1), january(2)
    final_rows = [
        ("A", jan_1, 1.0, None),
        ("A", jan_2, None, 4.0),
        ("B", jan_1, 2.0, 2.0),
    ]
    assert [collect_rows(table.read(version)) for version in range(3)] == [
        to_multiset(("A", jan_1, 1.0, 1.0), ("B", jan_1, 2.0, 2.0)),
        to_multiset(*final_rows, ("C", jan_1, None, 8.0)),
        to_multiset(*final_rows),
    ]
    assert [commit.rows_written for commit in table.versions.commits()] == [1, 3, 2]


@pytest.fixture
def recent_totals(feed, path):
    """Return a function that processes one landed file per micro-batch with three days of state."""

    def run_stream():
        output_paths = [path(name) for name in ("serving", "quarantine", "refused")]
        per_file_feed = replace(feed, max_bytes_per_batch=1)
        table = totals.maintain_recent_totals(
            per_file_feed, *output_paths, horizon=timedelta(days=3)
        )
        return collect_rows(table.read(), "transaction_date", "daily_total")

    return run_stream


def test_bounded_state_deletes_files_of_evicted_records(feed, recent_totals):
    for day in (10, 20, 30, 40, 50):
        land_records(feed, make_timestamp(day), [(f"t{day}", "C", 1.0, at(day))])
    assert len(recent_totals()) == 5
    files = Path(feed.checkpoint, "ledger").rglob("*.parquet")
    stored_ids = {
        row["transaction_id"]
        for f in files
        for row in pq.ParquetFile(f).read().to_pylist()
    }
    assert stored_ids == {"t30", "t40", "t50"}


def test_bounded_state_applies_corrections_and_rejects_records_outside_horizon(
    spark, feed, path, recent_totals
):
    old_record = ("old", "C", 1.0, at(1))
    land_records(feed, make_timestamp(2), [old_record, ("moved", "C", 2.0, at(2))])
    land_records(feed, make_timestamp(4), [old_record, ("moved", "C", 4.0, at(4))])
    assert recent_totals() == to_multiset((january(1), 1.0), (january(4), 4.0))
    voided_record = ("void", "C", 0.0, at(6))
    land_records(
        feed,
        make_timestamp(6),
        [voided_record, old_record, ("x", "C", 1.0, "soon"), ("y", "C", 1.0, at(40))],
    )
    land_records(feed, make_timestamp(6), [voided_record])
    land_records(feed, make_timestamp(1), [old_record])
    assert recent_totals() == to_multiset((january(1), 1.0), (january(4), 4.0))
    retained_ids = collect_rows(
        read_stored_table(spark, f"{feed.checkpoint}/ledger"), "transaction_id"
    )
    assert retained_ids == to_multiset(("moved",), ("void",))
    assert collect_rows(
        read_stored_table(spark, path("refused")), "transaction_id", "reason"
    ) == to_multiset(
        ("old", "too_old"),
        ("old", "too_old"),
        ("x", "unreadable_time"),
        ("y", "too_far_ahead"),
    )


def test_far_future_record_does_not_block_on_time_records(feed, recent_totals):
    land_records(feed, make_timestamp(1), [("first", "C", 1.0, at(1))])
    land_records(
        feed,
        make_timestamp(300),
        [("ahead", "C", 2.0, at(300)), ("refused", "C", 9.0, at(1))],
    )
    recent_totals()
    land_records(
        feed,
        make_timestamp(2),
        [("fresh", "C", 4.0, at(2)), ("first", "C", 1.0, at(1))],
    )
    assert recent_totals() == to_multiset(
        (january(1), 1.0), (january(300), 2.0), (january(2), 4.0)
    )
