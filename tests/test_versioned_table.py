from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from daytally.errors import (
    ConcurrentRunError,
    SchemaError,
    TableNotFoundError,
    UnknownVersionError,
)
from daytally.operators.history import APPEND
from daytally.queries import versions
from daytally.schemas import (
    COMMIT_ROWS,
    NEW_TRANSACTIONS,
    PARSED_TRANSACTIONS,
    TRANSACTIONS,
)
from daytally.sources.inputs import read_declared, read_history
from daytally.sources.versioned import IdempotencyKey, VersionedTable
from tests.comparing import assert_same_table
from tests.tables import NEW_YEAR, at, make_df


@pytest.fixture
def table(spark, path):
    return VersionedTable.create(spark, path("table"), NEW_TRANSACTIONS)


@pytest.fixture
def batch(spark):
    return lambda *ids: make_df(spark, [(txn_id, "C", 1.0, at(1)) for txn_id in ids])


def ids(df):
    return "".join(sorted(row.transaction_id for row in df.collect()))


def list_commit_folders(table):
    return {folder.name for folder in Path(table.path).glob("data/*/commit_version=*")}


def test_every_version_stays_readable(spark, table, batch):
    table.overwrite(batch("a"))
    table.append(batch("b", "b"))
    table.overwrite(batch())
    table.append(batch("c"))
    reopened = VersionedTable.open(spark, table.path)
    assert [ids(reopened.read(version)) for version in range(4)] == [
        "a",
        "abb",
        "",
        "c",
    ]
    assert ids(reopened.read()) == "c"
    log_df = (
        reopened.history()
        .versions()
        .select("commit_version", "write_mode", "rows_written")
    )
    assert log_df.collect() == [
        (3, "Append", 1),
        (2, "Overwrite", 0),
        (1, "Append", 2),
        (0, "Overwrite", 1),
    ]


def test_time_travel_by_timestamp(table, batch):
    table.overwrite(batch("a"))
    between_commits = datetime.now(timezone.utc)
    table.overwrite(batch("b"))
    history = table.history()
    assert [history.version_at(ts) for ts in (NEW_YEAR, between_commits)] == [None, 0]


def test_unknown_version_raises(spark, table, batch, odd_dir):
    table.overwrite(batch("a"))
    with pytest.raises(UnknownVersionError):
        table.read(1)
    with pytest.raises(UnknownVersionError):
        read_history(spark, odd_dir).snapshot(6)


def test_missing_table_or_commit_log_raises(spark, table, path):
    for read in (
        lambda: VersionedTable.open(spark, path("nothing")),
        lambda: read_history(spark, path("nothing")),
        lambda: read_declared(spark, path("nothing"), TRANSACTIONS),
        table.history,
    ):
        with pytest.raises(TableNotFoundError):
            read()


def test_table_can_be_overwritten_with_query_on_itself(table, batch):
    table.overwrite(batch("a", "b"))
    table.overwrite(table.read().where("transaction_id = 'b'"))
    assert ids(table.read()) == "b"


def test_failed_write_leaves_no_version_or_files(table, batch):
    table.overwrite(batch("a"))
    with pytest.raises(SchemaError, match="1 null in transaction_id"):
        table.overwrite(batch("b", None))
    with pytest.raises(SchemaError, match="lack amount"):
        table.overwrite(batch("b").drop("amount"))
    with pytest.raises(PySparkException):
        table.overwrite(table.read().withColumn("merchant", F.raise_error("disk full")))
    assert ids(table.read()) == "a"
    assert list_commit_folders(table) == {"commit_version=0"}


def test_write_with_idempotency_key_is_applied_once(spark, table, batch):
    table.append(batch("a"), IdempotencyKey("one", 0))
    table.append(batch("b"), IdempotencyKey("other", 0))
    reopened = VersionedTable.open(spark, table.path)
    assert reopened.append(batch("x"), IdempotencyKey("one", 0)).commit_version == 0
    reopened.append(batch("c"), IdempotencyKey("one", 1))
    assert ids(table.read()) == "abc"


def test_commit_conflict_fails_second_writer(spark, table, batch):
    other_writer = VersionedTable.open(spark, table.path)
    with pytest.raises(ConcurrentRunError):
        table.commit(
            batch("a"), APPEND, before_publish=lambda: other_writer.append(batch("b"))
        )
    assert ids(table.read()) == "b"
    assert len(list(Path(table.path).glob("data/*"))) == 1


def test_create_rejects_path_with_different_schema_or_unversioned_data(
    spark, table, batch, path
):
    with pytest.raises(SchemaError):
        VersionedTable.create(spark, table.path, PARSED_TRANSACTIONS)
    batch("a").write.parquet(path("plain"))
    with pytest.raises(SchemaError):
        VersionedTable.create(spark, path("plain"), TRANSACTIONS)


def test_create_rejects_reserved_partition_column(spark, path):
    with pytest.raises(SchemaError, match="commit_version"):
        VersionedTable.create(spark, path("table"), COMMIT_ROWS)


def test_read_rejects_source_missing_declared_column(spark, batch, path):
    batch("a").withColumnRenamed("amount", "value").write.parquet(path("plain"))
    with pytest.raises(SchemaError, match="amount:float"):
        read_declared(spark, path("plain"), TRANSACTIONS)


def test_expire_deletes_unreferenced_commits_and_keeps_retained_snapshots(
    spark, odd_dir, path
):
    history = read_history(spark, odd_dir)
    copy = VersionedTable.create(spark, path("copy"), TRANSACTIONS)
    copy.copy_history(history)
    assert copy.expire(retained_versions=2) == []
    assert list_commit_folders(copy) == {
        f"commit_version={version}" for version in (20, 22, 25)
    }
    for version in (22, 25):
        expected = history.snapshot(version).drop("commit_version")
        assert_same_table(copy.read(version).toArrow(), expected.toArrow())
    for version in (11, 20):
        with pytest.raises(UnknownVersionError, match="expired"):
            VersionedTable.open(spark, copy.path).read(version)


def test_queries_reject_expired_version_whose_rows_are_still_stored(
    spark, batch, tmp_path
):
    data_dir = str(tmp_path)
    table = VersionedTable.create(
        spark, f"{data_dir}/customer_transactions", TRANSACTIONS
    )
    table.overwrite(batch("a"))
    expired_commit = table.overwrite(batch("b"))
    table.append(batch("c"))
    assert table.storage_report().where("rows_freed > 0").isEmpty()
    table.expire(retained_versions=1)
    committed_at = datetime.fromisoformat(expired_commit.committed_at)
    for read in [
        lambda: versions.snapshot_as_of_version(spark, data_dir, 1),
        lambda: versions.snapshot_as_of_time(spark, data_dir, committed_at),
        lambda: versions.snapshot_as_of_time(
            spark, data_dir, committed_at - timedelta(days=1)
        ),
        lambda: versions.snapshot_diff(spark, data_dir, 1, 2),
        lambda: versions.snapshot_diff(spark, data_dir),
    ]:
        with pytest.raises(UnknownVersionError, match="expired"):
            read()
    assert ids(versions.snapshot_as_of_version(spark, data_dir, 2)) == "bc"
    assert sorted(table.storage_report().collect()) == [
        (0, False, False, 0, 1),
        (1, False, True, 1, 0),
        (2, True, True, 1, 0),
    ]


def test_expire_reports_folders_from_earlier_runs_without_deleting_them(
    spark, table, batch
):
    table.overwrite(batch("a"))
    table.overwrite(batch("b"))
    later_run = VersionedTable.open(spark, table.path)
    [folder] = later_run.expire(retained_versions=1)
    assert folder.endswith("commit_version=0") and Path(folder).exists()
    assert later_run.expire(retained_versions=5) == [folder]
    with pytest.raises(UnknownVersionError):
        table.read(0)


def test_task_retry_writes_and_counts_rows_once(table, batch):
    def fail_first_attempt_after_last_row(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    df = batch(*"abc").coalesce(1)
    commit = table.overwrite(
        df.mapInArrow(fail_first_attempt_after_last_row, df.schema)
    )
    assert (commit.rows_written, ids(table.read())) == (3, "abc")


def test_compaction_preserves_rows_and_idempotency_keys(table, batch):
    for batch_id, txn_id in enumerate("aab"):
        table.append(batch(txn_id), IdempotencyKey("stream", batch_id))
    table.compact()
    table.append(batch("x"), IdempotencyKey("stream", 2))
    assert (ids(table.read()), len(table.live_commits())) == ("aab", 1)
