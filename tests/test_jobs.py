"""Tests for the stored output of batch jobs, including quality gate failures and reruns."""

from pathlib import Path

import pytest

from daytally.errors import QualityGateError
from daytally.plans import batches, etl, transactions
from daytally.plans.ingest import ingest_records, build_ingest_report
from daytally.plans.recovery import restore_last_good
from daytally.schemas import LOAD_BATCHES
from daytally.sources.inputs import read_history, read_stored_table
from daytally.sources.serving import (
    get_or_create_serving_table,
    initialize_serving_table,
)
from tests.tables import (
    NEW_YEAR,
    at,
    to_multiset,
    make_df,
    make_valid_records,
    january,
    collect_rows,
    make_serving_df,
)


def list_folder_names(table_path, pattern):
    return {folder.name for folder in Path(table_path).rglob(pattern)}


def test_ingest_adds_versions_and_preserves_history(spark, path):
    ingest_records(
        make_valid_records(spark, 120, also=[("x", "C", -1.0, "")]), path("table")
    )
    table, version = ingest_records(make_valid_records(spark, 30), path("table"))
    earlier_df, later_df = (
        build_ingest_report(table, v).drop("operation") for v in (1, version)
    )
    assert collect_rows(earlier_df) == to_multiset(
        (0, "Overwrite", 100, 0, 100), (1, "Append", 21, 1, 121)
    )
    assert collect_rows(later_df) == to_multiset(
        (2, "Overwrite", 30, 0, 30), (3, "Append", 0, 0, 30)
    )
    assert all("commit_version=2" in file for file in later_df.inputFiles())


def test_load_upserts_totals_and_reports_row_counts(spark, path):
    existing_rows = [("C", january(1), 99.0, NEW_YEAR), ("old", january(1), 5.0)]
    table = initialize_serving_table(
        make_serving_df(spark, existing_rows), path("serving")
    )
    raw_rows = [("a", "C", 1.0, at(1))] * 3 + [
        ("b", "C", 2.0, at(1)),
        ("c", "C", 0.0, at(3)),
    ]
    raw_rows += [("d", "C", 4.0, at(2))]
    for _ in range(2):
        assert etl.load_daily_totals(
            make_df(spark, raw_rows), table.path
        ) == etl.LoadReport(6, 2, 1, 2)
        assert collect_rows(table.totals()) == to_multiset(
            ("C", january(1), 3.0, NEW_YEAR),
            ("C", january(2), 4.0, None),
            ("old", january(1), 5.0, None),
        )


def test_load_writes_nothing_when_quality_gate_fails(spark, path):
    raw_rows = [
        ("a", None, 1.0, at(1)),
        ("b", "C", 1.0, None),
        ("c", "C", 0.004, at(1)),
    ]
    with pytest.raises(QualityGateError) as exc_info:
        etl.load_daily_totals(make_df(spark, raw_rows), path("serving"))
    assert len(exc_info.value.failures) == 3
    assert not Path(path("serving")).exists()


def test_load_with_quarantine_is_idempotent(spark, path):
    raw_df = make_df(
        spark,
        [("a", None, 1.0, None), ("b", "C", 0.004, at(1)), ("c", "C", 2.0, at(2))],
    )
    for _ in range(2):
        etl.load_with_quarantine(raw_df, path("serving"), path("quarantine"))
    loaded_df = get_or_create_serving_table(spark, path("serving")).totals()
    assert collect_rows(loaded_df) == to_multiset(("C", january(2), 2.0, None))
    outcomes = collect_rows(read_stored_table(spark, path("quarantine")), "outcome")
    assert outcomes == to_multiset(("null_customer_id",), ("non_positive_total",))


def test_backfill_deletes_stale_keys_only_within_date_range(spark, path):
    existing_rows = [
        ("C", january(2), 9.0, NEW_YEAR),
        ("gone", january(3), 9.0),
        ("C", january(4), 9.0),
    ]
    table = initialize_serving_table(
        make_serving_df(spark, existing_rows), path("serving")
    )
    raw_df = make_df(
        spark, [("a", "C", 1.0, at(2)), ("b", "C", 2.0, at(3)), ("c", None, 3.0, at(4))]
    )
    expected = to_multiset(
        ("C", january(2), 1.0, NEW_YEAR),
        ("C", january(3), 2.0, None),
        ("C", january(4), 9.0, None),
    )
    for _ in range(2):
        etl.backfill(raw_df, table.path, january(2), january(3))
        assert collect_rows(table.totals()) == expected
    with pytest.raises(QualityGateError):
        etl.backfill(raw_df, table.path, january(2), january(4))
    assert collect_rows(table.totals()) == expected


def test_apply_batches_reports_skipped_batches_and_is_idempotent(spark, path):
    day = january(1)
    rows = [(1, "C", day, 1.0), (2, "C", day, 2.0), (2, None, day, 0.0)]
    pending_df = make_df(spark, rows, LOAD_BATCHES)
    table = get_or_create_serving_table(spark, path("serving"))
    for _ in range(2):
        skipped_df = batches.apply_batches(pending_df, path("serving"))
        assert skipped_df.collect() == [(2, ["null_customer_id", "non_positive_total"])]
        assert collect_rows(table.totals("last_batch_no")) == to_multiset(
            ("C", day, 1.0, None, 1)
        )


def test_replayed_runs_record_failed_rules(spark, odd_dir, path):
    batches.replay_runs(read_history(spark, odd_dir), path("serving"), path("outcomes"))
    outcomes_df = read_stored_table(spark, path("outcomes")).select(
        "version", "failed_rules"
    )
    failures = dict(outcomes_df.collect())
    assert [failures[7], failures[8], failures[9]] == [
        ["null_customer_id"],
        [],
        ["too_few_rows"],
    ]


def test_clean_and_rejected_tables_are_partitioned_and_overwritten(spark, path):
    raw_df = make_df(
        spark, [("a", "C", 1.0, at(1))] * 2 + [("b", "C", 1.0, at(2)), ("c", "C", None)]
    )
    for _ in range(2):
        assert (
            transactions.publish_clean_transactions(raw_df, path("clean"))
            .read()
            .count()
            == 2
        )
        assert (
            transactions.publish_rejected_transactions(raw_df, path("rejected"))
            .read()
            .count()
            == 2
        )
    assert len(list_folder_names(path("clean"), "transaction_date=*")) == 2
    assert list_folder_names(path("rejected"), "reason=*") == {
        "reason=exact_copy",
        "reason=null_amount",
    }


def test_merge_is_idempotent_and_rerun_writes_no_rows(spark, path):
    existing_rows = [
        ("same", "C", 1.0, at(2)),
        ("later", "C", 1.0, at(2)),
        ("mended", "C", 1.0, None),
    ]
    table = transactions.publish_latest_transactions(
        make_df(spark, existing_rows), path("latest")
    )
    timestamps = {"same": at(2), "later": at(3), "mended": at(1), "new": None}
    records_df = make_df(
        spark, [(txn_id, "C", 2.0, ts) for txn_id, ts in timestamps.items()]
    )
    merged_df = transactions.merge_records(records_df, table.path)
    assert collect_rows(merged_df, "transaction_id", "amount", "action") == to_multiset(
        ("same", 1.0, "kept"),
        ("later", 2.0, "updated"),
        ("mended", 2.0, "updated"),
        ("new", 2.0, "inserted"),
    )
    rerun_df = transactions.merge_records(records_df, table.path)
    assert collect_rows(rerun_df.drop("action")) == collect_rows(
        merged_df.drop("action")
    )
    assert table.versions.newest_commit().rows_written == 0


def test_restore_commits_only_when_rolling_back(spark, path):
    table, _ = ingest_records(
        make_valid_records(spark, also=[("x", "C", 1.0, "soon")]), path("table")
    )
    assert restore_last_good(table, minimum=1000) is None
    assert table.newest_commit().commit_version == 1
    assert restore_last_good(table) == 0
    assert restore_last_good(table) == 2
    row_counts = [
        table.read(commit.commit_version).count() for commit in table.commits()
    ]
    assert row_counts == [100, 121, 100]


def test_restore_ignores_expired_versions(spark, path):
    table, _ = ingest_records(
        make_valid_records(spark, also=[("x", "C", 1.0, "soon")]), path("table")
    )
    table.expire(retained_versions=1)
    assert restore_last_good(table) is None
