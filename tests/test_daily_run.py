from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest

from daytally.errors import ConcurrentRunError, RunStopped
from daytally.plans.daily_run import BEFORE_PUBLISH, DailyRun
from daytally.sources.files import StoragePath
from daytally.sources.inputs import open_stored_table, read_stored_table
from daytally.sources.lease import Lease
from daytally.sources.versioned import VersionedTable
from tests.tables import at, to_multiset, make_valid_records, collect_rows

SUCCESSFUL_OUTCOMES = [
    ("success", 120),
    ("success", 120),
    ("success", 10),
    ("success", 10),
]


@pytest.fixture
def run(spark, path):
    records_df = make_valid_records(spark)
    return DailyRun(
        records_df, path("table"), path("serving"), "1 Jan", retry_delay_seconds=0
    )


def summarize_outcomes(outcomes):
    return [(outcome.status, outcome.row_count) for outcome in outcomes]


def count_commits(spark, table_path):
    return len(list(VersionedTable.open(spark, table_path).commits()))


def inject_append_failures(monkeypatch, times):
    """Fail the first `times` appends and return a list that records each attempt's table path."""
    original_append = VersionedTable.append
    attempts = []

    def flaky_append(table, *args):
        attempts.append(table.path)
        if len(attempts) <= times:
            raise OSError("storage is away")
        return original_append(table, *args)

    monkeypatch.setattr(VersionedTable, "append", flaky_append)
    return attempts


def test_too_few_records_fail_input_check_and_skip_downstream_steps(spark, run):
    outcomes = replace(run, records=make_valid_records(spark, 99)).run()
    assert (
        summarize_outcomes(outcomes)
        == [("success", 99), ("failed", 99)] + [("skipped", None)] * 2
    )


def test_invalid_total_fails_pipeline_before_serving_table_is_written(spark, run):
    outcomes = replace(
        run, records=make_valid_records(spark, also=[("x", "C", 1.0, "soon")])
    ).run()
    assert summarize_outcomes(outcomes)[2:] == [("failed", 11), ("skipped", None)]
    assert "null_transaction_date" in outcomes[2].error
    assert not VersionedTable.exists(spark, run.serving_path)


def test_missing_table_fails_input_check(run, path):
    with pytest.raises(RunStopped):
        replace(run, should_stop=lambda point: point == "check_input").run()
    outcomes = replace(run, transactions_path=path("elsewhere")).run()
    assert summarize_outcomes(outcomes)[:2] == [("success", 120), ("failed", None)]


@pytest.mark.parametrize("stop", ["transform_and_load", BEFORE_PUBLISH, "verify"])
def test_stopped_run_resumes_without_duplicate_commits(spark, run, stop):
    with pytest.raises(RunStopped):
        replace(run, should_stop=lambda point: point == stop).run()
    if stop == BEFORE_PUBLISH:
        assert read_stored_table(spark, run.serving_path).count() == 0
    assert (
        summarize_outcomes(run.run())
        == summarize_outcomes(run.run())
        == SUCCESSFUL_OUTCOMES
    )
    assert count_commits(spark, run.transactions_path) == 2
    assert count_commits(spark, run.serving_path) == 1


@pytest.mark.parametrize("stop", ["check_input", BEFORE_PUBLISH])
def test_resumed_run_publishes_totals_without_overwriting_newer_run(spark, run, stop):
    def make_run(run_id, shared_amount):
        extra_rows = [
            (run_id, run_id, 5.0, at(1)),
            ("shared", "both", shared_amount, at(1)),
        ]
        return replace(
            run, run_id=run_id, records=make_valid_records(spark, also=extra_rows)
        )

    with pytest.raises(RunStopped):
        replace(make_run("older", 1.0), should_stop=lambda point: point == stop).run()
    make_run("newer", 2.0).run()
    outcomes = make_run("older", 1.0).run()
    assert {(outcome.status, outcome.version) for outcome in outcomes} == {
        ("success", 1)
    }
    serving_df = read_stored_table(spark, run.serving_path).where(
        "customer_id NOT LIKE 'C%'"
    )
    assert collect_rows(serving_df, "customer_id", "daily_total") == to_multiset(
        ("older", 5.0), ("newer", 5.0), ("both", 2.0)
    )


def test_partial_ingest_restarts_after_another_run_commits(spark, run, monkeypatch):
    inject_append_failures(monkeypatch, times=2)
    assert run.run()[0].status == "failed"
    replace(run, run_id="other", records=make_valid_records(spark, 150)).run()
    assert summarize_outcomes(run.run()) == SUCCESSFUL_OUTCOMES


def test_new_run_does_not_read_old_commit_log_entries(spark, run):
    for run_id in ("first", "second"):
        replace(run, run_id=run_id).run()
    open_stored_table(spark, run.serving_path).compact()
    for table_path in (run.transactions_path, run.serving_path):
        min(Path(table_path, "_commits").glob("0*.json")).write_text(
            "made unreadable for the test"
        )
    assert summarize_outcomes(run.run()) == SUCCESSFUL_OUTCOMES


def test_retry_resumes_step_from_point_of_failure(spark, run, monkeypatch):
    inject_append_failures(monkeypatch, times=1)
    assert summarize_outcomes(run.run()) == SUCCESSFUL_OUTCOMES
    assert count_commits(spark, run.transactions_path) == 2


def test_step_fails_after_one_retry_and_resumes_on_restart(run, monkeypatch):
    attempts = inject_append_failures(monkeypatch, times=2)
    assert [outcome.status for outcome in run.run()] == ["failed"] + ["skipped"] * 3
    assert len(attempts) == 2
    assert summarize_outcomes(run.run()) == SUCCESSFUL_OUTCOMES


def test_rejects_concurrent_run_on_same_target(spark, run):
    with Lease(StoragePath(spark, run.serving_path), "rival"):
        with pytest.raises(ConcurrentRunError, match="rival"):
            run.run()
    assert not VersionedTable.exists(spark, run.transactions_path)


def test_run_does_not_publish_after_losing_lease(spark, run):
    def take_over_lease(point):
        if point == "transform_and_load":
            Lease(
                StoragePath(spark, run.serving_path), "successor", take_over=True
            ).__enter__()

    with pytest.raises(ConcurrentRunError):
        replace(run, should_stop=take_over_lease).run()
    assert read_stored_table(spark, run.serving_path).count() == 0


def test_lease_of_killed_run_expires(spark, path):
    target = StoragePath(spark, path("serving"))
    Lease(target, "killed", term=timedelta(0)).__enter__()
    with Lease(target, "next") as lease:
        lease.renew()
