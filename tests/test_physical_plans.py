"""Tests for physical plan properties that the jobs rely on at scale."""

import re
from pathlib import Path

import pytest

from daytally.operators.conform import decode_lines
from daytally.operators.totals import compute_daily_totals_between
from daytally.plans.incremental import Ledger
from daytally.plans.transactions import publish_clean_transactions
from daytally.queries import audits, reports, transactions, versions
from daytally.schemas import TRANSACTIONS
from daytally.sources.buckets import read_rows_by_ids
from daytally.sources.inputs import read_customer_totals, read_table
from daytally.sources.serving import initialize_serving_table
from daytally.sources.versioned import IdempotencyKey, VersionedTable
from tests.tables import at, make_df, january, make_serving_df


@pytest.fixture
def plan(capsys, settings):
    """Return a function that captures a DataFrame's physical plan.

    AQE and automatic broadcast joins are disabled so Spark does not optimize for tiny test data.
    """

    def get_physical_plan(df):
        settings(
            {
                "spark.sql.adaptive.enabled": "false",
                "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.maxMetadataStringLength": "999",
            }
        )
        df.select("*").explain()
        return capsys.readouterr().out

    return get_physical_plan


def find_shuffles(plan_text):
    return re.findall(r"- Exchange (\w+)", plan_text)


def find_file_scans(plan_text):
    return [line for line in plan_text.splitlines() if "FileScan" in line]


def test_daily_totals_use_one_pruned_scan_and_two_shuffles_with_partial_aggregation(
    spark, odd_dir, plan
):
    plan_text = plan(transactions.daily_customer_totals(spark, odd_dir))
    [scan] = find_file_scans(plan_text)
    assert "merchant" not in scan
    assert find_shuffles(plan_text) == ["hashpartitioning"] * 2
    assert "partial_min" in plan_text and "partial_sum" in plan_text


@pytest.mark.parametrize(
    "query",
    [transactions.stage_metrics, audits.audit_sample, reports.monthly_totals_rollup],
)
def test_multiple_results_share_one_scan(spark, odd_dir, plan, query):
    assert len(find_file_scans(plan(query(spark, odd_dir)))) == 1


@pytest.mark.parametrize("query", [audits.audit_sample, reports.top_customers_per_day])
def test_top_n_per_day_applies_limit_before_shuffle(spark, odd_dir, plan, query):
    assert re.search(r"WindowGroupLimit .* Partial", plan(query(spark, odd_dir)))


def test_preview_avoids_global_sort(spark, odd_dir, plan):
    plan_text = plan(transactions.daily_totals_preview(spark, odd_dir))
    assert "TakeOrderedAndProject" in plan_text and "rangepartitioning" not in plan_text


def test_snapshot_pushes_down_version_filter_and_avoids_shuffle(spark, odd_dir, plan):
    plan_text = plan(versions.snapshot_current(spark, odd_dir))
    assert all(
        "GreaterThanOrEqual(commit_version,20)" in scan
        for scan in find_file_scans(plan_text)
    )
    assert not find_shuffles(plan_text)


def test_snapshot_avoids_join_when_commit_log_has_no_gaps(spark, sample_dir, plan):
    assert "Join" not in plan(versions.snapshot_current(spark, sample_dir))


def test_transaction_history_without_hot_keys_uses_one_shuffle(spark, sample_dir, plan):
    assert (
        len(find_shuffles(plan(versions.transaction_history(spark, sample_dir)))) == 1
    )


def test_status_filter_does_not_reparse_json(spark, odd_dir, plan):
    decoded_df = decode_lines(read_table(spark, odd_dir, "landed_lines"))
    assert (
        plan(decoded_df.where("status = 'ok'")).count("parseJson") == 2
    ), "one try and one retry"


def test_snapshot_diff_uses_one_shuffle(spark, odd_dir, plan):
    assert len(find_shuffles(plan(versions.snapshot_diff(spark, odd_dir)))) == 1


def test_backfill_pushes_down_start_date_filter(spark, odd_dir, plan):
    raw_df = read_table(spark, odd_dir, "customer_transactions")
    [scan] = find_file_scans(
        plan(compute_daily_totals_between(raw_df, january(2), january(3)))
    )
    assert "GreaterThanOrEqual(timestamp,2025-01-02)" in scan


@pytest.fixture
def with_few_pending_changes(spark, path):
    rows = [(f"C{n}", january(day), 1.0) for n in range(20) for day in (1, 40)]
    table = initialize_serving_table(make_serving_df(spark, rows), path("serving"))
    table.load(make_serving_df(spark, rows[:4]).drop("updated_at"))
    return table


def test_customer_lookup_pushes_down_filters_and_avoids_broadcast(
    spark, with_few_pending_changes, plan
):
    result_df = read_customer_totals(
        spark, with_few_pending_changes.path, "C1", since=january(35)
    )
    plan_text = plan(result_df)
    [scan] = find_file_scans(plan_text)
    assert (
        "EqualTo(customer_id,C1)" in scan
        and "GreaterThanOrEqual(transaction_date" in scan
    )
    assert "Broadcast" not in plan_text
    assert result_df.select("transaction_date", "position").collect() == [
        (january(40), 1)
    ]


def test_date_range_read_prunes_month_partitions(with_few_pending_changes, plan):
    [scan] = find_file_scans(
        plan(with_few_pending_changes.read_where(first=january(1), last=january(15)))
    )
    assert re.search(r"PartitionFilters: \[[^]]*>= 202501[^]]*<= 202501", scan)


def test_verification_looks_up_only_submitted_keys(
    spark, with_few_pending_changes, plan
):
    plan_text = plan(
        with_few_pending_changes.verification(
            make_serving_df(spark, [("C1", january(1), 1.0)])
        )
    )
    assert "FullOuter" not in plan_text
    assert re.search(r"PartitionFilters: \[[^]]*= 202501", plan_text)


def test_single_day_batch_reads_only_matching_ledger_partition(spark, path):
    ledger = Ledger(spark, path("ledger"))
    ledger.post(
        make_df(spark, [(f"t{n}", "C", 1.0, at(n)) for n in range(1, 9)]),
        IdempotencyKey("test", 0),
    )
    totals_df = ledger.post(
        make_df(spark, [("new", "C", 2.0, at(3))]), IdempotencyKey("test", 1)
    )
    partition_dirs = {Path(file).parent.name for file in totals_df.inputFiles()}
    assert partition_dirs == {"transaction_date=2025-01-03"}
    assert totals_df.collect() == [("C", january(3), 3.0, 2)]


def test_id_lookup_does_not_shuffle_bucketed_table(spark, path, plan):
    table = VersionedTable.create(spark, path("it's stored"), TRANSACTIONS)
    transactions_df = make_df(spark, [(None,), *[(f"t{n}",) for n in range(50)]])
    for _ in range(2):
        table.append(transactions_df)
        result_df = read_rows_by_ids(
            table, table.live_commits(), transactions_df.limit(31)
        )
    plan_text = plan(result_df)
    assert "Bucketed: true" in plan_text and "Broadcast" not in plan_text
    assert (
        "Exchange"
        not in plan_text[plan_text.index("Join") : plan_text.index("Bucketed: true")]
    )
    assert result_df.count() == 62 and not spark.catalog.listTables(
        pattern="daytally_*"
    )


def test_date_filter_prunes_clean_transaction_partitions(spark, path, plan):
    table = publish_clean_transactions(
        make_df(spark, [("t", "C", 1.0, at(1))]), path("clean")
    )
    [scan] = find_file_scans(
        plan(table.read().where("transaction_date = DATE '2025-01-01'"))
    )
    assert re.search(r"PartitionFilters: \[[^]]*2025-01-01", scan)
