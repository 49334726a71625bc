"""Tests comparing each exact query to its reference SQL on realistic, edge-case and empty data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from daytally.queries import (
    get_all_queries,
    audits,
    learning,
    reports,
    runs,
    serving,
    streams,
    transactions,
    versions,
)
from tests.comparing import assert_same_table, run_sql

SQL_BY_QUERY = {
    runs.ingest_transactions: runs.INGEST_COMMITS_SQL,
    runs.daily_totals_etl: runs.TOTALS_AFTER_LOAD_SQL,
    runs.daily_run: runs.STEP_OUTCOMES_SQL,
    runs.daily_run_restart: runs.TOTALS_AFTER_RUN_SQL,
    runs.scheduled_runs_replay: runs.TOTALS_AFTER_ALL_RUNS_SQL,
    runs.incremental_totals_refresh: runs.CURRENT_TOTALS_SQL,
    runs.etl_with_quarantine: runs.TOTAL_OUTCOMES_SQL,
    runs.load_dry_run: runs.LOAD_EFFECTS_SQL,
    runs.backfill_date_range: runs.TOTALS_AFTER_BACKFILL_SQL,
    runs.external_table_run: runs.TOTALS_AFTER_EXTERNAL_RUN_SQL,
    transactions.schema_conform: transactions.DECODED_LINES_SQL,
    transactions.dedup_latest: transactions.LATEST_ROWS_SQL,
    transactions.clean_transactions: transactions.VALID_TRANSACTIONS_SQL,
    transactions.rejected_transactions: transactions.REJECTED_ROWS_SQL,
    transactions.merge_new_records: transactions.MERGED_TRANSACTIONS_SQL,
    transactions.daily_customer_totals: transactions.DAILY_TOTALS_SQL,
    transactions.daily_totals_preview: transactions.FIRST_TOTALS_SQL,
    transactions.stage_metrics: transactions.STAGE_COUNTS_SQL,
    serving.serving_table_setup: serving.TOTALS_LATEST_FIRST_SQL,
    serving.quality_gate_report: serving.RULE_VIOLATIONS_SQL,
    serving.upsert_batches: serving.TOTALS_AFTER_BATCHES_SQL,
    serving.upsert_change_counts: serving.BATCH_EFFECTS_SQL,
    serving.serving_change_feed: serving.CHANGES_BY_BATCHES_SQL,
    serving.serving_rollback: serving.TOTALS_AFTER_ROLLBACK_SQL,
    serving.load_verification: serving.VERIFICATION_SQL,
    serving.serving_store_sync: serving.STORE_DIFFERENCES_SQL,
    serving.daily_totals_export: serving.EXPORTED_TOTALS_SQL,
    serving.customer_lookup: serving.CUSTOMER_TOTALS_SQL,
    serving.customer_date_range: serving.CUSTOMER_TOTALS_SINCE_SQL,
    serving.batch_lookups: serving.REQUESTED_TOTALS_SQL,
    serving.lookup_miss_reasons: serving.UNMATCHED_REQUESTS_SQL,
    serving.latest_customer_totals: serving.LATEST_TOTALS_SQL,
    versions.version_history: versions.COMMITS_SQL,
    versions.input_gate: versions.LIVE_ROW_COUNTS_SQL,
    versions.snapshot_as_of_version: versions.FIRST_SNAPSHOT_SQL,
    versions.snapshot_current: versions.CURRENT_SNAPSHOT_SQL,
    versions.snapshot_as_of_time: versions.SNAPSHOT_AS_OF_TIMESTAMP_SQL,
    versions.snapshot_diff: versions.CHANGED_TRANSACTIONS_SQL,
    versions.totals_restatement: versions.CHANGED_TOTALS_SQL,
    versions.transaction_history: versions.TRANSACTION_STATES_SQL,
    versions.run_audit: versions.RUN_VALIDATION_RESULTS_SQL,
    versions.restore_last_good_version: versions.LAST_GOOD_SNAPSHOT_SQL,
    versions.expire_old_versions: versions.RETENTION_SQL,
    versions.late_arrivals_by_commit: versions.LATE_ARRIVALS_SQL,
    versions.commit_amount_drift: versions.AMOUNT_DRIFT_SQL,
    audits.column_profile: audits.COLUMN_PROFILES_SQL,
    audits.timestamp_format_audit: audits.TIMESTAMP_SHAPES_SQL,
    audits.duplicate_audit: audits.DUPLICATE_IDS_SQL,
    audits.correction_effects: audits.CORRECTION_EFFECTS_SQL,
    audits.amount_control_totals: audits.CONTROL_TOTALS_SQL,
    audits.double_charge_candidates: audits.DOUBLE_CHARGES_SQL,
    audits.daily_total_breakdown: audits.TOTAL_BREAKDOWN_SQL,
    audits.audit_sample: audits.DAILY_SAMPLE_SQL,
    audits.serving_precision_loss: audits.NARROWING_ERRORS_SQL,
    audits.serving_gap_check: audits.DATE_COVERAGE_SQL,
    audits.daily_total_spikes: audits.SPIKES_SQL,
    audits.timestamp_repair_effect: audits.TOTALS_CHANGED_BY_REPAIR_SQL,
    audits.gate_failure_causes: audits.GATE_VIOLATIONS_SQL,
    audits.arrival_completeness: audits.ARRIVAL_CURVE_SQL,
    audits.customer_id_spellings: audits.SPLIT_CUSTOMERS_SQL,
    reports.merchant_daily_totals: reports.MERCHANT_TOTALS_SQL,
    reports.monthly_totals_rollup: reports.MONTHLY_ROLLUP_SQL,
    reports.top_customers_per_day: reports.TOP_CUSTOMERS_SQL,
    reports.cohort_retention: reports.WEEKLY_COHORTS_SQL,
    reports.rolling_customer_spend: reports.ROLLING_SPEND_SQL,
    reports.customer_spend_summary: reports.SPEND_SUMMARY_SQL,
    reports.customer_activity_streaks: reports.ACTIVITY_STREAKS_SQL,
    reports.linked_customer_groups: reports.LINKED_CUSTOMERS_SQL,
    streams.stream_ingest_lines: streams.ACCEPTED_LINES_SQL,
    streams.stream_dedup_latest: streams.LATEST_STATES_SQL,
    streams.stream_follow_commits: streams.REPLICA_SQL,
    streams.stream_daily_totals: streams.LOADABLE_TOTALS_SQL,
    streams.stream_upsert_totals: streams.TOTALS_AFTER_STREAM_SQL,
    streams.stream_quality_monitor: streams.HOURLY_QUALITY_SQL,
    streams.stream_day_close: streams.CLOSED_AND_FINAL_TOTALS_SQL,
    learning.merchant_amount_limits: learning.AMOUNT_LIMITS_SQL,
}

INEXACT_QUERIES = [
    query for query in get_all_queries().values() if query not in SQL_BY_QUERY
]


@pytest.fixture(scope="module", params=SQL_BY_QUERY, ids=lambda query: query.__name__)
def exact_query(request):
    return request.param


@pytest.fixture(scope="module")
def outcomes(spark, exact_query, sample_dir, odd_dir, empty_dir):
    """Run the query on each dataset and return the futures, keyed by input directory.

    These small jobs use only one core each, so they run concurrently.
    """
    with ThreadPoolExecutor() as pool:
        return {
            input_dir: pool.submit(
                lambda input_dir: exact_query(spark, input_dir).toArrow(), input_dir
            )
            for input_dir in (sample_dir, odd_dir, empty_dir)
        }


def test_query_matches_reference_sql(exact_query, outcomes, data_dir):
    assert_same_table(
        outcomes[data_dir].result(), run_sql(SQL_BY_QUERY[exact_query], data_dir)
    )


@pytest.mark.parametrize("query", INEXACT_QUERIES, ids=lambda query: query.__name__)
def test_inexact_query_returns_no_rows_for_empty_input(spark, query, empty_dir):
    assert query(spark, empty_dir).collect() == []
