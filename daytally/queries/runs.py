"""End-to-end ETL jobs that load transactions into a serving table."""

import logging
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daytally.errors import QualityGateError, RunStopped
from daytally.operators.loads import dry_run
from daytally.operators.totals import compute_daily_totals
from daytally.plans import etl
from daytally.plans.batches import replay_runs
from daytally.plans.daily_run import BEFORE_PUBLISH, DailyRun, outcomes_to_dataframe
from daytally.plans.incremental import refresh_totals
from daytally.plans.ingest import ingest_records, build_ingest_report
from daytally.queries import fragments as sql
from daytally.queries.copies import copy_serving_table
from daytally.queries.versions import RUN_VALIDATION_RESULTS_SQL
from daytally.sources.inputs import read_history, read_table
from daytally.sources.scratch import create_scratch_path

log = logging.getLogger(__name__)

_RAW_TABLE = "customer_transactions"

INGEST_COMMITS_SQL = """
SELECT commit_version::BIGINT AS commit_version, 'WRITE' AS operation, write_mode,
    count(record_no) AS rows_written,
    count(*) FILTER (amount::FLOAT <= 0) AS non_positive_rows,
    sum(count(record_no)) OVER (ORDER BY commit_version)::BIGINT AS table_rows
FROM (VALUES (0, 'Overwrite', false), (1, 'Append', true)) c(commit_version, write_mode, is_extra)
    LEFT JOIN incoming_records USING (is_extra)
GROUP BY commit_version, write_mode"""


def ingest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit the incoming records to a new transaction table and report on each commit."""
    records_df = read_table(spark, data_dir, "incoming_records")
    return build_ingest_report(
        *ingest_records(records_df, create_scratch_path(spark, "transactions"))
    )


TOTALS_AFTER_LOAD_SQL = (
    f"SELECT * FROM {sql.upsert_totals(sql.apply_quality_gate(sql.totals(_RAW_TABLE)))}"
)


def daily_totals_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main ETL job and return the serving table, unchanged if the quality gate fails."""
    table = copy_serving_table(spark, data_dir)
    try:
        etl.load_daily_totals(read_table(spark, data_dir, _RAW_TABLE), table.path)
    except QualityGateError as exc:
        log.error("nothing loaded: %s", exc)
    return table.totals()


STEP_OUTCOMES_SQL = f"""
WITH computed AS {sql.totals("incoming_records")},
steps(step_no, step, row_count, fails) AS (
    SELECT 1, 'ingest', count(*), false FROM incoming_records
    UNION ALL SELECT 2, 'check_input', count(*), count(*) < 100 FROM incoming_records
    UNION ALL
    SELECT 3, 'transform_and_load', count(*), count(*) FILTER ({sql.VIOLATES_ANY_RULE}) > 0
    FROM computed
    UNION ALL SELECT 4, 'verify', count(*), count(*) = 0 FROM {sql.upsert_totals("computed")}
), judged AS (
    SELECT *, CASE
        WHEN step_no > (SELECT min(step_no) FROM steps WHERE fails) THEN 'skipped'
        WHEN fails THEN 'failed' ELSE 'success' END AS status
    FROM steps
)
SELECT step_no, step, status, if(status = 'skipped', NULL, row_count) AS row_count FROM judged"""


def _create_daily_run(
    serving_path: str, spark: SparkSession, data_dir: str
) -> DailyRun:
    records_df = read_table(spark, data_dir, "incoming_records")
    transactions_path = create_scratch_path(spark, "transactions")
    return DailyRun(
        records_df, transactions_path, serving_path, "rehearsal", retry_delay_seconds=0
    )


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline on the incoming records and return each step's outcome."""
    table = copy_serving_table(spark, data_dir)
    return outcomes_to_dataframe(
        spark, _create_daily_run(table.path, spark, data_dir).run()
    )


_SIZE_CHECKED_RECORDS = (
    "(SELECT * FROM incoming_records QUALIFY count(*) OVER () >= 100)"
)

TOTALS_AFTER_RUN_SQL = f"SELECT * FROM {sql.upsert_totals(sql.apply_quality_gate(sql.totals(_SIZE_CHECKED_RECORDS)))}"


def daily_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery by stopping the daily pipeline mid-load and restarting it."""
    table = copy_serving_table(spark, data_dir)
    run = _create_daily_run(table.path, spark, data_dir)
    try:
        replace(run, should_stop=lambda stop_point: stop_point == BEFORE_PUBLISH).run()
    except RunStopped as exc:
        log.info("%s; starting again", exc)
        run.run()
    return table.totals()


_CHOSEN_SNAPSHOT = sql.snapshot(
    f"coalesce({sql.PREVIOUS_VERSION}, {sql.LATEST_VERSION})"
)
_SIZE_CHECKED_SNAPSHOT = (
    f"(SELECT * FROM {_CHOSEN_SNAPSHOT} QUALIFY count(*) OVER () >= 100)"
)

TOTALS_AFTER_EXTERNAL_RUN_SQL = f"SELECT * FROM {sql.upsert_totals(sql.apply_quality_gate(sql.totals(_SIZE_CHECKED_SNAPSHOT)))}"


def external_table_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serving table after a run on the previous source version, read in place.

    The table is unchanged if that version fails input validation or the quality gate.
    """
    history = read_history(spark, data_dir)
    latest_version = history.highest_version()
    previous_version = history.version_before(latest_version)
    table = copy_serving_table(spark, data_dir)
    try:
        etl.validate_and_load(
            history.snapshot(
                latest_version if previous_version is None else previous_version
            ),
            table.path,
        )
    except QualityGateError as exc:
        log.error("the run failed: %s", exc)
    return table.totals()


TOTALS_AFTER_ALL_RUNS_SQL = f"""
SELECT customer_id, transaction_date, arg_max(daily_total, version)::FLOAT AS daily_total,
    max(version) AS loaded_version
FROM {sql.totals(sql.SNAPSHOTS, "version")}
WHERE version IN (SELECT commit_version FROM ({RUN_VALIDATION_RESULTS_SQL}) WHERE passed)
GROUP BY ALL"""


def scheduled_runs_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new serving table by replaying the quality-gated load on every source version."""
    paths = create_scratch_path(spark, "serving"), create_scratch_path(
        spark, "outcomes"
    )
    table = replay_runs(read_history(spark, data_dir), *paths)
    return table.totals("loaded_version").drop("updated_at")


CURRENT_TOTALS_SQL = f"SELECT * FROM {sql.totals(sql.snapshot(sql.LATEST_VERSION))}"


def incremental_totals_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest version's totals incrementally by applying commits in order."""
    paths = create_scratch_path(spark, "totals"), create_scratch_path(spark, "ledger")
    return refresh_totals(read_history(spark, data_dir), *paths).read()


TOTAL_OUTCOMES_SQL = f"""
SELECT *, coalesce({sql.VIOLATED_RULE}, 'loaded') AS outcome FROM ({CURRENT_TOTALS_SQL})"""


def etl_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the current snapshot's valid totals, quarantine the rest and return each outcome."""
    paths = create_scratch_path(spark, "serving"), create_scratch_path(
        spark, "quarantine"
    )
    return etl.load_with_quarantine(
        read_history(spark, data_dir).current_snapshot(), *paths
    )


LOAD_EFFECTS_SQL = f"""
SELECT transaction_date,
    count(*) FILTER (effect = 'new') AS new_keys,
    count(*) FILTER (effect = 'changed') AS changed_keys,
    count(*) FILTER (effect = 'unchanged') AS unchanged_keys,
    count(*) FILTER (effect = 'untouched') AS untouched_keys
FROM (
    SELECT customer_id, transaction_date, CASE
        WHEN held.customer_id IS NULL THEN 'new'
        WHEN sent.customer_id IS NULL THEN 'untouched'
        WHEN held.daily_total = sent.daily_total::FLOAT THEN 'unchanged'
        ELSE 'changed' END AS effect
    FROM serving_totals held FULL JOIN {sql.totals(_RAW_TABLE)} sent
        USING (customer_id, transaction_date))
WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
GROUP BY transaction_date"""


def load_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report by date how the next load would change the serving table, without writing."""
    totals_df = compute_daily_totals(read_table(spark, data_dir, _RAW_TABLE))
    return dry_run(read_table(spark, data_dir, "serving_totals"), totals_df)


_BACKFILL_DATE_FILTER = (
    "transaction_date BETWEEN DATE '2025-01-01' AND DATE '2025-01-15'"
)

TOTALS_AFTER_BACKFILL_SQL = f"""
WITH computed AS (SELECT * FROM {sql.totals(_RAW_TABLE)} WHERE {_BACKFILL_DATE_FILTER})
SELECT * FROM serving_totals
WHERE NOT {_BACKFILL_DATE_FILTER} OR EXISTS (SELECT 1 FROM computed WHERE {sql.VIOLATES_ANY_RULE})
UNION ALL
SELECT customer_id, transaction_date, sent.daily_total::FLOAT, updated_at
FROM {sql.apply_quality_gate("computed")} sent LEFT JOIN serving_totals USING (customer_id, transaction_date)"""


def backfill_date_range(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2025, 1, 1),
    last: date = date(2025, 1, 15),
) -> DataFrame:
    """Backfill a date range and return the serving table, unchanged if the quality gate fails."""
    table = copy_serving_table(spark, data_dir)
    try:
        etl.backfill(read_table(spark, data_dir, _RAW_TABLE), table.path, first, last)
    except QualityGateError as exc:
        log.error("nothing replaced: %s", exc)
    return table.totals()
