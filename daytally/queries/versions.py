"""History, time travel and maintenance queries for the versioned transaction table."""

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.audits import arrivals, commits
from daytally.operators import diffs, gates, spans
from daytally.plans.recovery import restore_last_good
from daytally.queries import fragments as sql
from daytally.queries.copies import copy_versioned_table
from daytally.schemas import TRANSACTIONS
from daytally.sources.inputs import read_history

log = logging.getLogger(__name__)


def _with_version_column(
    df: DataFrame, column_name: str, version: int | None
) -> DataFrame:
    return df.select(
        F.lit(version).cast("long").alias(column_name), *TRANSACTIONS.names
    )


COMMITS_SQL = """
SELECT *,
    (SELECT count(*) FROM commit_rows WHERE commit_version = c.commit_version) AS rows_written,
    row_number() OVER (ORDER BY commit_version DESC)::INT AS position
FROM table_commits c"""


def version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the commit history, newest first, with write parameters and row counts."""
    return read_history(spark, data_dir).versions()


LIVE_ROW_COUNTS_SQL = f"""
SELECT *, live_rows >= 100 AS passed FROM (
    SELECT commit_version,
        (SELECT count(*) FROM {sql.SNAPSHOTS} WHERE version = listed.commit_version) AS live_rows,
        sum(rows_written) OVER (ORDER BY commit_version)::BIGINT AS stored_rows
    FROM ({COMMITS_SQL}) listed)"""


def input_gate(
    spark: SparkSession, data_dir: str, minimum: int = gates.MIN_INPUT_ROWS
) -> DataFrame:
    """Check whether each version has the ``minimum`` number of live rows required for a run."""
    return gates.build_input_report(read_history(spark, data_dir), minimum)


FIRST_SNAPSHOT_SQL = f"SELECT {sql.FIELDS} FROM {sql.snapshot('(SELECT min(commit_version) FROM table_commits)')}"


def snapshot_as_of_version(
    spark: SparkSession, data_dir: str, version: int | None = None
) -> DataFrame:
    """Return the snapshot at a ``version`` in the commit history, defaulting to the earliest."""
    history = read_history(spark, data_dir)
    if version is None:
        version = history.commits.agg(F.min("commit_version")).first()[0]
    return history.snapshot(version).drop("commit_version")


_LIVE_ROWS = sql.snapshot(sql.LATEST_VERSION)

CURRENT_SNAPSHOT_SQL = f"SELECT commit_version, {sql.FIELDS} FROM {_LIVE_ROWS}"


def snapshot_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current snapshot with each row's commit version, and log the row count."""
    snapshot_df = read_history(spark, data_dir).current_snapshot()
    log.info("%d live rows read", snapshot_df.count())
    return snapshot_df


_VERSION_AS_OF_TIMESTAMP = """(
    SELECT max(commit_version) FROM table_commits
    WHERE committed_at <= TIMESTAMPTZ '2025-01-17 00:00:00+00')"""

SNAPSHOT_AS_OF_TIMESTAMP_SQL = f"SELECT version AS as_of_version, {sql.FIELDS} FROM {sql.snapshot(_VERSION_AS_OF_TIMESTAMP)}"


def snapshot_as_of_time(
    spark: SparkSession,
    data_dir: str,
    instant: datetime = datetime(2025, 1, 17, tzinfo=timezone.utc),
) -> DataFrame:
    """Return the snapshot as of the timestamp ``instant``."""
    history = read_history(spark, data_dir)
    version = history.version_at(instant)
    return _with_version_column(history.snapshot(version), "as_of_version", version)


_VERSION_BEFORE_OVERWRITE = """(
    SELECT max(commit_version) FROM table_commits WHERE commit_version < (
        SELECT max(commit_version) FROM table_commits WHERE write_mode = 'Overwrite'))"""

CHANGED_TRANSACTIONS_SQL = f"""
SELECT transaction_id,
    CASE WHEN o.version IS NULL THEN 'inserted' WHEN n.version IS NULL THEN 'deleted'
        ELSE 'updated' END AS change,
    o.customer_id AS old_customer_id, n.customer_id AS new_customer_id,
    o.amount AS old_amount, n.amount AS new_amount,
    o."timestamp" AS old_timestamp, n."timestamp" AS new_timestamp,
    o.merchant AS old_merchant, n.merchant AS new_merchant
FROM {sql.latest(sql.snapshot(_VERSION_BEFORE_OVERWRITE))} o
    FULL JOIN {sql.latest(sql.snapshot(sql.LATEST_VERSION))} n USING (transaction_id)
WHERE transaction_id IS NOT NULL AND (
    change <> 'updated' OR (o.customer_id, o.amount, o."timestamp", o.merchant)
        IS DISTINCT FROM (n.customer_id, n.amount, n."timestamp", n.merchant))"""


def snapshot_diff(
    spark: SparkSession,
    data_dir: str,
    old_version: int | None = None,
    new_version: int | None = None,
) -> DataFrame:
    """Return the transactions inserted, updated or deleted between two versions.

    By default, compare the version just before the last overwrite with the latest version.
    """
    history = read_history(spark, data_dir)
    if old_version is None:
        old_version = history.version_before(history.last_overwrite())
    if new_version is None:
        new_version = history.highest_version()
    return diffs.changed_transactions(history, old_version, new_version)


CHANGED_TOTALS_SQL = f"""
SELECT * FROM {sql.diff_totals(sql.snapshot(sql.PREVIOUS_VERSION), _LIVE_ROWS)}"""


def totals_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily totals inserted, updated or deleted by the latest commit."""
    history = read_history(spark, data_dir)
    latest_version = history.highest_version()
    return diffs.changed_totals(
        history, history.version_before(latest_version), latest_version
    )


TRANSACTION_STATES_SQL = f"""
WITH states AS (
    SELECT {sql.FIELDS}, version,
        position + row_number() OVER (PARTITION BY {sql.FIELDS} ORDER BY version) AS run
    FROM {sql.latest(sql.SNAPSHOTS, "version")}
        JOIN ({COMMITS_SQL}) listed ON listed.commit_version = version
    WHERE transaction_id IS NOT NULL
)
SELECT transaction_id, min(version) AS from_version, max(version) AS to_version,
    max(version) = {sql.LATEST_VERSION} AS is_current, customer_id, amount, "timestamp", merchant
FROM states GROUP BY {sql.FIELDS}, run"""


def transaction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's states and the version range in which each was valid."""
    return spans.build_transaction_states(read_history(spark, data_dir))


RUN_VALIDATION_RESULTS_SQL = f"""
WITH kept AS (
    SELECT version, count(*) AS kept_rows FROM {sql.latest(sql.SNAPSHOTS, "version")} GROUP BY ALL
)
SELECT commit_version, live_rows AS raw_rows,
    live_rows - coalesce(kept_rows, 0) AS duplicates_removed,
    coalesce(kept_rows, 0) - coalesce(sum(transactions), 0)::BIGINT AS invalid_removed,
    count(transactions) AS total_count,
    count(transactions) FILTER (customer_id IS NULL) AS null_customer_totals,
    count(transactions) FILTER (transaction_date IS NULL) AS null_date_totals,
    count(transactions) FILTER (daily_total <= 0) AS non_positive_totals,
    live_rows >= 100 AND count(transactions) FILTER ({sql.VIOLATES_ANY_RULE}) = 0 AS passed
FROM ({LIVE_ROW_COUNTS_SQL})
    LEFT JOIN kept ON kept.version = commit_version
    LEFT JOIN {sql.totals(sql.SNAPSHOTS, "version")} computed ON computed.version = commit_version
GROUP BY commit_version, live_rows, kept_rows"""


def run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stage row counts and validation result a run would report for each version."""
    return spans.validate_versions(read_history(spark, data_dir)).drop("failed_rules")


LAST_GOOD_SNAPSHOT_SQL = f"""
SELECT version AS restored_version, {sql.FIELDS}
FROM {sql.snapshot(f"(SELECT max(commit_version) FROM ({RUN_VALIDATION_RESULTS_SQL}) WHERE passed)")}"""


def restore_last_good_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore a table copy to its last valid version; return its rows, or none if none is valid."""
    table = copy_versioned_table(spark, data_dir)
    restored_version = restore_last_good(table)
    restored_df = _with_version_column(
        table.read(), "restored_version", restored_version
    )
    return restored_df.where(F.isnotnull("restored_version"))


RETENTION_SQL = f"""
WITH listed AS ({COMMITS_SQL}), judged AS (
    SELECT *, position <= 5 AS retained, commit_version IN (
        SELECT commit_version FROM {sql.SNAPSHOT_COMMITS}
        WHERE version IN (SELECT commit_version FROM listed WHERE position <= 5)) AS data_needed
    FROM listed
)
SELECT commit_version, retained, data_needed,
    if(data_needed, rows_written, 0) AS rows_kept, if(data_needed, 0, rows_written) AS rows_freed
FROM judged"""


def expire_old_versions(
    spark: SparkSession, data_dir: str, retained_versions: int = 5
) -> DataFrame:
    """Expire all but the latest versions of a table copy and return its storage report."""
    table = copy_versioned_table(spark, data_dir)
    table.expire(retained_versions)
    return table.storage_report()


LATE_ARRIVALS_SQL = f"""
WITH appends AS (
    SELECT commit_version,
        lag(committed_at AT TIME ZONE 'UTC') OVER (ORDER BY commit_version) AS previous_commit
    FROM table_commits QUALIFY write_mode <> 'Overwrite' AND previous_commit IS NOT NULL
)
SELECT appends.commit_version, count(r.commit_version) AS rows_written,
    count(r.commit_version) - count("timestamp") AS unreadable_rows,
    count(*) FILTER ("timestamp" < previous_commit) AS late_rows,
    count(DISTINCT (customer_id, "timestamp"::DATE))
        FILTER ("timestamp" < previous_commit AND customer_id IS NOT NULL) AS reopened_totals,
    min("timestamp"::DATE) FILTER ("timestamp" < previous_commit) AS oldest_late_date
FROM appends LEFT JOIN {sql.parse_rows("commit_rows")} r ON r.commit_version = appends.commit_version
GROUP BY appends.commit_version"""


def late_arrivals_by_commit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and oldest date of the late-arriving rows in each append."""
    return arrivals.summarize_late_arrivals(read_history(spark, data_dir))


def approx_distinct_ids_by_commit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct transaction ids, per commit and cumulatively."""
    return commits.distinct_ids(read_history(spark, data_dir))


AMOUNT_DRIFT_SQL = """
WITH banded AS (
    SELECT commit_version AS writer, floor(4 * ln(amount::DOUBLE)) AS band
    FROM commit_rows SEMI JOIN table_commits USING (commit_version)
    WHERE amount > 0 AND isfinite(amount)
), counted AS (
    SELECT commit_version, band, count(*) FILTER (writer = commit_version) AS own,
        count(*) FILTER (writer < commit_version) AS earlier
    FROM table_commits LEFT JOIN banded ON writer <= commit_version GROUP BY ALL
), compared AS (
    SELECT *, abs(sum(own) OVER so_far / nullif(sum(own) OVER whole, 0)
        - sum(earlier) OVER so_far / nullif(sum(earlier) OVER whole, 0)) AS gap
    FROM counted WINDOW whole AS (PARTITION BY commit_version), so_far AS (whole ORDER BY band)
)
SELECT commit_version, sum(own)::BIGINT AS amounts, sum(earlier)::BIGINT AS earlier_amounts,
    max(gap) AS distance,
    (distance > greatest(0.1, 1.95 * sqrt(1 / amounts + 1 / earlier_amounts))) IS TRUE AS drifted
FROM compared GROUP BY commit_version"""


def commit_amount_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect amount distribution drift from earlier commits, which no quality gate checks."""
    return commits.compute_amount_drift(read_history(spark, data_dir))
