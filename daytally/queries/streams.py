"""Streaming jobs, each replayed over a full table with a mid-stream stop and restart."""

from pyspark.sql import DataFrame, SparkSession

from daytally.queries import fragments as sql
from daytally.queries.copies import copy_serving_table
from daytally.queries.transactions import DECODED_LINES_SQL
from daytally.sources.inputs import read_history, read_table
from daytally.sources.scratch import create_scratch_path
from daytally.streaming import monitors, totals, transactions
from daytally.streaming.replay import replay

_RECORDS_TABLE = "incoming_records"

ACCEPTED_LINES_SQL = f"""
SELECT line_no, received_at, {sql.FIELDS}
FROM ({DECODED_LINES_SQL}) JOIN landed_lines USING (line_no) WHERE status = 'ok'"""


def stream_ingest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed JSON lines into a table and return the appended records."""
    lines_df = read_table(spark, data_dir, "landed_lines")
    paths = create_scratch_path(spark, "records"), create_scratch_path(
        spark, "quarantine"
    )
    return replay(
        lines_df,
        lambda stream: transactions.ingest_lines(stream, *paths),
        "received_at",
    ).read()


LATEST_STATES_SQL = f"""
SELECT {sql.FIELDS}, records_seen, first_received_at
FROM {sql.latest(_RECORDS_TABLE)} JOIN (
    SELECT transaction_id, count(*) AS records_seen, min(received_at) AS first_received_at
    FROM {_RECORDS_TABLE} GROUP BY transaction_id) USING (transaction_id)"""


def stream_dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the incoming records and return the latest state of each transaction."""
    records_df = read_table(spark, data_dir, _RECORDS_TABLE)
    path = create_scratch_path(spark, "latest")
    return replay(
        records_df,
        lambda stream: transactions.track_latest(stream, path),
        "received_at",
    ).read()


REPLICA_SQL = f"""
WITH live AS {sql.snapshot(sql.LATEST_VERSION)}
SELECT {sql.FIELDS}, first_version, last_version
FROM {sql.latest("live")} JOIN (
    SELECT transaction_id, min(commit_version) AS first_version, max(commit_version) AS last_version
    FROM live GROUP BY transaction_id) USING (transaction_id)"""


def stream_follow_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a deduplicated replica of the versioned table from an unordered stream of its rows."""
    history = read_history(spark, data_dir)
    path = create_scratch_path(spark, "replica")
    return replay(
        history.rows,
        lambda stream: transactions.replicate_commits(
            stream, lambda: history.commits, path
        ),
    ).read()


LOADABLE_TOTALS_SQL = f"""
SELECT * REPLACE (daily_total::FLOAT AS daily_total)
FROM {sql.totals("customer_transactions")} WHERE NOT {sql.VIOLATES_ANY_RULE}"""


def stream_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new serving table from an unordered stream of raw transactions."""
    raw_df = read_table(spark, data_dir, "customer_transactions")
    paths = create_scratch_path(spark, "serving"), create_scratch_path(
        spark, "quarantine"
    )
    table = replay(raw_df, lambda stream: totals.maintain_totals(stream, *paths))
    return table.totals("transactions").drop("updated_at")


def stream_bounded_state_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new serving table by streaming the incoming records with bounded state."""
    records_df = read_table(spark, data_dir, _RECORDS_TABLE)
    paths = [
        create_scratch_path(spark, name)
        for name in ("serving", "quarantine", "refused")
    ]
    table = replay(
        records_df,
        lambda stream: totals.maintain_recent_totals(stream, *paths),
        "received_at",
    )
    return table.totals("transactions").drop("updated_at")


_LOADABLE_ROWS = f"(SELECT * FROM load_batches WHERE NOT {sql.VIOLATES_ANY_RULE})"

TOTALS_AFTER_STREAM_SQL = f"SELECT * FROM {sql.upsert_totals(sql.newest_per_key(_LOADABLE_ROWS), 'last_batch_no')}"


def stream_upsert_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert an unordered stream of pending batch rows and return the serving table."""
    batches_df = read_table(spark, data_dir, "load_batches")
    paths = copy_serving_table(spark, data_dir).path, create_scratch_path(
        spark, "quarantine"
    )
    return replay(
        batches_df, lambda stream: totals.upsert_totals(stream, *paths)
    ).totals("last_batch_no")


HOURLY_QUALITY_SQL = f"""
SELECT date_trunc('hour', received_at AT TIME ZONE 'UTC') AS hour_start, count(*) AS records,
    count(*) FILTER (amount <= 0) AS non_positive_rows,
    count(*) FILTER (delay IS NULL) AS unreadable_time_rows,
    count(*) FILTER (merchant IS NULL) AS null_merchant_rows,
    count(*) FILTER (delay > 3600) AS late_rows, floor(max(delay))::BIGINT AS max_delay_seconds
FROM (
    SELECT *, (epoch_us(received_at) - epoch_us({sql.PARSED_TIMESTAMP})) / 1e6 AS delay
    FROM {_RECORDS_TABLE})
GROUP BY hour_start"""


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data quality metrics for each hour in which incoming records arrived."""
    records_df = read_table(spark, data_dir, _RECORDS_TABLE)
    path = create_scratch_path(spark, "hours")
    return replay(
        records_df, lambda stream: monitors.monitor_quality(stream, path), "received_at"
    ).read()


CLOSED_AND_FINAL_TOTALS_SQL = f"""
WITH dates AS (
    SELECT DISTINCT transaction_id, "timestamp"::DATE AS day FROM {sql.parse_rows(_RECORDS_TABLE)}
), known_at_close AS (
    SELECT * FROM dates JOIN {_RECORDS_TABLE} USING (transaction_id)
    WHERE received_at AT TIME ZONE 'UTC' < day + INTERVAL 26 HOUR
), closed AS (SELECT * FROM {sql.totals("known_at_close", "day")} WHERE transaction_date = day)
SELECT customer_id, transaction_date,
    closed.daily_total AS closed_total, settled.daily_total AS final_total
FROM closed FULL JOIN {sql.totals(_RECORDS_TABLE)} settled USING (customer_id, transaction_date)
WHERE transaction_date IS NOT NULL"""


def stream_day_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each total as of its daily cutoff and after all incoming records are processed."""
    records_df = read_table(spark, data_dir, _RECORDS_TABLE)
    path = create_scratch_path(spark, "totals")
    return replay(
        records_df,
        lambda stream: monitors.maintain_closed_totals(stream, path),
        "received_at",
    ).read()
