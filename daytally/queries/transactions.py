"""Queries that parse, deduplicate, clean and aggregate raw transactions."""

from pyspark.sql import DataFrame, SparkSession

from daytally.operators import totals
from daytally.operators.history import OVERWRITE
from daytally.plans import transactions
from daytally.plans.ingest import JsonLineIngestor
from daytally.queries import fragments as sql
from daytally.sources.inputs import read_table
from daytally.sources.scratch import create_scratch_path

_RAW_TABLE = "customer_transactions"

DECODED_LINES_SQL = r"""
WITH documents AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS document FROM landed_lines
), typed AS (
    SELECT *, json_keys(document) AS names,
        [nullif(json_type(document, '$.' || name), 'NULL') FOR name IN
            ['transaction_id', 'customer_id', 'timestamp', 'amount', 'merchant']] AS types
    FROM documents
), judged AS (
    SELECT *, CASE
        WHEN json_type(document) IS DISTINCT FROM 'OBJECT' OR list_unique(names) < len(names)
            THEN 'malformed'
        WHEN list_count(types[1:4]) < 4 THEN 'missing_field'
        WHEN types[1:3] <> ['VARCHAR', 'VARCHAR', 'VARCHAR'] OR types[5] <> 'VARCHAR'
            OR types[4] NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'wrong_type'
        ELSE 'ok' END AS status
    FROM typed
)
SELECT line_no, status,
    record ->> 'transaction_id' AS transaction_id, record ->> 'customer_id' AS customer_id,
    (record ->> 'amount')::FLOAT AS amount, record ->> 'timestamp' AS "timestamp",
    record ->> 'merchant' AS merchant
FROM (SELECT *, CASE WHEN status = 'ok' THEN document END AS record FROM judged)"""


def schema_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed lines that match the schema, quarantine the rest and return each status."""
    ingestor = JsonLineIngestor(
        spark,
        create_scratch_path(spark, "records"),
        create_scratch_path(spark, "quarantine"),
    )
    ingestor.take(read_table(spark, data_dir, "landed_lines"), OVERWRITE)
    return ingestor.outcomes()


LATEST_ROWS_SQL = f"SELECT * FROM {sql.latest(_RAW_TABLE)}"


def dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest row per transaction, valid or not, and log the duplicate count."""
    latest_df, _ = transactions.deduplicate(read_table(spark, data_dir, _RAW_TABLE))
    return latest_df


VALID_TRANSACTIONS_SQL = f"SELECT * FROM {sql.valid(_RAW_TABLE)}"


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid transactions partitioned by date and read them back."""
    raw_df = read_table(spark, data_dir, _RAW_TABLE)
    return transactions.publish_clean_transactions(
        raw_df, create_scratch_path(spark, "clean")
    ).read()


REJECTED_ROWS_SQL = f"""
SELECT transaction_id, customer_id, amount, time_text AS "timestamp", merchant,
    CASE
        WHEN row_number() OVER rivals > 1
            THEN if(whole IS NOT DISTINCT FROM first(whole) OVER rivals, 'exact_copy', 'superseded')
        WHEN amount IS NULL THEN 'null_amount'
        WHEN amount <= 0 THEN 'non_positive_amount' END AS reason
FROM {sql.parse_rows(f'(SELECT *, "timestamp" AS time_text, raw AS whole FROM {_RAW_TABLE} raw)')}
WINDOW rivals AS (PARTITION BY transaction_id ORDER BY {sql.LATEST_FIRST}, time_text NULLS LAST)
QUALIFY reason IS NOT NULL"""


def rejected_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw rows rejected during cleaning, by reason, and read them back."""
    raw_df = read_table(spark, data_dir, _RAW_TABLE)
    return transactions.publish_rejected_transactions(
        raw_df, create_scratch_path(spark, "rejected")
    ).read()


MERGED_TRANSACTIONS_SQL = f"""
WITH held AS {sql.latest(_RAW_TABLE)},
sent AS (SELECT {sql.FIELDS} FROM {sql.latest("incoming_records")}),
written AS (
    SELECT sent.*, if(held.transaction_id IS NULL, 'inserted', 'updated') AS action
    FROM sent LEFT JOIN held ON sent.transaction_id = held.transaction_id
    WHERE held.transaction_id IS NULL OR sent."timestamp" > coalesce(held."timestamp", '-infinity')
)
SELECT * FROM written
UNION ALL
SELECT *, 'kept' FROM held ANTI JOIN written USING (transaction_id)
WHERE transaction_id IS NOT NULL"""


def merge_new_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated transactions and upsert the incoming records by transaction ID."""
    path = create_scratch_path(spark, "latest")
    transactions.publish_latest_transactions(
        read_table(spark, data_dir, _RAW_TABLE), path
    )
    return transactions.merge_records(
        read_table(spark, data_dir, "incoming_records"), path
    )


DAILY_TOTALS_SQL = f"SELECT * EXCLUDE (transactions) FROM {sql.totals(_RAW_TABLE)}"


def daily_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily totals per customer without applying the quality gate or loading them."""
    return totals.compute_daily_totals(read_table(spark, data_dir, _RAW_TABLE)).drop(
        "transactions"
    )


FIRST_TOTALS_SQL = f"""
SELECT row_number() OVER (ORDER BY customer_id NULLS FIRST, transaction_date NULLS FIRST)::INT
    AS position, *
FROM ({DAILY_TOTALS_SQL})
QUALIFY position <= 10"""


def daily_totals_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten daily totals by customer and date, as logged by the main ETL job."""
    return totals.preview_totals(daily_customer_totals(spark, data_dir))


STAGE_COUNTS_SQL = f"""
WITH counts AS (
    SELECT (SELECT count(*) FROM {_RAW_TABLE}) AS raw,
        (SELECT count(*) FROM {sql.latest(_RAW_TABLE)}) AS kept,
        (SELECT count(*) FROM {sql.valid(_RAW_TABLE)}) AS counted,
        (SELECT count(*) FROM {sql.totals(_RAW_TABLE)}) AS daily
)
SELECT *, rows_in - rows_out AS rows_removed
FROM (
    SELECT 'dedup' AS stage, raw AS rows_in, kept AS rows_out FROM counts
    UNION ALL SELECT 'valid', kept, counted FROM counts
    UNION ALL SELECT 'daily', counted, daily FROM counts)"""


def stage_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input and output row counts for each transformation stage."""
    return totals.build_stage_report(read_table(spark, data_dir, _RAW_TABLE))
