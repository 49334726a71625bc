"""Audits of the raw transactions and of the serving table."""

from pyspark.sql import DataFrame, SparkSession

from daytally.audits import arrivals, duplicates, raw, serving, totals
from daytally.operators.diffs import diff_totals_after_repair
from daytally.operators.totals import compute_daily_totals
from daytally.queries import fragments as sql
from daytally.sources.inputs import read_history, read_table

_RAW_TABLE = "customer_transactions"

_TEXT_PROFILE = """
    UNION ALL
    SELECT '{0}', count(*), count(*) - count("{0}"), count(DISTINCT "{0}"),
        min("{0}"), max("{0}"), max(length("{0}"))::INT, NULL, NULL
    FROM customer_transactions"""

COLUMN_PROFILES_SQL = f"""
SELECT 'amount' AS column_name, count(*) AS row_count, count(*) - count(amount) AS null_rows,
    count(DISTINCT amount) AS distinct_values,
    NULL AS min_text, NULL AS max_text, NULL AS max_length,
    min(amount) FILTER (isfinite(amount)) AS min_number,
    max(amount) FILTER (isfinite(amount)) AS max_number
FROM {_RAW_TABLE}
{"".join(map(_TEXT_PROFILE.format, ["transaction_id", "customer_id", "timestamp", "merchant"]))}"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column: null count, distinct count, min, max and maximum string length."""
    return raw.profile_columns(read_table(spark, data_dir, _RAW_TABLE))


TIMESTAMP_SHAPES_SQL = f"""
SELECT regexp_replace("timestamp", '[0-9]', '9', 'g') AS shape, count(*) AS row_count,
    count(instant) AS readable_rows, count(*) - count(instant) AS unreadable_rows,
    min(instant) AS first_time, max(instant) AS last_time,
    min("timestamp") FILTER (instant IS NULL) AS example
FROM (SELECT *, {sql.PARSED_TIMESTAMP} AS instant FROM {_RAW_TABLE}) GROUP BY shape"""


def timestamp_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the timestamp formats in the raw data and which of them fail to parse."""
    return raw.profile_timestamp_formats(read_table(spark, data_dir, _RAW_TABLE))


_REPAIRED_ROWS = r"""(
    WITH pieces AS (
        SELECT *, upper(trim("timestamp", ' ')) AS tidy, unnest(regexp_extract(
            tidy,
            '^(\d{4}-\d\d-\d\d)(?:[T ](\d\d:\d\d:\d\d)(?:\.\d+)?(?:Z|([+-]\d\d:\d\d))?)?$',
            ['day', 'clock', 'shift']))
        FROM customer_transactions
    ), repairs AS (
        SELECT *, CASE
            WHEN regexp_full_match(tidy, '\d{10}') THEN make_timestamp(tidy::BIGINT * 1000000)
            WHEN day > '0001' AND clock < '24'
            THEN try_cast(trim(day || ' ' || clock) AS TIMESTAMP)
                - coalesce(try_cast(ltrim(shift, '+') || ':00' AS INTERVAL), INTERVAL 0 DAY)
            END AS repaired
        FROM pieces
    )
    SELECT transaction_id, customer_id, amount, merchant,
        coalesce(strftime(repaired, '%Y-%m-%dT%H:%M:%SZ'), "timestamp") AS "timestamp"
    FROM repairs)"""

TOTALS_CHANGED_BY_REPAIR_SQL = (
    f"SELECT * FROM {sql.diff_totals(_RAW_TABLE, _REPAIRED_ROWS)}"
)


def timestamp_repair_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the totals that would change if other unambiguous timestamp formats were parsed."""
    return diff_totals_after_repair(read_table(spark, data_dir, _RAW_TABLE))


GATE_VIOLATIONS_SQL = f"""
WITH live AS (SELECT *, "timestamp" AS time_text FROM {sql.snapshot(sql.LATEST_VERSION)}),
kept AS (
    SELECT *, "timestamp"::DATE AS transaction_date FROM {sql.parse_rows("live")}
    QUALIFY 1 = row_number() OVER (
        PARTITION BY transaction_id ORDER BY {sql.LATEST_FIRST}, time_text, commit_version)
), totalled AS (
    SELECT *, round(sum(amount) OVER (PARTITION BY customer_id, transaction_date), 2) AS daily_total
    FROM kept WHERE amount > 0
)
SELECT transaction_id, {sql.VIOLATED_RULE} AS rule, commit_version,
    customer_id, transaction_date, amount, time_text
FROM totalled WHERE rule IS NOT NULL"""


def gate_failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the current snapshot's transactions that fail the quality gate, with their commits."""
    return totals.find_failing_transactions(
        read_history(spark, data_dir).current_snapshot()
    )


ARRIVAL_CURVE_SQL = f"""
WITH arrivals AS (
    SELECT *, date_diff(
        'day', "timestamp"::DATE, (received_at AT TIME ZONE 'UTC' - INTERVAL 2 HOUR)::DATE) AS days
    FROM {sql.parse_rows("incoming_records")}
    QUALIFY 1 = row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY "timestamp" DESC NULLS LAST, amount DESC, customer_id, received_at)
)
SELECT greatest(days, 0) AS runs_missed, count(*) AS transactions, round(sum(amount), 2) AS amount,
    sum(count(*)) OVER so_far / sum(count(*)) OVER () AS share_of_transactions,
    sum(sum(amount)) OVER so_far / sum(sum(amount)) OVER () AS share_of_amount
FROM arrivals WHERE days IS NOT NULL AND amount > 0 AND isfinite(amount)
GROUP BY runs_missed WINDOW so_far AS (ORDER BY runs_missed)"""


def arrival_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure data completeness at the daily cutoff and after each subsequent daily run."""
    return arrivals.compute_arrival_curve(
        read_table(spark, data_dir, "incoming_records")
    )


DUPLICATE_IDS_SQL = f"""
WITH variants AS (
    SELECT {sql.FIELDS}, count(*) AS copies,
        rank() OVER (PARTITION BY transaction_id ORDER BY "timestamp" DESC NULLS LAST) AS age
    FROM {sql.parse_rows(_RAW_TABLE)} WHERE transaction_id IS NOT NULL GROUP BY {sql.FIELDS}
)
SELECT transaction_id, sum(copies)::BIGINT AS row_count, count(*) AS variants,
    count(DISTINCT [customer_id]) > 1 AS customer_differs,
    count(DISTINCT [amount]) > 1 AS amount_differs,
    count(DISTINCT ["timestamp"]) > 1 AS time_differs,
    count(DISTINCT [merchant]) > 1 AS merchant_differs,
    count(*) FILTER (age = 1) > 1 AS latest_is_tied
FROM variants GROUP BY transaction_id HAVING row_count > 1"""


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each duplicated id has exact duplicates or conflicting versions."""
    return duplicates.find_duplicate_ids(read_table(spark, data_dir, _RAW_TABLE))


CORRECTION_EFFECTS_SQL = f"""
WITH booked AS (
    SELECT * FROM {sql.parse_rows(_RAW_TABLE)} WHERE "timestamp" IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY transaction_id ORDER BY "timestamp", {sql.LATEST_FIRST})
)
SELECT o."timestamp"::DATE AS transaction_date,
    CASE WHEN (n.amount > 0) IS NOT TRUE THEN 'cancelled'
        WHEN (o.amount > 0) IS NOT TRUE THEN 'reinstated'
        WHEN o.customer_id IS DISTINCT FROM n.customer_id THEN 'other_customer'
        WHEN o."timestamp"::DATE <> n."timestamp"::DATE THEN 'other_day'
        WHEN o.amount <> n.amount THEN 'other_amount' END AS effect,
    count(*) AS transactions,
    round(sum(if(o.amount > 0 AND isfinite(o.amount), o.amount, 0)::DOUBLE), 2) AS amount_before,
    round(sum(if(n.amount > 0 AND isfinite(n.amount), n.amount, 0)::DOUBLE), 2) AS amount_after,
    max(date_diff('second', o."timestamp", n."timestamp")) AS longest_delay_seconds
FROM booked o JOIN {sql.latest(_RAW_TABLE)} n USING (transaction_id)
WHERE (o.amount > 0 OR n.amount > 0) AND effect IS NOT NULL
GROUP BY ALL"""


def correction_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions later cancelled, moved or changed per day, with the longest delay."""
    return duplicates.summarize_correction_effects(
        read_table(spark, data_dir, _RAW_TABLE)
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ids, customers and merchants that account for about 1% or more of the raw rows."""
    raw_df = read_table(spark, data_dir, _RAW_TABLE)
    return raw.find_frequent_values(raw_df, "transaction_id", "customer_id", "merchant")


CONTROL_TOTALS_SQL = f"""
WITH judged AS (
    SELECT "timestamp"::DATE AS transaction_date, if(isfinite(amount), amount, 0)::DOUBLE AS money,
        CASE
            WHEN row_number() OVER (PARTITION BY transaction_id ORDER BY {sql.LATEST_FIRST}) > 1
                THEN 'duplicate'
            WHEN amount > 0 THEN 'valid' ELSE 'invalid' END AS kind
    FROM {sql.parse_rows(_RAW_TABLE)}
)
SELECT transaction_date, count(*) AS raw_rows,
    count(*) FILTER (kind = 'duplicate') AS duplicate_rows,
    count(*) FILTER (kind = 'invalid') AS invalid_rows,
    count(*) FILTER (kind = 'valid') AS valid_rows,
    round(sum(money), 2) AS raw_amount,
    round(sum(if(kind = 'duplicate', money, 0)), 2) AS duplicate_amount,
    round(sum(if(kind = 'invalid', money, 0)), 2) AS invalid_amount,
    round(sum(if(kind = 'valid', money, 0)), 2) AS valid_amount
FROM judged GROUP BY transaction_date"""


def amount_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily raw row counts and amounts against duplicate, invalid and valid rows."""
    return totals.compute_control_totals(read_table(spark, data_dir, _RAW_TABLE))


DOUBLE_CHARGES_SQL = f"""
SELECT transaction_id, lag(transaction_id) OVER alike AS previous_transaction_id,
    customer_id, merchant, amount, "timestamp",
    date_diff('second', lag("timestamp") OVER alike, "timestamp") AS gap_seconds
FROM {sql.filter_spending(_RAW_TABLE)}
WHERE COLUMNS(*) IS NOT NULL
WINDOW alike AS (PARTITION BY customer_id, merchant, amount ORDER BY "timestamp", transaction_id)
QUALIFY gap_seconds <= 60"""


def double_charge_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct transactions with the same customer, merchant and amount within a minute."""
    return duplicates.find_double_charges(read_table(spark, data_dir, _RAW_TABLE))


TOTAL_BREAKDOWN_SQL = f"""
SELECT customer_id, transaction_date, row_number() OVER so_far::INT AS position,
    transaction_id, "timestamp", amount,
    round(sum(amount::DOUBLE) OVER so_far, 2) AS running_total,
    round(sum(amount::DOUBLE) OVER whole_day, 2) AS daily_total
FROM {sql.filter_spending(_RAW_TABLE)}
WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
WINDOW whole_day AS (PARTITION BY customer_id, transaction_date),
    so_far AS (whole_day ORDER BY "timestamp", transaction_id NULLS LAST)"""


def daily_total_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the transactions in each daily total, in timestamp order with a running total."""
    return totals.break_down_daily_totals(read_table(spark, data_dir, _RAW_TABLE))


DAILY_SAMPLE_SQL = f"""
SELECT transaction_date,
    row_number() OVER (PARTITION BY transaction_date ORDER BY sha256(transaction_id))::INT
        AS sample_rank,
    transaction_id, customer_id, amount,
    count(*) OVER (PARTITION BY transaction_date) AS day_transactions
FROM {sql.valid(_RAW_TABLE)}
WHERE transaction_id IS NOT NULL AND transaction_date IS NOT NULL
QUALIFY sample_rank <= 25"""


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 25 valid transactions per day for manual review."""
    return totals.sample_daily_transactions(read_table(spark, data_dir, _RAW_TABLE))


NARROWING_ERRORS_SQL = f"""
SELECT pow(10, floor(log10(daily_total))) AS totals_from, count(*) AS totals,
    count(*) FILTER (error <> 0) AS altered_totals, max(abs(error)) AS largest_error,
    round(sum(error), 2) AS net_error
FROM (
    SELECT *, round(round({sql.cast_to_float32("daily_total")}::DOUBLE, 2) - daily_total, 2) AS error
    FROM {sql.totals(_RAW_TABLE)} WHERE daily_total > 0 AND isfinite(daily_total))
GROUP BY totals_from"""


def serving_precision_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the precision lost by serving totals as 32-bit floats, by order of magnitude."""
    return totals.measure_float32_errors(
        compute_daily_totals(read_table(spark, data_dir, _RAW_TABLE))
    )


DATE_COVERAGE_SQL = """
WITH calendar AS (
    SELECT unnest(generate_series(min(transaction_date), max(transaction_date), INTERVAL 1 DAY))
        ::DATE AS transaction_date
    FROM serving_totals
), counted AS (
    SELECT transaction_date, count(customer_id) AS stored_rows,
        count(customer_id) - count(*) FILTER (daily_total > 0 AND isfinite(daily_total)) AS bad_rows
    FROM calendar LEFT JOIN serving_totals USING (transaction_date) GROUP BY transaction_date
), compared AS (
    SELECT *,
        CASE WHEN count(*) OVER week = 7 THEN quantile_disc(stored_rows, 0.5) OVER week END
        AS usual_rows
    FROM counted
    WINDOW week AS (ORDER BY transaction_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT *, CASE WHEN stored_rows = 0 THEN 'missing' WHEN stored_rows < usual_rows / 2 THEN 'low'
    ELSE 'ok' END AS status
FROM compared"""


def serving_gap_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag dates that are missing from the serving table or only partially loaded."""
    return serving.check_date_coverage(read_table(spark, data_dir, "serving_totals"))


SPLIT_CUSTOMERS_SQL = f"""
SELECT customer_id, upper(trim(customer_id, ' ')) AS canonical_id,
    count(*) OVER alike AS spellings, count(*) AS active_days, round(sum(daily_total), 2) AS spend,
    round(sum(sum(daily_total)) OVER alike - sum(daily_total), 2) AS spend_elsewhere
FROM {sql.SPENDING_DAYS} GROUP BY customer_id
WINDOW alike AS (PARTITION BY canonical_id) QUALIFY spellings > 1"""


def customer_id_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose serving totals are split across case or whitespace variants of an id."""
    return serving.find_customer_id_variants(
        read_table(spark, data_dir, "serving_totals")
    )


SPIKES_SQL = f"""
SELECT d.customer_id, d.transaction_date, d.daily_total, count(*) AS history_days,
    avg(h.daily_total::DOUBLE) AS history_mean, d.daily_total / history_mean AS ratio
FROM {sql.SPENDING_DAYS} d JOIN {sql.SPENDING_DAYS} h
    ON h.customer_id = d.customer_id AND d.transaction_date - h.transaction_date BETWEEN 1 AND 28
GROUP BY d.customer_id, d.transaction_date, d.daily_total
HAVING history_days >= 7 AND d.daily_total > 5 * history_mean"""


def daily_total_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find serving totals far above a customer's recent average, e.g. amounts entered in cents."""
    return serving.find_spend_spikes(read_table(spark, data_dir, "serving_totals"))
