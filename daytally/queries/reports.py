"""Spending reports by customer, merchant and period."""

from pyspark.sql import DataFrame, SparkSession

from daytally.queries import fragments as sql
from daytally.reports import customers, links, merchants, periods
from daytally.sources.inputs import read_table
from daytally.sources.scratch import create_scratch_path

_RAW_TABLE = "customer_transactions"
_SERVING_TABLE = "serving_totals"

MERCHANT_TOTALS_SQL = f"""
SELECT nullif(lower(trim(merchant, ' ')), '') AS merchant_key, transaction_date,
    count(*) AS transactions, count(DISTINCT customer_id) AS customers,
    round(sum(amount::DOUBLE), 2) AS daily_total, max(amount) AS largest_amount
FROM {sql.filter_spending(_RAW_TABLE)} GROUP BY ALL"""


def merchant_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily totals by normalized merchant name."""
    return merchants.compute_merchant_totals(read_table(spark, data_dir, _RAW_TABLE))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of each merchant's transaction amounts."""
    return merchants.estimate_amount_quantiles(read_table(spark, data_dir, _RAW_TABLE))


MONTHLY_ROLLUP_SQL = f"""
SELECT ['customer_month', 'customer', 'month', 'all'][grouping(customer_id, month) + 1] AS level,
    customer_id, month, count(*) AS customer_days, count(DISTINCT customer_id) AS customers,
    round(sum(daily_total::DOUBLE), 2) AS spend, max(daily_total) AS largest_day
FROM (SELECT *, date_trunc('month', transaction_date)::DATE AS month FROM {sql.SPENDING_DAYS})
GROUP BY CUBE (customer_id, month) HAVING count(*) > 0"""


def monthly_totals_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily totals to the customer-month, customer, month and grand total levels."""
    return periods.compute_monthly_rollup(read_table(spark, data_dir, _SERVING_TABLE))


TOP_CUSTOMERS_SQL = f"""
SELECT transaction_date,
    row_number() OVER (of_day ORDER BY daily_total DESC, customer_id)::INT AS position,
    customer_id, daily_total, daily_total / sum(daily_total::DOUBLE) OVER of_day AS day_share
FROM {sql.SPENDING_DAYS}
WINDOW of_day AS (PARTITION BY transaction_date)
QUALIFY position <= 10"""


def top_customers_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten customers by total, with their share of that day's spend."""
    return periods.get_top_customers(read_table(spark, data_dir, _SERVING_TABLE))


WEEKLY_COHORTS_SQL = f"""
WITH weeks AS (
    SELECT *, date_trunc('week', transaction_date)::DATE AS monday FROM {sql.SPENDING_DAYS}
), members AS (
    SELECT customer_id, min(monday) AS cohort_week,
        count(*) OVER (PARTITION BY min(monday)) AS cohort_size
    FROM weeks GROUP BY customer_id
)
SELECT cohort_week, ((monday - cohort_week) // 7)::INT AS week_no, cohort_size,
    count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
    round(sum(daily_total::DOUBLE), 2) AS spend
FROM weeks JOIN members USING (customer_id) GROUP BY cohort_week, week_no, cohort_size"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and spend by week for each weekly customer cohort."""
    return periods.compute_weekly_cohorts(read_table(spark, data_dir, _SERVING_TABLE))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active customers from stored per-date summaries."""
    serving_df = read_table(spark, data_dir, _SERVING_TABLE)
    summaries = periods.store_day_summaries(
        serving_df, create_scratch_path(spark, "summaries")
    )
    return periods.active_customers(summaries.read())


ROLLING_SPEND_SQL = f"""
SELECT customer_id, transaction_date, daily_total,
    round(sum(daily_total::DOUBLE) OVER (past RANGE INTERVAL 6 DAY PRECEDING), 2) AS spend_7d,
    round(sum(daily_total::DOUBLE) OVER (past RANGE INTERVAL 29 DAY PRECEDING), 2) AS spend_30d,
    round(sum(daily_total::DOUBLE) OVER past, 2) AS spend_to_date,
    lag(daily_total) OVER past AS previous_total,
    (transaction_date - lag(transaction_date) OVER past)::INT AS days_since_previous
FROM {sql.SPENDING_DAYS}
WINDOW past AS (PARTITION BY customer_id ORDER BY transaction_date)"""


def rolling_customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each daily total with the customer's 7-day, 30-day and cumulative spend."""
    return customers.compute_rolling_spend(read_table(spark, data_dir, _SERVING_TABLE))


SPEND_SUMMARY_SQL = f"""
WITH ranked AS (
    SELECT customer_id, count(*) AS active_days,
        (max(max(transaction_date)) OVER () - max(transaction_date))::INT AS days_since_last,
        round(sum(daily_total::DOUBLE), 2) AS spend, median(daily_total::DOUBLE) AS median_day,
        row_number() OVER (ORDER BY spend DESC, customer_id) AS spend_rank
    FROM {sql.SPENDING_DAYS} GROUP BY customer_id
)
SELECT *, (1 + 10 * (spend_rank - 1) // count(*) OVER ())::INT AS spend_decile FROM ranked"""


def customer_spend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each customer's recency, frequency and spend, with spend rank and decile."""
    return customers.summarize_spend(read_table(spark, data_dir, _SERVING_TABLE))


ACTIVITY_STREAKS_SQL = f"""
WITH gaps AS (
    SELECT *, transaction_date - 1
        - lag(transaction_date) OVER (PARTITION BY customer_id ORDER BY transaction_date) AS idle
    FROM {sql.SPENDING_DAYS}
), numbered AS (
    SELECT *, count(*) FILTER (idle > 0) OVER (PARTITION BY customer_id ORDER BY transaction_date)
        AS streak
    FROM gaps
)
SELECT customer_id, min(transaction_date) AS start_date, max(transaction_date) AS end_date,
    count(*)::INT AS days, round(sum(daily_total::DOUBLE), 2) AS spend,
    nullif(max(idle), 0)::INT AS idle_days_before
FROM numbered GROUP BY customer_id, streak"""


def customer_activity_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each customer's streaks of consecutive spending days and the gaps between them."""
    return customers.find_activity_streaks(read_table(spark, data_dir, _SERVING_TABLE))


LINKED_CUSTOMERS_SQL = f"""
WITH RECURSIVE bookings AS (SELECT DISTINCT transaction_id, customer_id FROM {_RAW_TABLE}),
links AS (
    SELECT DISTINCT a.customer_id, b.customer_id AS other
    FROM bookings a JOIN bookings b USING (transaction_id) WHERE a.customer_id <> b.customer_id
), reached(customer_id, origin) AS (
    SELECT customer_id, customer_id FROM links GROUP BY customer_id HAVING customer_id < min(other)
    UNION
    SELECT other, origin FROM reached JOIN links USING (customer_id)
), grouped AS (SELECT customer_id, min(origin) AS group_id FROM reached GROUP BY customer_id)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size,
    (SELECT count(*) FROM links WHERE customer_id = grouped.customer_id) AS direct_links
FROM grouped"""


def linked_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of customer IDs linked by shared transaction IDs."""
    return links.find_linked_customers(read_table(spark, data_dir, _RAW_TABLE))
