"""Statistical and ML queries: amount limits, segmentation, forecasts and scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.learning import anomalies, limits, merchants, outlook, segments
from daytally.queries import fragments as sql
from daytally.sources.inputs import read_table

_RAW_TABLE = "customer_transactions"
_SERVING_TABLE = "serving_totals"

AMOUNT_LIMITS_SQL = f"""
WITH RECURSIVE clipped(merchant, all_rows, clippings, logs) AS (
    SELECT merchant, count(*), 0, list(ln(amount::DOUBLE))
    FROM {sql.filter_spending(_RAW_TABLE)} GROUP BY merchant
    UNION ALL
    SELECT merchant, all_rows, clippings + 1, remaining
    FROM (
        SELECT *, [x FOR x IN logs IF abs(x - mean) <= 3 * deviation + 1e-9] AS remaining
        FROM (SELECT *, list_avg(logs) AS mean, list_stddev_pop(logs) AS deviation FROM clipped))
    WHERE len(remaining) < len(logs)
)
SELECT merchant, len(logs) AS kept_rows, all_rows - len(logs) AS removed_rows, clippings AS rounds,
    exp(list_avg(logs) - 3 * list_stddev_pop(logs)) AS lower_limit,
    exp(list_avg(logs) + 3 * list_stddev_pop(logs)) AS upper_limit
FROM clipped QUALIFY clippings = max(clippings) OVER (PARTITION BY merchant)"""


def merchant_amount_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each merchant's expected amount range for validating new transactions."""
    return limits.compute_amount_limits(read_table(spark, data_dir, _RAW_TABLE))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into four segments by spending frequency and amount."""
    return segments.segment_customers(read_table(spark, data_dir, _SERVING_TABLE))


def customer_spend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's forecast and actual spend for the latest 14 days."""
    return outlook.spend_forecast(read_table(spark, data_dir, _SERVING_TABLE))


def customer_inactivity_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's risk of no spend in the latest 14 days, with the actual outcome."""
    return outlook.inactivity_risk(read_table(spark, data_dir, _SERVING_TABLE))


def missing_merchant_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict missing merchants, holding out transaction ids ending in 0 as a test set."""
    is_holdout = F.col("transaction_id").endswith("0")
    return merchants.predict_merchants(
        read_table(spark, data_dir, _RAW_TABLE), is_holdout
    )


def unusual_transaction_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each transaction's anomaly score relative to the customer's typical behavior."""
    return anomalies.score_transaction_anomalies(
        read_table(spark, data_dir, _RAW_TABLE)
    )
