"""Reports on per-customer spending over time.

All reports use the positive, finite totals in the serving table. A customer has at most one such
row per calendar date, which bounds the size of every per-customer window and aggregate.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daytally.functions.amounts import round_to_cents
from daytally.operators.ordering import number_rows
from daytally.operators.totals import filter_spending_days
from daytally.schemas import TOTAL_KEY
from daytally.sources.scratch import materialize


def _get_numbered_spending_days(serving_df: DataFrame) -> DataFrame:
    return filter_spending_days(serving_df).withColumn(
        "day_no", F.unix_date("transaction_date")
    )


def compute_rolling_spend(serving_df: DataFrame) -> DataFrame:
    """Add the customer's 7-day, 30-day and cumulative spend and previous total to each total."""
    customer_window = Window.partitionBy("customer_id").orderBy("day_no")
    frame_starts = {
        "spend_7d": -6,
        "spend_30d": -29,
        "spend_to_date": Window.unboundedPreceding,
    }
    rolling_df = _get_numbered_spending_days(serving_df).select(
        *TOTAL_KEY,
        "daily_total",
        *[
            F.sum("daily_total")
            .over(customer_window.rangeBetween(start, 0))
            .alias(name)
            for name, start in frame_starts.items()
        ],
        F.lag("daily_total").over(customer_window).alias("previous_total"),
        (F.col("day_no") - F.lag("day_no").over(customer_window)).alias(
            "days_since_previous"
        ),
    )
    return rolling_df.withColumns(
        {name: round_to_cents(F.col(name)) for name in frame_starts}
    )


def find_activity_streaks(serving_df: DataFrame) -> DataFrame:
    """Find each customer's streaks of consecutive spending days and the gap before each streak.

    Uses gaps and islands: the date minus the row number is constant within a streak, so it serves
    as the streak id.
    """
    customer_window = Window.partitionBy("customer_id")
    streak_id = F.col("day_no") - F.row_number().over(customer_window.orderBy("day_no"))
    previous_end = F.lag("end_date").over(customer_window.orderBy("streak"))
    return (
        _get_numbered_spending_days(serving_df)
        .withColumn("streak", streak_id)
        .groupBy("customer_id", "streak")
        .agg(
            F.min("transaction_date").alias("start_date"),
            F.max("transaction_date").alias("end_date"),
            F.count("*").cast("int").alias("days"),
            round_to_cents(F.sum("daily_total")).alias("spend"),
        )
        .withColumn("idle_days_before", F.datediff("start_date", previous_end) - 1)
        .drop("streak")
    )


def summarize_spend(serving_df: DataFrame) -> DataFrame:
    """Compute each customer's recency, frequency, spend and spend rank; decile 1 spends most."""
    customers_df = materialize(
        filter_spending_days(serving_df)
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("active_days"),
            F.unix_date(F.max("transaction_date")).alias("last_day"),
            round_to_cents(F.sum("daily_total")).alias("spend"),
            F.median("daily_total").alias("median_day"),
        )
    )
    num_customers, last_day = customers_df.agg(
        F.count("*"), F.zeroifnull(F.max("last_day"))
    ).first()
    ranked_df = number_rows(
        customers_df, [-F.col("spend"), F.col("customer_id")], "spend_rank"
    )
    decile = F.floor(10 * (F.col("spend_rank") - 1) / max(num_customers, 1)) + 1
    return ranked_df.select(
        "customer_id",
        "active_days",
        (last_day - F.col("last_day")).alias("days_since_last"),
        "spend",
        "median_day",
        "spend_rank",
        decile.cast("int").alias("spend_decile"),
    )
