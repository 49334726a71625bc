"""Late-arrival reports for sizing the daily run's lookback window."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daytally.functions.amounts import is_positive_finite, round_to_cents
from daytally.functions.times import (
    SECONDS_PER_DAY,
    closing_time,
    parse_utc,
    seconds_between,
    utc_date,
)
from daytally.operators.broadcasts import broadcast_if_small
from daytally.operators.cleaning import with_transaction_date
from daytally.operators.dedup import keep_latest, parse_times
from daytally.operators.history import OVERWRITE, TableHistory


def summarize_late_arrivals(history: TableHistory) -> DataFrame:
    """Summarize late rows per append commit, to show how many past days a run must reload.

    A row is late if its event time is earlier than the previous commit's timestamp.
    """
    previous_commit_time = F.lag("committed_at").over(Window.orderBy("commit_version"))
    appends_df = (
        history.commits.withColumn("previous_commit", previous_commit_time)
        .where((F.col("write_mode") != OVERWRITE) & F.isnotnull("previous_commit"))
        .select("commit_version", "previous_commit")
    )
    event_time = F.col("time")
    is_late = event_time < F.col("previous_commit")
    late_stats_df = (
        history.rows.join(broadcast_if_small(appends_df), "commit_version")
        .withColumn("time", parse_utc(F.col("timestamp")))
        .groupBy(
            "commit_version",
            F.when(is_late, F.col("customer_id")).alias("late_customer"),
            F.when(is_late, utc_date(event_time)).alias("late_date"),
        )
        .agg(
            F.count("*").alias("rows"),
            F.count_if(event_time.isNull()).alias("unreadable"),
        )
        .groupBy("commit_version")
        .agg(
            F.sum("rows").alias("rows_written"),
            F.sum("unreadable").alias("unreadable_rows"),
            F.sum(F.when(F.isnotnull("late_date"), F.col("rows"))).alias("late_rows"),
            F.count("late_customer").alias("reopened_totals"),
            F.min("late_date").alias("oldest_late_date"),
        )
    )
    return (
        appends_df.select("commit_version")
        .join(late_stats_df, "commit_version", "left")
        .fillna(0)
    )


def compute_arrival_curve(records_df: DataFrame) -> DataFrame:
    """Compute the completeness of the totals by number of daily runs since their day closed.

    A valid transaction is counted at the first arrival of its latest row. The cumulative shares
    show how many days a backfill or streaming horizon must cover to reach a target completeness.
    """
    latest_df = keep_latest(parse_times(records_df.drop("merchant")), "received_at")
    delay_seconds = seconds_between(
        closing_time(F.col("transaction_date")), F.col("received_at")
    )
    runs_missed = F.greatest(F.floor(delay_seconds / SECONDS_PER_DAY) + 1, F.lit(0))
    running_window = Window.orderBy("runs_missed")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        with_transaction_date(latest_df)
        .where(is_positive_finite(F.col("amount")) & F.isnotnull("transaction_date"))
        .groupBy(runs_missed.alias("runs_missed"))
        .agg(F.count("*").alias("transactions"), F.sum("amount").alias("amount"))
        .withColumns(
            {
                f"share_of_{name}": F.sum(name).over(running_window)
                / F.sum(name).over(full_window)
                for name in ("transactions", "amount")
            }
        )
        .withColumn("amount", round_to_cents(F.col("amount")))
    )
