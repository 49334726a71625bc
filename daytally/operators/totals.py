"""Totals per customer and UTC day, and row counts for each pipeline stage."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daytally.functions.amounts import is_positive_finite, round_to_cents, valid_amount
from daytally.operators.cleaning import get_valid_transactions, with_transaction_date
from daytally.operators.dedup import keep_latest, parse_times
from daytally.schemas import COMPUTED_TOTALS, TOTAL_KEY


def sum_by_day(valid_df: DataFrame) -> DataFrame:
    """Aggregate valid rows into ``daily_total`` and a ``transactions`` count per customer and date.

    Amounts are summed in double precision and rounded to cents.
    """
    return valid_df.groupBy(*TOTAL_KEY).agg(
        round_to_cents(F.sum("amount")).alias("daily_total"),
        F.count("*").alias("transactions"),
    )


def compute_daily_totals(raw_df: DataFrame) -> DataFrame:
    """Deduplicate, validate and aggregate raw rows into daily totals.

    A missing customer or unparseable timestamp yields a null key for the quality gate to catch.
    """
    return sum_by_day(get_valid_transactions(raw_df.drop("merchant")))


def compute_daily_totals_between(
    raw_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute the daily totals from ``start_date`` to ``end_date``, inclusive.

    Earlier rows can never supersede a row in the range, so the scan skips them; valid timestamps
    sort lexicographically. Later rows are read because they may move a transaction out of range.
    """
    recent_df = raw_df.where(F.col("timestamp") >= start_date.isoformat())
    return compute_daily_totals(recent_df).where(
        F.col("transaction_date").between(start_date, end_date)
    )


def compute_daily_stats(raw_df: DataFrame) -> DataFrame:
    """Compute daily totals with row counts that also cover duplicate and invalid rows.

    Each key has the ``raw_rows`` and ``kept_rows`` of the transactions whose latest row has that
    key, valid or not. A single pass therefore yields the totals and every stage's row count, and
    unlike accumulators these counts stay exact when tasks are retried.
    """
    latest_df = keep_latest(parse_times(raw_df.drop("merchant")), copies=F.count("*"))
    amount = valid_amount(F.col("amount"))
    return (
        with_transaction_date(latest_df)
        .groupBy(*TOTAL_KEY)
        .agg(
            round_to_cents(F.sum(amount)).alias("daily_total"),
            F.count(amount).alias("transactions"),
            F.count("*").alias("kept_rows"),
            F.sum("copies").alias("raw_rows"),
        )
    )


def has_total() -> Column:
    """Return a predicate matching daily stats rows with at least one valid transaction."""
    return F.col("transactions") > 0


def totals_of(stats_df: DataFrame) -> DataFrame:
    """Extract the daily totals from :func:`compute_daily_stats` output."""
    return stats_df.where(has_total()).select(COMPUTED_TOTALS.names)


def sum_raw_rows() -> Column:
    """Return an aggregate over :func:`compute_daily_stats` output for the input row count."""
    return F.zeroifnull(F.sum("raw_rows")).alias("raw_rows")


def stage_count_aggregates() -> list[Column]:
    """Return aggregates over daily stats that count the rows remaining after each stage."""
    return [
        F.zeroifnull(F.sum("kept_rows")).alias("kept_rows"),
        F.zeroifnull(F.sum("transactions")).alias("valid_rows"),
        F.count_if(has_total()).alias("total_count"),
    ]


def build_stage_report(raw_df: DataFrame) -> DataFrame:
    """Report input and output row counts for the 'dedup', 'valid' and 'daily' stages."""
    stages = [
        F.struct(
            F.lit(stage).alias("stage"),
            F.col(rows_in_col).alias("rows_in"),
            F.col(rows_out_col).alias("rows_out"),
        )
        for stage, rows_in_col, rows_out_col in [
            ("dedup", "raw_rows", "kept_rows"),
            ("valid", "kept_rows", "valid_rows"),
            ("daily", "valid_rows", "total_count"),
        ]
    ]
    return (
        compute_daily_stats(raw_df)
        .agg(sum_raw_rows(), *stage_count_aggregates())
        .select(F.inline(F.array(*stages)))
        .withColumn("rows_removed", F.col("rows_in") - F.col("rows_out"))
    )


def get_first_totals(totals_df: DataFrame, limit: int = 10) -> DataFrame:
    """Return the first ``limit`` totals by customer and date, nulls first, without a full sort."""
    return totals_df.select(*TOTAL_KEY, "daily_total").orderBy(*TOTAL_KEY).limit(limit)


def preview_totals(totals_df: DataFrame) -> DataFrame:
    """Return :func:`get_first_totals` with a 1-based ``position`` column."""
    position = F.row_number().over(Window.orderBy(*TOTAL_KEY))
    return get_first_totals(totals_df).select(position.alias("position"), "*")


def to_serving_schema(totals_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the key, the total cast to the serving table's 32-bit float, and ``extra_cols``."""
    return totals_df.select(*TOTAL_KEY, F.col("daily_total").cast("float"), *extra_cols)


def join_totals(
    stored_df: DataFrame, incoming_df: DataFrame, how: str = "full"
) -> DataFrame:
    """Join the 32-bit totals by key as ``stored`` and ``sent``, using a full outer join by default.

    Each total is wrapped in a struct that is null only where the key is absent, so ``==`` and
    ``!=`` treat a null total as a value, and NaN as equal to itself.
    """

    def wrap_total(totals_df: DataFrame, alias: str) -> DataFrame:
        return to_serving_schema(totals_df).select(
            *TOTAL_KEY, F.struct("daily_total").alias(alias)
        )

    return wrap_total(stored_df, "stored").join(
        wrap_total(incoming_df, "sent"), list(TOTAL_KEY), how
    )


def filter_spending_days(totals_df: DataFrame) -> DataFrame:
    """Keep only the days on which a customer's total is positive and finite."""
    return totals_df.where(is_positive_finite(F.col("daily_total"))).select(
        *TOTAL_KEY, "daily_total"
    )
