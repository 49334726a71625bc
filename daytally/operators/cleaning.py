"""Clean raw rows into valid transactions.

Deduplication runs before amount validation: a correction to zero or less cancels the transaction,
and validating first would restore the older, positive row.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.functions.amounts import is_positive_finite, is_valid_amount
from daytally.functions.times import format_utc, parse_leniently, parse_utc, utc_date
from daytally.operators.dedup import (
    flag_unique_ids,
    get_latest_with_raw_time,
    get_latest_transactions,
)
from daytally.operators.skew import repeat_rows
from daytally.schemas import TRANSACTIONS


def repair_times(raw: DataFrame) -> DataFrame:
    """Normalize unambiguous timestamps to the accepted format; leave the rest unchanged."""
    raw_time = F.col("timestamp")
    repaired_time = F.col("repaired")
    return (
        raw.withColumn(
            "repaired", F.when(parse_utc(raw_time).isNull(), parse_leniently(raw_time))
        )
        .withColumn(
            "timestamp",
            F.when(repaired_time.isNull(), raw_time).otherwise(
                format_utc(repaired_time)
            ),
        )
        .drop("repaired")
    )


def with_transaction_date(parsed: DataFrame) -> DataFrame:
    """Add ``transaction_date``, the UTC date of each row's timestamp."""
    return parsed.withColumn("transaction_date", utc_date(F.col("timestamp")))


def get_valid_transactions(raw: DataFrame) -> DataFrame:
    """Return deduplicated transactions with a valid amount, with parsed timestamp and date."""
    return with_transaction_date(
        get_latest_transactions(raw).where(is_valid_amount(F.col("amount")))
    )


def get_spending_transactions(raw: DataFrame) -> DataFrame:
    """Return valid transactions with a finite amount, as required for statistics."""
    return with_transaction_date(
        get_latest_transactions(raw).where(is_positive_finite(F.col("amount")))
    )


def get_rejected_rows(raw: DataFrame) -> DataFrame:
    """Return every raw row dropped by cleaning, unchanged, with its rejection ``reason``.

    A duplicate is an 'exact_copy' of the latest row or 'superseded' by it; the latest row can fail
    with 'null_amount' or 'non_positive_amount'. Rejected and valid rows add up to the input.
    """
    amount = F.col("amount")
    distinct_rows = (
        flag_unique_ids(raw)
        .where(~(F.col("is_single") & is_valid_amount(amount)))
        .groupBy(TRANSACTIONS.names)
        .agg(F.count("*").alias("copies"))
    )
    is_kept = F.col("is_kept")
    duplicate_rejection = F.struct(
        F.when(is_kept, "exact_copy").otherwise("superseded").alias("reason"),
        (F.col("copies") - is_kept.cast("long")).alias("times"),
    )
    amount_rejection = F.struct(
        F.when(amount.isNull(), "null_amount")
        .otherwise("non_positive_amount")
        .alias("reason"),
        (is_kept & ~is_valid_amount(amount)).cast("long").alias("times"),
    )
    rejections = _flag_kept(distinct_rows).select(
        *TRANSACTIONS.names, F.inline(F.array(duplicate_rejection, amount_rejection))
    )
    return repeat_rows(rejections, "times")


def _flag_kept(distinct_rows: DataFrame) -> DataFrame:
    """Add ``is_kept`` to distinct raw rows that have a ``copies`` count.

    Rows are matched to their id's latest record by grouping on all columns rather than joining on
    the id, so an id with many versions does not skew a single task.
    """
    latest_rows = get_latest_with_raw_time(distinct_rows, "copies").withColumn(
        "timestamp", F.col("time_text")
    )
    return (
        distinct_rows.unionByName(latest_rows.drop("time_text"))
        .groupBy(distinct_rows.columns)
        .agg((F.count("*") > 1).alias("is_kept"))
    )
