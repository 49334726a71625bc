"""Reconciliation of raw transactions with the daily totals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daytally.functions.amounts import (
    CENT,
    is_finite,
    is_positive_finite,
    is_valid_amount,
    round_to_cents,
)
from daytally.operators.cleaning import (
    get_spending_transactions,
    get_valid_transactions,
    with_transaction_date,
)
from daytally.operators.dedup import keep_latest, get_latest_with_raw_time, parse_times
from daytally.operators.gates import first_violated_rule
from daytally.operators.ordering import OrderedGroups
from daytally.operators.skew import HotKeys
from daytally.operators.totals import sum_by_day
from daytally.schemas import TOTAL_KEY


def compute_control_totals(raw_df: DataFrame) -> DataFrame:
    """Count input rows and sum finite amounts per date, split into duplicate, invalid and valid.

    Duplicates are derived as raw minus deduplicated, which avoids a second shuffle of the rows.
    The subtraction is done per power-of-two bucket, so that an extreme outlier cannot cause a loss
    of cent precision.
    """
    parsed_df = parse_times(raw_df.drop("merchant"))
    amount, kind = F.col("amount"), F.col("kind")
    finite_amount = F.when(is_finite(amount), amount)
    validity = F.when(is_valid_amount(amount), "valid").otherwise("invalid")
    base_kinds = ["raw", "invalid", "valid"]
    all_kinds = ["raw", "duplicate", "invalid", "valid"]

    def derive_duplicate_total(metric: str) -> Column:
        return (
            F.col(f"raw_{metric}")
            - F.col(f"invalid_{metric}")
            - F.col(f"valid_{metric}")
        )

    return (
        parsed_df.withColumn("kind", F.lit("raw"))
        .unionByName(keep_latest(parsed_df).withColumn("kind", validity))
        .transform(with_transaction_date)
        .groupBy("transaction_date", F.floor(F.log2(F.abs(finite_amount))))
        .agg(
            *[F.count_if(kind == k).alias(f"{k}_rows") for k in base_kinds],
            *[
                F.zeroifnull(F.sum(F.when(kind == k, finite_amount))).alias(
                    f"{k}_amount"
                )
                for k in base_kinds
            ],
        )
        .withColumns(
            {
                f"duplicate_{metric}": derive_duplicate_total(metric)
                for metric in ("rows", "amount")
            }
        )
        .groupBy("transaction_date")
        .agg(
            *[F.sum(f"{k}_rows").alias(f"{k}_rows") for k in all_kinds],
            *[
                round_to_cents(F.sum(f"{k}_amount")).alias(f"{k}_amount")
                for k in all_kinds
            ],
        )
    )


def find_failing_transactions(snapshot_df: DataFrame) -> DataFrame:
    """Find the transactions that need correcting because their daily total fails the quality gate.

    ``snapshot_df`` holds the rows of a table snapshot. Each result includes the first ``rule`` its
    total violates, its raw timestamp string and the first ``commit_version`` that wrote the row.
    """
    valid_df = with_transaction_date(
        get_latest_with_raw_time(snapshot_df, "commit_version").where(
            is_valid_amount(F.col("amount"))
        )
    )
    zero_totals_df = sum_by_day(valid_df).where(F.col("daily_total") <= 0)
    has_null_key = F.isnull("customer_id") | F.isnull("timestamp")
    candidates_df = valid_df.where(has_null_key | (F.col("amount") < CENT))
    hot_keys = HotKeys.find(with_transaction_date(parse_times(snapshot_df)), *TOTAL_KEY)
    return (
        hot_keys.join(
            candidates_df, zero_totals_df, spread_by="transaction_id", how="left"
        )
        .withColumn("rule", first_violated_rule())
        .where(F.isnotnull("rule"))
        .select(
            "transaction_id",
            "rule",
            "commit_version",
            *TOTAL_KEY,
            "amount",
            "time_text",
        )
    )


def break_down_daily_totals(raw_df: DataFrame) -> DataFrame:
    """List the transactions that make up each daily total, in time order with a running sum."""
    raw_df = raw_df.drop("merchant")
    order_cols = [
        F.col("timestamp"),
        F.isnull("transaction_id"),
        F.col("transaction_id"),
    ]
    groups = OrderedGroups.plan(
        with_transaction_date(parse_times(raw_df)), TOTAL_KEY, order_cols
    )
    running_totals_df = groups.with_running_sums(
        get_spending_transactions(raw_df).dropna(subset=TOTAL_KEY),
        running={"position": F.lit(1), "running_total": F.col("amount")},
        overall={"daily_total": F.col("amount")},
    )
    return running_totals_df.select(
        *TOTAL_KEY,
        F.col("position").cast("int"),
        "transaction_id",
        "timestamp",
        "amount",
        *[
            round_to_cents(F.col(name)).alias(name)
            for name in ("running_total", "daily_total")
        ],
    )


def sample_daily_transactions(raw_df: DataFrame, per_day: int = 25) -> DataFrame:
    """Deterministically sample each day's valid transactions by taking the lowest id hashes.

    Spark applies the limit in every task before the shuffle, so no task sorts a whole day.
    """
    candidates_df = get_valid_transactions(raw_df.drop("merchant")).where(
        F.isnotnull("transaction_id") & F.isnotnull("transaction_date")
    )
    counts_df = candidates_df.groupBy("transaction_date").agg(
        F.count("*").alias("day_transactions")
    )
    hash_window = Window.partitionBy("transaction_date").orderBy(
        F.sha2("transaction_id", 256)
    )
    return (
        candidates_df.withColumn("sample_rank", F.row_number().over(hash_window))
        .where(F.col("sample_rank") <= per_day)
        .select(
            "transaction_date", "sample_rank", "transaction_id", "customer_id", "amount"
        )
        .join(counts_df, "transaction_date")
    )


def measure_float32_errors(totals_df: DataFrame) -> DataFrame:
    """Measure the precision lost by storing totals as 32-bit floats, per order of magnitude.

    A 32-bit float has about seven significant digits, so from 131,072 upward a served total can
    differ from the computed one by a cent or more. ``net_error`` is the resulting difference
    between the sum of the served totals and the control total.
    """
    total = F.col("daily_total")
    error = round_to_cents(round_to_cents(total.cast("float").cast("double")) - total)
    return (
        totals_df.where(is_positive_finite(total))
        .select(
            F.pow(10, F.floor(F.log10(total))).alias("totals_from"),
            error.alias("error"),
        )
        .groupBy("totals_from")
        .agg(
            F.count("*").alias("totals"),
            F.count_if(F.col("error") != 0).alias("altered_totals"),
            F.max(F.abs("error")).alias("largest_error"),
            round_to_cents(F.sum("error")).alias("net_error"),
        )
    )
