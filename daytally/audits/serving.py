"""Data quality checks that detect bad loads in the serving table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daytally.functions.amounts import is_positive_finite, round_to_cents
from daytally.functions.names import canonical_id
from daytally.operators.broadcasts import materialize_if_small
from daytally.operators.totals import filter_spending_days

_DAYS_PER_WEEK = 7


def check_date_coverage(serving_df: DataFrame) -> DataFrame:
    """Label each date in the table's date range as 'missing' (no rows), 'low' or 'ok'.

    'low' means under half of ``usual_rows``, the median row count of the previous seven dates.
    """
    day = F.col("transaction_date")
    row_count = F.col("stored_rows")
    baseline = F.col("usual_rows")
    counts_df = materialize_if_small(
        serving_df.groupBy(day).agg(
            F.count("*").alias("stored_rows"),
            (F.count("*") - F.count_if(is_positive_finite(F.col("daily_total")))).alias(
                "bad_rows"
            ),
        )
    )
    date_range_df = counts_df.agg(
        F.sequence(F.unix_date(F.min(day)), F.unix_date(F.max(day))).alias("days")
    )
    calendar_df = (
        date_range_df.select(F.explode("days").alias("day_no"))
        .select(F.date_from_unix_date("day_no").alias("transaction_date"))
        .join(counts_df, "transaction_date", "left")
        .fillna(0)
    )
    median = F.when(F.count("*") == _DAYS_PER_WEEK, F.median(row_count)).cast("long")
    medians_df = (
        calendar_df.withColumn(
            "ahead", F.explode(F.sequence(F.lit(1), F.lit(_DAYS_PER_WEEK)))
        )
        .groupBy(F.date_add(day, "ahead").alias("transaction_date"))
        .agg(median.alias("usual_rows"))
    )
    status = (
        F.when(row_count == 0, "missing")
        .when(row_count * 2 < baseline, "low")
        .otherwise("ok")
    )
    return calendar_df.join(medians_df, "transaction_date", "left").withColumn(
        "status", status
    )


def find_customer_id_variants(serving_df: DataFrame) -> DataFrame:
    """Find customers whose spend is split across variants of their id, one row per variant.

    Ids are not normalized, so a lookup misses the totals of a lowercase or padded variant.
    ``spend_elsewhere`` is the spend stored under the customer's other variants.
    """
    variants_df = (
        filter_spending_days(serving_df)
        .groupBy("customer_id")
        .agg(F.count("*").alias("active_days"), F.sum("daily_total").alias("spend"))
        .withColumn("canonical_id", canonical_id(F.col("customer_id")))
    )
    multi_variant_df = (
        variants_df.groupBy("canonical_id")
        .agg(
            F.count("active_days").alias("spellings"), F.sum("spend").alias("all_spend")
        )
        .where(F.col("spellings") > 1)
    )
    return variants_df.join(multi_variant_df, "canonical_id").select(
        "customer_id",
        "canonical_id",
        "spellings",
        "active_days",
        round_to_cents(F.col("spend")).alias("spend"),
        round_to_cents(F.col("all_spend") - F.col("spend")).alias("spend_elsewhere"),
    )


def find_spend_spikes(
    serving_df: DataFrame,
    lookback_days: int = 28,
    min_history: int = 7,
    factor: float = 5,
) -> DataFrame:
    """Find totals above ``factor`` times the customer's mean over the previous ``lookback_days``.

    The mean excludes days without spending, and at least ``min_history`` days must remain.
    """
    window = (
        Window.partitionBy("customer_id")
        .orderBy("day_no")
        .rangeBetween(-lookback_days, -1)
    )
    total = F.col("daily_total").cast("double")
    mean = F.col("history_mean")
    return (
        filter_spending_days(serving_df)
        .withColumn("day_no", F.unix_date("transaction_date"))
        .withColumn("history_days", F.count("*").over(window))
        .withColumn("history_mean", F.avg("daily_total").over(window))
        .where((F.col("history_days") >= min_history) & (total > factor * mean))
        .withColumn("ratio", total / mean)
        .drop("day_no")
    )
