"""Observations and merchant profiles shared by the spending models.

Profiles consist of counts and moments, so fitting them takes a few aggregations and no iteration.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.functions.times import utc_hour
from daytally.operators.cleaning import get_spending_transactions
from daytally.sources.scratch import materialize

HOURS_PER_DAY = 24
UNKNOWN_HOUR = HOURS_PER_DAY

# Weight of the prior relative to observed history, as a pseudocount of transactions.
PRIOR_WEIGHT = 3.0

# Prior variance of log amounts, which dominates when there are few observations.
PRIOR_VARIANCE = 0.5


def prepare_observations(raw_df: DataFrame) -> DataFrame:
    """Return transactions with positive, finite amounts, adding ``log_amount`` and ``hour``.

    The transactions are materialized so that deduplication runs only once.
    """
    return materialize(
        get_spending_transactions(raw_df).drop("transaction_date")
    ).withColumns(
        {
            "log_amount": F.log("amount"),
            "hour": F.coalesce(utc_hour(F.col("timestamp")), F.lit(UNKNOWN_HOUR)),
        }
    )


def hour_counts() -> Column:
    """Aggregate observations into an array of counts per hour of the day."""
    hour = F.col("hour")
    return F.array(
        *[F.count_if(hour == hour_index) for hour_index in range(HOURS_PER_DAY)]
    )


def smoothed_hour_count(counts_col: str) -> Column:
    """Return the row's :func:`hour_counts` entry, smoothed with adjacent hours and a flat prior."""
    prev_count, current_count, next_count = (
        F.get(counts_col, (F.col("hour") + n) % HOURS_PER_DAY)
        for n in (HOURS_PER_DAY - 1, 0, 1)
    )
    return (
        prev_count + 2 * current_count + next_count
    ) / 4 + PRIOR_WEIGHT / HOURS_PER_DAY


def build_merchant_profiles(observations_df: DataFrame) -> DataFrame:
    """Compute each merchant's ``sales``, log-amount ``mean`` and ``variance``, and hour counts."""
    sales_count = F.count("*")
    sum_of_squares = (
        sales_count * F.var_pop("log_amount") + PRIOR_WEIGHT * PRIOR_VARIANCE
    )
    return observations_df.groupBy("merchant").agg(
        sales_count.alias("sales"),
        F.avg("log_amount").alias("mean"),
        (sum_of_squares / (sales_count - 1 + PRIOR_WEIGHT)).alias("variance"),
        hour_counts().alias("sale_hours"),
    )


def with_leave_one_out_stats(profiled_df: DataFrame) -> DataFrame:
    """Exclude each observation from the ``mean`` and ``variance`` of its joined profile.

    Otherwise an outlier would inflate the variance it is scored against. The mean is unchanged for
    merchants with a single sale.
    """
    sales_count = F.col("sales")
    residual = F.col("log_amount") - F.col("mean")
    mean_shift = residual / F.greatest(sales_count - 1, F.lit(1))
    sum_of_squares = (
        F.col("variance") * (sales_count - 1 + PRIOR_WEIGHT)
        - sales_count * residual * mean_shift
    )
    return profiled_df.withColumns(
        {
            "mean": F.col("mean") - mean_shift,
            "variance": sum_of_squares / (sales_count - 2 + PRIOR_WEIGHT),
        }
    )
