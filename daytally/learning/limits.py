"""Plausible amount ranges per merchant, estimated by iterative sigma clipping."""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.operators.cleaning import get_spending_transactions
from daytally.operators.skew import HotKeys
from daytally.sources.scratch import materialize

# Prevents floating-point error from clipping amounts when a merchant's amounts are all equal.
_TOLERANCE = 1e-9


def compute_amount_limits(raw_df: DataFrame, num_stddevs: float = 3) -> DataFrame:
    """Compute per-merchant limits at ``num_stddevs`` standard deviations from the mean log amount.

    Merchant names are not normalized. Outliers are removed and the limits recomputed until no
    outliers remain. Each iteration reads counts per distinct amount instead of the transactions,
    and only processes merchants that have not converged.
    """
    amounts_df = materialize(
        get_spending_transactions(raw_df)
        .groupBy("merchant", "amount")
        .agg(F.count("*").alias("rows"))
    ).withColumn("log", F.log("amount"))
    hot_merchants = HotKeys.find(amounts_df, "merchant")
    clip_threshold = num_stddevs * F.col("deviation") + _TOLERANCE

    def is_within_limits(column_name: str) -> Column:
        return F.abs(F.col(column_name) - F.col("mean")) <= clip_threshold

    is_converged = is_within_limits("lowest") & is_within_limits("highest")
    is_inlier = is_within_limits("log") & F.col("log").between(
        F.col("lowest"), F.col("highest")
    )
    stats_df = amounts_df.groupBy("merchant").agg(
        F.sum("rows").alias("all_rows"), *_weighted_moments(F.lit(0.0))
    )
    converged_dfs = []
    for iteration in count():
        stats_df = materialize(stats_df)
        converged_dfs.append(
            stats_df.where(is_converged).withColumn("rounds", F.lit(iteration))
        )
        unconverged_df = stats_df.where(~is_converged)
        if unconverged_df.isEmpty():
            break
        stats_df = (
            hot_merchants.join(
                amounts_df,
                unconverged_df,
                spread_by="amount",
                condition=is_inlier,
                nulls_match=True,
            )
            .groupBy("merchant", "all_rows", F.col("mean").alias("centre"))
            .agg(*_weighted_moments(F.col("mean")))
            .drop("centre")
        )
    margin = num_stddevs * F.col("deviation")
    return reduce(DataFrame.unionByName, converged_dfs).select(
        "merchant",
        "kept_rows",
        (F.col("all_rows") - F.col("kept_rows")).alias("removed_rows"),
        "rounds",
        F.exp(F.col("mean") - margin).alias("lower_limit"),
        F.exp(F.col("mean") + margin).alias("upper_limit"),
    )


def _weighted_moments(center: Column) -> list[Column]:
    """Return aggregates of ``log`` weighted by row count.

    Centering on the previous mean keeps the variance numerically stable.
    """
    weight = F.col("rows")
    offset = F.col("log") - center
    mean_offset = F.sum(weight * offset) / F.sum(weight)
    variance = F.greatest(
        F.sum(weight * offset * offset) / F.sum(weight) - mean_offset * mean_offset,
        F.lit(0.0),
    )
    return [
        F.sum(weight).alias("kept_rows"),
        F.min("log").alias("lowest"),
        F.max("log").alias("highest"),
        (F.sum(weight * F.col("log")) / F.sum(weight)).alias("mean"),
        F.when(F.count("*") > 1, F.sqrt(variance)).otherwise(0.0).alias("deviation"),
    ]
