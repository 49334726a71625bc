"""Anomaly scoring of transactions against each customer's spending profile."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.learning.profiles import (
    HOURS_PER_DAY,
    PRIOR_WEIGHT,
    smoothed_hour_count,
    hour_counts,
    build_merchant_profiles,
    prepare_observations,
    with_leave_one_out_stats,
)
from daytally.operators.skew import HotKeys
from daytally.schemas import PARSED_TRANSACTIONS
from daytally.sources.scratch import materialize


def score_transaction_anomalies(raw_df: DataFrame) -> DataFrame:
    """Return each transaction that has a positive, finite amount with an anomaly ``score``.

    The score is the sum of three surprisal terms, each the log-likelihood ratio of the customer's
    most typical transaction to this one. ``reason`` names the largest term:

    * amount: compared with the customer's other amounts at this merchant, falling back to those
      of other customers;
    * hour: compared with the hours of the customer's other transactions;
    * merchant: compared with the customer's most visited merchant.

    Amount and hour use leave-one-out statistics so that a transaction cannot lower its own score.
    A missing customer, timestamp or merchant adds no surprisal.
    """
    surprisals = {
        "amount": _amount_surprisal(),
        "hour": _hour_surprisal(),
        "merchant": _merchant_surprisal(),
    }
    scored_df = with_leave_one_out_stats(
        _with_profile_features(prepare_observations(raw_df))
    ).select(
        *PARSED_TRANSACTIONS.names,
        *[
            surprisal.alias(f"{reason}_surprise")
            for reason, surprisal in surprisals.items()
        ],
    )
    terms = {reason: F.col(f"{reason}_surprise") for reason in surprisals}
    max_term = F.greatest(*terms.values())
    main_reason = F.coalesce(
        *[F.when(term == max_term, reason) for reason, term in terms.items()]
    )
    return scored_df.withColumns({"score": sum(terms.values()), "reason": main_reason})


def _with_profile_features(observations_df: DataFrame) -> DataFrame:
    """Join customer, merchant and customer-merchant features onto each observation."""
    row_count = observations_df.count()
    hot_customers = HotKeys.find(observations_df, "customer_id", row_count=row_count)
    hot_merchants = HotKeys.find(observations_df, "merchant", row_count=row_count)
    merchants_df = materialize(
        build_merchant_profiles(observations_df).drop("sale_hours")
    )
    visits_df = observations_df.groupBy("customer_id", "merchant").agg(
        F.count("*").alias("visits"), F.sum("log_amount").alias("paid")
    )
    max_visits_df = visits_df.groupBy(F.col("customer_id").alias("customer")).agg(
        F.max("visits").alias("favourite_visits")
    )
    customers_df = (
        observations_df.groupBy("customer_id")
        .agg(hour_counts().alias("own_hours"))
        .join(max_visits_df, F.equal_null("customer_id", "customer"))
    )
    features_df = hot_merchants.join(
        visits_df, merchants_df, spread_by="customer_id", nulls_match=True
    )
    features_df = hot_customers.join(
        features_df, customers_df, spread_by="merchant", nulls_match=True
    )
    return hot_customers.join(
        observations_df,
        features_df,
        spread_by="transaction_id",
        also_on=["merchant"],
        nulls_match=True,
    )


def _amount_surprisal() -> Column:
    log_amount = F.col("log_amount")
    merchant_mean = F.col("mean")
    customer_mean = (F.col("paid") - log_amount + PRIOR_WEIGHT * merchant_mean) / (
        F.col("visits") - 1 + PRIOR_WEIGHT
    )
    residual = log_amount - F.when(F.isnotnull("customer_id"), customer_mean).otherwise(
        merchant_mean
    )
    return residual * residual / F.col("variance") / 2


def _hour_surprisal() -> Column:
    peak_count = F.array_max("own_hours") - 1 + PRIOR_WEIGHT / HOURS_PER_DAY
    # Exclude the transaction itself, which contributes 0.5 to its own hour after smoothing.
    hour_count = smoothed_hour_count("own_hours") - 0.5
    return _log_ratio(peak_count, hour_count, is_known=F.isnotnull("timestamp"))


def _merchant_surprisal() -> Column:
    return _log_ratio(
        F.col("favourite_visits"), F.col("visits"), is_known=F.col("merchant") != ""
    )


def _log_ratio(baseline: Column, actual: Column, is_known: Column) -> Column:
    """Return ``log(baseline / actual)`` floored at 0, or 0 if the customer or value is unknown."""
    ratio = F.when(F.isnotnull("customer_id") & is_known, baseline / actual)
    return F.log(F.greatest(ratio, F.lit(1.0)))
