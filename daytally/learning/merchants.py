"""Impute missing merchants from customer, amount and hour.

The model is naive Bayes: the customer's visit frequency for a merchant times the likelihood of the
amount and hour at that merchant. It avoids scoring every merchant against every row. Among the
merchants a customer has not visited, the best candidate depends only on amount bin and hour, so it
is computed once per (bin, hour) cell and compared only with the merchants the customer has visited.

Merchants are represented by a 64-bit hash of their name until the final join. Names can be
thousands of characters long, and Spark needs sort-based aggregation for strings but not numbers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.learning.profiles import (
    PRIOR_WEIGHT,
    UNKNOWN_HOUR,
    smoothed_hour_count,
    build_merchant_profiles,
    prepare_observations,
)
from daytally.operators.skew import HotKeys
from daytally.sources.scratch import materialize

# Bin width on the log scale; 32-bit amounts span 385 bins.
AMOUNT_BIN_WIDTH = 0.5

# The scaled merchant hash (under 1e-7) is added to the loss to break ties deterministically.
_TIE_BREAKER_SCALE = 1e-26

_CELL_KEYS = ["band", "hour"]


def predict_merchants(raw_df: DataFrame, held_out: Column | None = None) -> DataFrame:
    """Predict the most likely merchant for each transaction that has none or is ``held_out``.

    Held-out rows are excluded from training, so their ``known_merchant`` can be used to evaluate
    the model.
    """
    observations_df = (
        prepare_observations(raw_df.where(F.isnotnull("transaction_id")))
        .withColumn("band", F.round(F.col("log_amount") / AMOUNT_BIN_WIDTH).cast("int"))
        .withColumn("name", F.nullif("merchant", F.lit("")))
        .withColumn("merchant", F.xxhash64("name"))
    )
    needs_prediction = (
        F.isnull("name") if held_out is None else F.isnull("name") | held_out
    )
    training_df = observations_df.where(~needs_prediction)
    inference_df = (
        observations_df.where(needs_prediction)
        .withColumnRenamed("name", "known_merchant")
        .drop("merchant")
    )
    row_count = observations_df.count()
    hot_customers = HotKeys.find(observations_df, "customer_id", row_count=row_count)
    hot_merchants = HotKeys.find(observations_df, "merchant", row_count=row_count)

    profiles_df = _with_prior_visits(materialize(build_merchant_profiles(training_df)))
    visits_df = training_df.groupBy("customer_id", "merchant").agg(
        F.count("*").alias("visits")
    )
    visited_candidates_df = hot_customers.join(
        hot_merchants.join(visits_df, profiles_df, spread_by="customer_id"),
        inference_df.select("customer_id", *_CELL_KEYS).distinct(),
        spread_by="merchant",
    )
    best_visited_df = _select_most_likely_merchant(
        visited_candidates_df, "best_own", "customer_id"
    )
    unvisited_candidates_df = _expand_profiles_to_cells(
        profiles_df, inference_df
    ).withColumn("visits", F.lit(0))
    best_unvisited_df = _select_most_likely_merchant(
        unvisited_candidates_df, "best_new"
    )

    # Safe to broadcast: there are fewer than 10,000 cells, each holding two numbers.
    predictions_df = (
        hot_customers.join(
            inference_df,
            best_visited_df,
            spread_by="transaction_id",
            how="left",
            also_on=_CELL_KEYS,
        )
        .join(F.broadcast(best_unvisited_df), _CELL_KEYS, "left")
        .withColumn("merchant", F.least("best_own", "best_new")["merchant"])
    )
    names_df = training_df.select(
        "merchant", F.col("name").alias("predicted_merchant")
    ).distinct()
    return hot_merchants.join(
        predictions_df, names_df, spread_by="transaction_id", how="left"
    ).select("transaction_id", "known_merchant", "predicted_merchant")


def _with_prior_visits(profiles_df: DataFrame) -> DataFrame:
    """Add ``prior_visits``, a pseudocount proportional to the merchant's share of all sales."""
    total_sales = profiles_df.agg(F.sum("sales")).first()[0] or 1
    return profiles_df.withColumn(
        "prior_visits", PRIOR_WEIGHT * F.col("sales") / total_sales
    )


def _expand_profiles_to_cells(
    profiles_df: DataFrame, inference_df: DataFrame
) -> DataFrame:
    """Explode each profile across all hours and the amount bins present in ``inference_df``."""
    bins = F.lit(inference_df.agg(F.collect_set("band")).first()[0]).cast("array<int>")
    hours = F.sequence(F.lit(0), F.lit(UNKNOWN_HOUR))
    return profiles_df.withColumn("band", F.explode(bins)).withColumn(
        "hour", F.explode(hours)
    )


def _select_most_likely_merchant(
    candidates_df: DataFrame, output_col: str, *keys: str
) -> DataFrame:
    """Select the merchant with the lowest loss (negative log-likelihood) per cell and ``keys``.

    ``output_col`` is a struct of the loss and the merchant.
    """
    residual = F.col("band") * AMOUNT_BIN_WIDTH - F.col("mean")
    amount_loss = (F.log("variance") + residual * residual / F.col("variance")) / 2
    hour_probability = smoothed_hour_count("sale_hours") / (
        F.col("sales") + PRIOR_WEIGHT
    )
    hour_loss = F.when(F.col("hour") == UNKNOWN_HOUR, 0.0).otherwise(
        -F.log(hour_probability)
    )
    visit_loss = -F.log(F.col("visits") + F.col("prior_visits"))
    loss = amount_loss + hour_loss + visit_loss + F.col("merchant") * _TIE_BREAKER_SCALE
    best_candidate = F.struct(
        F.min("misfit").alias("misfit"),
        F.min_by("merchant", "misfit").alias("merchant"),
    )
    return (
        candidates_df.withColumn("misfit", loss)
        .groupBy(*keys, *_CELL_KEYS)
        .agg(best_candidate.alias(output_col))
    )
