"""Reports on per-merchant spending."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.functions.amounts import round_to_cents
from daytally.functions.names import merchant_key
from daytally.operators.cleaning import get_spending_transactions


def compute_merchant_totals(raw_df: DataFrame) -> DataFrame:
    """Aggregate transaction count, distinct customers and spend per merchant and day.

    Names that differ only in case or surrounding spaces normalize to the same ``merchant_key``;
    a blank name gets a null key.
    """
    return (
        get_spending_transactions(raw_df)
        .withColumn("merchant_key", merchant_key(F.col("merchant")))
        .groupBy("merchant_key", "transaction_date")
        .agg(
            F.count("*").alias("transactions"),
            F.count_distinct("customer_id").alias("customers"),
            round_to_cents(F.sum("amount")).alias("daily_total"),
            F.max("amount").alias("largest_amount"),
        )
    )


def estimate_amount_quantiles(raw_df: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Compute the exact count, min and max and approximate percentiles per raw merchant name.

    Each estimate is one of the merchant's amounts, with a relative rank error of at most
    ``1 / accuracy``. Only small sketches are shuffled, never a merchant's full set of amounts.
    """
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx("amount", list(quantiles.values()), accuracy)
    return (
        get_spending_transactions(raw_df)
        .groupBy("merchant")
        .agg(
            F.count("*").alias("transactions"),
            F.min("amount").alias("min_amount"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
            F.max("amount").alias("max_amount"),
        )
    )
