"""Reports on duplicate transactions, recorded under the same id or under different ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.functions.amounts import (
    is_positive_finite,
    is_valid_amount,
    round_to_cents,
)
from daytally.functions.times import seconds_between, utc_date
from daytally.operators.cleaning import get_spending_transactions
from daytally.operators.dedup import (
    TOTALS_TIE_BREAKERS,
    flag_unique_ids,
    parse_times,
    build_dedup_sort_key,
    unpack_dedup_sort_key,
)
from daytally.operators.ordering import OrderedGroups


def find_duplicate_ids(raw_df: DataFrame) -> DataFrame:
    """Find duplicate ids and report whether their rows are identical or which fields conflict.

    ``latest_is_tied`` marks ids whose latest row is decided by the tie-breakers and not by time.
    """

    def has_conflict(col_name: str) -> Column:
        is_partly_null = F.count(col_name).between(1, F.count("*") - 1)
        return is_partly_null | ~F.equal_null(F.min(col_name), F.max(col_name))

    fields = F.struct("customer_id", "amount", "merchant").alias("fields")
    micros = F.unix_micros("timestamp")
    max_latest_fields = F.max(F.struct(micros, fields))["fields"]
    min_latest_fields = F.min(F.struct(micros.isNull(), -micros, fields))["fields"]
    return (
        flag_unique_ids(raw_df.where(F.isnotnull("transaction_id")))
        .where("NOT is_single")
        .transform(parse_times)
        .groupBy("transaction_id", "customer_id", "amount", "timestamp", "merchant")
        .count()
        .groupBy("transaction_id")
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("variants"),
            has_conflict("customer_id").alias("customer_differs"),
            has_conflict("amount").alias("amount_differs"),
            has_conflict("timestamp").alias("time_differs"),
            has_conflict("merchant").alias("merchant_differs"),
            (max_latest_fields != min_latest_fields).alias("latest_is_tied"),
        )
        .where(F.col("row_count") > 1)
    )


def summarize_correction_effects(raw_df: DataFrame) -> DataFrame:
    """Summarize the effects of corrections (later rows of an id) by original transaction date.

    ``effect`` compares an id's latest row with the row that was current at its earliest parseable
    timestamp. It is the first match among 'cancelled', 'reinstated', 'other_customer', 'other_day'
    and 'other_amount'; corrections that change no total are excluded. Sums cover positive, finite
    amounts only. ``longest_delay_seconds`` shows how long a day's totals can keep changing.
    """
    sort_key = build_dedup_sort_key(TOTALS_TIE_BREAKERS)
    event_time = F.col("timestamp")
    old = unpack_dedup_sort_key("old", TOTALS_TIE_BREAKERS)
    new = unpack_dedup_sort_key("new", TOTALS_TIE_BREAKERS)
    was_valid = is_valid_amount(old["amount"])
    is_valid = is_valid_amount(new["amount"])
    effect = (
        F.when(~is_valid, "cancelled")
        .when(~was_valid, "reinstated")
        .when(~old["customer_id"].eqNullSafe(new["customer_id"]), "other_customer")
        .when(utc_date(old["timestamp"]) != utc_date(new["timestamp"]), "other_day")
        .when(old["amount"] != new["amount"], "other_amount")
    )

    def sum_spend(amount: Column) -> Column:
        return round_to_cents(
            F.zeroifnull(F.sum(F.when(is_positive_finite(amount), amount)))
        )

    return (
        parse_times(raw_df)
        .where(F.isnotnull("transaction_id"))
        .withColumn("row", sort_key)
        .groupBy("transaction_id")
        .agg(
            F.min(F.when(event_time.isNotNull(), F.struct(event_time, "row")))[
                "row"
            ].alias("old"),
            F.min("row").alias("new"),
        )
        .where(F.isnotnull("old") & (was_valid | is_valid) & effect.isNotNull())
        .withColumn("delay", seconds_between(old["timestamp"], new["timestamp"]))
        .groupBy(
            utc_date(old["timestamp"]).alias("transaction_date"), effect.alias("effect")
        )
        .agg(
            F.count("*").alias("transactions"),
            sum_spend(old["amount"]).alias("amount_before"),
            sum_spend(new["amount"]).alias("amount_after"),
            F.max("delay").alias("longest_delay_seconds"),
        )
    )


def find_double_charges(raw_df: DataFrame, within_seconds: int = 60) -> DataFrame:
    """Find charges with the same customer, merchant and amount at most ``within_seconds`` apart.

    Each is compared with its immediate predecessor only, so a chain of n charges gives n - 1 rows.
    """
    key_cols = ["customer_id", "merchant", "amount"]
    charges_df = get_spending_transactions(raw_df).dropna(
        subset=[*key_cols, "timestamp", "transaction_id"]
    )
    order_cols = [F.col("timestamp"), F.col("transaction_id")]
    return (
        OrderedGroups.plan(parse_times(raw_df), key_cols, order_cols)
        .with_previous(charges_df, "previous")
        .select(
            "transaction_id",
            F.col("previous.transaction_id").alias("previous_transaction_id"),
            *key_cols,
            "timestamp",
            seconds_between(F.col("previous.timestamp"), F.col("timestamp")).alias(
                "gap_seconds"
            ),
        )
        .where(F.col("gap_seconds") <= within_seconds)
    )
