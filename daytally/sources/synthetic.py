"""Generate synthetic transactions for running the jobs without real customer data.

Fields are derived from a hash of the seed and the record number, so the output is deterministic on
any cluster and generating it requires no shuffle or join.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.functions.amounts import round_to_cents
from daytally.functions.times import SECONDS_PER_DAY, format_utc

# Merchant names used in the sample data.
MERCHANTS = (
    "STORE_23",
    "ONLINE_SHOP",
    "GAS_STATION",
    "SUPERMARKET",
    "RESTAURANT_A",
    "PHARMACY",
    "ELECTRONICS_HUB",
    "COFFEE_SHOP",
    "BOOKSTORE",
    "TRAVEL_AGENCY",
)

_MAX_ORIGINAL_SAMPLE_ATTEMPTS = 8
_UUID_GROUPS_PATTERN = r"(.{8})(.{4}).(.{3}).(.{3})(.{12})"


@dataclass(frozen=True)
class RecordShape:
    """Generator settings for one run. Customers, timestamps and amounts are sampled uniformly."""

    until: datetime
    main_records: int = 1100
    extra_records: int = 100
    customers: int = 200
    days: int = 60
    copy_share: float = 0.05
    non_positive_share: float = 0.03
    valid_amounts: tuple[float, float] = (0.5, 2000.0)
    non_positive_amounts: tuple[float, float] = (-200.0, 0.0)


def generate_synthetic_records(
    spark: SparkSession, config: RecordShape, seed: int = 0
) -> DataFrame:
    """Generate the incoming records for one run: a main batch and an extra batch.

    To exercise every cleaning step, some records are exact duplicates of an earlier record in their
    batch and some have a non-positive amount. A duplicate derives its fields from the record number
    of the original, held in ``origin``.
    """
    if config.until.tzinfo is None:
        raise ValueError("the end of the period needs a time zone")
    record_no = F.col("record_no")
    origin = F.col("origin")
    is_extra = record_no >= config.main_records
    batch_start = F.when(is_extra, config.main_records).otherwise(0)

    def sample_uniform(salt: str, record: Column = origin) -> Column:
        """Return a deterministic pseudorandom value in [0, 1)."""
        return (
            F.shiftrightunsigned(F.xxhash64(F.lit(f"{seed}:{salt}"), record), 11)
            / 2.0**53
        )

    def sample_int(
        upper_bound: int | Column, salt: str, record: Column = origin
    ) -> Column:
        return F.floor(sample_uniform(salt, record) * upper_bound)

    def sample_amount(bounds: tuple[float, float]) -> Column:
        low, high = bounds
        return round_to_cents(low + sample_uniform("amount") * (high - low))

    def null_if_duplicate(record: Column) -> Column:
        is_original = (record == batch_start) | (
            sample_uniform("copy", record) >= config.copy_share
        )
        return F.when(is_original, record)

    origin_candidates = [
        batch_start
        + sample_int(record_no - batch_start, f"earlier {attempt}", record_no)
        for attempt in range(_MAX_ORIGINAL_SAMPLE_ATTEMPTS)
    ]
    customer_index = sample_int(config.customers, "customer")
    amount = F.when(
        sample_uniform("sign") < config.non_positive_share,
        sample_amount(config.non_positive_amounts),
    ).otherwise(sample_amount(config.valid_amounts))
    epoch_seconds = int(config.until.timestamp()) - sample_int(
        config.days * SECONDS_PER_DAY, "time"
    )
    merchant = F.get(
        F.lit(list(MERCHANTS)), sample_int(len(MERCHANTS), "merchant").cast("int")
    )
    digest = F.md5(F.concat(F.lit(f"{seed}:"), origin))
    return (
        spark.range(config.main_records + config.extra_records)
        .toDF("record_no")
        .withColumn(
            "origin",
            F.coalesce(
                *map(null_if_duplicate, [record_no, *origin_candidates]), batch_start
            ),
        )
        .select(
            record_no,
            F.lit(config.until).alias("received_at"),
            is_extra.alias("is_extra"),
            F.regexp_replace(digest, _UUID_GROUPS_PATTERN, "$1-$2-4$3-8$4-$5").alias(
                "transaction_id"
            ),
            F.format_string("C%05d", customer_index + 1).alias("customer_id"),
            amount.alias("amount"),
            format_utc(F.timestamp_seconds(epoch_seconds)).alias("timestamp"),
            merchant.alias("merchant"),
        )
    )
