"""Streaming jobs that monitor data quality and late-arriving records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegerType, StringType

from daytally.functions.amounts import is_valid_amount
from daytally.functions.times import (
    SECONDS_PER_HOUR,
    closing_time,
    parse_utc,
    seconds_between,
)
from daytally.operators.cleaning import with_transaction_date
from daytally.operators.dedup import (
    TOTALS_TIE_BREAKERS,
    parse_times,
    build_dedup_sort_key,
    unpack_dedup_sort_key,
)
from daytally.operators.history import APPEND
from daytally.plans.incremental import Postings
from daytally.schemas import INCOMING_RECORDS, TOTAL_KEY, TOTAL_KEY_COLUMNS, columns
from daytally.sources.buckets import read_rows_by_ids
from daytally.sources.keyed import DELETED, KeyedTable
from daytally.sources.versioned import IdempotencyKey, VersionedTable
from daytally.streaming.feed import Feed

LATE_THRESHOLD_SECONDS = SECONDS_PER_HOUR

CLOSED_TOTALS = columns(
    TOTAL_KEY_COLUMNS, closed_total=DoubleType(), final_total=DoubleType()
)

_SNAPSHOT_COLUMNS = ["closed_total", "final_total"]
_SNAPSHOT_POSTINGS = columns(
    TOTAL_KEY_COLUMNS, moment=StringType(), amount=FloatType(), sign=IntegerType()
)

_MICROS_PER_SECOND = 1_000_000


def compute_hourly_quality(records_df: DataFrame) -> DataFrame:
    """Compute data quality and latency metrics per arrival hour, for batch or streaming input."""
    delay_micros = F.unix_micros("received_at") - F.unix_micros("time")
    delay_seconds = seconds_between(F.col("time"), F.col("received_at"))
    return (
        records_df.withColumn("time", parse_utc(F.col("timestamp")))
        .groupBy(F.window("received_at", "1 hour")["start"].alias("hour_start"))
        .agg(
            F.count("*").alias("records"),
            F.count_if(F.col("amount") <= 0).alias("non_positive_rows"),
            F.count_if(F.isnull("time")).alias("unreadable_time_rows"),
            F.count_if(F.isnull("merchant")).alias("null_merchant_rows"),
            F.count_if(
                delay_micros > LATE_THRESHOLD_SECONDS * _MICROS_PER_SECOND
            ).alias("late_rows"),
            F.max(delay_seconds).alias("max_delay_seconds"),
        )
    )


def monitor_quality(feed: Feed, path: str) -> KeyedTable:
    """Maintain :func:`compute_hourly_quality` results. State is one row per hour, so is never evicted."""
    metrics_df = compute_hourly_quality(feed.read(INCOMING_RECORDS))
    table = KeyedTable.create(
        feed.spark, path, metrics_df.schema.toNullable(), ["hour_start"]
    )
    feed.keep_current(metrics_df, table)
    return table


def select_daily_candidates(records_df: DataFrame) -> DataFrame:
    """Select the top-ranked row per ID and date, overall and as of daily close (batch or streaming)."""
    arrived_before_close = F.col("received_at") < closing_time(
        F.col("transaction_date")
    )
    return (
        with_transaction_date(parse_times(records_df))
        .where(F.isnotnull("transaction_date"))
        .withColumn("row", build_dedup_sort_key(TOTALS_TIE_BREAKERS))
        .groupBy("transaction_id", "transaction_date")
        .agg(
            F.min(F.when(arrived_before_close, F.col("row"))).alias("best_at_close"),
            F.min("row").alias("best"),
            F.min("received_at").alias("first_received_at"),
        )
    )


def get_effective_amounts(candidates_df: DataFrame) -> DataFrame:
    """Return the amounts that count toward the closed and final totals, labeled by ``moment``.

    A candidate from :func:`select_daily_candidates` counts toward the closed total unless a row
    with the same ID and a later date arrived before the close. It counts toward the final total if
    it has the ID's latest date. Candidates for the same ID and date from different batches are
    merged first, so each ID's window has at most one row per calendar date.
    """
    later_dates_window = (
        Window.partitionBy("transaction_id")
        .orderBy(F.desc("transaction_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    superseded_at = F.col("moved_at")
    is_active_at_close = superseded_at.isNull() | (
        superseded_at >= closing_time(F.col("transaction_date"))
    )
    return (
        candidates_df.repartition("transaction_id")
        .groupBy("transaction_id", "transaction_date")
        .agg(
            *[
                F.min(name).alias(name)
                for name in ("best_at_close", "best", "first_received_at")
            ]
        )
        .withColumn("moved_at", F.min("first_received_at").over(later_dates_window))
        .withColumn("closed_total", F.when(is_active_at_close, F.col("best_at_close")))
        .withColumn("final_total", F.when(superseded_at.isNull(), F.col("best")))
        .unpivot("transaction_date", _SNAPSHOT_COLUMNS, "moment", "row")
        .withColumns(unpack_dedup_sort_key("row", TOTALS_TIE_BREAKERS))
        .where(is_valid_amount(F.col("amount")))
        .select(*TOTAL_KEY, "moment", "amount")
    )


def maintain_closed_totals(feed: Feed, path: str) -> KeyedTable:
    """Maintain a table with each total's value at daily close and its current value.

    Each batch retracts the previous contributions of its IDs and posts the updated ones; only the
    affected totals are written. Candidates and postings are stored under the checkpoint directory.
    The close depends only on ``received_at``, so results are independent of processing order.
    """
    spark = feed.spark
    records_df = feed.read(INCOMING_RECORDS)
    candidate_schema = select_daily_candidates(records_df).schema.toNullable()
    candidates = VersionedTable.create(
        spark, f"{feed.checkpoint}/claims", candidate_schema
    )
    postings = Postings(spark, f"{feed.checkpoint}/postings", _SNAPSHOT_POSTINGS)
    totals = KeyedTable.create(spark, path, CLOSED_TOTALS, TOTAL_KEY, by_month=True)

    def process_batch(batch_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        commit = candidates.append(select_daily_candidates(batch_df), idempotency_key)
        new_df = candidates.read_commits([commit])
        existing_df = read_rows_by_ids(
            candidates, candidates.live_commits(commit.commit_version)[1:], new_df
        )
        retractions_df = get_effective_amounts(existing_df).withColumn(
            "sign", F.lit(-1)
        )
        additions_df = get_effective_amounts(
            existing_df.unionByName(new_df)
        ).withColumn("sign", F.lit(1))
        postings_commit = postings.commit(
            retractions_df.unionByName(additions_df), APPEND, idempotency_key
        )
        totals.upsert(
            _pivot_snapshot_totals(
                postings.totals_touched_by(postings_commit, "moment")
            ),
            idempotency_key,
        )

    feed.run(records_df, process_batch)
    return totals


def _pivot_snapshot_totals(totals_df: DataFrame) -> DataFrame:
    """Pivot on ``moment`` to one row per affected key, flagging keys with no totals as deleted."""
    pivot_cols = [
        F.max(F.when(F.col("moment") == m, F.col("daily_total"))).alias(m)
        for m in _SNAPSHOT_COLUMNS
    ]
    return (
        totals_df.groupBy(*TOTAL_KEY)
        .agg(*pivot_cols, F.bool_or("is_touched").alias("is_touched"))
        .where("is_touched")
        .withColumn(DELETED, F.coalesce(*_SNAPSHOT_COLUMNS).isNull())
    )
