"""Streaming jobs that incrementally update the serving table."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from daytally.functions.times import (
    SECONDS_PER_DAY,
    parse_utc,
    seconds_between,
    utc_date,
)
from daytally.operators.gates import first_violated_rule
from daytally.operators.totals import has_total
from daytally.plans.etl import QUARANTINED_TOTALS
from daytally.plans.incremental import Ledger
from daytally.schemas import (
    INCOMING_RECORDS,
    LOAD_BATCHES,
    TOTAL_KEY,
    TRANSACTIONS,
    columns,
)
from daytally.sources.files import StoragePath, RecordLog
from daytally.sources.keyed import DELETED, KeyedTable
from daytally.sources.scratch import cached
from daytally.sources.serving import ServingTable, get_or_create_serving_table
from daytally.sources.versioned import IdempotencyKey, VersionedTable
from daytally.streaming.feed import Feed

REJECTED_TOTALS = columns(LOAD_BATCHES, reason=StringType())
REJECTED_RECORDS = columns(INCOMING_RECORDS, reason=StringType())

DEFAULT_WATERMARK_DELAY = timedelta(days=14)

_HORIZON = "horizon"


class _IncrementalTotals:
    """Maintains the serving and quarantine tables from a shared ledger.

    A correction can move an amount from one total to another. Streaming aggregations do not support
    retractions, so these are handled by the ledger, which is stored under the checkpoint directory.
    """

    def __init__(self, feed: Feed, serving_path: str, quarantine_path: str):
        spark = feed.spark
        self.ledger = Ledger(spark, f"{feed.checkpoint}/ledger")
        self.serving = get_or_create_serving_table(spark, serving_path)
        self.quarantine = KeyedTable.create(
            spark, quarantine_path, QUARANTINED_TOTALS, TOTAL_KEY
        )

    def apply(self, raw_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        """Recompute the totals affected by ``raw_df``, moving them in or out of quarantine as needed."""
        violation = F.when(has_total(), first_violated_rule())
        is_invalid = F.isnotnull("outcome")
        with cached(
            self.ledger.post(raw_df, idempotency_key).withColumn("outcome", violation)
        ) as affected_df:
            serving_updates_df = affected_df.dropna(subset=TOTAL_KEY).withColumn(
                DELETED, is_invalid | ~has_total()
            )
            self.serving.load(serving_updates_df, idempotency_key)
            released_df = self._in_quarantine(affected_df.where(~is_invalid))
            quarantine_updates_df = affected_df.where(is_invalid).unionByName(
                released_df
            )
            self.quarantine.upsert(
                quarantine_updates_df.withColumn(DELETED, ~is_invalid), idempotency_key
            )

    def _in_quarantine(self, totals_df: DataFrame) -> DataFrame:
        """Return the totals whose key is quarantined. The struct makes the join null-safe."""
        quarantined_keys_df = self.quarantine.read().select(
            F.struct(*TOTAL_KEY).alias("withheld")
        )
        return totals_df.join(
            quarantined_keys_df, F.struct(*TOTAL_KEY) == F.col("withheld"), "left_semi"
        )


def maintain_totals(
    feed: Feed, serving_path: str, quarantine_path: str
) -> ServingTable:
    """Maintain daily totals as raw transactions, duplicates and corrections arrive in any order.

    Totals that violate a load rule are quarantined until a correction makes them valid.
    """
    totals = _IncrementalTotals(feed, serving_path, quarantine_path)
    feed.run(feed.read(TRANSACTIONS).drop("merchant"), totals.apply)
    return totals.serving


def maintain_recent_totals(
    feed: Feed,
    serving_path: str,
    quarantine_path: str,
    rejected_path: str,
    horizon: timedelta = DEFAULT_WATERMARK_DELAY,
) -> ServingTable:
    """Maintain daily totals over an unbounded stream of incoming records with bounded state.

    The watermark is the date of stream time minus ``horizon``. Earlier dates are final and their
    IDs are evicted, so state size and work per batch depend on the horizon rather than the age of
    the stream. Within the horizon, duplicates and corrections are handled exactly; a correction
    that changes the date of an evicted transaction is treated as a new transaction.

    Stream time is the earlier of the median arrival times of accepted records in two consecutive
    batches, capped at the current time. A single record cannot advance it.

    Records with unparseable or out-of-horizon timestamps are written to ``rejected_path`` with a
    reason. Spark's built-in watermark would drop them silently, and would keep the first row per
    ID rather than the latest.
    """
    totals = _IncrementalTotals(feed, serving_path, quarantine_path)
    rejected_table = VersionedTable.create(feed.spark, rejected_path, REJECTED_RECORDS)
    arrival_log = RecordLog(StoragePath(feed.spark, feed.checkpoint) / "arrivals")
    horizon_seconds = int(horizon.total_seconds())

    def process_batch(batch_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        last_eviction = totals.ledger.table.last_commit_of(_HORIZON)
        reason = _get_rejection_reason(
            horizon_seconds, last_eviction and last_eviction.mark.number
        )
        with cached(batch_df.withColumn("reason", reason)) as checked_df:
            rejected_table.append(
                checked_df.where(F.isnotnull("reason")), idempotency_key
            )
            accepted_df = checked_df.where(F.isnull("reason"))
            totals.apply(accepted_df, idempotency_key)
            stream_time = _advance_stream_time(
                accepted_df, idempotency_key, arrival_log
            )
        if stream_time is not None:
            watermark = (stream_time - horizon_seconds) // SECONDS_PER_DAY
            totals.ledger.forget_before(watermark, IdempotencyKey(_HORIZON, watermark))

    feed.run(feed.read(INCOMING_RECORDS), process_batch)
    return totals.serving


def _advance_stream_time(
    accepted_df: DataFrame, idempotency_key: IdempotencyKey, arrival_log: RecordLog
) -> int | None:
    """Log the batch's median arrival time and return the earlier of the last two medians, if both exist."""
    arrival_seconds = F.unix_seconds(F.least("received_at", F.current_timestamp()))
    median = accepted_df.agg(F.percentile_approx(arrival_seconds, 0.5)).first()[0]
    if median is None:
        return None
    previous = next(
        (
            entry
            for entry in arrival_log.newest_first()
            if entry["batch"] < idempotency_key.number
        ),
        None,
    )
    arrival_log.append({"batch": idempotency_key.number, "median": median})
    return previous and min(median, previous["median"])


def _get_rejection_reason(horizon_seconds: int, watermark_day: int | None) -> Column:
    event_time = parse_utc(F.col("timestamp"))
    delay = seconds_between(event_time, F.col("received_at"))
    is_before_watermark = F.unix_date(utc_date(event_time)) < F.lit(watermark_day)
    return (
        F.when(event_time.isNull(), "unreadable_time")
        .when((delay > horizon_seconds) | is_before_watermark, "too_old")
        .when(delay < -horizon_seconds, "too_far_ahead")
    )


def upsert_totals(feed: Feed, serving_path: str, quarantine_path: str) -> ServingTable:
    """Upsert incoming totals, keeping the highest ``batch_no`` per key regardless of arrival order.

    Rows are validated individually and quarantined if they violate a load rule. The table stores
    each key's batch number, so the query itself is stateless.
    """
    table = get_or_create_serving_table(feed.spark, serving_path)
    quarantine = VersionedTable.create(feed.spark, quarantine_path, REJECTED_TOTALS)

    def process_batch(totals_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        table.load_batches(totals_df.where(F.isnull("reason")), idempotency_key)
        quarantine.append(totals_df.where(F.isnotnull("reason")), idempotency_key)

    feed.run(
        feed.read(LOAD_BATCHES).withColumn("reason", first_violated_rule()),
        process_batch,
    )
    return table
