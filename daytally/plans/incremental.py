"""Incremental maintenance of daily totals, recomputing only the keys affected by new rows."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from daytally.functions.amounts import is_valid_amount, round_to_cents
from daytally.operators.broadcasts import ChangedKeyFilter
from daytally.operators.cleaning import with_transaction_date
from daytally.operators.dedup import (
    TOTALS_TIE_BREAKERS,
    keep_latest,
    parse_times,
    build_dedup_sort_key,
    unpack_dedup_sort_key,
)
from daytally.operators.history import APPEND, OVERWRITE, TableHistory
from daytally.operators.totals import has_total
from daytally.schemas import CLEAN_TRANSACTIONS, COMPUTED_TOTALS, TOTAL_KEY, columns
from daytally.sources.buckets import read_rows_by_ids
from daytally.sources.keyed import DELETED, KeyedTable
from daytally.sources.versioned import (
    Commit,
    IdempotencyKey,
    VersionedTable,
    prune_commits,
    get_written_partitions,
    count_rows_written,
)

log = logging.getLogger(__name__)

POSTINGS = columns(
    StructType([field for field in CLEAN_TRANSACTIONS if field.name != "merchant"]),
    sign=IntegerType(),
)

_DATE_COLUMN = "transaction_date"
_REFRESH = "refresh"


class Postings:
    """A changelog of amounts added to totals (``sign`` 1) and retracted from them (``sign`` -1).

    The table is partitioned by date, so recomputing a commit's totals reads only the affected
    partitions. Totals are re-aggregated from unretracted postings rather than adjusted by deltas,
    so they match a full recomputation even after a NaN or a huge amount is corrected.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.table = VersionedTable.create(spark, path, schema, [_DATE_COLUMN])

    def commit(self, postings: DataFrame, mode: str, mark: IdempotencyKey) -> Commit:
        return self.table.commit(postings.hint("rebalance", _DATE_COLUMN), mode, mark)

    def totals_touched_by(self, commit: Commit, *extra_group_cols: str) -> DataFrame:
        """Recompute ``daily_total`` and ``transactions`` for the keys in a commit.

        Results are also grouped by ``extra_group_cols``. They may include other keys from the same
        dates; ``is_touched`` is true only for the commit's own keys.
        """
        is_valid = is_valid_amount(F.col("amount"))
        new_postings = self.table.read_commits([commit]).where(is_valid)
        live_commits = self.table.live_commits(commit.commit_version)
        key_filter = ChangedKeyFilter.of(
            new_postings,
            TOTAL_KEY,
            commit.rows_written,
            count_rows_written(live_commits),
        )
        prior_postings = self.table.read_commits(
            prune_commits(live_commits[1:], get_written_partitions([commit]))
        )
        is_new = F.col("commit_version") == commit.commit_version
        net_count = F.col("times")
        return (
            key_filter.touched(prior_postings.where(is_valid))
            .unionByName(new_postings)
            .groupBy(
                *TOTAL_KEY,
                *extra_group_cols,
                F.col("amount").cast("double").alias("amount")
            )
            .agg(F.sum("sign").alias("times"), F.bool_or(is_new).alias("is_touched"))
            .groupBy(*TOTAL_KEY, *extra_group_cols)
            .agg(
                round_to_cents(
                    F.sum(F.when(net_count > 0, net_count * F.col("amount")))
                ).alias("daily_total"),
                F.sum(net_count).alias("transactions"),
                F.bool_or("is_touched").alias("is_touched"),
            )
        )


class Ledger:
    """Tracks the latest row for each transaction as :class:`Postings`.

    When a row becomes the latest for its id, it is posted and the row it supersedes is retracted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._postings = Postings(spark, path, POSTINGS)
        self.table = self._postings.table

    def post(
        self, raw_df: DataFrame, mark: IdempotencyKey, mode: str = APPEND
    ) -> DataFrame:
        """Post raw rows, idempotently per ``mark``. Overwrite mode discards all prior state.

        Returns the affected totals. A key with no remaining transactions is returned with
        ``transactions`` set to 0.
        """
        prior_commits = [] if mode == OVERWRITE else self.table.live_commits()
        postings = _postings(
            read_rows_by_ids(self.table, prior_commits, raw_df), raw_df
        )
        totals = self._postings.totals_touched_by(
            self._postings.commit(postings, mode, mark)
        )
        return totals.where("is_touched").drop("is_touched")

    def forget_before(self, min_epoch_day: int, mark: IdempotencyKey) -> None:
        """Compact the ledger to the latest rows dated on or after ``min_epoch_day``.

        Idempotent per ``mark``. Older versions are expired, except for the previous one, which is
        needed to replay a batch after a crash.
        """
        if self.table.has_applied(mark):
            return
        recent_df = self.table.read().where(F.unix_date(_DATE_COLUMN) >= min_epoch_day)
        latest_df = with_transaction_date(keep_latest(recent_df)).withColumn(
            "sign", F.lit(1)
        )
        self._postings.commit(latest_df, OVERWRITE, mark)
        self.table.expire(retained_versions=2)


def _postings(prior_postings: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Build the additions and retractions for the rows in ``raw_df``.

    A row is only superseded by one that ranks ahead of it in deduplication order, so an id's
    current row is the posting with the smallest sort key.
    """
    sort_key = build_dedup_sort_key(TOTALS_TIE_BREAKERS)
    incoming_df = parse_times(raw_df).select(
        "transaction_id", sort_key.alias("challenger")
    )
    existing_df = prior_postings.select("transaction_id", sort_key.alias("lead"))
    current = F.col("lead")
    candidate = F.col("challenger")
    rows_by_sign = F.create_map(F.lit(1), candidate, F.lit(-1), current)
    return (
        incoming_df.unionByName(existing_df, allowMissingColumns=True)
        .groupBy("transaction_id")
        .agg(F.min(current).alias("lead"), F.min(candidate).alias("challenger"))
        .where(current.isNull() | (candidate < current))
        .select("transaction_id", F.explode(rows_by_sign).alias("sign", "row"))
        .where(F.isnotnull("row"))
        .withColumns(unpack_dedup_sort_key("row", TOTALS_TIE_BREAKERS))
        .transform(with_transaction_date)
    )


def refresh_totals(
    history: TableHistory, totals_path: str, ledger_path: str
) -> KeyedTable:
    """Update stored totals to the latest version of the transaction table, one commit at a time.

    Each update is stored together with its source version, so a restart resumes after the last
    applied commit. Commits superseded by a later overwrite are skipped.
    """
    spark = history.rows.sparkSession
    ledger = Ledger(spark, ledger_path)
    table = KeyedTable.create(
        spark, totals_path, COMPUTED_TOTALS, TOTAL_KEY, by_month=True
    )
    live_range = history.current_range()
    for version in history.versions_in(live_range):
        idempotency_key = IdempotencyKey(_REFRESH, version)
        if table.versions.has_applied(idempotency_key):
            continue
        batch_df = history.rows.where(F.col("commit_version") == version)
        if version == live_range.first:
            commit = table.replace(
                ledger.post(batch_df, idempotency_key, OVERWRITE), idempotency_key
            )
        else:
            commit = table.upsert(
                ledger.post(batch_df, idempotency_key).withColumn(
                    DELETED, ~has_total()
                ),
                idempotency_key,
            )
        log.info("version %d applied: %d totals reworked", version, commit.rows_written)
    return table
