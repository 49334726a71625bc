"""Tables of cleaned, rejected and merged transactions for downstream jobs."""

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampType

from daytally.operators.cleaning import get_rejected_rows, get_valid_transactions
from daytally.operators.dedup import get_latest_transactions, get_records_to_upsert
from daytally.schemas import (
    CLEAN_TRANSACTIONS,
    PARSED_TRANSACTIONS,
    TRANSACTIONS,
    columns,
)
from daytally.sources.keyed import KeyedTable
from daytally.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

REJECTED_TRANSACTIONS = columns(TRANSACTIONS, reason=StringType())

# Rows written by a merge carry audit columns with the merge action and timestamp.
MERGED_TRANSACTIONS = columns(
    PARSED_TRANSACTIONS, action=StringType(), merged_at=TimestampType()
)


def deduplicate(raw_df: DataFrame) -> tuple[DataFrame, int]:
    """Return the latest row per transaction and the number of duplicates removed, counted by id."""
    id_counts = raw_df.groupBy("transaction_id").count()
    duplicate_count = id_counts.agg(F.zeroifnull(F.sum(F.col("count") - 1))).first()[0]
    log.info("%d duplicates removed", duplicate_count)
    return get_latest_transactions(raw_df), duplicate_count


def publish_clean_transactions(raw_df: DataFrame, path: str) -> VersionedTable:
    """Overwrite the table of valid transactions, partitioned by date.

    Rebalancing writes a small partition as one file and splits a skewed one across multiple tasks.
    """
    table = VersionedTable.create(
        raw_df.sparkSession, path, CLEAN_TRANSACTIONS, ["transaction_date"]
    )
    commit = table.overwrite(
        get_valid_transactions(raw_df).hint("rebalance", "transaction_date")
    )
    log.info("%d valid transactions stored", commit.rows_written)
    return table


def publish_rejected_transactions(raw_df: DataFrame, path: str) -> VersionedTable:
    """Overwrite the quarantine table with the rows rejected by cleaning, partitioned by reason."""
    table = VersionedTable.create(
        raw_df.sparkSession, path, REJECTED_TRANSACTIONS, ["reason"]
    )
    commit = table.overwrite(get_rejected_rows(raw_df))
    log.info("%d rejected rows stored", commit.rows_written)
    return table


def _get_latest_with_id(raw_df: DataFrame) -> DataFrame:
    return get_latest_transactions(raw_df.where(F.isnotnull("transaction_id")))


def _create_latest_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable.create(spark, path, MERGED_TRANSACTIONS, ["transaction_id"])


def publish_latest_transactions(raw_df: DataFrame, path: str) -> KeyedTable:
    """Overwrite the table with the latest row for each non-null transaction id."""
    table = _create_latest_table(raw_df.sparkSession, path)
    table.replace(_get_latest_with_id(raw_df))
    return table


def merge_records(records: DataFrame, path: str) -> DataFrame:
    """Upsert records into the table of latest transactions, writing only new or changed rows.

    Returns the merged table with this merge's ``action`` for each id: 'inserted', 'updated' or
    'kept'. An older or equal record never replaces a stored one, so merging the same records
    again writes no rows.
    """
    table = _create_latest_table(records.sparkSession, path)
    merge_timestamp = F.lit(datetime.now(timezone.utc))
    existing_df = table.read_near(records)
    changes = get_records_to_upsert(existing_df, _get_latest_with_id(records))
    commit = table.upsert(changes.withColumn("merged_at", merge_timestamp))
    log.info("%d transactions inserted or updated", commit.rows_written)
    action = F.when(F.col("merged_at") == merge_timestamp, F.col("action")).otherwise(
        "kept"
    )
    return table.read().select(*PARSED_TRANSACTIONS.names, action.alias("action"))
