"""Replication of the serving table to an external store, and reconciliation of the two."""

import logging
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.errors import QualityGateError, TableNotFoundError
from daytally.operators.broadcasts import materialize_if_small
from daytally.operators.totals import to_serving_schema, join_totals
from daytally.sources.connectors import Connector
from daytally.sources.files import RecordLog
from daytally.sources.scratch import materialize
from daytally.sources.serving import ServingTable

log = logging.getLogger(__name__)

_DATE_COLUMN = "transaction_date"
_DIFF_COLUMNS = ("missing_rows", "different_rows", "surplus_rows")


def sync_totals(table: ServingTable, sink: Connector, mirror_name: str) -> int | None:
    """Write the totals that changed since the last sync to the named mirror.

    The sink must be a keyed store whose appends are upserts. If any key was deleted, the sink is
    overwritten with the full table. Progress is checkpointed after the write, so a failed attempt
    is resent on the next call. Returns the mirror's current version, which must not expire before
    the next call.
    """
    checkpoint_log = RecordLog(
        table.versions.location / "_mirrors" / f"name={quote(mirror_name, safe='')}"
    )
    checkpoint = checkpoint_log.newest()
    latest_commit = table.versions.newest_commit()
    synced_version = checkpoint["version"] if checkpoint else None
    if latest_commit is None or latest_commit.commit_version == synced_version:
        return synced_version
    changes = materialize(table.changes(synced_version, latest_commit.commit_version))
    if changes.where(F.col("change") == "deleted").isEmpty():
        sink.append(
            to_store_schema(changes.withColumnRenamed("new_total", "daily_total"))
        )
    else:
        sink.overwrite(to_store_schema(table.read(latest_commit.commit_version)))
    checkpoint_log.append({"version": latest_commit.commit_version})
    log.info("mirror %s is at version %d", mirror_name, latest_commit.commit_version)
    return latest_commit.commit_version


def sync_store(totals: DataFrame, store: Connector) -> DataFrame:
    """Overwrite a store of any kind with ``totals``, unless it already matches.

    Returns one row per date with the differences found before the sync, plus the ``store_rows``
    and ``verified`` values obtained by reading the store back.
    """
    report_before = report_after = materialize(reconcile_store(totals, store))
    if not report_before.where(~F.col("verified")).isEmpty():
        store.overwrite(to_store_schema(totals))
        report_after = reconcile_store(totals, store)
    return materialize_if_small(
        report_before.select(_DATE_COLUMN, *_DIFF_COLUMNS)
        .join(
            report_after.select(_DATE_COLUMN, "store_rows", "verified"),
            _DATE_COLUMN,
            "full",
        )
        .fillna(0)
        .fillna(True)
    )


def reconcile_store(totals: DataFrame, store: Connector) -> DataFrame:
    """Compare a store with ``totals`` and count its missing, mismatched and extra keys per date.

    ``store_rows`` is the store's row count. A date is ``verified`` if it has no differences and no
    duplicate keys.
    """
    try:
        stored_df = read_store(totals.sparkSession, store)
    except TableNotFoundError:
        stored_df = totals.limit(0)
    actual = F.col("stored")
    expected = F.col("sent")
    rows_per_key = F.col("copies")
    return (
        join_totals(stored_df, totals)
        .groupBy("customer_id", _DATE_COLUMN)
        .agg(
            F.count(actual).alias("copies"),
            F.bool_or(expected.isNull()).alias("is_surplus"),
            F.bool_or(actual != expected).alias("differs"),
        )
        .groupBy(_DATE_COLUMN)
        .agg(
            F.count_if(rows_per_key == 0).alias("missing_rows"),
            F.count_if("differs").alias("different_rows"),
            F.count_if("is_surplus").alias("surplus_rows"),
            F.sum(rows_per_key).alias("store_rows"),
            F.every((rows_per_key == 1) & F.col("differs").eqNullSafe(False)).alias(
                "verified"
            ),
        )
    )


def require_in_sync(report: DataFrame) -> int:
    """Return the store's row count, or raise if the report shows it is empty or out of sync."""
    aggregates = F.zeroifnull(F.sum("store_rows")), F.count_if(~F.col("verified"))
    row_count, mismatched_date_count = report.agg(*aggregates).first()
    failures = [] if row_count else ["the store is empty"]
    if mismatched_date_count:
        failures.append(f"{mismatched_date_count} dates differ")
    if failures:
        raise QualityGateError("store verification", failures, row_count)
    return row_count


def read_store(spark: SparkSession, store: Connector) -> DataFrame:
    """Read a store's totals into the serving schema, accepting string dates and any precision."""
    return to_serving_schema(
        store.load(spark).withColumn(_DATE_COLUMN, F.col(_DATE_COLUMN).cast("date"))
    )


def to_store_schema(totals: DataFrame) -> DataFrame:
    """Cast totals to the external store schema: 32-bit floats and yyyy-MM-dd date strings."""
    return to_serving_schema(totals).withColumn(
        _DATE_COLUMN, F.col(_DATE_COLUMN).cast("string")
    )
