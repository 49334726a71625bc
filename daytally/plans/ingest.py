"""Ingestion of records into the transaction table."""

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from daytally.operators.conform import STATUS_OK, decode_lines
from daytally.operators.history import APPEND
from daytally.schemas import LANDED_LINES, LINE_HEADER, NEW_TRANSACTIONS, columns
from daytally.sources.scratch import cached
from daytally.sources.versioned import IdempotencyKey, VersionedTable

log = logging.getLogger(__name__)

CONFORMING_LINES = columns(LINE_HEADER, NEW_TRANSACTIONS)
QUARANTINED_LINES = columns(LANDED_LINES, status=StringType())


def get_ingest_writer_name(run_id: str) -> str:
    """Return the writer name that identifies a run in the commit log."""
    return f"ingest {run_id}"


def ingest_records(
    records: DataFrame, path: str, run_id: str | None = None, start_version: int = 0
) -> tuple[VersionedTable, int]:
    """Overwrite the table with a run's main batch, then append its ``is_extra`` batch.

    Returns the table and the version containing exactly these records. No cleaning is applied, but
    a null in any field except merchant fails the commit. Earlier versions stay readable. A retry
    with the same ``run_id`` skips completed commits, unless another run wrote between the overwrite
    and the append. The commit log is searched from ``start_version``, where the run began.
    """
    table = VersionedTable.create(records.sparkSession, path, NEW_TRANSACTIONS)
    writer = get_ingest_writer_name(run_id or str(uuid.uuid4()))
    is_extra = F.col("is_extra").eqNullSafe(True)
    start_version = start_version if run_id else table.next_version()
    last_commit = table.last_commit_of(writer, start_version)
    if last_commit and last_commit.write_mode == APPEND:
        return table, last_commit.commit_version
    if not last_commit or last_commit != table.newest_commit():
        last_commit = table.overwrite(
            records.where(~is_extra),
            IdempotencyKey(writer, table.next_version(), start_version),
        )
    last_commit = table.append(
        records.where(is_extra),
        IdempotencyKey(writer, last_commit.commit_version + 1, start_version),
    )
    log.info("%s is at version %d", path, last_commit.commit_version)
    return table, last_commit.commit_version


def build_ingest_report(table: VersionedTable, version: int) -> DataFrame:
    """Report rows, non-positive amounts and table size for each commit of a version in one scan."""
    commits = table.live_commits(version)
    commit_counts = (
        table.read_commits(commits)
        .groupBy("commit_version")
        .agg(
            F.count("*").alias("rows_written"),
            F.count_if(F.col("amount") <= 0).alias("non_positive_rows"),
        )
    )
    return (
        table.log(commits)
        .select("commit_version", "operation", "write_mode")
        .join(commit_counts, "commit_version", "left")
        .fillna(0)
        .withColumn(
            "table_rows", F.sum("rows_written").over(Window.orderBy("commit_version"))
        )
    )


class JsonLineIngestor:
    """Routes landed JSON lines to a table of valid records or to a quarantine table."""

    def __init__(self, spark: SparkSession, records_path: str, quarantine_path: str):
        self.records = VersionedTable.create(spark, records_path, CONFORMING_LINES)
        self.quarantine = VersionedTable.create(
            spark, quarantine_path, QUARANTINED_LINES
        )

    def take(
        self, lines: DataFrame, mode: str, idempotency_key: IdempotencyKey | None = None
    ) -> None:
        """Decode each line once and commit it to one of the two tables in the given write mode."""
        is_valid = F.col("status") == STATUS_OK
        decoded_df = decode_lines(lines).withColumn(
            "payload", F.when(~is_valid, F.col("payload"))
        )
        with cached(decoded_df):
            records_commit = self.records.commit(
                decoded_df.where(is_valid), mode, idempotency_key
            )
            quarantine_commit = self.quarantine.commit(
                decoded_df.where(~is_valid), mode, idempotency_key
            )
        log.info(
            "%d lines conform, %d quarantined",
            records_commit.rows_written,
            quarantine_commit.rows_written,
        )

    def outcomes(self) -> DataFrame:
        """Return every ingested line with its ``status`` and, if valid, its parsed fields."""
        return (
            self.records.read()
            .withColumn("status", F.lit(STATUS_OK))
            .unionByName(self.quarantine.read(), allowMissingColumns=True)
            .select("line_no", "status", *NEW_TRANSACTIONS.names)
        )
