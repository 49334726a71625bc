"""ETL jobs that aggregate raw transactions and load the serving table."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from daytally.operators import gates, totals
from daytally.operators.loads import find_stale_keys
from daytally.schemas import COMPUTED_TOTALS, TOTAL_KEY, columns
from daytally.sources.keyed import DELETED
from daytally.sources.scratch import cached, materialize
from daytally.sources.serving import ServingTable, get_or_create_serving_table
from daytally.sources.versioned import IdempotencyKey, VersionedTable

log = logging.getLogger(__name__)

LOADED = "loaded"
QUARANTINED_TOTALS = columns(COMPUTED_TOTALS, outcome=StringType())


@dataclass(frozen=True)
class LoadReport:
    """Row count metrics for a single load."""

    rows_extracted: int
    duplicates_removed: int
    invalid_removed: int
    totals_loaded: int


def load_daily_totals(
    raw_df: DataFrame,
    serving_path: str,
    idempotency_key: IdempotencyKey | None = None,
    before_publish: Callable[[], None] | None = None,
    newer_keys: DataFrame | None = None,
) -> LoadReport:
    """Run the main job: deduplicate, validate and aggregate, then upsert into the serving table.

    The source is read once. One aggregation over the daily stats gives all stage and violation
    counts; if a rule is violated, :class:`~daytally.errors.QualityGateError` is raised before
    anything is written. Stored totals are replaced, never incremented, and no key is deleted. Keys
    in ``newer_keys`` already hold totals from a later run and are left unchanged.
    """
    with cached(totals.compute_daily_stats(raw_df)) as stats_df:
        counts = stats_df.agg(
            totals.sum_raw_rows(),
            *totals.stage_count_aggregates(),
            *gates.violation_counts(among=totals.has_total()),
        ).first()
        raw_count = counts["raw_rows"]
        deduped_count = counts["kept_rows"]
        valid_count = counts["valid_rows"]
        log.info(
            "%d rows extracted, %d duplicates and %d invalid rows removed",
            raw_count,
            raw_count - deduped_count,
            deduped_count - valid_count,
        )
        totals_df = totals.totals_of(stats_df)
        if log.isEnabledFor(logging.INFO):
            preview = totals.get_first_totals(totals_df).toPandas()
            log.info("first totals:\n%s", preview.to_string(index=False))
        gates.require_no_violations(counts, counts["total_count"])
        if newer_keys is not None:
            totals_df = totals_df.join(newer_keys, list(TOTAL_KEY), "left_anti")
        table = get_or_create_serving_table(raw_df.sparkSession, serving_path)
        commit = table.load(totals_df, idempotency_key, before_publish)
    log.info("%d totals loaded", commit.rows_written)
    return LoadReport(
        raw_count,
        raw_count - deduped_count,
        deduped_count - valid_count,
        commit.rows_written,
    )


def validate_and_load(
    raw_df: DataFrame, serving_path: str, min_rows: int = gates.MIN_INPUT_ROWS
) -> int:
    """Run the daily pipeline on externally managed transactions: validate, load and verify.

    A failed input check or quality gate raises before anything is written. Returns the serving
    table's row count.
    """
    gates.require_min_rows(raw_df, min_rows)
    load_daily_totals(raw_df, serving_path)
    return verify_load(raw_df, serving_path)


def verify_load(raw_df: DataFrame, serving_path: str) -> int:
    """Raise unless the serving table contains every total of ``raw_df``; return its row count."""
    table = ServingTable.open(raw_df.sparkSession, serving_path)
    with cached(totals.compute_daily_totals(raw_df)) as expected_df:
        return gates.require_verified(table.verification(expected_df))


def load_with_quarantine(
    raw_df: DataFrame, serving_path: str, quarantine_path: str
) -> DataFrame:
    """Load valid totals and quarantine invalid ones instead of failing the whole load.

    Returns every total with its ``outcome``: 'loaded' or the first rule it violates. The quarantine
    table holds the latest run's invalid totals; earlier runs remain readable as previous versions.
    """
    spark = raw_df.sparkSession
    outcome = F.coalesce(gates.first_violated_rule(), F.lit(LOADED))
    outcomes_df = materialize(
        totals.compute_daily_totals(raw_df).withColumn("outcome", outcome)
    )
    is_valid = F.col("outcome") == LOADED
    quarantine_table = VersionedTable.create(spark, quarantine_path, QUARANTINED_TOTALS)
    quarantine_commit = quarantine_table.overwrite(outcomes_df.where(~is_valid))
    load_commit = get_or_create_serving_table(spark, serving_path).load(
        outcomes_df.where(is_valid)
    )
    log.info(
        "%d totals loaded, %d quarantined",
        load_commit.rows_written,
        quarantine_commit.rows_written,
    )
    return outcomes_df


def backfill(
    raw_df: DataFrame, serving_path: str, start_date: date, end_date: date
) -> None:
    """Replace all rows from ``start_date`` to ``end_date``, inclusive, with recomputed totals.

    Unlike a regular load, this deletes keys in the range that no longer have a total. Deletes and
    upserts are written in one commit, and only if the new totals pass the quality gate.
    """
    if start_date > end_date:
        raise ValueError(f"the range {start_date} to {end_date} ends before it begins")
    with cached(
        totals.compute_daily_totals_between(raw_df, start_date, end_date)
    ) as totals_df:
        gates.require_valid_totals(totals_df)
        table = get_or_create_serving_table(raw_df.sparkSession, serving_path)
        stored_df = table.read_where(first=start_date, last=end_date)
        stale_df = find_stale_keys(stored_df, totals_df).withColumn(
            DELETED, F.lit(True)
        )
        table.load(totals_df.unionByName(stale_df, allowMissingColumns=True))
    log.info("%s to %s replaced", start_date, end_date)
