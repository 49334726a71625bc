"""Load pending batches or replay missed runs into the serving table."""

import logging

from pyspark.sql import DataFrame

from daytally.operators.broadcasts import materialize_if_small
from daytally.operators.gates import MIN_INPUT_ROWS, validate_batches
from daytally.operators.history import TableHistory
from daytally.operators.loads import get_accepted_rows
from daytally.operators.spans import (
    get_last_loaded_totals,
    build_daily_stats_spans,
    validate_versions,
)
from daytally.sources.keyed import KeyedTable
from daytally.sources.scratch import materialize
from daytally.sources.serving import ServingTable, get_or_create_serving_table

log = logging.getLogger(__name__)


def apply_batches(batches_df: DataFrame, serving_path: str) -> DataFrame:
    """Upsert the batches that pass the quality gate, keeping the highest ``batch_no`` per key.

    Their net effect is written as one commit. Returns the skipped batches and their failed rules.
    """
    validation_df = materialize_if_small(validate_batches(batches_df))
    skipped_df = validation_df.where("NOT passed").select("batch_no", "failed_rules")
    for batch_no, failed_rules in skipped_df.collect():
        log.warning("batch %d skipped: %s", batch_no, ", ".join(failed_rules))
    table = get_or_create_serving_table(batches_df.sparkSession, serving_path)
    commit = table.load_batches(get_accepted_rows(batches_df, validation_df))
    log.info("%d totals loaded", commit.rows_written)
    return skipped_df


def replay_runs(
    history: TableHistory,
    serving_path: str,
    outcomes_path: str,
    min_rows: int = MIN_INPUT_ROWS,
) -> ServingTable:
    """Update the serving table as if the quality-gated daily load had run after every commit.

    A rejected run loads nothing and does not block later runs. Each run's counts, pass/fail status
    and failed rules are stored at ``outcomes_path``. The commits are read once, not once per run.
    """
    spark = history.rows.sparkSession
    stats_df = materialize(build_daily_stats_spans(history))
    validation_df = materialize_if_small(validate_versions(history, stats_df, min_rows))
    table = get_or_create_serving_table(spark, serving_path)
    table.load(get_last_loaded_totals(stats_df, validation_df))
    outcomes_df = validation_df.withColumnRenamed("commit_version", "version")
    outcomes_table = KeyedTable.create(
        spark, outcomes_path, outcomes_df.schema.toNullable(), ["version"]
    )
    outcomes_table.upsert(outcomes_df)
    return table
