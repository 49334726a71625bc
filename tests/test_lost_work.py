"""Check that results are unchanged when Spark recomputes lost shuffle output and cached blocks."""

import threading
from contextlib import contextmanager

import pytest

from daytally.queries import audits, reports, runs, serving, streams, transactions
from tests.comparing import assert_same_table, run_sql
from tests.test_statements import SQL_BY_QUERY

# Jobs that use caching, salting, sample-based partitioning, iteration, write metrics or a ledger.
QUERIES = [
    runs.daily_totals_etl,
    serving.batch_lookups,
    serving.daily_totals_export,
    audits.daily_total_breakdown,
    transactions.rejected_transactions,
    reports.linked_customer_groups,
    streams.stream_daily_totals,
]


@contextmanager
def losing_work(spark):
    """Drop each shuffle's output once, as soon as it completes, along with all cached blocks.

    A local session has no executor to kill, so executor loss is simulated through the map output
    tracker and block manager. Yields the set of dropped shuffle IDs.
    """
    spark_env = spark.sparkContext._jsc.sc().env()
    tracker = spark_env.mapOutputTracker()
    block_manager_master = spark_env.blockManager().master()

    def get_shuffle_ids():
        return set(map(int, tracker.shuffleStatuses().keys().mkString(" ").split()))

    existing_shuffle_ids = get_shuffle_ids()
    lost_shuffle_ids = set()
    stop_event = threading.Event()

    def simulate_executor_loss():
        while not stop_event.wait(0.002):
            for shuffle_id in (
                get_shuffle_ids() - existing_shuffle_ids - lost_shuffle_ids
            ):
                missing_partitions = tracker.findMissingPartitions(shuffle_id)
                if (
                    missing_partitions.isDefined()
                    and missing_partitions.get().isEmpty()
                ):
                    tracker.unregisterAllMapAndMergeOutput(shuffle_id)
                    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
                        block_manager_master.removeRdd(rdd_id, False)
                    lost_shuffle_ids.add(shuffle_id)

    fault_injector = threading.Thread(target=simulate_executor_loss)
    fault_injector.start()
    try:
        yield lost_shuffle_ids
    finally:
        stop_event.set()
        fault_injector.join()


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_results_are_unchanged_after_shuffle_and_cache_loss(spark, sample_dir, query):
    with losing_work(spark) as lost_shuffle_ids:
        actual = query(spark, sample_dir).toArrow()
    assert lost_shuffle_ids
    assert_same_table(actual, run_sql(SQL_BY_QUERY[query], sample_dir))
