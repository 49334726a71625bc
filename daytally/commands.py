"""CLI commands. Each command runs a job against user-supplied paths.

Inputs can be Parquet directories or tables managed by this library. Transactions can also be read
from any other Spark data source.
"""

from collections.abc import Callable
from datetime import date, datetime, timedelta, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from daytally import schemas
from daytally.errors import DaytallyError, UnknownVersionError
from daytally.operators import cleaning, diffs, gates, loads, totals
from daytally.operators.history import OVERWRITE
from daytally.plans import batches, etl, incremental, recovery, transactions
from daytally.plans.daily_run import FAILED, DailyRun, outcomes_to_dataframe
from daytally.plans.ingest import JsonLineIngestor, ingest_records, build_ingest_report
from daytally.plans.mirror import (
    reconcile_store,
    sync_totals,
    require_in_sync,
    sync_store,
)
from daytally.queries import get_all_queries, find_query
from daytally.sources.connectors import Connector
from daytally.sources.export import write_export
from daytally.sources.inputs import (
    Source,
    open_stored_table,
    read_customer_totals,
    read_declared,
    read_stored_table,
)
from daytally.sources.keyed import KeyedTable
from daytally.sources.serving import (
    ServingTable,
    get_or_create_serving_table,
    initialize_serving_table,
)
from daytally.sources.synthetic import RecordShape, generate_synthetic_records
from daytally.sources.versioned import VersionedTable
from daytally.streaming.feed import Feed
from daytally.streaming.monitors import maintain_closed_totals, monitor_quality
from daytally.streaming.totals import (
    DEFAULT_WATERMARK_DELAY,
    maintain_recent_totals,
    maintain_totals,
    upsert_totals,
)
from daytally.streaming.transactions import (
    replicate_commits,
    replicate_table,
    ingest_lines,
    track_latest,
)

COMMANDS: dict[str, Callable] = {}


def command(function: Callable) -> Callable:
    """Register a function as a CLI command named after it, with its parameters as options."""
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


def _read_incoming_records(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, schemas.INCOMING_RECORDS)


def _read_serving_totals(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, schemas.SERVING_TOTALS)


@command
def generate(
    spark: SparkSession,
    main_records: int = RecordShape.main_records,
    extra_records: int = RecordShape.extra_records,
    customers: int = RecordShape.customers,
    days: int = RecordShape.days,
    until: datetime | None = None,
    seed: int = 0,
) -> DataFrame:
    """Generate synthetic input records for one run, including duplicates and invalid amounts."""
    until = until or datetime.now(timezone.utc)
    config = RecordShape(until, main_records, extra_records, customers, days)
    return generate_synthetic_records(spark, config, seed)


@command
def daily_run(
    spark: SparkSession,
    records: str,
    table: str,
    serving: str,
    run_id: str,
    minimum_rows: int = gates.MIN_INPUT_ROWS,
    retry_delay_seconds: float = DailyRun.retry_delay_seconds,
    deadline: datetime | None = None,
    take_over: bool = False,
    store_format: str | None = None,
    store_options: dict[str, str] | None = None,
) -> None:
    """Ingest, validate the input, load and verify. Reuse a run ID to resume that run.

    After the deadline, the run stops at the next safe point. Only take over from a run that is no
    longer running. If an external store is given, the run finishes by syncing and verifying it.
    """
    outcomes = DailyRun(
        _read_incoming_records(spark, records),
        table,
        serving,
        run_id,
        minimum_rows,
        retry_delay_seconds=retry_delay_seconds,
        take_over=take_over,
        should_stop=lambda _: deadline is not None
        and datetime.now(timezone.utc) > deadline,
        store=Connector(store_format, store_options or {}) if store_format else None,
    ).run()
    outcomes_to_dataframe(spark, outcomes).show()
    for outcome in outcomes:
        if outcome.status == FAILED:
            raise DaytallyError(f"step {outcome.step} failed")


@command
def run_from(
    spark: SparkSession,
    source: Source,
    serving: str,
    minimum_rows: int = gates.MIN_INPUT_ROWS,
) -> None:
    """Validate, load and verify externally managed transactions without ingesting them."""
    print(
        etl.validate_and_load(source.read(spark), serving, minimum_rows),
        "totals served",
    )


@command
def ingest(
    spark: SparkSession, records: str, table: str, run_id: str | None = None
) -> DataFrame:
    """Commit a run's records to the transaction table and report on its commits."""
    return build_ingest_report(
        *ingest_records(_read_incoming_records(spark, records), table, run_id)
    )


@command
def conform(spark: SparkSession, lines: str, table: str, quarantine: str) -> None:
    """Overwrite a table with the landed JSON lines that match the schema; quarantine the rest."""
    landed_df = read_declared(spark, lines, schemas.LANDED_LINES)
    JsonLineIngestor(spark, table, quarantine).take(landed_df, OVERWRITE)


@command
def check_input(
    spark: SparkSession, source: Source, minimum_rows: int = gates.MIN_INPUT_ROWS
) -> None:
    """Fail unless the transaction table exists and has enough live rows."""
    print(gates.require_min_rows(source.read(spark), minimum_rows), "live rows")


@command
def setup(spark: SparkSession, serving: str, fill_from: str | None = None) -> None:
    """Create the serving table if needed, validate its schema and insert missing keys."""
    if fill_from:
        initialize_serving_table(_read_serving_totals(spark, fill_from), serving)
    get_or_create_serving_table(spark, serving).totals().printSchema()


@command
def load(
    spark: SparkSession,
    source: Source,
    serving: str,
    quarantine: str | None = None,
    repair_times: bool = False,
) -> None:
    """Run the main job: aggregate raw transactions and upsert the totals into the serving table.

    Without a quarantine path, a single invalid total fails the job and nothing is loaded.
    Timestamps in other unambiguous formats can optionally be parsed as well.
    """
    raw_df = source.read(spark)
    if repair_times:
        raw_df = cleaning.repair_times(raw_df)
    if quarantine:
        etl.load_with_quarantine(raw_df, serving, quarantine)
    else:
        etl.load_daily_totals(raw_df, serving)


@command
def dry_run(spark: SparkSession, source: Source, serving: str) -> DataFrame:
    """Show per date what a load would insert, update and leave stale."""
    totals_df = totals.compute_daily_totals(source.read(spark))
    return loads.dry_run(_read_serving_totals(spark, serving), totals_df).orderBy(
        "transaction_date"
    )


@command
def verify(
    spark: SparkSession,
    serving: str,
    source: Source,
    store_format: str | None = None,
    store_options: dict[str, str] | None = None,
) -> None:
    """Fail if the serving table is empty, lacks source totals or differs from an external store."""
    if source.is_named():
        print(etl.verify_load(source.read(spark), serving), "totals served")
    else:
        print(
            gates.require_not_empty(_read_serving_totals(spark, serving)),
            "totals served",
        )
    if store_format:
        store = Connector(store_format, store_options or {})
        print(
            require_in_sync(
                reconcile_store(_read_serving_totals(spark, serving), store)
            ),
            "totals in the store",
        )


@command
def backfill(
    spark: SparkSession, source: Source, serving: str, first: date, last: date
) -> None:
    """Recompute a date range and overwrite it in the serving table, removing stale keys."""
    etl.backfill(source.read(spark), serving, first, last)


@command
def apply_batches(spark: SparkSession, source: str, serving: str) -> DataFrame:
    """Upsert the pending batches that pass the quality gate and list those that fail."""
    return batches.apply_batches(
        read_declared(spark, source, schemas.LOAD_BATCHES), serving
    )


@command
def replay_runs(
    spark: SparkSession, table: str, serving: str, outcomes: str
) -> DataFrame:
    """Validate and load every version of the transaction table and list the outcomes."""
    batches.replay_runs(VersionedTable.open(spark, table).history(), serving, outcomes)
    return KeyedTable.open(spark, outcomes).read().orderBy("version")


@command
def refresh(spark: SparkSession, table: str, target: str, ledger: str) -> None:
    """Refresh stored totals to the transaction table's latest version, one commit at a time."""
    incremental.refresh_totals(
        VersionedTable.open(spark, table).history(), target, ledger
    )


@command
def clean(
    spark: SparkSession,
    source: Source,
    valid: str | None = None,
    rejected: str | None = None,
    latest: str | None = None,
) -> None:
    """Overwrite one or more of the valid, rejected and latest transaction tables."""
    raw_df = source.read(spark)
    if not (valid or rejected or latest):
        raise DaytallyError("name at least one table to write")
    if valid:
        transactions.publish_clean_transactions(raw_df, valid)
    if rejected:
        transactions.publish_rejected_transactions(raw_df, rejected)
    if latest:
        transactions.publish_latest_transactions(raw_df, latest)


@command
def merge(spark: SparkSession, records: str, latest: str) -> None:
    """Merge new records into the latest transactions table by ID."""
    transactions.merge_records(_read_incoming_records(spark, records), latest)


@command
def lookup(
    spark: SparkSession, serving: str, customer: str, since: date | None = None
) -> DataFrame:
    """Show one customer's totals, newest first."""
    return read_customer_totals(spark, serving, customer, since)


@command
def export(spark: SparkSession, serving: str, folder: str) -> None:
    """Export the serving table as CSV files sorted by customer and date."""
    write_export(_read_serving_totals(spark, serving), folder)


@command
def mirror(
    spark: SparkSession,
    serving: str,
    name: str,
    store_format: str,
    store_options: dict[str, str],
) -> None:
    """Replicate changed totals to an external keyed store through its Spark connector."""
    sync_totals(
        ServingTable.open(spark, serving), Connector(store_format, store_options), name
    )


@command
def sync(
    spark: SparkSession, serving: str, store_format: str, store_options: dict[str, str]
) -> DataFrame:
    """Fully sync an external store with the serving table and fail if they still differ."""
    report_df = sync_store(
        _read_serving_totals(spark, serving), Connector(store_format, store_options)
    )
    require_in_sync(report_df)
    return report_df.orderBy("transaction_date")


@command
def changes(
    spark: SparkSession, serving: str, old_version: int, new_version: int | None = None
) -> DataFrame:
    """List the serving table rows that were inserted, updated or deleted since a version."""
    return ServingTable.open(spark, serving).changes(old_version, new_version)


@command
def history(spark: SparkSession, table: str) -> DataFrame:
    """List a stored table's commits, newest first, with their row counts and run IDs."""
    return VersionedTable.open(spark, table).log()


@command
def read(
    spark: SparkSession,
    table: str,
    version: int | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Read any stored table, optionally time traveling to a version or timestamp."""
    if as_of:
        version = VersionedTable.open(spark, table).history().version_at(as_of)
        if version is None:
            raise UnknownVersionError(
                f"{table} has no readable version as old as {as_of}"
            )
    return read_stored_table(spark, table, version)


@command
def sql(spark: SparkSession, tables: dict[str, str], statement: str) -> DataFrame:
    """Run Spark SQL against the latest versions of stored tables."""
    for name, path in tables.items():
        read_stored_table(spark, path).createOrReplaceTempView(name)
    return spark.sql(statement)


@command
def diff(
    spark: SparkSession,
    table: str,
    old_version: int,
    new_version: int,
    of_totals: bool = False,
) -> DataFrame:
    """List the transactions, or the totals, that differ between two versions."""
    diff_fn = diffs.changed_totals if of_totals else diffs.changed_transactions
    return diff_fn(
        VersionedTable.open(spark, table).history(), old_version, new_version
    )


@command
def restore(
    spark: SparkSession, table: str, minimum_rows: int = gates.MIN_INPUT_ROWS
) -> None:
    """Restore the transaction table to the latest snapshot that passes the quality gates."""
    if (
        recovery.restore_last_good(VersionedTable.open(spark, table), minimum_rows)
        is None
    ):
        raise DaytallyError("there is no good version to restore")


@command
def rollback(spark: SparkSession, table: str, version: int) -> None:
    """Roll back any stored table to an earlier version to undo a bad load."""
    recovery.roll_back(VersionedTable.open(spark, table), version)


@command
def compact(spark: SparkSession, table: str) -> None:
    """Compact a stored table's upserts or appends, skipping months without changes."""
    open_stored_table(spark, table).compact()


@command
def expire(spark: SparkSession, table: str, retained_versions: int = 5) -> None:
    """Expire all but the latest versions and print the directories no longer referenced."""
    for folder in VersionedTable.open(spark, table).expire(retained_versions):
        print(folder)


@command
def queries(spark: SparkSession) -> None:
    """List the named queries and what each returns."""
    for name, function in sorted(get_all_queries().items()):
        print(f"{name:31}{function.__doc__.splitlines()[0]}")


@command
def query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a named report, or a trial run of a job, against a directory of tables."""
    return find_query(name)(spark, data_dir)


@command
def stream_lines(feed: Feed, table: str, quarantine: str) -> None:
    """Append incoming JSON lines to a table exactly once and quarantine invalid lines."""
    ingest_lines(feed, table, quarantine)


@command
def stream_latest(feed: Feed, table: str) -> None:
    """Maintain the latest row per transaction from a stream of incoming records."""
    track_latest(feed, table)


@command
def stream_replica(feed: Feed, table: str, commit_log: str | None = None) -> None:
    """Maintain a deduplicated replica of a versioned table by streaming its commits.

    The source directory is either a daytally table or the landing directory for the rows of the
    commits listed in a commit log.
    """
    if commit_log is None or VersionedTable.exists(feed.spark, feed.folder):
        replicate_table(
            VersionedTable.open(feed.spark, feed.folder), table, feed.interval_seconds
        )
    else:
        read_commit_log = partial(
            read_declared, feed.spark, commit_log, schemas.TABLE_COMMITS
        )
        replicate_commits(feed, read_commit_log, table)


@command
def stream_totals(feed: Feed, serving: str, quarantine: str) -> None:
    """Update the serving table from a stream of raw transactions, with no limit on lateness."""
    maintain_totals(feed, serving, quarantine)


@command
def stream_recent_totals(
    feed: Feed,
    serving: str,
    quarantine: str,
    refused: str,
    days: int = DEFAULT_WATERMARK_DELAY.days,
) -> None:
    """Update the serving table from incoming records, bounding state with a watermark in days."""
    maintain_recent_totals(feed, serving, quarantine, refused, timedelta(days=days))


@command
def stream_batches(feed: Feed, serving: str, quarantine: str) -> None:
    """Upsert incoming totals into the serving table; the highest batch number takes precedence."""
    upsert_totals(feed, serving, quarantine)


@command
def stream_quality(feed: Feed, table: str) -> None:
    """Maintain hourly data quality and latency metrics for incoming records."""
    monitor_quality(feed, table)


@command
def stream_day_close(feed: Feed, table: str) -> None:
    """Maintain each day's closing totals alongside the totals revised by late-arriving records."""
    maintain_closed_totals(feed, table)
