"""The daily pipeline: ingest, check the input, transform and load, verify.

Scheduling is left to an external scheduler. Rerunning with the same run id is idempotent:
completed steps are not repeated and no commit is written twice. Every step reads the version that
this run ingested, so a run can also be resumed after later runs have finished.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import takewhile
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from daytally.errors import (
    ConcurrentRunError,
    QualityGateError,
    RunStopped,
    UnknownVersionError,
)
from daytally.operators.gates import MIN_INPUT_ROWS, require_min_rows, require_not_empty
from daytally.plans.etl import load_daily_totals
from daytally.plans.ingest import ingest_records, get_ingest_writer_name
from daytally.plans.mirror import require_in_sync, sync_store
from daytally.schemas import TOTAL_KEY
from daytally.sources.connectors import Connector
from daytally.sources.files import StoragePath, RecordLog
from daytally.sources.lease import Lease
from daytally.sources.serving import ServingTable
from daytally.sources.versioned import (
    Commit,
    IdempotencyKey,
    VersionedTable,
    count_rows_written,
)

log = logging.getLogger(__name__)

SUCCESS = "success"
FAILED = "failed"
SKIPPED = "skipped"

# A run can stop before any step, or at this point: its totals are written but not yet visible.
BEFORE_PUBLISH = "publish"

# A load's idempotency key combines this prefix, the run id and the source version it loaded.
_LOAD_WRITER_PREFIX = "load "


class StepOutcome(NamedTuple):
    """A step's status and processed row count, with the version that the run ingested."""

    step_no: int
    step: str
    status: str
    row_count: int | None = None
    error: str | None = None
    version: int | None = None


@dataclass(frozen=True)
class DailyRun:
    """A single daily pipeline run, from incoming records to the serving table.

    ``should_stop`` is called with each step name, and with ``BEFORE_PUBLISH``, to decide whether to
    stop there. ``take_over`` acquires the target's lease from a run that is known to be dead. If
    ``store`` is set, a final step syncs and verifies that external store.
    """

    records: DataFrame
    transactions_path: str
    serving_path: str
    run_id: str
    minimum_rows: int = MIN_INPUT_ROWS
    retries: int = 1
    retry_delay_seconds: float = 30
    take_over: bool = False
    should_stop: Callable[[str], bool] | None = None
    store: Connector | None = None

    def run(self) -> list[StepOutcome]:
        """Run the steps that have not completed yet, skipping those after a failure."""
        target = StoragePath(self._spark, self.serving_path)
        with Lease(target, self.run_id, take_over=self.take_over) as lease:
            steps = {
                "ingest": self._ingest,
                "check_input": self._check_input,
                "transform_and_load": lambda: self._transform_and_load(lease),
                "verify": self._verify,
            }
            if self.store:
                steps["sync_store"] = self._sync_store
            run_log = RecordLog(self._folder)
            recorded = [StepOutcome(**record) for record in run_log.newest_first()]
            completed = {
                outcome.step: outcome
                for outcome in recorded
                if outcome.status == SUCCESS
            }
            outcomes: list[StepOutcome] = []
            for step_no, (step, step_fn) in enumerate(steps.items(), start=1):
                if step in completed:
                    outcomes.append(completed[step])
                elif outcomes and outcomes[-1].status != SUCCESS:
                    outcomes.append(StepOutcome(step_no, step, SKIPPED))
                    run_log.append(outcomes[-1]._asdict())
                else:
                    self._go_on_to(step, lease)
                    outcomes.append(self._attempt(step_no, step, step_fn, run_log))
        return outcomes

    @property
    def _spark(self) -> SparkSession:
        return self.records.sparkSession

    @property
    def _folder(self) -> StoragePath:
        runs_dir = StoragePath(self._spark, self.serving_path) / "_runs"
        return runs_dir / f"run={quote(self.run_id, safe='')}"

    def _first_version(self, path: str, table_name: str) -> int:
        """Return the table's next version, as checkpointed when this run first accessed it."""
        checkpoint_file = f"{table_name}.json"
        if not (self._folder / checkpoint_file).exists():
            exists = VersionedTable.exists(self._spark, path)
            version = (
                VersionedTable.open(self._spark, path).next_version() if exists else 0
            )
            self._folder.publish_json(checkpoint_file, {"version": version})
        return (self._folder / checkpoint_file).read_json()["version"]

    def _go_on_to(self, stop_point: str, lease: Lease) -> None:
        lease.renew()
        if self.should_stop and self.should_stop(stop_point):
            raise RunStopped(f"run {self.run_id} stopped before {stop_point}")

    def _attempt(
        self, step_no: int, step: str, step_fn: Callable[[], int], run_log: RecordLog
    ) -> StepOutcome:
        for attempt in range(self.retries + 1):
            if attempt:
                time.sleep(self.retry_delay_seconds * 2 ** (attempt - 1))
            try:
                outcome = StepOutcome(
                    step_no, step, SUCCESS, step_fn(), version=self._version()
                )
            except (RunStopped, ConcurrentRunError):
                raise
            except QualityGateError as gate_error:
                log.error("step %s: %s", step, gate_error)
                outcome = StepOutcome(
                    step_no, step, FAILED, gate_error.rows_checked, str(gate_error)
                )
            except Exception as error:
                log.exception("step %s failed", step)
                outcome = StepOutcome(step_no, step, FAILED, error=str(error))
            run_log.append(outcome._asdict())
            if outcome.status == SUCCESS:
                break
        return outcome

    def _ingested(self) -> tuple[VersionedTable, Commit]:
        """Return the transaction table and the commit that completed this run's ingestion."""
        table = VersionedTable.open(self._spark, self.transactions_path)
        commit = table.last_commit_of(get_ingest_writer_name(self.run_id))
        if commit is None:
            raise UnknownVersionError(
                f"{table.path} has no records of run {self.run_id}"
            )
        return table, commit

    def _version(self) -> int:
        return self._ingested()[1].commit_version

    def _ingest(self) -> int:
        start_version = self._first_version(self.transactions_path, "transactions")
        table, version = ingest_records(
            self.records, self.transactions_path, self.run_id, start_version
        )
        return count_rows_written(table.live_commits(version))

    def _check_input(self) -> int:
        table, commit = self._ingested()
        return require_min_rows(table.read(commit.commit_version), self.minimum_rows)

    def _transform_and_load(self, lease: Lease) -> int:
        table, commit = self._ingested()
        start_version = self._first_version(self.serving_path, "serving")
        report = load_daily_totals(
            table.read(commit.commit_version),
            self.serving_path,
            IdempotencyKey(
                f"{_LOAD_WRITER_PREFIX}{self.run_id}",
                commit.commit_version,
                start_version,
            ),
            before_publish=lambda: self._go_on_to(BEFORE_PUBLISH, lease),
            newer_keys=self._keys_of_later_runs(commit),
        )
        return report.totals_loaded

    def _keys_of_later_runs(self, ingest_commit: Commit) -> DataFrame | None:
        """Return the keys loaded by runs that ingested after this one, or None if there are none."""
        if not VersionedTable.exists(self._spark, self.serving_path):
            return None
        serving_table = VersionedTable.open(self._spark, self.serving_path)
        recent_commits = takewhile(
            lambda c: c.committed_at >= ingest_commit.committed_at,
            serving_table.commits(),
        )
        loads = [
            c
            for c in recent_commits
            if c.mark and c.mark.writer.startswith(_LOAD_WRITER_PREFIX)
        ]
        later_loads = [
            load for load in loads if load.mark.number > ingest_commit.commit_version
        ]
        return (
            serving_table.read_commits(later_loads).select(*TOTAL_KEY)
            if later_loads
            else None
        )

    def _verify(self) -> int:
        return require_not_empty(
            ServingTable.open(self._spark, self.serving_path).read()
        )

    def _sync_store(self) -> int:
        totals_df = ServingTable.open(self._spark, self.serving_path).totals()
        return require_in_sync(sync_store(totals_df, self.store))


def outcomes_to_dataframe(
    spark: SparkSession, outcomes: Sequence[StepOutcome]
) -> DataFrame:
    """Convert a run's step outcomes to a DataFrame."""
    schema = StructType.fromDDL(
        "step_no int, step string, status string, row_count long"
    )
    arrow_table = pa.Table.from_pylist([outcome._asdict() for outcome in outcomes])
    return spark.createDataFrame(arrow_table.select(schema.names), schema)
