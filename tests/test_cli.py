"""Test the CLI end to end, running commands in sequence as an operator would."""

import os
import shlex
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import daytally
from daytally.cli import build_parser, execute
from daytally.operators.dedup import get_latest_transactions
from daytally.plans.ingest import ingest_records
from daytally.queries import get_all_queries
from daytally.sources.inputs import read_stored_table
from tests.tables import at, to_multiset, make_df, make_valid_records, collect_rows


@pytest.fixture
def run(spark, tmp_path, odd_dir):
    """Return a function that runs a CLI command and returns its exit code.

    In the command, ``~`` expands to the test's temp directory and ``%`` to the edge-case data directory.
    """

    def run_command(command):
        argv = [
            arg.replace("~", str(tmp_path)).replace("%", odd_dir)
            for arg in shlex.split(command)
        ]
        return execute(spark, build_parser().parse_args(argv))

    return run_command


def test_end_to_end_from_data_generation_to_lookups_and_maintenance(
    spark, run, path, capsys
):
    for command in [
        "generate --until 2025-01-31 --output ~/records",
        "setup --serving ~/serving",
        "daily-run --records ~/records --table ~/table --serving ~/serving --run-id 2025-01-31",
        "check-input --source ~/table",
        "verify --serving ~/serving --source ~/table",
        "dry-run --source ~/table --serving ~/serving",
        "backfill --source ~/table --serving ~/serving --first 2025-01-01 --last 2025-01-05",
        "changes --serving ~/serving --old-version 0",
        "compact --table ~/serving",
        "rollback --table ~/serving --version 0",
        """mirror --serving ~/serving --name copy --store-format json
            --store-options '{"path": "~/mirror"}'""",
        "expire --table ~/serving --retained-versions 1",
        "lookup --serving ~/serving --customer C00001 --since 2024-12-01",
        "export --serving ~/serving --folder ~/export",
        "history --table ~/table",
        "diff --table ~/table --old-version 0 --new-version 1 --of-totals",
        "read --table ~/table --version 0 --output ~/first",
        "read --table ~/table --as-of 2999-01-01",
        "restore --table ~/table",
        "clean --source ~/table --rejected ~/rejected --latest ~/latest",
        "merge --records ~/records --latest ~/latest",
        "refresh --table ~/table --target ~/refreshed --ledger ~/ledger",
        "replay-runs --table ~/table --serving ~/replayed --outcomes ~/outcomes",
    ]:
        assert run(command) == 0, command
    assert "1200 live rows" in capsys.readouterr().out
    assert spark.read.parquet(path("first")).count() == 1100
    tables = [
        read_stored_table(spark, path(name))
        for name in ("serving", "refreshed", "replayed")
    ]
    assert {table.count() for table in tables} == {
        spark.read.json(path("mirror")).count()
    }


@pytest.mark.parametrize(
    "line",
    [
        "ingest --records %/incoming_records.parquet --table ~/out",
        "conform --lines %/landed_lines.parquet --table ~/out --quarantine ~/bad",
        "setup --serving ~/out --fill-from %/serving_totals.parquet",
        "load --source %/customer_transactions.parquet --serving ~/out --quarantine ~/bad",
        "apply-batches --source %/load_batches.parquet --serving ~/out",
        "stream-lines --folder %/landed* --checkpoint ~/at --table ~/out --quarantine ~/bad",
        "stream-quality --folder %/incoming* --checkpoint ~/at --table ~/out --state-partitions 2",
        "stream-replica --folder %/commit_rows* --checkpoint ~/at --table ~/out"
        " --commit-log %/table_commits.parquet",
    ],
    ids=lambda line: line.split()[0],
)
def test_command_populates_output_table(spark, run, path, line):
    assert run(line) == 0
    assert not read_stored_table(spark, path("out")).isEmpty()


def test_load_supports_alternate_source_format(spark, run, path):
    make_df(spark, [("t", "C", 1.0, at(1))]).write.orc(path("raw"))
    assert run("load --source ~/raw --source-format orc --serving ~/serving") == 0
    assert read_stored_table(spark, path("serving")).count() == 1


def test_source_commands_accept_format_and_options(spark, run, path):
    raw_df = make_valid_records(spark).withColumn(
        "amount", F.col("amount").cast("float")
    )
    raw_df.write.orc(path("raw/v1"))
    source_args = """--source ~/raw --source-format orc
        --source-options '{"recursiveFileLookup": "true"}'"""
    assert run(f"run-from {source_args} --serving ~/serving --minimum-rows 121") == 1
    assert not Path(path("serving")).exists()
    for command in [
        "check-input",
        "run-from --serving ~/serving",
        "dry-run --serving ~/serving",
        "backfill --serving ~/serving --first 2025-01-01 --last 2025-01-01",
        "verify --serving ~/serving",
        "clean --valid ~/valid",
    ]:
        assert run(f"{command} {source_args}") == 0, command
    assert run("check-input --source ~/raw --source-format orc") == 1
    assert run(f"check-input {source_args} --source-version 0") == 1


def test_reads_stored_table_at_requested_version(spark, run, path, capsys):
    ingest_records(make_valid_records(spark), path("table"))
    assert run("check-input --source ~/table --source-version 0") == 0
    assert "100 live rows" in capsys.readouterr().out
    assert run("check-input --source ~/table --source-version 2") == 1


def test_daily_run_syncs_external_store_and_verify_detects_staleness(spark, run, path):
    store_args = """--serving ~/serving --store-format orc --store-options '{"path": "~/store"}'"""
    make_valid_records(spark).write.parquet(path("records"))
    make_df(spark, [("t", "late", 1.0, at(1))]).write.parquet(path("more"))
    assert (
        run(f"daily-run --records ~/records --table ~/table --run-id 1 {store_args}")
        == 0
    )
    assert run(f"verify {store_args}") == 0
    assert run("load --source ~/more --serving ~/serving") == 0
    assert [
        run(f"{command} {store_args}") for command in ("verify", "sync", "verify")
    ] == [1, 0, 0]


def test_replica_stays_in_sync_with_ingested_table(spark, run, path):
    table, _ = ingest_records(
        make_valid_records(spark, also=[("t1", "C", 7.0, at(9))]), path("table")
    )
    late_df = make_df(
        spark,
        [(transaction_id, "C", 3.0, at(5)) for transaction_id in ("t1", "t2", "new")],
    )
    for write in (table.append, table.overwrite, None):
        assert (
            run("stream-replica --folder ~/table --checkpoint ~/at --table ~/replica")
            == 0
        )
        replica_df = read_stored_table(spark, path("replica")).drop(
            "first_version", "last_version"
        )
        assert collect_rows(replica_df) == collect_rows(
            get_latest_transactions(table.read())
        )
        if write:
            write(late_df)


def test_query_command_prints_result(run, capsys):
    assert run("query --name stage_metrics --data-dir %") == 0
    assert "rows_removed" in capsys.readouterr().out


def test_queries_and_sql_read_daily_run_tables(spark, run, path):
    make_valid_records(spark).write.parquet(path("good"))
    make_valid_records(spark, also=[("spoiler", "C", 1.0, "soon")]).write.parquet(
        path("bad")
    )
    common_args = "--table ~/customer_transactions --serving ~/serving_totals --retry-delay-seconds 0"
    assert run(f"daily-run --records ~/good --run-id good {common_args}") == 0
    assert run(f"daily-run --records ~/bad --run-id bad {common_args}") == 1

    def run_and_collect(command, *columns):
        output_path = path(f"output-{columns[0]}")
        assert run(f"{command} --output {output_path}") == 0
        return collect_rows(spark.read.parquet(output_path), *columns)

    causes_command = "query --data-dir ~ --name gate_failure_causes"
    assert run_and_collect(
        causes_command, "transaction_id", "commit_version"
    ) == to_multiset(("spoiler", 3))
    assert run_and_collect(
        "query --data-dir ~ --name serving_gap_check", "stored_rows"
    ) == to_multiset((5,), (5,))
    assert run_and_collect("history --table ~/serving_totals", "writer") == to_multiset(
        ("load good",)
    )
    count_command = """sql --tables '{"t": "~/serving_totals"}' --statement 'SELECT count(*) n FROM t'"""
    assert run_and_collect(count_command, "n") == to_multiset((10,))


def test_lists_every_query_with_description(run, capsys):
    assert run("queries") == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == get_all_queries().keys()


def test_reports_missing_landing_folder(run, caplog):
    assert run("stream-latest --folder ~/nowhere --checkpoint ~/at --table ~/out") == 1
    assert "there is no landing folder" in caplog.text


def test_failures_exit_non_zero(spark, run, path):
    make_valid_records(spark, 99).write.parquet(path("few"))
    for command in [
        "daily-run --records ~/few --table ~/t --serving ~/s --run-id 1 --retry-delay-seconds 0",
        "check-input --source ~/t",
        "read --table ~/t --as-of 2000-01-01",
        "restore --table ~/t",
        "verify --serving ~/nothing",
        "query --name nothing --data-dir %",
    ]:
        assert run(command) == 1, command


def test_process_exits_non_zero_when_quality_gate_fails(spark, path):
    make_df(spark, [("t", None, 1.0, at(1))]).write.parquet(path("raw"))
    result = subprocess.run(
        [
            sys.executable,
            "-m",
            "daytally",
            "load",
            "--source",
            path("raw"),
            "--serving",
            path("s"),
        ],
        env={**os.environ, "PYTHONPATH": str(Path(daytally.__file__).parents[1])},
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert result.returncode == 1
    assert (
        "1 rows extracted" in result.stderr
        and "null_customer_id in 1 totals" in result.stderr
    )
