"""Command-line interface that exposes each function in :mod:`daytally.commands` as a subcommand."""

import argparse
import inspect
import json
import logging
import time
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timezone
from types import UnionType
from typing import Any, get_args

from pyspark.sql import DataFrame, SparkSession

from daytally.commands import COMMANDS
from daytally.errors import DaytallyError
from daytally.session import get_spark_session
from daytally.sources.inputs import Source
from daytally.streaming.feed import Feed

log = logging.getLogger(__name__)

# Help text is shared because an option has the same meaning in every command.
OPTION_HELP = {
    "as_of": "ISO 8601 time, UTC unless it names a zone",
    "checkpoint": "folder in which the stream keeps its progress and state",
    "commit_log": "table that lists each commit before its rows land",
    "customer": "customer id, exactly as stored",
    "customers": "number of different customers",
    "data_dir": "folder with each table as <name>.parquet or as a stored table <name>",
    "days": "length of the period in days",
    "deadline": "ISO 8601 time after which the run stops at its next safe point",
    "extra_records": "size of the batch that is appended",
    "fill_from": "totals to add where the table lacks their key",
    "first": "first date, as yyyy-mm-dd",
    "folder": "folder of the files",
    "interval_seconds": "keep running and look for new files this often",
    "last": "last date, as yyyy-mm-dd",
    "latest": "table of the latest row of every transaction",
    "ledger": "table in which the job remembers which row stands for each transaction",
    "lines": "landed lines of JSON",
    "main_records": "size of the batch that overwrites",
    "max_bytes_per_batch": "read about this much at a time",
    "minimum_rows": "fewest live rows that the input gate accepts",
    "name": "name of the query or mirror",
    "new_version": "version to compare to",
    "of_totals": "compare daily totals instead of transactions",
    "old_version": "version to compare from",
    "outcomes": "table in which each run's verdict is recorded",
    "quarantine": "table for the rows that are set aside",
    "records": "incoming records",
    "refused": "table for the records that cannot be placed within the period",
    "rejected": "table of the raw rows that cleaning removes",
    "repair_times": "also read times in other unambiguous forms",
    "retained_versions": "how many of the newest versions stay readable",
    "retry_delay_seconds": "pause before a failed step is tried again",
    "run_id": "names the run, so that starting it again repeats no commit",
    "seed": "the same seed gives the same records",
    "serving": "the serving table",
    "since": "first date, as yyyy-mm-dd",
    "source": "the rows to read",
    "source_format": "Spark data source to read through, if the source is not Parquet",
    "source_options": "its reader options, such as a version, as a JSON object",
    "source_version": "version of a table that daytally stores, by default its newest",
    "state_partitions": "partitions of the stream's state, fixed at its first start",
    "statement": "the SQL text",
    "store_format": "Spark data source of the outside store",
    "store_options": "its options for writing and reading, as a JSON object",
    "table": "the stored table",
    "tables": "a JSON object from the names in the statement to stored tables",
    "take_over": "claim the serving table from a run that is known to be dead",
    "target": "table of the totals",
    "until": "end of the period as an ISO 8601 time, by default now",
    "valid": "table of the valid transactions",
    "version": "a version that the history command lists",
}


def _parse_timestamp(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no time zone."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


_CONVERTERS = {
    date: date.fromisoformat,
    datetime: _parse_timestamp,
    dict[str, str]: json.loads,
}
_OPTION_GROUPS = (Feed, Source)


def _get_options(function: Callable) -> list[inspect.Parameter]:
    """Return a function's parameters except the SparkSession, with option groups flattened."""
    return [
        option
        for parameter in inspect.signature(function, eval_str=True).parameters.values()
        if parameter.annotation is not SparkSession
        for option in (
            _get_options(parameter.annotation)
            if parameter.annotation in _OPTION_GROUPS
            else [parameter]
        )
    ]


def _call_with_options(function: Callable, values: Mapping[str, Any]) -> Any:
    """Call a function with arguments from ``values``, building option groups recursively."""
    args = [
        (
            _call_with_options(parameter.annotation, values)
            if parameter.annotation in _OPTION_GROUPS
            else values[name]
        )
        for name, parameter in inspect.signature(
            function, eval_str=True
        ).parameters.items()
    ]
    return function(*args)


def _add_option(parser: argparse.ArgumentParser, option: inspect.Parameter) -> None:
    flag = f"--{option.name.replace('_', '-')}"
    is_optional = isinstance(option.annotation, UnionType)
    option_type = get_args(option.annotation)[0] if is_optional else option.annotation
    converter = _CONVERTERS.get(option_type, option_type)
    help_text = OPTION_HELP[option.name]
    if option_type is bool:
        parser.add_argument(flag, action="store_true", help=help_text)
    elif option.default is option.empty:
        parser.add_argument(flag, type=converter, required=True, help=help_text)
    else:
        hint = "" if option.default is None else " (default: %(default)s)"
        parser.add_argument(
            flag, type=converter, default=option.default, help=help_text + hint
        )


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subparser per command."""
    parser = argparse.ArgumentParser(
        "daytally", description="Daily totals from raw transactions."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, function in COMMANDS.items():
        doc = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        for option in _get_options(function):
            _add_option(subparser, option)
        if inspect.signature(function).return_annotation is DataFrame:
            subparser.add_argument(
                "--output", help="write the result to this new Parquet folder"
            )
            subparser.add_argument(
                "--show", type=int, default=20, help="or print this many rows"
            )
    return parser


def execute(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a parsed command and return the exit code: 0 on success, 1 on any failure."""
    function = COMMANDS[args.command]
    start_time = time.monotonic()
    try:
        result = _call_with_options(function, {**vars(args), "spark": spark})
        if result is not None and args.output:
            result.write.parquet(args.output)
        elif result is not None:
            result.show(args.show, truncate=False)
    except DaytallyError as error:
        log.error("%s: %s", args.command, error)
        return 1
    except Exception:
        log.exception("%s failed", args.command)
        return 1
    log.info("%s finished in %.1f s", args.command, time.monotonic() - start_time)
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the arguments, run the command in its own Spark session and return the exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("daytally").setLevel(logging.INFO)
    with get_spark_session(f"daytally {args.command}") as spark:
        return execute(spark, args)
