"""Helpers for building small test tables. All records, including the corrupted text, are synthetic."""

import json
import os
import random
from collections import Counter
from datetime import date, datetime, timedelta, timezone
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daytally.schemas import INCOMING_RECORDS, SERVING_TOTALS, TRANSACTIONS
from daytally.sources.inputs import DATA_FOLDER_TABLES

NEW_YEAR = datetime(2025, 1, 1, tzinfo=timezone.utc)


def january(day: int) -> date:
    return date(2025, 1, 1) + timedelta(days=day - 1)


def at(day: int, time_of_day: str = "12:00:00") -> str:
    """Return a valid UTC timestamp string for ``day``, where day 1 is 1 January 2025."""
    return f"{january(day)}T{time_of_day}Z"


def make_timestamp(day: int, time_of_day: str = "12:00:00") -> datetime:
    return datetime.fromisoformat(at(day, time_of_day))


def make_arrow_table(rows, schema: StructType) -> pa.Table:
    """Build an Arrow table from tuples in schema order. Omitted trailing columns are null."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema.toNullable()))


def make_df(spark: SparkSession, rows, schema: StructType = TRANSACTIONS) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_serving_df(spark: SparkSession, rows) -> DataFrame:
    return make_df(spark, rows, SERVING_TOTALS)


def make_valid_records(spark: SparkSession, count: int = 120, also=()) -> DataFrame:
    """Build incoming records that yield 10 totals and pass all quality checks, plus the transactions in ``also``."""
    transactions = [
        (f"t{n}", f"C{n % 5}", 1.0, at(1 + n % 2)) for n in range(count)
    ] + list(also)
    rows = [(n, NEW_YEAR, n >= 100, *values) for n, values in enumerate(transactions)]
    return make_df(spark, rows, INCOMING_RECORDS)


def collect_rows(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples, optionally selecting only ``columns``."""
    table = (df.select(*columns) if columns else df).toArrow()
    return Counter(zip(*[column.to_pylist() for column in table.columns]))


def to_multiset(*rows: tuple) -> Counter:
    return Counter(rows)


def write_landing_file(feed, schema, rows):
    """Write a landing file with an mtime one second after the previous one, since Spark reads in mtime order."""
    file_index = len(list(Path(feed.folder).iterdir()))
    temp_file = Path(feed.folder, "_draft")
    pq.write_table(make_arrow_table(rows, schema), temp_file)
    os.utime(temp_file, (NEW_YEAR.timestamp() + file_index,) * 2)
    temp_file.rename(temp_file.with_name(f"{file_index}.parquet"))


def write_data_folder(folder: Path, **tables) -> str:
    """Write each table to ``folder`` as Parquet and return the folder path. Omitted tables are empty."""
    for name, schema in DATA_FOLDER_TABLES.items():
        table = make_arrow_table(tables.get(name, []), schema)
        pq.write_table(table, folder / f"{name}.parquet", row_group_size=150)
    return str(folder)


CUSTOMERS = ["C00001"] * 6 + [
    "c00001",
    " C00001",
    "",
    "C100000",
    "C20000",
    'a,"b"',
    "x\r\ny",
]
CUSTOMERS += ["～", "\U0001f600"] + [f"C{n:05}" for n in range(2, 12)]
MERCHANTS = [
    "SHOP",
    "shop",
    " SHOP ",
    "\tSHOP",
    "",
    "  ",
    "CAFÉ",
    "CAFÉ",
    "x" * 3000,
    None,
]
INVALID_TIMESTAMPS = [
    "",
    "unknown",
    "2025-01-05",
    "2025-01-05 10:00:00",
    "2025-01-05T10:00:00",
    "2025-01-05T10:00:00.250Z",
    "2025-01-05T10:00:00+01:00",
    "2025-01-05t10:00:00z",
    " 2025-01-05T10:00:00Z",
    "2025-01-05T10:00:00Z\n",
    "2025-1-5T10:00:00Z",
    "2025-02-30T10:00:00Z",
    "2025-01-05T24:00:00Z",
    "2025-01-05T23:59:60Z",
    "0000-01-01T00:00:00Z",
    "２025-01-05T10:00:00Z",
    "1736071200",
]
VALID_TIMESTAMPS = [
    "1969-12-31T23:59:59Z",
    "1970-01-01T00:00:00Z",
    "2024-02-29T12:00:00Z",
] + [
    at(day, time_of_day)
    for day in (0, 1, 2, 15, 16)
    for time_of_day in ("00:00:00", "00:01:00", "00:02:01", "23:59:59")
]


def make_edge_case_transactions(
    rng: random.Random, count: int, loadable: bool = False
) -> list[tuple]:
    """Generate rows with ties, duplicates, nulls and extreme values. If ``loadable``, they pass the quality gate."""
    rows = []
    while len(rows) < count:
        row = [
            rng.choice(
                [None, "", "T1", "t1 ", "hot"] + [f"t{rng.randrange(count // 2)}"] * 25
            ),
            rng.choice([*CUSTOMERS, None]),
            rng.choice(
                [9.99, 9.99, 9.99, 0.0, -0.0, -5.25]
                + [rng.randrange(1, 10**5) / 100] * 6
            ),
            rng.choice(VALID_TIMESTAMPS * 5 + INVALID_TIMESTAMPS + [None]),
            rng.choice(MERCHANTS + ["SHOP"] * 8),
        ]
        if rng.random() < 0.05:
            row[2] = rng.choice([None, nan, inf, -inf] + ([] if loadable else [0.004]))
        if loadable and (row[1] is None or row[3] not in VALID_TIMESTAMPS):
            row[2] = 0.0
        rows += [tuple(row)] * rng.choice([1, 1, 1, 1, 2, 3])
    return rows


def make_edge_case_history(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    """Generate a commit log and its rows, including rows from uncommitted versions.

    The log has version gaps, no initial overwrite and out-of-order timestamps.
    """
    base_rows = make_edge_case_transactions(rng, 140, loadable=True)
    writes_by_version = {
        2: ("Append", base_rows),
        3: ("overwrite", make_edge_case_transactions(rng, 40, loadable=True)),
        5: ("Overwrite", base_rows[:120]),
        6: (None, make_edge_case_transactions(rng, 30)),
        7: (
            "Append",
            [("spoiler", None, 5.0, at(1), None), ("nan", "C2", nan, at(1), None)],
        ),
        8: (
            "Append",
            [
                ("spoiler", "C2", 5.0, at(2), None),
                ("nan", "C2", 1.0, at(1, "13:00:00")),
            ],
        ),
        9: ("Overwrite", []),
        11: ("Overwrite", base_rows[10:]),
        12: ("Append", []),
        20: ("Overwrite", base_rows[30:] + make_edge_case_transactions(rng, 60)),
        21: (None, make_edge_case_transactions(rng, 30)),
        22: ("Append", make_edge_case_transactions(rng, 100)),
        25: ("Append", make_edge_case_transactions(rng, 100)),
        26: (None, make_edge_case_transactions(rng, 30)),
    }
    commits = [
        (
            version,
            make_timestamp(30 if version == 5 else 2 * version),
            "WRITE",
            mode,
            "[]",
        )
        for version, (mode, _) in writes_by_version.items()
        if mode
    ]
    return commits, [
        (version, *row)
        for version, (_, rows) in writes_by_version.items()
        for row in rows
    ]


def make_edge_case_records(rng: random.Random, count: int) -> list[tuple]:
    """Generate incoming records that arrive early, late and exactly on time boundaries."""
    complete_rows = [
        row
        for row in make_edge_case_transactions(rng, count, loadable=True)
        if None not in row[:4]
    ]
    arrival_times = [
        "00:00:00.500",
        "01:00:00",
        "01:00:00.000001",
        "01:59:59.999999",
        "02:00:00",
    ]
    return [
        (
            n,
            make_timestamp(rng.choice([1, 2, 3, 16, 17]), rng.choice(arrival_times)),
            rng.random() < 0.2,
            *row,
        )
        for n, row in enumerate(complete_rows)
    ]


def make_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate edge-case rows for every table in a data folder, respecting each table's key constraints."""
    rng = random.Random(seed)
    dates = [january(day) for day in range(-40, 20) if day != -9]
    keys = [(customer, day) for customer in sorted(set(CUSTOMERS)) for day in dates]
    totals = [None, 0.0, -3.5, nan, inf, 9.99, 9.99, 90_000.0] + [
        n / 4 for n in range(1, 40)
    ]
    batches = [
        (batch_no, *key, rng.choice([nan, inf, 1e300, 9.99, 9.990000001, 0.25, 7.0]))
        for batch_no in (-1, 2, 3, 7, 8)
        for key in rng.sample(keys[:200], 60)
    ]
    batches += [
        (3, None, None, -1.0),
        (3, None, january(1), 5.0),
        (8, "C0", january(1), 0.0),
    ] * 2
    lines = [
        json.dumps(dict(zip(TRANSACTIONS.names, row)))
        for row in make_edge_case_transactions(rng, 60)
        if row[2] is None or abs(row[2]) < inf
    ]
    lines += [None, "", "[]", lines[0][:-1], lines[0] + lines[1], f" {lines[2]}\n"]
    commits, commit_rows = make_edge_case_history(rng)
    requested_ids = [*CUSTOMERS, None, "nobody"]
    from_dates = [None, january(1), january(99)]
    return {
        "customer_transactions": make_edge_case_transactions(rng, 900),
        "incoming_records": make_edge_case_records(rng, 400),
        "landed_lines": [(n, make_timestamp(n), line) for n, line in enumerate(lines)],
        "table_commits": commits[::-1],
        "commit_rows": commit_rows,
        "serving_totals": [
            (
                *key,
                rng.choice(totals),
                rng.choice([None, None, make_timestamp(rng.randrange(9))]),
            )
            for key in keys
            if rng.random() < (0.1 if key[1] == january(5) else 0.7)
        ],
        "load_batches": batches + rng.sample(batches, 30),
        "lookup_requests": [
            (n, rng.choice(requested_ids), rng.choice(from_dates)) for n in range(40)
        ],
    }
