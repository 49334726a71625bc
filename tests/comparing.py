"""Helpers for comparing Spark results with DuckDB reference results on the same tables."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from daytally.sources.inputs import DATA_FOLDER_TABLES


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in DATA_FOLDER_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                # Use a table, not a view: Parquet statistics omit NaN, which breaks filter pushdown.
                connection.read_parquet(str(path)).create(name)
        return connection.sql(statement).to_arrow_table()


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).replace(", tz=UTC", "")) for field in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort rows with double columns last, so floating-point error does not affect the order."""
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in sorted(
            table.columns, key=lambda column: column.type == pa.float64()
        )
    ]
    rows = zip(*[column.to_pylist() for column in columns])
    return sorted(
        rows,
        key=lambda row: [repr(v + 0.0 if isinstance(v, float) else v) for v in row],
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
