"""Jobs and reports exposed as functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` is a directory of input tables (see :mod:`daytally.sources.inputs`) and is never
modified. Jobs that write use copies in a scratch directory and return the data they read back, so
these functions can be used to dry-run a job on real data.

Each function whose result can be specified exactly is paired with a reference query in DuckDB SQL.
The SQL favors readability over speed, and the tests compare the function's output against it.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from daytally.errors import DaytallyError

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    "runs",
    "transactions",
    "serving",
    "versions",
    "audits",
    "reports",
    "streams",
    "learning",
)


def get_all_queries() -> dict[str, Query]:
    """Return the public functions of this package's query modules, keyed by name."""
    return {
        name: function
        for module in (import_module(f"{__name__}.{name}") for name in _QUERY_MODULES)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def find_query(name: str) -> Query:
    """Return the query with the given name, or raise an error listing the available names."""
    queries = get_all_queries()
    if name not in queries:
        raise DaytallyError(
            f"there is no query {name}; choose from {', '.join(sorted(queries))}"
        )
    return queries[name]
