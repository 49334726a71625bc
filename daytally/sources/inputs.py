"""Read input tables with their declared schemas."""

from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from daytally import schemas
from daytally.errors import TableNotFoundError, UnknownVersionError
from daytally.operators.history import TableHistory
from daytally.operators.lookups import get_customer_totals, newest_first
from daytally.schemas import TRANSACTIONS
from daytally.sources.connectors import Connector
from daytally.sources.files import StoragePath
from daytally.sources.keyed import KeyedTable, is_keyed_table
from daytally.sources.serving import ServingTable
from daytally.sources.versioned import VersionedTable

# Schemas of the tables that the named queries expect in a data directory.
DATA_FOLDER_TABLES = {
    "customer_transactions": schemas.TRANSACTIONS,
    "incoming_records": schemas.INCOMING_RECORDS,
    "landed_lines": schemas.LANDED_LINES,
    "table_commits": schemas.TABLE_COMMITS,
    "commit_rows": schemas.COMMIT_ROWS,
    "serving_totals": schemas.SERVING_TOTALS,
    "load_batches": schemas.LOAD_BATCHES,
    "lookup_requests": schemas.LOOKUP_REQUESTS,
}


def _require_existing_path(spark: SparkSession, path: str) -> str:
    if not StoragePath(spark, path).exists():
        raise TableNotFoundError(f"there is no table at {path}")
    return path


def open_stored_table(spark: SparkSession, path: str) -> KeyedTable | VersionedTable:
    """Open a daytally table as a keyed or versioned table, according to its metadata."""
    table = VersionedTable.open(spark, path)
    return KeyedTable(table) if is_keyed_table(table) else table


def read_stored_table(
    spark: SparkSession, path: str, version: int | None = None
) -> DataFrame:
    """Read a daytally table at the given version (default: latest)."""
    return open_stored_table(spark, path).read(version)


def read_declared(
    spark: SparkSession, path: str, schema: StructType, version: int | None = None
) -> DataFrame:
    """Read the ``schema`` columns from plain Parquet or a stored table version (default: latest).

    Raises on a missing column or type mismatch, which Spark would otherwise read as all nulls.
    """
    if version is not None or VersionedTable.exists(spark, path):
        df = read_stored_table(spark, path, version)
    else:
        df = spark.read.parquet(_require_existing_path(spark, path))
    schemas.require_columns(df.schema, schema, path)
    return df.select(schema.names)


@dataclass(frozen=True)
class Source:
    """Configuration for reading raw transactions in place.

    ``source`` is a Parquet directory or a daytally table, optionally pinned to ``source_version``.
    If ``source_format`` is set, it is an external table whose version is selected through the
    format-specific ``source_options``.
    """

    source: str | None = None
    source_format: str | None = None
    source_options: dict[str, str] | None = field(default=None, repr=False)
    source_version: int | None = None

    def is_named(self) -> bool:
        return bool(self.source or self.source_format)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the transactions. Reuse the result across steps so they all see the same files."""
        if not self.is_named():
            raise TableNotFoundError("name a source")
        if self.source_format or self.source_options:
            if self.source_version is not None:
                raise UnknownVersionError(
                    "choose the version of another format by its options"
                )
            options = ({"path": self.source} if self.source else {}) | (
                self.source_options or {}
            )
            return Connector(self.source_format or "parquet", options).read(
                spark, TRANSACTIONS
            )
        return read_declared(spark, self.source, TRANSACTIONS, self.source_version)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the stored table ``<name>`` from ``data_dir``, falling back to ``<name>.parquet``."""
    path = f"{data_dir}/{name}"
    schema = DATA_FOLDER_TABLES[name]
    if VersionedTable.exists(spark, path):
        return read_declared(spark, path, schema)
    return spark.read.schema(schema).parquet(
        _require_existing_path(spark, f"{path}.parquet")
    )


def read_customer_totals(
    spark: SparkSession, path: str, customer_id: str, since: date | None = None
) -> DataFrame:
    """Read one customer's totals, newest first, from a serving table or plain Parquet files."""
    if VersionedTable.exists(spark, path):
        return newest_first(
            ServingTable.open(spark, path).totals_of(customer_id, since)
        )
    return get_customer_totals(
        read_declared(spark, path, schemas.SERVING_TOTALS), customer_id, since
    )


def resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path that :func:`read_table` reads the table from."""
    path = f"{data_dir}/{name}"
    return path if VersionedTable.exists(spark, path) else f"{path}.parquet"


def read_history(spark: SparkSession, data_dir: str) -> TableHistory:
    """Read the version history of the transactions in ``data_dir``.

    Uses the stored ``customer_transactions`` table if it exists, and otherwise falls back to the
    ``table_commits`` and ``commit_rows`` tables.
    """
    table_path = f"{data_dir}/customer_transactions"
    if VersionedTable.exists(spark, table_path):
        return VersionedTable.open(spark, table_path).history()
    return TableHistory(
        read_table(spark, data_dir, "table_commits"),
        read_table(spark, data_dir, "commit_rows"),
    )
