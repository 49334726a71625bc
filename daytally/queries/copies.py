"""Scratch copies of the input tables, for jobs that modify them."""

from pyspark.sql import SparkSession

from daytally.schemas import TRANSACTIONS
from daytally.sources.inputs import read_history, read_table
from daytally.sources.scratch import create_scratch_path
from daytally.sources.serving import ServingTable, initialize_serving_table
from daytally.sources.versioned import VersionedTable


def copy_serving_table(spark: SparkSession, data_dir: str) -> ServingTable:
    """Create a serving table in a scratch directory from the totals in ``data_dir``."""
    totals = read_table(spark, data_dir, "serving_totals")
    return initialize_serving_table(totals, create_scratch_path(spark, "serving"))


def copy_versioned_table(spark: SparkSession, data_dir: str) -> VersionedTable:
    """Copy the transaction table and its full commit history to a scratch directory."""
    table = VersionedTable.create(
        spark, create_scratch_path(spark, "transactions"), TRANSACTIONS
    )
    table.copy_history(read_history(spark, data_dir))
    return table
