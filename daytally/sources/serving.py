"""The serving table: one total per customer and day, partitioned by month, clustered by customer.

Daily loads, backfills, pending batches, replays and streams can all write to the same table.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from daytally.operators.gates import build_verification_report
from daytally.operators.loads import (
    get_latest_per_key,
    exclude_loaded_totals,
    diff_serving_totals,
)
from daytally.schemas import SERVING_TOTALS, TOTAL_KEY, columns
from daytally.sources.keyed import KeyedTable
from daytally.sources.versioned import (
    Commit,
    IdempotencyKey,
    count_rows_written,
    expand_retained_commits,
)

# Optional lineage columns that a load can store with a total; they are read only on request. The
# first two hold the transaction count and the source version of the transaction table. The last is
# the highest batch number ever loaded for the key.
_SOURCE_LINEAGE = columns(transactions=LongType(), loaded_version=LongType())
LINEAGE = columns(_SOURCE_LINEAGE, last_batch_no=LongType())


class ServingTable(KeyedTable):
    """A keyed table of daily totals, with methods for loading it."""

    def totals(self, *lineage_cols: str) -> DataFrame:
        """Return the serving columns for every key, plus any requested ``LINEAGE`` columns."""
        return self.read().select(*SERVING_TOTALS.names, *lineage_cols)

    def totals_of(self, customer_id: str, since: date | None = None) -> DataFrame:
        """Return one customer's totals, optionally only those on or after ``since``."""
        customer_df = self.read_where(F.col("customer_id") == customer_id, first=since)
        return customer_df.select(SERVING_TOTALS.names)

    def verification(self, expected_df: DataFrame) -> DataFrame:
        """Verify submitted totals with :func:`~daytally.operators.gates.build_verification_report`."""
        return build_verification_report(
            self.read(), expected_df, near_sent=self.read_near(expected_df)
        )

    def load(
        self,
        totals_df: DataFrame,
        mark: IdempotencyKey | None = None,
        before_publish: Callable[[], None] | None = None,
    ) -> Commit:
        """Upsert each key's total, downcast to 32 bits, leaving ``updated_at`` unchanged."""
        null_lineage = {
            name: F.lit(None)
            for name in _SOURCE_LINEAGE.names
            if name not in totals_df.columns
        }
        return self.upsert(totals_df.withColumns(null_lineage), mark, before_publish)

    def load_batches(
        self, batches_df: DataFrame, mark: IdempotencyKey | None = None
    ) -> Commit:
        """Upsert each key's total from its highest ``batch_no``, if above its ``last_batch_no``.

        A late or redelivered batch therefore never overwrites a newer total.
        """
        updates_df = get_latest_per_key(batches_df)
        commits = expand_retained_commits(self.versions.live_commits())
        if batch_commits := [
            commit for commit in commits if "last_batch_no" in commit.columns
        ]:
            # When batches arrive in order, Parquet statistics let the scan skip every stored row.
            min_batch_no = batches_df.agg(F.min("batch_no")).first()[0]
            conflicts_df = self.versions.read_commits(batch_commits).where(
                F.col("last_batch_no") >= min_batch_no
            )
            updates_df = exclude_loaded_totals(updates_df, self.read_near(conflicts_df))
        return self.load(updates_df, mark)

    def changes(
        self, old_version: int | None, new_version: int | None = None
    ) -> DataFrame:
        """Return the totals that were 'inserted', 'updated' or 'deleted' between two versions.

        If ``old_version`` is None, every row is an insert. ``new_version`` defaults to the latest.
        Only upserted keys are compared, unless the table was overwritten between the versions.
        """
        if old_version is None:
            snapshot_df = self.read(new_version)
            return diff_serving_totals(snapshot_df.limit(0), snapshot_df)
        appends = self.versions.appends_since(old_version, new_version)
        if appends is None:
            return diff_serving_totals(self.read(old_version), self.read(new_version))
        key_filter = self.keys_of(
            self.versions.read_commits(appends), count_rows_written(appends)
        )
        old_df = self.read_touched(key_filter, old_version)
        new_df = self.read_touched(key_filter, new_version)
        return diff_serving_totals(old_df, new_df)


def get_or_create_serving_table(spark: SparkSession, path: str) -> ServingTable:
    """Open or create the serving table; raise if it exists with a different schema."""
    schema = columns(SERVING_TOTALS, LINEAGE)
    return ServingTable.create(spark, path, schema, TOTAL_KEY, by_month=True)


def initialize_serving_table(totals_df: DataFrame, path: str) -> ServingTable:
    """Create the serving table if it does not exist and seed it with ``totals_df``.

    If the table already has commits, only missing keys are inserted. This makes setup idempotent:
    a rerun neither duplicates rows nor reverts a later load.
    """
    table = get_or_create_serving_table(totals_df.sparkSession, path)
    if table.versions.newest_commit() is None:
        table.replace(totals_df)
    else:
        table.upsert(totals_df.join(table.read(), table.key, "left_anti"))
    return table
