"""Size-checked broadcast joins that fall back to a shuffle for large inputs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_LOCAL_ROWS = 50_000
MAX_LOCAL_BYTES = 8 * 2**20

# Limits for broadcasting changed keys (8 bytes each): row count and fraction of the target table.
MAX_BROADCAST_CHANGES = 2_000_000
MAX_BROADCAST_FRACTION = 0.25

_DATE_COLUMN = "transaction_date"


def materialize_if_small(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a local relation, or return it unchanged if it is too large."""
    # Arrow cannot represent a null struct with non-nullable fields.
    schema = rows.schema.toNullable()
    nullable_df = rows.select(
        [F.col(field.name).cast(field.dataType) for field in schema]
    )
    arrow_table = nullable_df.limit(MAX_LOCAL_ROWS + 1).toArrow()
    if arrow_table.num_rows > MAX_LOCAL_ROWS or arrow_table.nbytes > MAX_LOCAL_BYTES:
        return rows
    return rows.sparkSession.createDataFrame(arrow_table, schema)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``rows`` if it fits within the local size limits.

    The optimizer cannot estimate the size of an aggregate, and adaptive query execution only
    learns it after the other side of the join has started shuffling.
    """
    local_df = materialize_if_small(rows)
    return rows if local_df is rows else F.broadcast(local_df)


@dataclass(frozen=True)
class ChangedKeyFilter:
    """Filter a large table to the rows a smaller change set may affect, without a shuffle.

    ``listed`` holds the 64-bit ``fingerprint`` hashes of the changed keys and is broadcast, so
    false positives are possible. If there are too many changes to broadcast, every row matches.
    """

    fingerprint: Column | None = None
    listed: DataFrame | None = None

    @classmethod
    def of(
        cls, changes: DataFrame, keys: Sequence[str], changed_rows: int, table_rows: int
    ) -> ChangedKeyFilter:
        """Build a filter from the keys of ``changes``, which has at most ``changed_rows`` rows.

        A large load changes most totals on a few dates and a few totals on many earlier ones. Hot
        dates are then matched in full rather than by key, so older data still avoids a shuffle.
        """
        key_hash = F.xxhash64(*keys)
        if changed_rows > MAX_BROADCAST_FRACTION * table_rows:
            return cls()
        if changed_rows <= MAX_BROADCAST_CHANGES:
            return cls(key_hash, changes.select(key_hash.alias("listed")))
        if _DATE_COLUMN not in keys:
            return cls()
        key_hash = F.when(_is_hot_date(changes), F.lit(0)).otherwise(key_hash)
        return cls(key_hash, changes.select(key_hash.alias("listed")).distinct())

    def touched(self, rows: DataFrame) -> DataFrame:
        """Return all rows with a changed key, possibly including false positives."""
        return rows if self.listed is None else self._joined(rows, "left_semi")

    def untouched(self, rows: DataFrame) -> DataFrame:
        """Return the rows excluded by :meth:`touched`."""
        return rows.limit(0) if self.listed is None else self._joined(rows, "left_anti")

    def _joined(self, rows: DataFrame, how: str) -> DataFrame:
        return rows.join(
            F.broadcast(self.listed), self.fingerprint == F.col("listed"), how
        )


def _is_hot_date(changes: DataFrame) -> Column:
    """Match the fewest dates that must be excluded for the changes to fit the broadcast limit."""
    date_hash = F.xxhash64(_DATE_COLUMN)
    count_window = Window.orderBy("count", "date")
    hot_dates = (
        changes.groupBy(date_hash.alias("date"))
        .count()
        .withColumn("changes_so_far", F.sum("count").over(count_window))
        .where(F.col("changes_so_far") > MAX_BROADCAST_CHANGES)
    )
    return date_hash.isin([row.date for row in hot_dates.collect()])
