"""Joins and row expansion that stay balanced under key skew.

Sampling only determines how work is distributed. Every row is processed and results are exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from operator import eq

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A table is divided into equal-sized logical splits; a key that exceeds one split is a hot key.
SPLITS_PER_PARTITION = 4
MAX_SPLITS = 16_384
SAMPLE_ROWS_PER_SPLIT = 32

# Below this size, processing the table in one task is faster than detecting its hot keys.
MIN_ROWS_TO_SPREAD = 10_000

_REPEATS_PER_CHUNK = 10_000


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def get_split_count(rows: DataFrame) -> int:
    """Return the number of splits: a few per shuffle partition, capped at ``MAX_SPLITS``."""
    return min(get_shuffle_partitions(rows) * SPLITS_PER_PARTITION, MAX_SPLITS)


def sample_for_splits(rows: DataFrame, row_count: int, num_splits: int) -> DataFrame:
    """Return a random sample with about ``SAMPLE_ROWS_PER_SPLIT`` rows per split."""
    sample_size = num_splits * SAMPLE_ROWS_PER_SPLIT
    return rows.sample(fraction=sample_size / max(row_count, sample_size), seed=0)


@dataclass(frozen=True)
class HotKeys:
    """The values of the ``keys`` columns that need more than one task, with their salt counts.

    At most ``MAX_SPLITS`` values are stored, as 64-bit hashes, which bounds the broadcast size.
    Hash collisions are harmless: the colliding non-hot key is simply salted too.
    """

    keys: Sequence[str]
    salts: DataFrame | None = None

    @classmethod
    def find(cls, rows: DataFrame, *keys: str, row_count: int | None = None) -> HotKeys:
        """Detect hot keys in ``rows``: the table to be joined or a cheaper proxy for it."""
        if row_count is None:
            row_count = rows.count()
        if row_count < MIN_ROWS_TO_SPREAD:
            return cls(keys)
        num_splits = get_split_count(rows)
        hot_keys = (
            sample_for_splits(rows.select(*keys), row_count, num_splits)
            .groupBy(F.xxhash64(*keys).alias("fingerprint"))
            .agg(F.ceil(F.count("*") / SAMPLE_ROWS_PER_SPLIT).alias("salts"))
            .where(F.col("salts") > 1)
            .orderBy(F.desc("salts"))
            .limit(num_splits)
            .toArrow()
        )
        return cls(
            keys,
            rows.sparkSession.createDataFrame(hot_keys) if hot_keys.num_rows else None,
        )

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split into rows with non-hot keys, which are safe to window, and rows with hot keys."""
        if self.salts is None:
            return rows, rows.limit(0)
        return self._joined_to_salts(rows, "left_anti"), self._joined_to_salts(
            rows, "left_semi"
        )

    def salted(self, rows: DataFrame, spread_by: str) -> DataFrame:
        """Add a ``salt`` column by hashing ``spread_by`` for hot keys; null for other keys."""
        if self.salts is None:
            return rows.withColumn("salt", F.lit(None).cast("long"))
        return self._with_salt(rows, F.pmod(F.xxhash64(spread_by), "salts"))

    def join(
        self,
        left: DataFrame,
        right: DataFrame,
        spread_by: str,
        how: str = "inner",
        also_on: Sequence[str] = (),
        condition: Column | None = None,
        nulls_match: bool = False,
    ) -> DataFrame:
        """Perform a salted inner or left join on the keys, ``also_on`` and any ``condition``.

        For hot keys, left rows are salted by their ``spread_by`` column and right rows are
        replicated for each salt. Other keys are joined as usual.
        """
        join_keys = [*self.keys, *also_on]
        if self.salts is not None:
            num_salts = F.coalesce("salts", F.lit(1))
            left = self._with_salt(left, F.pmod(F.xxhash64(spread_by), num_salts))
            right = self._with_salt(
                right, F.explode(F.sequence(F.lit(0), num_salts - 1))
            )
            join_keys.append("salt")
        right_aliases = {name: f"right_{name}" for name in join_keys}
        compare = F.equal_null if nulls_match else eq
        predicates = [
            compare(F.col(name), F.col(alias)) for name, alias in right_aliases.items()
        ]
        if condition is not None:
            predicates.append(condition)
        joined_df = left.join(right.withColumnsRenamed(right_aliases), predicates, how)
        return joined_df.drop("salt", *right_aliases.values())

    def _with_salt(self, rows: DataFrame, salt: Column) -> DataFrame:
        return self._joined_to_salts(rows, "left").select(
            *rows.columns, salt.alias("salt")
        )

    def _joined_to_salts(self, rows: DataFrame, how: str) -> DataFrame:
        is_hot_key = F.xxhash64(*self.keys) == F.col("fingerprint")
        return rows.join(F.broadcast(self.salts), is_hot_key, how)


def repeat_rows(rows: DataFrame, times: str) -> DataFrame:
    """Replicate each row by the count in its ``times`` column, then drop that column.

    Large counts are split into chunks and repartitioned across tasks before being exploded.
    """
    value_cols = [name for name in rows.columns if name != times]
    count = F.col(times)
    # Chunks are tiny until exploded. An explicit partition count keeps AQE from coalescing them.
    chunks_df = (
        rows.where(count > _REPEATS_PER_CHUNK)
        .withColumn(
            "left", F.explode(F.sequence(count, F.lit(1), F.lit(-_REPEATS_PER_CHUNK)))
        )
        .repartition(get_shuffle_partitions(rows), "left", *value_cols)
        .select(*value_cols, F.least("left", F.lit(_REPEATS_PER_CHUNK)).alias(times))
    )
    return (
        rows.where(count.between(1, _REPEATS_PER_CHUNK))
        .unionByName(chunks_df)
        .select(*value_cols, F.explode(F.sequence(F.lit(1), count)))
        .select(value_cols)
    )
