"""Skew-tolerant running sums, row numbers and lags within groups of any size.

A window sorts each group in one task. Here, oversized groups are range-partitioned into slices.
The window runs on each slice, and one summary row per slice propagates the result across slice
boundaries. Boundaries come from a sample; they affect load balancing, never the result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from daytally.operators.skew import (
    SAMPLE_ROWS_PER_SPLIT,
    SPLITS_PER_PARTITION,
    sample_for_splits,
    get_split_count,
)


def _build_group_sort_key(keys: Sequence[str], order_by: Sequence[Column]) -> Column:
    """Build a struct that sorts rows by the hash of their group keys, then by ``order_by``."""
    key_hash = F.xxhash64(F.lit(0), *keys).alias("fingerprint")
    return F.struct(
        key_hash, *[column.alias(f"by_{i}") for i, column in enumerate(order_by)]
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Window operations partitioned by ``keys`` and sorted by ``order`` ascending, nulls first.

    ``cuts`` holds at most ``MAX_SPLITS`` slice boundaries, which bounds the size of the broadcast
    summaries.
    """

    keys: Sequence[str]
    order: Sequence[Column]
    cuts: pa.StructArray

    @classmethod
    def plan(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[Column],
        num_splits: int = 0,
    ) -> OrderedGroups:
        """Sample slice boundaries from ``df``: the input table or a cheaper proxy for it."""
        num_splits = num_splits or get_split_count(df)
        stride = SAMPLE_ROWS_PER_SPLIT
        sample_df = (
            sample_for_splits(df, df.count(), num_splits)
            .select(_build_group_sort_key(keys, order_by).alias("place"))
            .orderBy("place")
            .limit(num_splits * stride)
        )
        sort_keys = sample_df.toArrow()["place"].combine_chunks()
        key_hashes = sort_keys.field("fingerprint").to_numpy()
        split_starts = range(stride, len(key_hashes), stride)
        boundary_indices = [
            i for i in split_starts if key_hashes[i] == key_hashes[i - stride]
        ]
        return cls(
            keys, order_by, sort_keys.take(pa.array(boundary_indices, pa.int64()))
        )

    def with_running_sums(
        self,
        df: DataFrame,
        running: Mapping[str, Column],
        overall: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add ``running`` sums up to and including each row, and ``overall`` sums of its group."""
        overall = overall or {}
        sliced_df = self._sliced(df)
        slice_window = self._inside_slice()
        start = Window.unboundedPreceding
        running_window = slice_window.rowsBetween(start, Window.currentRow)
        full_window = slice_window.rowsBetween(start, Window.unboundedFollowing)
        partial_df = self._distributed(sliced_df).withColumns(
            {name: F.sum(expr).over(running_window) for name, expr in running.items()}
            | {name: F.sum(expr).over(full_window) for name, expr in overall.items()}
        )
        if not len(self.cuts):
            return partial_df
        preceding_slices = self._across_slices().rowsBetween(start, -1)
        all_slices = self._across_slices().rowsBetween(start, Window.unboundedFollowing)
        carryover_df = self._summaries(
            sliced_df,
            [F.sum(expr).alias(name) for name, expr in {**running, **overall}.items()],
        ).select(
            "group",
            "slice",
            F.struct(
                *[F.sum(name).over(preceding_slices).alias(name) for name in running],
                *[F.sum(name).over(all_slices).alias(name) for name in overall],
            ).alias("carried"),
        )
        return self._corrected(
            partial_df,
            carryover_df,
            {
                name: F.col(name) + F.coalesce(f"carried.{name}", F.lit(0))
                for name in running
            }
            | {name: F.coalesce(f"carried.{name}", name) for name in overall},
        )

    def with_previous(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a struct of the previous row's sort columns; null for the first row of a group."""
        sort_key = F.struct(*self.order)
        sliced_df = self._sliced(df)
        partial_df = self._distributed(sliced_df).withColumn(
            output_col, F.lag(sort_key).over(self._inside_slice())
        )
        if not len(self.cuts):
            return partial_df
        carryover_df = self._summaries(
            sliced_df, [F.max(sort_key).alias("last")]
        ).select(
            "group", "slice", F.lag("last").over(self._across_slices()).alias("carried")
        )
        return self._corrected(
            partial_df, carryover_df, {output_col: F.coalesce(output_col, "carried")}
        )

    def _sliced(self, df: DataFrame) -> DataFrame:
        """Add ``slice``, the number of boundaries at or before each row, using binary search."""
        if not len(self.cuts):
            return df
        boundary_table = pa.table(
            {"cuts": pa.ListArray.from_arrays([0, len(self.cuts)], self.cuts)}
        )
        boundaries = df.sparkSession.createDataFrame(boundary_table).scalar()
        df = df.withColumns(
            {"place": _build_group_sort_key(self.keys, self.order), "slice": F.lit(0)}
        )
        for bit in reversed(range(len(self.cuts).bit_length())):
            candidate = F.col("slice") + 2**bit
            can_advance = F.try_element_at(boundaries, candidate) <= F.col("place")
            df = df.withColumn(
                "slice", F.when(can_advance, candidate).otherwise(F.col("slice"))
            )
        return df.drop("place")

    def _distributed(self, sliced_df: DataFrame) -> DataFrame:
        """For a single group, assign slice n to partition n so the partitions are also ordered."""
        if self.keys or not len(self.cuts):
            return sliced_df
        return sliced_df.repartitionById(len(self.cuts) + 1, "slice")

    def _inside_slice(self) -> WindowSpec:
        partition_cols = [*self.keys, "slice"] if len(self.cuts) else self.keys
        return Window.partitionBy(*partition_cols).orderBy(*self.order)

    @staticmethod
    def _across_slices() -> WindowSpec:
        return Window.partitionBy("group").orderBy("slice")

    def _group(self) -> Column:
        """Wrap the group keys in a struct so that they compare null-safely."""
        return F.struct(F.lit(0).alias("any"), *self.keys)

    def _summaries(
        self, sliced_df: DataFrame, aggregates: Sequence[Column]
    ) -> DataFrame:
        """Aggregate the groups that were split to one row per slice."""
        split_group_hashes = self.cuts.field("fingerprint").unique().to_pylist()
        return (
            sliced_df.where(
                _build_group_sort_key(self.keys, [])["fingerprint"].isin(
                    split_group_hashes
                )
            )
            .groupBy(self._group().alias("group"), "slice")
            .agg(*aggregates)
        )

    def _corrected(
        self,
        partial_df: DataFrame,
        carryover_df: DataFrame,
        corrections: Mapping[str, Column],
    ) -> DataFrame:
        return (
            partial_df.withColumn("group", self._group())
            .join(F.broadcast(carryover_df), ["group", "slice"], "left")
            .withColumns(corrections)
            .drop("group", "slice", "carried")
        )


def number_rows(
    df: DataFrame, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Number all rows from 1 by ascending ``order_by`` with one shuffle and no single-task sort.

    The result is sorted both across and within partitions.
    """
    groups = OrderedGroups.plan(
        df, [], order_by, get_split_count(df) // SPLITS_PER_PARTITION
    )
    return groups.with_running_sums(df, {output_col: F.lit(1)})
