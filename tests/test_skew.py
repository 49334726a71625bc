"""Tests that skew handling distributes hot keys across tasks without changing results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from daytally.operators import skew
from daytally.operators.ordering import OrderedGroups, number_rows
from daytally.operators.skew import HotKeys, repeat_rows
from tests.tables import to_multiset, collect_rows

ROW_COUNT = 12_000
ORDER = ["time", "id"]


@pytest.fixture(autouse=True)
def as_on_a_cluster(settings):
    """Disable automatic broadcasts and partition coalescing, which hide skew in small tables."""
    settings(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def skewed(spark):
    """Build skewed data: a third of the rows share a key and time, and a third have a null key."""
    return spark.range(ROW_COUNT).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 500) END AS key",
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 11 > 0 THEN hash(id) % 100 END AS time",
    )


def max_partition_fraction(df):
    partition_stats_df = df.groupBy(F.spark_partition_id()).agg(
        F.count(F.hash("*")), F.max(F.hash("*"))
    )
    return max(row[1] for row in partition_stats_df.collect()) / df.count()


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(skewed, how):
    right_df = skewed.where("id < 9 OR key LIKE '1%'").select(
        "key", F.col("id").alias("other")
    )
    salted_df = HotKeys.find(skewed, "key").join(
        skewed, right_df, spread_by="id", how=how
    )
    expected_df = skewed.join(right_df, "key", how)
    assert collect_rows(salted_df, *expected_df.columns) == collect_rows(expected_df)
    assert max_partition_fraction(salted_df) < 0.2 < max_partition_fraction(expected_df)


def test_null_safe_salted_join_matches_and_distributes_null_keys(skewed):
    key_counts_df = skewed.groupBy("key").count()
    salted_df = HotKeys.find(skewed, "key").join(
        skewed, key_counts_df, spread_by="id", nulls_match=True
    )
    expected_df = skewed.withColumn(
        "count", F.count("*").over(Window.partitionBy("key"))
    )
    assert collect_rows(salted_df) == collect_rows(expected_df)
    assert max_partition_fraction(salted_df) < 0.2


def test_split_isolates_hot_keys_and_preserves_all_rows(skewed):
    non_hot_df, hot_df = HotKeys.find(skewed, "key").split(skewed)
    assert set(collect_rows(hot_df, "key")) == {("hot",), (None,)}
    assert collect_rows(non_hot_df) + collect_rows(hot_df) == collect_rows(skewed)


def test_hot_key_detection_skips_small_tables(skewed, monkeypatch):
    monkeypatch.setattr(skew, "MIN_ROWS_TO_SPREAD", ROW_COUNT + 1)
    assert HotKeys.find(skewed, "key").salts is None


def test_uniformly_distributed_keys_are_not_hot(spark):
    assert HotKeys.find(spark.range(ROW_COUNT), "id").salts is None


def test_running_sums_match_window_sums(skewed):
    groups = OrderedGroups.plan(skewed, ["key"], [F.col(name) for name in ORDER])
    result_df = groups.with_running_sums(
        skewed, {"so_far": F.col("id")}, {"all": F.col("id")}
    )
    key_window = Window.partitionBy("key")
    expected_df = skewed.select(
        "*", F.sum("id").over(key_window.orderBy(ORDER)), F.sum("id").over(key_window)
    )
    assert collect_rows(result_df) == collect_rows(expected_df)
    assert max_partition_fraction(result_df) < 0.2 < max_partition_fraction(expected_df)


def test_with_previous_matches_lag_using_range_boundaries_from_other_rows(skewed):
    groups = OrderedGroups.plan(skewed, ["key"], [F.col(name) for name in ORDER])
    sparse_df = skewed.where("id % 1000 < 9 AND id NOT BETWEEN 3000 AND 9000")
    expected_df = sparse_df.select(
        "id", F.lag("id").over(Window.partitionBy("key").orderBy(ORDER))
    )
    assert collect_rows(
        groups.with_previous(sparse_df, "before"), "id", "before.id"
    ) == collect_rows(expected_df)


def test_row_numbers_are_globally_ordered_across_partitions(skewed):
    numbered_df = number_rows(skewed, [-F.col("id")], "number")
    assert numbered_df.select("number", "id").collect() == [
        (n + 1, ROW_COUNT - 1 - n) for n in range(ROW_COUNT)
    ]
    assert max_partition_fraction(numbered_df) < 0.2


def test_repeat_rows_distributes_large_counts_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "true"})
    counts_df = spark.sql(
        "VALUES ('none', 0L), ('two', 2L), ('many', 1000001L) AS (name, times)"
    )
    repeated_df = repeat_rows(counts_df, "times")
    assert collect_rows(repeated_df.groupBy("name").count()) == to_multiset(
        ("two", 2), ("many", 1_000_001)
    )
    assert max_partition_fraction(repeated_df) < 0.2
