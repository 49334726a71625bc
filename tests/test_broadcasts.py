"""Test that broadcast size limits are enforced and that the fallback path returns the same rows."""

import pytest

from daytally.operators import broadcasts
from daytally.operators.broadcasts import (
    ChangedKeyFilter,
    broadcast_if_small,
    materialize_if_small,
)
from daytally.schemas import TOTAL_KEY, TOTAL_KEY_COLUMNS
from tests.tables import to_multiset, make_df, january, collect_rows


def test_materializes_only_small_results(spark, monkeypatch):
    monkeypatch.setattr(broadcasts, "MAX_LOCAL_ROWS", 5)
    small_df = spark.range(5)
    large_df = spark.range(6)
    assert materialize_if_small(large_df) is large_df
    assert materialize_if_small(small_df) is not small_df
    assert collect_rows(materialize_if_small(small_df)) == collect_rows(small_df)


def test_wide_rows_over_byte_limit_are_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(broadcasts, "MAX_LOCAL_BYTES", 1000)
    wide_df = spark.range(2).selectExpr("repeat('x', 600) AS text")
    assert broadcast_if_small(wide_df) is wide_df


def test_materialization_preserves_null_structs(spark):
    df = spark.range(2).selectExpr("CASE WHEN id = 1 THEN struct(id) END AS maybe")
    assert materialize_if_small(df).collect() == df.collect()


@pytest.mark.parametrize(
    ("changed_rows", "most_changes", "touched"),
    [(10, 10, 10), (10, 9, 100), (26, 1000, 100)],
)
def test_key_filter_matches_all_rows_when_changes_exceed_threshold(
    spark, monkeypatch, changed_rows, most_changes, touched
):
    monkeypatch.setattr(broadcasts, "MAX_BROADCAST_CHANGES", most_changes)
    target_df = spark.range(100)
    key_filter = ChangedKeyFilter.of(
        spark.range(changed_rows), ["id"], changed_rows, table_rows=100
    )
    assert collect_rows(key_filter.touched(target_df)) == collect_rows(
        spark.range(touched)
    )
    assert collect_rows(key_filter.untouched(target_df)) == collect_rows(
        spark.range(touched, 100)
    )


def test_large_load_matches_hot_dates_in_full_and_other_dates_by_key(
    spark, monkeypatch
):
    monkeypatch.setattr(broadcasts, "MAX_BROADCAST_CHANGES", 3)
    dates = [None, *map(january, range(1, 30))]
    stored_keys = [(f"C{n}", date) for n in range(10) for date in dates]
    late_keys = [("C1", january(2)), ("C2", january(2)), ("C3", january(5))]
    hot_dates = [None, january(28), january(29)]
    changed_keys = late_keys + [(f"C{n}", date) for n in range(6) for date in hot_dates]
    target_df, changes_df = (
        make_df(spark, rows, TOTAL_KEY_COLUMNS) for rows in (stored_keys, changed_keys)
    )
    key_filter = ChangedKeyFilter.of(
        changes_df, TOTAL_KEY, len(changed_keys), len(stored_keys)
    )
    affected_keys = to_multiset(
        *late_keys, *[key for key in stored_keys if key[1] in hot_dates]
    )
    assert key_filter.listed.count() == 4
    assert collect_rows(key_filter.touched(target_df)) == affected_keys
    assert (
        collect_rows(key_filter.untouched(target_df))
        == to_multiset(*stored_keys) - affected_keys
    )
