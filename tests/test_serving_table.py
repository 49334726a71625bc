"""Tests for the serving table's storage layout, loaders, change feed and downstream sync."""

from itertools import groupby
from math import nan
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from daytally.errors import QualityGateError, SchemaError
from daytally.plans import batches, etl
from daytally.plans.mirror import (
    to_store_schema,
    reconcile_store,
    sync_totals,
    require_in_sync,
    sync_store,
)
from daytally.plans.recovery import roll_back
from daytally.schemas import COMPUTED_TOTALS, LOAD_BATCHES, TOTAL_KEY
from daytally.sources.connectors import Connector
from daytally.sources.keyed import KeyedTable
from daytally.sources.serving import (
    get_or_create_serving_table,
    initialize_serving_table,
)
from tests.tables import (
    NEW_YEAR,
    at,
    to_multiset,
    make_df,
    january,
    collect_rows,
    make_serving_df,
)


@pytest.fixture
def table(spark, path):
    """Create a table with a manually edited total on each of three days and many static rows."""
    edited_rows = [("a", january(day), 1.0, NEW_YEAR) for day in (1, 2, 3)]
    static_rows = [(f"C{n}", january(9), nan if n % 2 else None) for n in range(100)]
    return initialize_serving_table(
        make_serving_df(spark, edited_rows + static_rows), path("table")
    )


def batch(spark, batch_no):
    """Build a single-row batch whose daily total equals its batch number."""
    return make_df(spark, [(batch_no, "a", january(1), batch_no)], LOAD_BATCHES)


def get_first_day_row(table, *lineage_columns):
    totals_df = table.totals(*lineage_columns)
    [row] = collect_rows(
        totals_df.where(totals_df.transaction_date == january(1)).drop(*TOTAL_KEY)
    )
    return row


def backfill_with_one_change_of_each_kind(spark, table):
    raw_rows = [
        ("same", "a", 1.0, at(1)),
        ("more", "a", 5.0, at(2)),
        ("new", "b", 7.0, at(3)),
    ]
    etl.backfill(make_df(spark, raw_rows), table.path, january(1), january(3))


@pytest.mark.parametrize("compacting", [True, False])
def test_keeps_highest_batch_number_regardless_of_write_order(spark, table, compacting):
    rows_written = []
    for batch_no in (2, 7, 3, 7):
        rows_written.append(table.load_batches(batch(spark, batch_no)).rows_written)
        if compacting:
            table.compact()
    assert get_first_day_row(table, "last_batch_no") == (7.0, NEW_YEAR, 7)
    assert rows_written == [1, 1, 0, 0]


def test_interleaved_daily_and_batch_loads_leave_no_stale_lineage(spark, table):
    batches.apply_batches(batch(spark, 5), table.path)
    etl.load_daily_totals(make_df(spark, [("t", "a", 0.5, at(1))]), table.path)
    batches.apply_batches(batch(spark, 5), table.path)
    assert get_first_day_row(table, "transactions", "last_batch_no") == (
        0.5,
        NEW_YEAR,
        1,
        5,
    )
    batches.apply_batches(batch(spark, 6), table.path)
    assert get_first_day_row(table, "transactions", "last_batch_no") == (
        6.0,
        NEW_YEAR,
        None,
        6,
    )


def test_rolled_back_batch_can_be_reloaded(spark, table):
    table.load_batches(batch(spark, 5))
    roll_back(table.versions, 0)
    assert get_first_day_row(table, "last_batch_no") == (1.0, NEW_YEAR, None)
    table.load_batches(batch(spark, 5))
    assert get_first_day_row(table, "last_batch_no") == (5.0, NEW_YEAR, 5)


def test_change_feed_is_unaffected_by_compaction_and_empty_after_rollback(spark, table):
    backfill_with_one_change_of_each_kind(spark, table)
    table.compact()
    for new_version in (1, 2):
        assert collect_rows(table.changes(0, new_version)) == to_multiset(
            ("a", january(2), "updated", 1.0, 5.0),
            ("a", january(3), "deleted", 1.0, None),
            ("b", january(3), "inserted", None, 7.0),
        )
    roll_back(table.versions, 0)
    assert table.changes(0).isEmpty()


def test_sync_sends_each_change_once_and_resends_after_failure(spark, table, path):
    def sync_and_read(target_dir):
        sync_totals(table, Connector("parquet", {"path": path(target_dir)}), "shop")
        return (
            spark.read.parquet(path(target_dir))
            if Path(path(target_dir)).exists()
            else None
        )

    assert sync_and_read("first").count() == 103
    assert sync_and_read("second") is None
    table.load(make_serving_df(spark, [("a", january(1), 1.0), ("a", january(2), 5.0)]))
    with pytest.raises(Py4JJavaError):
        sync_totals(table, Connector("absent", {}), "shop")
    assert collect_rows(sync_and_read("third")) == to_multiset(("a", "2025-01-02", 5.0))


def test_sync_propagates_deletes_to_mirror(spark, table, path):
    store = Connector("parquet", {"path": path("store")})
    sync_totals(table, store, "shop")
    backfill_with_one_change_of_each_kind(spark, table)
    sync_totals(table, store, "shop")
    assert require_in_sync(reconcile_store(table.totals(), store)) == 103


@pytest.mark.parametrize("store_format", ["json", "orc"])
def test_sync_repairs_store_idempotently_without_deleting_files(
    spark, path, store_format
):
    jan_1, jan_2, jan_3 = map(january, (1, 2, 3))
    store = Connector(store_format, {"path": path("store")})
    stored_rows = [
        ("a", jan_1, nan),
        ("b", jan_1, None),
        ("gone", jan_2, 1.0),
        *[("twice", jan_3, 0.1)] * 2,
    ]
    store.append(to_store_schema(make_serving_df(spark, stored_rows)))
    totals_df = make_serving_df(
        spark,
        [("a", jan_1, nan), ("b", jan_1, 2.0), ("new", jan_1, 3.0), stored_rows[-1]],
    )
    with pytest.raises(QualityGateError, match="3 dates differ"):
        require_in_sync(reconcile_store(totals_df, store))
    files_before = set(Path(path("store")).rglob("*"))
    assert collect_rows(sync_store(totals_df, store)) == to_multiset(
        (jan_1, 1, 1, 0, 3, True), (jan_2, 0, 0, 1, 0, True), (jan_3, 0, 0, 0, 1, True)
    )
    files_after = set(Path(path("store")).rglob("*"))
    assert require_in_sync(sync_store(totals_df, store)) == 4
    assert files_before < files_after == set(Path(path("store")).rglob("*"))


def test_compaction_rewrites_only_changed_month_partitions(spark, path):
    def list_files_by_month():
        files = sorted(
            table.read().inputFiles(), key=lambda file: Path(file).parent.name
        )
        return {
            month: list(month_files)
            for month, month_files in groupby(files, lambda f: Path(f).parent.name)
        }

    days = [january(day) for day in (1, 32, 60)]
    table = initialize_serving_table(
        make_serving_df(spark, [("a", day, 1.0) for day in days]), path("table")
    )
    files_before = list_files_by_month()
    for day in days[1:]:
        table.load(make_serving_df(spark, [("a", day, 2.0)]))
        table.compact()
    assert table.versions.expire(retained_versions=1) == []
    files_after = list_files_by_month()
    assert [
        month for month in files_before if files_before[month] == files_after[month]
    ] == ["month=202501"]
    assert len(list(Path(table.path).rglob("part*"))) == 3
    reopened_df = get_or_create_serving_table(spark, table.path).read()
    assert collect_rows(reopened_df, "transaction_date", "daily_total") == to_multiset(
        *zip(days, (1.0, 2.0, 2.0))
    )


def test_serving_table_rejects_null_keys_and_schema_mismatch(spark, table, path):
    with pytest.raises(SchemaError):
        table.load(make_serving_df(spark, [(None, january(1), 1.0)]))
    mismatched_table = KeyedTable.create(
        spark, path("other"), COMPUTED_TOTALS, TOTAL_KEY, by_month=True
    )
    with pytest.raises(SchemaError):
        get_or_create_serving_table(spark, mismatched_table.path)


def test_reinitialization_does_not_duplicate_or_overwrite_rows(spark, path):
    seed_rows = [("a", january(1), 1.0), ("b", january(1), None)]
    table = initialize_serving_table(make_serving_df(spark, seed_rows), path("table"))
    table.upsert(make_serving_df(spark, [("a", january(1), 2.0)]))
    initialize_serving_table(
        make_serving_df(spark, [*seed_rows, ("c", january(1), 3.0)]), table.path
    )
    actual_rows = collect_rows(table.read(), "customer_id", "daily_total")
    assert actual_rows == to_multiset(("a", 2.0), ("b", None), ("c", 3.0))


def test_rows_are_clustered_by_customer_and_sorted_by_date_descending(
    spark, settings, path
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [(f"C{n}", january(day), 1.0) for day in (2, 3, 1) for n in range(40)]
    initialize_serving_table(make_serving_df(spark, rows), path("table"))
    files = [
        pq.ParquetFile(file).read().to_pylist()
        for file in Path(path("table")).rglob("part*")
    ]
    customer_groups = [
        list(group)
        for file in files
        for _, group in groupby(file, lambda row: row["customer_id"])
    ]
    assert len(files) > 1 and len(customer_groups) == 40
    assert {
        tuple(row["transaction_date"].day for row in group) for group in customer_groups
    } == {(3, 2, 1)}
