import random

import pytest
from pyspark.sql.types import BooleanType, LongType, StringType

from daytally.errors import ConcurrentRunError, SchemaError
from daytally.plans.recovery import roll_back
from daytally.schemas import columns
from daytally.sources.keyed import DELETED, KeyedTable
from daytally.sources.serving import initialize_serving_table
from tests.tables import (
    NEW_YEAR,
    to_multiset,
    make_df,
    january,
    collect_rows,
    make_serving_df,
)

PAIRS = columns(key=StringType(), left=LongType(), right=LongType())
CHANGES = columns(PAIRS, **{DELETED: BooleanType()})


def test_partial_upserts_and_deletes_match_dict_model(spark, path):
    rng = random.Random(0)
    keys = [None, *map(str, range(59))]
    table = KeyedTable.create(spark, path("table"), PAIRS, ["key"])
    model = {key: {"left": 0, "right": 0} for key in keys[:50]}
    table.replace(make_df(spark, [(key, 0, 0) for key in model], PAIRS))
    for step in range(1, 11):
        update_columns = rng.choice([["left"], ["right"], ["left", "right"]])
        changes = [
            (k, rng.choice([step, None]), rng.random() < 0.3)
            for k in rng.sample(keys, 10)
        ]
        for key, value, is_deleted in changes:
            row = model.setdefault(key, {"left": None, "right": None})
            row.update(dict.fromkeys(update_columns, value))
            if is_deleted:
                del model[key]
        changes_df = make_df(
            spark,
            [(key, value, value, is_deleted) for key, value, is_deleted in changes],
            CHANGES,
        )
        table.upsert(changes_df.select("key", *update_columns, DELETED))
        if step == 4:
            table.compact()
        assert collect_rows(table.read()) == to_multiset(
            *[(key, *row.values()) for key, row in model.items()]
        )
    assert len(table.versions.live_commits()) == 7, "no upsert has rewritten the table"


def test_compaction_preserves_rows_and_leaves_one_live_commit(spark, path):
    table = initialize_serving_table(
        make_serving_df(spark, [("a", january(1), 1.0, NEW_YEAR)]), path("table")
    )
    table.upsert(
        make_serving_df(spark, [("a", january(1), 2.0), ("b", january(1), 3.0)]).drop(
            "updated_at"
        )
    )
    original_rows = collect_rows(table.read())
    table.compact()
    assert collect_rows(table.read()) == original_rows
    assert len(table.versions.live_commits()) == 1


def test_compaction_does_not_overwrite_concurrent_upsert(spark, path, monkeypatch):
    table = KeyedTable.create(spark, path("table"), PAIRS, ["key"])
    for key in "ab":
        table.upsert(make_df(spark, [(key, 0, 0)], PAIRS))
    original_read = table.versions.read_commits

    def read_with_concurrent_upsert(commits):
        df = original_read(commits)
        KeyedTable.open(spark, table.path).upsert(make_df(spark, [("c", 0, 0)], PAIRS))
        return df

    monkeypatch.setattr(table.versions, "read_commits", read_with_concurrent_upsert)
    with pytest.raises(ConcurrentRunError):
        table.compact()
    assert collect_rows(
        KeyedTable.open(spark, table.path).read(), "key"
    ) == to_multiset(("a",), ("b",), ("c",))


def test_read_touched_returns_only_requested_keys_as_of_version(spark, path):
    table = KeyedTable.create(spark, path("table"), PAIRS, ["key"])
    table.replace(
        make_df(spark, [(key, 0, 0) for key in [None, *map(str, range(50))]], PAIRS)
    )
    table.upsert(
        make_df(spark, [(None, 1, 1, False), ("7", 1, 1, True)], CHANGES).drop("right")
    )
    keys = table.keys_of(
        make_df(spark, [(None,), ("7",), ("unknown",)], PAIRS), changed_rows=3
    )
    assert collect_rows(table.read_touched(keys)) == to_multiset((None, 1, 0))
    assert collect_rows(table.read_touched(keys, version=0)) == to_multiset(
        (None, 0, 0), ("7", 0, 0)
    )


@pytest.mark.parametrize("compacting, rows_written", [(False, 4), (True, 51)])
def test_rollback_writes_only_changed_keys_unless_compacted(
    spark, path, compacting, rows_written
):
    table = KeyedTable.create(spark, path("table"), PAIRS, ["key"])
    original_rows = [(None, 0, 0), *[(str(n), n or None, None) for n in range(50)]]
    table.replace(make_df(spark, original_rows, PAIRS))
    table.upsert(make_df(spark, [(None, 1, 1), ("0", 1, 1), ("new", 1, 1)], PAIRS))
    table.upsert(
        make_df(spark, [("new", 2, 2, False), ("7", 2, 2, True)], CHANGES).drop("left")
    )
    if compacting:
        table.compact()
    assert roll_back(table.versions, 0).rows_written == rows_written
    assert collect_rows(table.read()) == to_multiset(*original_rows)


def test_upsert_rejects_changes_without_key_column(spark, path):
    table = KeyedTable.create(spark, path("table"), PAIRS, ["key"])
    with pytest.raises(SchemaError, match="lack key"):
        table.upsert(make_df(spark, [("a", 1, 1)], PAIRS).drop("key"))
