import random
from math import nan

import pytest

from daytally.operators.totals import compute_daily_totals
from daytally.plans.incremental import Ledger, refresh_totals
from daytally.schemas import TRANSACTIONS
from daytally.sources.keyed import KeyedTable
from daytally.sources.versioned import IdempotencyKey, VersionedTable
from tests.comparing import assert_same_table
from tests.tables import (
    at,
    to_multiset,
    make_df,
    january,
    make_edge_case_transactions,
    collect_rows,
)


@pytest.fixture
def source(spark, path):
    return VersionedTable.create(spark, path("source"), TRANSACTIONS)


@pytest.fixture
def refresh(source, path):
    def refresh_and_verify():
        table = refresh_totals(source.history(), path("totals"), path("ledger"))
        assert_same_table(
            table.read().toArrow(), compute_daily_totals(source.read()).toArrow()
        )
        return table

    return refresh_and_verify


def test_incremental_totals_match_full_recompute_after_each_commit(
    spark, source, refresh, path
):
    rng = random.Random(3)
    for version, mode in enumerate(
        ("Append", "Append", "Append", "Overwrite", "Append")
    ):
        source.commit(make_df(spark, make_edge_case_transactions(rng, 80)), mode)
        refresh()
        if version == 1:
            Ledger(spark, path("ledger")).table.compact()
    assert len(list(refresh().versions.commits())) == 5, "no commit was applied twice"


def test_recovers_from_crash_between_ledger_and_totals_writes(
    spark, source, refresh, monkeypatch
):
    source.overwrite(make_df(spark, [("t", "old", 1.0, at(1))]))
    source.append(make_df(spark, [("t", "new", 2.0, at(2))]))
    with monkeypatch.context() as patch:
        patch.delattr(KeyedTable, "upsert")
        with pytest.raises(AttributeError):
            refresh()
    refresh()


def test_recomputes_only_affected_totals_without_error_from_corrected_extremes(
    spark, path
):
    ledger = Ledger(spark, path("ledger"))
    first_batch = [
        ("a", "C", nan, at(1)),
        ("b", "C", 1e30, at(1)),
        ("c", "C", 0.25, at(1)),
    ]
    first_batch += [("d", "idle", 1.0, at(1)), ("e", "gone", 1.0, at(1))]
    ledger.post(make_df(spark, first_batch), IdempotencyKey("test", 0))
    second_batch = [(txn_id, "C", 0.0, at(2)) for txn_id in "abe"] + [
        ("d", "idle", 1.0, at(1))
    ]
    assert collect_rows(
        ledger.post(make_df(spark, second_batch), IdempotencyKey("test", 1))
    ) == to_multiset(("C", january(1), 0.25, 1), ("gone", january(1), None, 0))
