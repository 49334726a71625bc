"""Test the audits with rows constructed to trigger each finding."""

import random

import pytest

from daytally.audits.commits import compute_amount_drift
from daytally.audits.duplicates import summarize_correction_effects
from daytally.operators.history import TableHistory
from daytally.operators.lookups import find_unmatched_requests
from daytally.schemas import COMMIT_ROWS, LOOKUP_REQUESTS, TABLE_COMMITS
from tests.tables import (
    NEW_YEAR,
    at,
    to_multiset,
    make_df,
    january,
    collect_rows,
    make_serving_df,
)


@pytest.mark.parametrize("unit", [1, 1e12])
def test_drift_flags_amounts_in_cents_but_not_small_or_empty_commits(spark, unit):
    rng = random.Random(0)
    sizes_and_factors = [(2000, 1), (500, 1), (1, 100), (0, 1), (200, 100)]
    rows = [
        (version, "t", "C", unit * factor * rng.lognormvariate(3, 1))
        for version, (size, factor) in enumerate(sizes_and_factors)
        for _ in range(size)
    ]
    commits = [(version, NEW_YEAR, "WRITE", "Append", "[]") for version in range(5)]
    history = TableHistory(
        make_df(spark, commits, TABLE_COMMITS), make_df(spark, rows, COMMIT_ROWS)
    )
    assert collect_rows(
        compute_amount_drift(history), "commit_version", "drifted"
    ) == to_multiset((0, False), (1, False), (2, False), (3, False), (4, True))


def test_classifies_corrections_by_first_matching_effect(spark):
    later = at(1, "12:01:00")
    corrections = {
        "cancelled": (5.0, ("D", 0.0, at(2))),
        "reinstated": (-5.0, ("C", 7.0, later)),
        "other customer": (5.0, (None, 6.0, at(3))),
        "other day": (5.0, ("C", 6.0, at(2))),
        "other amount": (5.0, ("C", 8.0, later)),
        "same total": (5.0, ("C", 5.0, later)),
        "never valid": (0.0, ("C", -1.0, later)),
        "unreadable": (5.0, ("C", 9.0, "soon")),
    }
    rows = [(name, "C", amount, at(1)) for name, (amount, _) in corrections.items()]
    rows += [(name, *corrected) for name, (_, corrected) in corrections.items()]
    assert collect_rows(
        summarize_correction_effects(make_df(spark, rows * 2))
    ) == to_multiset(
        (january(1), "cancelled", 1, 5.0, 0.0, 86_400),
        (january(1), "reinstated", 1, 0.0, 7.0, 60),
        (january(1), "other_customer", 1, 5.0, 6.0, 172_800),
        (january(1), "other_day", 1, 5.0, 6.0, 86_400),
        (january(1), "other_amount", 1, 5.0, 8.0, 60),
    )


def test_reports_reason_for_each_unmatched_request(spark):
    serving_df = make_serving_df(
        spark, [("C1", january(1)), ("C1", january(5)), (" C1", january(2))]
    )
    lookups = [
        ("C1", None),
        ("C1", january(5)),
        ("C1", january(6)),
        ("c1", None),
        ("C2", None),
        (),
    ]
    requests_df = make_df(
        spark, [(n, *values) for n, values in enumerate(lookups)], LOOKUP_REQUESTS
    )
    unmatched_df = find_unmatched_requests(serving_df, requests_df).drop(
        "customer_id", "from_date"
    )
    assert collect_rows(unmatched_df) == to_multiset(
        (2, "no_later_totals", january(5), None),
        (3, "other_spelling", None, "C1"),
        (4, "unknown_customer", None, None),
        (5, "no_customer_id", None, None),
    )
