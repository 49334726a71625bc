"""Tests for each spending report, using small inputs and hand-calculated expected results."""

from math import nan

import pytest

from daytally.reports import customers, merchants, periods
from tests.tables import (
    at,
    to_multiset,
    make_df,
    january,
    collect_rows,
    make_serving_df,
)


@pytest.fixture
def totals(spark):
    """Return sample daily totals. The last two rows (zero and NaN) do not count as spend.

    6 January 2025 is a Monday, and day 36 is 5 February.
    """
    rows = [("A", 6, 10.0), ("A", 7, 20.0), ("A", 13, 40.0), ("A", 36, 80.0)]
    rows += [("B", 7, 60.0), ("C", 13, 40.0), ("A", 8, 0.0), ("D", 6, nan)]
    return make_serving_df(
        spark, [(customer_id, january(day), total) for customer_id, day, total in rows]
    )


def test_rolling_spend_windows_use_calendar_days_not_rows(totals):
    result_df = (
        customers.compute_rolling_spend(totals)
        .where("customer_id = 'A'")
        .drop("customer_id")
    )
    assert collect_rows(result_df) == to_multiset(
        (january(6), 10, 10, 10, 10, None, None),
        (january(7), 20, 30, 30, 30, 10, 1),
        (january(13), 40, 60, 70, 70, 20, 6),
        (january(36), 80, 80, 140, 150, 40, 23),
    )


def test_day_without_spend_ends_activity_streak(totals):
    result_df = (
        customers.find_activity_streaks(totals)
        .where("customer_id = 'A'")
        .drop("customer_id")
    )
    assert collect_rows(result_df) == to_multiset(
        (january(6), january(7), 2, 30, None),
        (january(13), january(13), 1, 40, 5),
        (january(36), january(36), 1, 80, 22),
    )


def test_summary_ranks_customers_by_spend(totals):
    assert collect_rows(customers.summarize_spend(totals)) == to_multiset(
        ("A", 4, 0, 150, 30, 1, 1),
        ("B", 1, 29, 60, 60, 2, 4),
        ("C", 1, 23, 40, 40, 3, 7),
    )


def test_rollup_counts_distinct_customers_at_each_level(totals):
    result_df = periods.compute_monthly_rollup(totals).where(
        "coalesce(customer_id, 'A') = 'A'"
    )
    columns = "level", "month", "customer_days", "customers", "spend", "largest_day"
    assert collect_rows(result_df, *columns) == to_multiset(
        ("customer_month", january(1), 3, 1, 70, 40),
        ("customer_month", january(32), 1, 1, 80, 80),
        ("customer", None, 4, 1, 150, 80),
        ("month", january(1), 5, 3, 170, 60),
        ("month", january(32), 1, 1, 80, 80),
        ("all", None, 6, 3, 250, 80),
    )


def test_top_customers_report_share_of_daily_spend_and_break_ties_by_lowest_id(totals):
    assert collect_rows(periods.get_top_customers(totals, per_day=1)) == to_multiset(
        (january(6), 1, "A", 10, 1),
        (january(7), 1, "B", 60, 0.75),
        (january(13), 1, "A", 40, 0.5),
        (january(36), 1, "A", 80, 1),
    )


def test_cohorts_begin_on_mondays(totals):
    assert collect_rows(periods.compute_weekly_cohorts(totals)) == to_multiset(
        (january(6), 0, 2, 2, 1, 90),
        (january(6), 1, 2, 1, 0.5, 40),
        (january(6), 4, 2, 1, 0.5, 80),
        (january(13), 0, 1, 1, 1, 40),
    )


def test_merchant_totals_normalize_names_and_deduplicate_transactions(spark):
    raw_rows = [("a", "A", 1.0, at(1), "Shop")] * 2 + [("b", "A", 2.0, at(1), " SHOP ")]
    raw_rows += [
        ("c", "B", 4.0, at(1), " "),
        ("d", None, 8.0, at(1)),
        ("e", "B", -1.0, at(1), "shop"),
    ]
    assert collect_rows(
        merchants.compute_merchant_totals(make_df(spark, raw_rows))
    ) == to_multiset(("shop", january(1), 2, 1, 3, 2), (None, january(1), 2, 1, 12, 8))
