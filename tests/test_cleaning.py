"""Test timestamp parsing, deduplication, amount validation and totals. The malformed timestamps are synthetic."""

import random
from datetime import date
from math import inf, isnan, nan

import hypothesis
import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from daytally.audits.totals import compute_control_totals
from daytally.functions.amounts import round_to_cents
from daytally.functions.times import format_utc, parse_utc
from daytally.operators import totals
from daytally.operators.cleaning import (
    get_rejected_rows,
    repair_times,
    get_valid_transactions,
)
from daytally.operators.dedup import get_latest_transactions
from daytally.plans.transactions import deduplicate
from tests.tables import (
    VALID_TIMESTAMPS,
    INVALID_TIMESTAMPS,
    at,
    to_multiset,
    make_df,
    january,
    make_edge_case_transactions,
    collect_rows,
)


def totals_of(spark, rows):
    return collect_rows(
        totals.compute_daily_totals(make_df(spark, rows)).drop("transactions")
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_only_canonical_timestamps_parse_and_round_trip(spark, settings, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    raw_df = make_df(
        spark, [("t", "C", 1.0, text) for text in VALID_TIMESTAMPS + INVALID_TIMESTAMPS]
    )
    parsed_timestamp = parse_utc(F.col("timestamp"))
    actual_df = raw_df.where(parsed_timestamp.isNotNull()).select(
        "timestamp", format_utc(parsed_timestamp)
    )
    assert collect_rows(actual_df) == to_multiset(
        *zip(VALID_TIMESTAMPS, VALID_TIMESTAMPS)
    )


def test_repairs_only_unambiguous_timestamp_formats(spark):
    repairs = {
        "2025-01-05T00:30:00+01:00": at(4, "23:30:00"),
        "2025-01-05 10:00:00.999": at(5, "10:00:00"),
        " 2025-01-05t10:00:00z": at(5, "10:00:00"),
        "2025-01-05": at(5, "00:00:00"),
        "1736071200": at(5, "10:00:00"),
    } | {text: text for text in (at(1), "02/01/2025 06:46", "2025-02-30", "", None)}
    raw_df = make_df(spark, [(text, "C", 1.0, text) for text in repairs])
    assert collect_rows(
        repair_times(raw_df), "transaction_id", "timestamp"
    ) == to_multiset(*repairs.items())


def test_days_end_at_midnight_utc(spark):
    rows = [
        ("a", "C", 1.0, at(1, "23:59:59")),
        ("b", "C", 2.0, at(2, "00:00:00")),
        ("c", "C", 4.0, "1969-12-31T23:59:59Z"),
    ]
    assert totals_of(spark, rows) == to_multiset(
        ("C", january(1), 1.0), ("C", january(2), 2.0), ("C", date(1969, 12, 31), 4.0)
    )


@pytest.mark.parametrize("correction", [0.0, -1.0, None])
def test_invalid_correction_cancels_transaction(spark, correction):
    assert (
        totals_of(spark, [("t", "C", 10.0, at(1)), ("t", "C", correction, at(2))])
        == to_multiset()
    )


def test_duplicates_and_null_ids_count_once(spark):
    rows = [("t", "C", 10.0, at(1))] * 3 + [
        (None, "C", 1.0, at(1)),
        (None, "C", 2.0, at(1)),
    ]
    assert totals_of(spark, rows) == to_multiset(("C", january(1), 12.0))
    assert deduplicate(make_df(spark, rows))[1] == 3


def test_unparseable_timestamp_ranks_last_and_yields_null_date(spark):
    rows = [("t", "C", 99.0, "soon"), ("t", "C", 1.0, at(1)), ("u", "C", 7.0, "soon")]
    assert totals_of(spark, rows) == to_multiset(
        ("C", january(1), 1.0), ("C", None, 7.0)
    )


def test_totals_round_half_up_and_may_round_to_zero(spark):
    rows = [("a", "half", 0.125, at(1)), ("b", "tiny", 0.004, at(1))]
    assert totals_of(spark, rows) == to_multiset(
        ("half", january(1), 0.13), ("tiny", january(1), 0.0)
    )


def test_rounding_matches_spark_round_on_float_sums_ties_and_extremes(spark):
    centered_id = F.col("id") - 500_000
    sums = (centered_id * 0.37).cast("float").cast("double") + (
        centered_id % 1000 / 1000
    ).cast("float")
    extremes = F.lit([None, nan, inf, -inf, 1e300, -1e7, 1e7 - 0.125, 1e-45])
    values = F.array(sums, centered_id / 8, F.get(extremes, F.col("id").cast("int")))
    amounts_df = spark.range(1_000_000).select(F.explode(values).alias("amount"))
    assert (
        amounts_df.where(
            ~round_to_cents(F.col("amount")).eqNullSafe(F.round("amount", 2))
        ).take(3)
        == []
    )


def test_nan_wins_tiebreak_and_propagates_to_total(spark):
    [(_, _, total)] = totals_of(spark, [("t", "C", 5.0, at(1)), ("t", "C", nan, at(1))])
    assert isnan(total)


def test_date_range_filter_applies_after_deduplication(spark):
    rows = [("in", "C", 1.0, at(1)), ("in", "C", 2.0, at(5, "00:00:00"))]
    rows += [("out", "C", 4.0, at(5)), ("out", "C", 4.0, at(9))]
    actual_df = totals.compute_daily_totals_between(
        make_df(spark, rows), january(5), january(6)
    )
    assert collect_rows(actual_df) == to_multiset(("C", january(5), 2.0, 1))


def test_rejected_and_valid_counts_sum_to_input_count(spark):
    raw_df = make_df(
        spark,
        make_edge_case_transactions(random.Random(2), 300)
        + [("hot", "C", 1.0, at(1))] * 200,
    )
    assert (
        get_rejected_rows(raw_df).count() + get_valid_transactions(raw_df).count()
        == raw_df.count()
    )


def test_duplicate_amount_keeps_precision_with_extreme_outlier(spark):
    raw_df = make_df(
        spark, [("huge", "C", 1e30, at(1))] + [("t", "C", 0.25, at(1))] * 3
    )
    assert collect_rows(
        compute_control_totals(raw_df), "duplicate_rows", "duplicate_amount"
    ) == to_multiset((2, 0.5))


_TEXT_STRATEGY = st.sampled_from([None, "", "A", "a", "～", "\U0001f600"])
_ROW_STRATEGY = st.tuples(
    st.sampled_from([None, "t", "u"]),
    _TEXT_STRATEGY,
    st.sampled_from([None, -1.0, 0.0, 2.0, float("inf")]),
    st.sampled_from([None, at(1), at(2)]),
    _TEXT_STRATEGY,
)


@hypothesis.settings(max_examples=15, deadline=None, derandomize=True, database=None)
@hypothesis.given(st.lists(_ROW_STRATEGY, min_size=10, max_size=40), st.integers(1, 5))
def test_deduplication_matches_python_sort_for_any_partitioning(
    spark, rows, num_partitions
):
    sorted_rows = sorted(
        rows, key=lambda r: (r[1] is None, r[1] or "", r[4] is None, r[4] or "")
    )
    sorted_rows.sort(
        key=lambda r: (r[3] or "", r[2] is not None, r[2] or 0), reverse=True
    )
    expected_by_id = {row[0]: (*row[:3], row[4]) for row in reversed(sorted_rows)}
    latest_df = get_latest_transactions(
        make_df(spark, rows).repartition(num_partitions)
    ).drop("timestamp")
    assert collect_rows(latest_df) == to_multiset(*expected_by_id.values())
