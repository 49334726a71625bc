"""Compare results that have no reference SQL with row-by-row Python implementations on edge-case data."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from math import isnan, log
from statistics import fmean, median_low

import numpy as np
import pytest

from daytally.learning.profiles import HOURS_PER_DAY, PRIOR_VARIANCE, PRIOR_WEIGHT
from daytally.queries import fragments as sql
from daytally.queries.learning import unusual_transaction_scores
from daytally.schemas import INCOMING_RECORDS
from daytally.sources.inputs import read_stored_table
from daytally.streaming.totals import maintain_recent_totals
from tests.comparing import run_sql
from tests.tables import (
    VALID_TIMESTAMPS,
    to_multiset,
    write_landing_file,
    make_edge_case_records,
    collect_rows,
)


def amount_anomaly_score(row, other_rows):
    log_amount = log(row["amount"])
    sales = [other for other in other_rows if other["merchant"] == row["merchant"]]
    log_amounts = [log(sale["amount"]) for sale in sales]
    mean = fmean(log_amounts or [log_amount])
    sum_of_squares = (
        sum((value - mean) ** 2 for value in log_amounts)
        + PRIOR_WEIGHT * PRIOR_VARIANCE
    )
    if row["customer_id"] is not None:
        customer_log_amounts = [
            log(sale["amount"])
            for sale in sales
            if sale["customer_id"] == row["customer_id"]
        ]
        mean = (sum(customer_log_amounts) + PRIOR_WEIGHT * mean) / (
            len(customer_log_amounts) + PRIOR_WEIGHT
        )
    return (
        (log_amount - mean) ** 2
        * (len(log_amounts) - 1 + PRIOR_WEIGHT)
        / sum_of_squares
        / 2
    )


def hour_anomaly_score(row, same_customer_rows):
    if row["customer_id"] is None or row["timestamp"] is None:
        return 0
    hour = row["timestamp"].hour
    counts = Counter(
        other["timestamp"].hour for other in same_customer_rows if other["timestamp"]
    )
    smoothed_count = fmean(
        counts[(hour + shift) % HOURS_PER_DAY] for shift in (-1, 0, 0, 1)
    )
    peak_count = max((counts + Counter([hour])).values()) - 1
    return max(
        log(
            (peak_count + PRIOR_WEIGHT / HOURS_PER_DAY)
            / (smoothed_count + PRIOR_WEIGHT / HOURS_PER_DAY)
        ),
        0,
    )


def merchant_anomaly_score(row, same_customer_rows):
    if row["customer_id"] is None or not row["merchant"]:
        return 0
    merchant_counts = Counter(other["merchant"] for other in [row, *same_customer_rows])
    return log(max(merchant_counts.values()) / merchant_counts[row["merchant"]])


def test_anomaly_scores_match_reference(spark, odd_dir):
    rows = run_sql(
        f"FROM {sql.filter_spending('customer_transactions')}", odd_dir
    ).to_pylist()
    expected = {}
    for row in rows:
        other_rows = [other for other in rows if other is not row]
        same_customer_rows = [
            other for other in other_rows if other["customer_id"] == row["customer_id"]
        ]
        expected[row["transaction_id"]] = (
            amount_anomaly_score(row, other_rows)
            + hour_anomaly_score(row, same_customer_rows)
            + merchant_anomaly_score(row, same_customer_rows)
        )
    actual = (
        unusual_transaction_scores(spark, odd_dir)
        .select("transaction_id", "score")
        .collect()
    )
    assert len(actual) == len(expected)
    assert dict(actual) == pytest.approx(expected, abs=1e-9)


def reference_recent_totals(batches, horizon):
    """Return the expected streaming totals and rejected record numbers for the given horizon."""
    latest_by_id, finalized, rejected, watermark = {}, [], [], date.min
    medians = []
    for batch in batches:
        arrival_times = []
        for (
            record_no,
            received_at,
            _,
            transaction_id,
            customer_id,
            amount,
            raw_timestamp,
            _,
        ) in batch:
            event_time = (
                datetime.fromisoformat(raw_timestamp)
                if raw_timestamp in VALID_TIMESTAMPS
                else None
            )
            within_horizon = (
                event_time
                and abs(received_at.replace(microsecond=0) - event_time) <= horizon
            )
            if not within_horizon or event_time.date() < watermark:
                rejected.append((record_no,))
                continue
            arrival_times.append(received_at)
            sort_key = (
                -event_time.timestamp(),
                (0, 0) if isnan(amount) else (1, -amount),
                customer_id,
            )
            if (
                transaction_id not in latest_by_id
                or sort_key < latest_by_id[transaction_id][0]
            ):
                latest_by_id[transaction_id] = (
                    sort_key,
                    event_time.date(),
                    customer_id,
                    float(np.float32(amount)),
                )
        medians.append(median_low(arrival_times))
        if len(medians) > 1:
            watermark = max(watermark, (min(medians[-2:]) - horizon).date())
        finalized += [
            latest_by_id.pop(key)
            for key, latest in list(latest_by_id.items())
            if latest[1] < watermark
        ]
    totals = defaultdict(float)
    for _, day, customer_id, amount in [*finalized, *latest_by_id.values()]:
        if not amount <= 0:
            totals[customer_id, day] += amount
    return {key: round(total, 2) for key, total in totals.items()}, rejected


def test_bounded_state_totals_match_reference(spark, feed, path):
    records = make_edge_case_records(random.Random(5), 900)
    horizon = timedelta(days=2)
    arrival_days_by_batch = [(1,), (16,), (17,), (2, 3, 17)]
    batches = [
        [r for r in records if r[1].day in days] for days in arrival_days_by_batch
    ]
    paths = [path(name) for name in ("serving", "quarantine", "refused")]
    for batch in batches:
        write_landing_file(feed, INCOMING_RECORDS, batch)
        table = maintain_recent_totals(feed, *paths, horizon)
    expected, rejected = reference_recent_totals(batches, horizon)
    actual = {row[:2]: row.daily_total for row in table.read().collect()}
    assert len(actual) > 50 and actual == pytest.approx(expected, rel=1e-7, nan_ok=True)
    assert collect_rows(
        read_stored_table(spark, path("refused")), "record_no"
    ) == to_multiset(*rejected)
