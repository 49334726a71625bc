"""Check that approximate queries match exact results within their stated error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from daytally.queries import audits, reports, versions
from daytally.queries import fragments as sql
from tests.comparing import run_sql


@pytest.fixture(params=["large_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def compute_exact_results(statement, data_dir, key_columns=1):
    rows = [tuple(row.values()) for row in run_sql(statement, data_dir).to_pylist()]
    return {
        row[0] if key_columns == 1 else row[:key_columns]: row[key_columns:]
        for row in rows
    }


def test_approx_active_customers_within_tolerance(spark, data_dir):
    expected = compute_exact_results(
        f"""SELECT day, count(*) FILTER (transaction_date = day),
            count(DISTINCT customer_id) FILTER (day - transaction_date < 7),
            count(DISTINCT customer_id)
        FROM (SELECT DISTINCT transaction_date AS day FROM {sql.SPENDING_DAYS})
            JOIN {sql.SPENDING_DAYS} ON day - transaction_date BETWEEN 0 AND 29
        GROUP BY day""",
        data_dir,
    )
    actual = reports.approx_active_customers(spark, data_dir).collect()
    assert sorted(row[0] for row in actual) == sorted(expected)
    for day, active_count, *estimates in actual:
        assert active_count == expected[day][0]
        assert estimates == pytest.approx(expected[day][1:], rel=0.05, abs=2)


def test_approx_distinct_ids_within_tolerance(spark, data_dir):
    expected = compute_exact_results(
        """SELECT v.commit_version, count(*) FILTER (is_own),
            count(DISTINCT transaction_id) FILTER (is_own), count(DISTINCT transaction_id)
        FROM table_commits v LEFT JOIN LATERAL (
            SELECT transaction_id, commit_version = v.commit_version AS is_own
            FROM commit_rows SEMI JOIN table_commits USING (commit_version)
            WHERE commit_version <= v.commit_version) ON true
        GROUP BY ALL""",
        data_dir,
    )
    actual = versions.approx_distinct_ids_by_commit(spark, data_dir).collect()
    assert sorted(row[0] for row in actual) == sorted(expected)
    for version, rows_written, *estimates in actual:
        assert rows_written == expected[version][0]
        assert estimates == pytest.approx(expected[version][1:], rel=0.03)


def test_approx_amount_quantiles_within_tolerance(spark, data_dir):
    expected = compute_exact_results(
        f"""SELECT merchant, list(amount ORDER BY amount)
        FROM {sql.filter_spending("customer_transactions")} GROUP BY merchant""",
        data_dir,
    )
    actual = reports.approx_amount_quantiles(spark, data_dir).collect()
    assert len(actual) == len(expected)
    for merchant, count, min_amount, *estimates, max_amount in actual:
        [amounts] = expected[merchant]
        assert (count, min_amount, max_amount) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        for quantile, estimate in zip([0.5, 0.9, 0.99], estimates, strict=True):
            assert estimate in amounts
            assert bisect_right(amounts, estimate) >= (quantile - 0.005) * count
            assert bisect_left(amounts, estimate) <= (quantile + 0.005) * count


def test_approx_hot_keys_within_tolerance(spark, data_dir):
    expected = compute_exact_results(
        """SELECT name, value, count(*), (SELECT count(*) FROM customer_transactions) AS n
        FROM customer_transactions
            UNPIVOT INCLUDE NULLS (value FOR name IN (transaction_id, customer_id, merchant))
        GROUP BY name, value HAVING count(*) >= 0.005 * n""",
        data_dir,
        key_columns=2,
    )
    actual = {
        row[:2]: row[2:] for row in audits.approx_hot_keys(spark, data_dir).collect()
    }
    required_keys = {
        key
        for key, (count, total_rows) in expected.items()
        if count >= 0.01 * total_rows
    }
    assert ("merchant", None) in required_keys
    assert required_keys <= set(actual) <= set(expected)
    for key, (estimate, total_rows) in actual.items():
        assert total_rows == expected[key][1]
        assert estimate == pytest.approx(expected[key][0], abs=0.0025 * total_rows)
