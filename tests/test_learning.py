"""Evaluate the models against simple baselines on held-out data and check for data leakage."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from daytally.learning import anomalies, limits, merchants, outlook, segments
from daytally.queries import fragments as sql
from daytally.queries import learning
from daytally.sources.inputs import read_table
from tests.comparing import assert_same_table, run_sql
from tests.tables import at, make_df, january, make_serving_df

TEST_PERIOD_FACTS_SQL = f"""
SELECT customer_id,
    round(coalesce(sum(daily_total::DOUBLE) FILTER (age BETWEEN 1 AND 14), 0), 2) AS previous_spend,
    round(coalesce(sum(daily_total::DOUBLE) FILTER (age < 1), 0), 2) AS actual_spend,
    min(age) FILTER (age >= 1)::INT AS idle_days, min(age) >= 1 AS inactive
FROM (
    SELECT *, max(transaction_date) OVER () - 13 - transaction_date AS age
    FROM {sql.SPENDING_DAYS})
GROUP BY customer_id HAVING max(age) >= 1"""

FAVOURITE_MERCHANT_BASELINE_SQL = f"""
WITH observed AS (
    SELECT transaction_id, customer_id, nullif(merchant, '') AS known_merchant,
        known_merchant IS NULL OR transaction_id LIKE '%0' AS is_asked
    FROM {sql.filter_spending("customer_transactions")} WHERE transaction_id IS NOT NULL
), favourites AS (
    SELECT customer_id, known_merchant AS guess FROM observed WHERE NOT is_asked GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, guess) = 1
)
SELECT transaction_id, known_merchant, guess
FROM observed LEFT JOIN favourites USING (customer_id) WHERE is_asked"""


@pytest.fixture(params=["sample_dir", "large_dir"])
def realistic_dir(request):
    return request.getfixturevalue(request.param)


def verify_and_convert_to_pandas(result_df, statement, data_dir):
    """Assert that the result matches the reference SQL on shared columns and convert to pandas."""
    actual = result_df.toArrow()
    expected = run_sql(statement, data_dir)
    shared_columns = [
        name for name in actual.column_names if name in expected.column_names
    ]
    assert_same_table(actual.select(shared_columns), expected.select(shared_columns))
    return actual.to_pandas()


def area_under_curve(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_segments_converge_and_match_or_beat_quadrant_baseline(spark, realistic_dir):
    result_pdf = learning.customer_segments(spark, realistic_dir).toPandas()
    log_features = np.log(result_pdf[["active_days", "mean_day"]])
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)

    def compute_inertia(labels):
        return (
            ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    centroids = points.groupby(result_pdf.segment).mean()
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (distances.argmin(axis=1) == result_pdf.segment).mean() >= 0.98
    assert compute_inertia(result_pdf.segment) <= compute_inertia((points > 0) @ [2, 1])


@pytest.mark.parametrize(("different_totals", "expected"), [(1, 1), (3, 3), (200, 4)])
def test_collinear_points_yield_expected_segment_count(
    spark, different_totals, expected
):
    serving_df = make_serving_df(
        spark, [(f"C{n}", january(1), 1.0 + n % different_totals) for n in range(200)]
    )
    assert (
        segments.segment_customers(serving_df).select("segment").distinct().count()
        == expected
    )


def test_forecast_beats_previous_period_baseline(spark, realistic_dir):
    forecast_df = learning.customer_spend_forecast(spark, realistic_dir)
    result_pdf = verify_and_convert_to_pandas(
        forecast_df, TEST_PERIOD_FACTS_SQL, realistic_dir
    )

    def compute_rmsle(predictions):
        return np.sqrt(
            ((np.log1p(predictions) - np.log1p(result_pdf.actual_spend)) ** 2).mean()
        )

    assert compute_rmsle(result_pdf.predicted_spend) <= 0.99 * compute_rmsle(
        result_pdf.previous_spend
    )


def test_risk_is_calibrated_with_auc_comparable_to_idle_days_baseline(
    spark, realistic_dir
):
    risk_df = learning.customer_inactivity_risk(spark, realistic_dir)
    risk_pdf = verify_and_convert_to_pandas(
        risk_df, TEST_PERIOD_FACTS_SQL, realistic_dir
    )
    assert (
        (risk_pdf.risk - risk_pdf.inactive) ** 2
    ).mean() <= 0.7 * risk_pdf.inactive.var(ddof=0)
    baseline_auc = area_under_curve(risk_pdf.idle_days, risk_pdf.inactive)
    assert area_under_curve(risk_pdf.risk, risk_pdf.inactive) >= baseline_auc - 0.03


# Two weeks of history contain too few long inactivity gaps to predict churn: even a model fitted
# on the test labels has over 0.8 times the error of the constant baseline.
@pytest.mark.parametrize(
    ("days", "share_of_constant_error"), [(28, 0.97), (30, 0.92), (42, 0.7)]
)
def test_models_beat_baselines_with_short_history(
    spark, large_dir, days, share_of_constant_error
):
    serving_df = read_table(spark, large_dir, "serving_totals")
    age_days = F.datediff(
        F.lit(serving_df.agg(F.max("transaction_date")).first()[0]), "transaction_date"
    )
    recent_df = serving_df.where(age_days < days)
    log_spend = np.log1p(
        outlook.spend_forecast(recent_df).drop("customer_id").toPandas()
    )
    rmsle = np.sqrt((log_spend.sub(log_spend.actual_spend, axis=0) ** 2).mean())
    assert rmsle.predicted_spend <= 0.99 * rmsle.previous_spend
    risk_pdf = outlook.inactivity_risk(recent_df).toPandas()
    brier_score = ((risk_pdf.risk - risk_pdf.inactive) ** 2).mean()
    assert brier_score <= share_of_constant_error * risk_pdf.inactive.var(ddof=0)
    baseline_auc = area_under_curve(risk_pdf.idle_days, risk_pdf.inactive)
    assert area_under_curve(risk_pdf.risk, risk_pdf.inactive) >= baseline_auc


@pytest.mark.parametrize("model", [outlook.spend_forecast, outlook.inactivity_risk])
@pytest.mark.parametrize("customers", [1, 60])
def test_constant_daily_spend_is_predicted_to_continue(spark, model, customers):
    rows = [
        (f"C{n}", january(day), 10.0) for n in range(customers) for day in range(1, 60)
    ]
    expected = 140 if model is outlook.spend_forecast else 0
    assert model(make_serving_df(spark, rows)).first()[-1] == pytest.approx(
        expected, rel=0.1, abs=0.02
    )


@pytest.mark.parametrize("model", [outlook.spend_forecast, outlook.inactivity_risk])
def test_held_out_period_does_not_leak_into_predictions(spark, sample_dir, model):
    serving_df = read_table(spark, sample_dir, "serving_totals").where(
        "daily_total > 0"
    )
    age_days = F.datediff(
        F.lit(serving_df.agg(F.max("transaction_date")).first()[0]), "transaction_date"
    )
    full_predictions, subset_predictions = (
        {row[0]: row[-1] for row in model(df).collect()}
        for df in (serving_df, serving_df.where(~age_days.between(1, 13)))
    )
    assert subset_predictions == pytest.approx(full_predictions, rel=1e-6)


@pytest.mark.parametrize("model", [outlook.spend_forecast, outlook.inactivity_risk])
def test_predictions_are_finite_for_edge_cases_and_minimal_history(
    spark, odd_dir, model
):
    result_pdf = verify_and_convert_to_pandas(
        model(read_table(spark, odd_dir, "serving_totals")),
        TEST_PERIOD_FACTS_SQL,
        odd_dir,
    )
    assert result_pdf.iloc[:, -1].between(0, 1e30).all()
    [row] = model(
        make_serving_df(spark, [("C", january(1), 5.0), ("new", january(15), 1.0)])
    ).collect()
    assert 0 <= row[-1] <= 5 * outlook.PERIOD_DAYS


def test_merchant_predictions_beat_most_frequent_merchant_baseline(
    spark, realistic_dir
):
    predictions_df = learning.missing_merchant_prediction(spark, realistic_dir)
    result_pdf = verify_and_convert_to_pandas(
        predictions_df, FAVOURITE_MERCHANT_BASELINE_SQL, realistic_dir
    )
    baseline_pdf = run_sql(FAVOURITE_MERCHANT_BASELINE_SQL, realistic_dir).to_pandas()
    held_out_count = result_pdf.known_merchant.count()
    baseline_accuracy = (
        baseline_pdf.dropna().eval("guess == known_merchant").sum() / held_out_count
    )
    assert result_pdf.predicted_merchant.notna().all()
    assert (
        result_pdf.predicted_merchant == result_pdf.known_merchant
    ).sum() / held_out_count >= baseline_accuracy + 0.05


def test_edge_case_rows_get_merchant_prediction_and_finite_anomaly_score(
    spark, odd_dir
):
    predictions_df = learning.missing_merchant_prediction(spark, odd_dir)
    assert (
        verify_and_convert_to_pandas(
            predictions_df, FAVOURITE_MERCHANT_BASELINE_SQL, odd_dir
        )
        .predicted_merchant.notna()
        .all()
    )
    scores_df = learning.unusual_transaction_scores(spark, odd_dir)
    result_pdf = verify_and_convert_to_pandas(
        scores_df, f"FROM {sql.filter_spending('customer_transactions')}", odd_dir
    )
    assert result_pdf.score.between(0, 1e6).all()


def test_held_out_merchant_is_excluded_from_training(spark):
    raw_df = make_df(
        spark, [("t0", "C", 5.0, at(1), "SECRET"), ("t1", None, 900.0, None, "KNOWN")]
    )
    actual = merchants.predict_merchants(
        raw_df, held_out=F.col("transaction_id") == "t0"
    ).collect()
    assert actual == [("t0", "SECRET", "KNOWN")]
    untrained_predictions = merchants.predict_merchants(
        raw_df, held_out=F.lit(True)
    ).collect()
    assert [row.predicted_merchant for row in untrained_predictions] == [None, None]


def test_distinguishes_merchants_with_very_large_amounts(spark):
    prices = {"YACHTS": 1e7, "JETS": 1e10}
    labelled_rows = [
        (name + n, "C", price, None, name)
        for name, price in prices.items()
        for n in "123"
    ]
    unlabelled_rows = [
        (name, "new", price, None, None) for name, price in prices.items()
    ]
    actual = merchants.predict_merchants(
        make_df(spark, labelled_rows + unlabelled_rows)
    ).collect()
    assert sorted(actual) == [("JETS", None, "JETS"), ("YACHTS", None, "YACHTS")]


def test_injected_anomalies_score_highest_with_correct_reasons(spark):
    normal_rows = [
        (f"t{n}", "C", 10.0 + n % 3, at(n, "08:30:00"), "BAKER") for n in range(80)
    ]
    other_customer_rows = [
        (f"u{n}", "D", 500.0 + n, at(n, "03:00:00"), "CASINO") for n in range(80)
    ]
    anomalous_rows = [
        ("amount", "C", 1100.0, at(1, "08:00:00"), "BAKER"),
        ("hour", "C", 11.0, at(1, "03:00:00"), "BAKER"),
        ("merchant", "C", 540.0, at(1, "08:00:00"), "CASINO"),
    ]
    scores_df = anomalies.score_transaction_anomalies(
        make_df(spark, normal_rows + other_customer_rows + anomalous_rows)
    )
    top_rows = (
        scores_df.orderBy(F.desc("score")).select("transaction_id", "reason").head(3)
    )
    assert sorted(top_rows) == [(name, name) for name, *_ in anomalous_rows]


def test_iterative_clipping_removes_masked_outliers(spark):
    amounts = [10.0] * 50 + [1e2, 1e8, 1e30]
    raw_df = make_df(
        spark, [(f"t{n}", "C", amount, at(1), None) for n, amount in enumerate(amounts)]
    )
    [actual] = limits.compute_amount_limits(raw_df).collect()
    assert actual[:4] == (None, 50, 3, 3)
    assert actual[4:] == pytest.approx((10, 10), rel=1e-12)
