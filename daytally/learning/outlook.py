"""Two-week forecasts of customer spend and inactivity, trained on earlier periods.

The last two weeks of data are held out as the test period. Each customer's rate of active days
before that period gives a baseline estimate. A model learns a correction to the baseline from
customer features computed at earlier cutoff dates. All training labels predate the test period,
which prevents data leakage.

The correction is shrunk towards zero: with fewer training examples, or a history that only allows
shorter label windows, predictions stay closer to the baseline.
"""

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.functions.amounts import round_to_cents
from daytally.operators.totals import filter_spending_days
from daytally.sources.scratch import materialize

PERIOD_DAYS = 14

# Ridge penalties on the corrections, expressed as an equivalent number of training examples.
FORECAST_SHRINKAGE = 300
RISK_SHRINKAGE = 100

# Prior odds that a customer churns on any given day, before accounting for their inactivity.
_DAILY_CHURN_ODDS = 0.004

# Clipping bounds: a baseline probability's minimum distance from 0 and 1, and the log forecast cap.
_MIN_UNCERTAINTY = 1e-4
_MAX_LOG_SPEND = 100.0


@dataclass(frozen=True)
class _FeatureSets:
    """Customer datasets with ``features``, baseline estimates and the ``next_spend`` target.

    ``next_spend`` covers ``outcome_days`` in ``training`` and the test period in ``current``.
    """

    training: DataFrame
    current: DataFrame
    outcome_days: int

    def correction(
        self,
        estimator: LinearRegression | GeneralizedLinearRegression,
        label: Column,
        shrinkage: int,
    ) -> Column:
        """Fit a linear model and return the correction as a column expression.

        Using an expression avoids serializing the model to executors.
        """
        num_examples = self.training.count()
        if not num_examples:
            return F.lit(0.0)
        training_df = self.training.withColumns(
            {"features": array_to_vector("features"), "label": label}
        )
        model = (
            estimator.setFitIntercept(False)
            .setRegParam(shrinkage / num_examples)
            .fit(training_df)
        )
        weights = model.coefficients.toArray().tolist()
        terms = [f"{weight!r}D * features[{i}]" for i, weight in enumerate(weights)]
        return F.expr(" + ".join(terms)) * (self.outcome_days / PERIOD_DAYS)


def spend_forecast(serving: DataFrame) -> DataFrame:
    """Return each customer's test-period ``predicted_spend`` with their actual and previous spend.

    A ridge regression corrects the baseline on the log scale, so that low- and high-spend
    customers carry equal weight.
    """
    feature_sets = _build_feature_sets(serving)
    baseline = F.col("log_spend")
    estimator = LinearRegression(standardization=False, solver="normal")
    residual = F.log1p("next_spend") - baseline
    log_spend = baseline + feature_sets.correction(
        estimator, residual, FORECAST_SHRINKAGE
    )
    forecast = F.expm1(
        F.least(F.greatest(log_spend, F.lit(0.0)), F.lit(_MAX_LOG_SPEND))
    )
    return feature_sets.current.select(
        "customer_id",
        round_to_cents(F.col("spend_14")).alias("previous_spend"),
        round_to_cents(F.col("next_spend")).alias("actual_spend"),
        forecast.alias("predicted_spend"),
    )


def inactivity_risk(serving: DataFrame) -> DataFrame:
    """Predict each customer's ``risk`` of zero test-period spend using logistic regression."""
    feature_sets = _build_feature_sets(serving)
    is_inactive = F.col("next_spend") == 0
    estimator = GeneralizedLinearRegression(
        family="binomial", offsetCol="log_odds", tol=1e-3
    )
    correction = feature_sets.correction(
        estimator, is_inactive.cast("int"), RISK_SHRINKAGE
    )
    risk = 1 / (1 + F.exp(-F.col("log_odds") - correction))
    return feature_sets.current.select(
        "customer_id", "idle_days", is_inactive.alias("inactive"), risk.alias("risk")
    )


def _build_feature_sets(serving: DataFrame) -> _FeatureSets:
    """Build point-in-time customer features for the training cutoffs and the test period.

    A training label spans at most a third of the history, and its features at least half.
    """
    daily_df = filter_spending_days(serving).withColumn(
        "day_no", F.unix_date("transaction_date")
    )
    first_day, last_day = daily_df.agg(
        F.zeroifnull(F.min("day_no")), F.zeroifnull(F.max("day_no"))
    ).first()
    period_start = last_day - PERIOD_DAYS + 1
    history_days = period_start - first_day
    outcome_days = max(1, min(PERIOD_DAYS, history_days // 3))
    extra_offsets = [
        n for n in (outcome_days * 3 // 2, outcome_days * 2) if 2 * n <= history_days
    ]
    offset = F.col("offset")
    age = F.col("age")
    total = F.col("daily_total")
    is_before_cutoff = age >= 1

    def sum_spend(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, total)))

    features_df = materialize(
        daily_df.repartition("customer_id")
        .withColumn(
            "offset", F.explode(F.lit(sorted({0, outcome_days, *extra_offsets})))
        )
        .withColumn("age", period_start - offset - F.col("day_no"))
        .withColumn(
            "days_ahead", F.when(offset == 0, PERIOD_DAYS).otherwise(outcome_days)
        )
        .where(age > -F.col("days_ahead"))
        .groupBy("customer_id", "offset", "days_ahead")
        .agg(
            F.min(F.when(is_before_cutoff, age)).alias("idle_days"),
            F.max(age).alias("known_days"),
            F.count_if(is_before_cutoff).alias("active_days"),
            F.avg(F.when(is_before_cutoff, F.log1p(total))).alias("typical_day"),
            *[F.count_if(age.between(1, n)).alias(f"days_{n}") for n in (7, 14, 28)],
            *[sum_spend(age.between(1, n)).alias(f"spend_{n}") for n in (14, 28)],
            sum_spend(is_before_cutoff).alias("spend"),
            sum_spend(~is_before_cutoff).alias("next_spend"),
        )
        .where(F.col("active_days") > 0)
        .withColumn("days_observed", history_days - offset)
        .transform(_with_rate_estimates)
        .withColumn("features", _build_features())
    )
    return _FeatureSets(
        features_df.where(offset > 0), features_df.where(offset == 0), outcome_days
    )


def _with_rate_estimates(described: DataFrame) -> DataFrame:
    """Add the baseline ``log_odds`` of zero spend and the expected ``log_spend`` over the horizon.

    Zero spend means the customer has either churned (``gone``, estimated from the ``missed_days``
    since their last purchase) or is retained but makes no purchase by chance (``quiet``, given
    their ``rate`` of active days).
    """
    active_days = F.col("active_days")
    idle_days = F.col("idle_days")
    horizon = F.col("days_ahead")
    p_churned = F.col("gone")
    p_idle = F.col("quiet")
    p_no_spend = F.col("nothing")
    # Assume tenure began some days before the first purchase, capped at the observed history.
    tenure = F.least(F.col("known_days") + PERIOD_DAYS / 2, F.col("days_observed"))
    p_churned_or_idle = F.greatest(
        p_churned + (1 - p_churned) * p_idle, F.lit(_MIN_UNCERTAINTY)
    )
    conditional_spend = (
        horizon * F.col("rate") * F.col("spend") / active_days / (1 - p_idle)
    )
    return (
        described.withColumn("rate", (active_days + 0.5) / (tenure + 2))
        .withColumn(
            "missed_days",
            (idle_days - 1) * active_days / (tenure - idle_days + 1 + PERIOD_DAYS / 4),
        )
        .withColumn(
            "gone",
            1 / (1 + F.exp(-F.col("missed_days")) / (_DAILY_CHURN_ODDS * idle_days)),
        )
        # Approximate probability of no active days over the horizon, given a beta-distributed rate.
        .withColumn(
            "quiet",
            F.pow(1 + horizon / (tenure - active_days / 2 + 1.25), -active_days - 0.5),
        )
        .withColumn("nothing", F.least(p_churned_or_idle, F.lit(1 - _MIN_UNCERTAINTY)))
        .withColumn("log_odds", F.log(p_no_spend / (1 - p_no_spend)))
        .withColumn("log_spend_if_any", F.log1p(conditional_spend))
        .withColumn("log_spend", (1 - p_no_spend) * F.col("log_spend_if_any"))
    )


def _build_features() -> Column:
    """Build the feature array from baselines and horizon-scaled recent frequency and spend."""
    lookbacks = [("days", 7), ("days", 14), ("days", 28), ("spend", 14), ("spend", 28)]
    horizon = F.col("days_ahead")
    days_observed = F.col("days_observed")
    return F.array(
        F.lit(1.0),
        *map(F.col, ("log_odds", "nothing", "gone", "log_spend", "log_spend_if_any")),
        F.col("typical_day"),
        F.log("idle_days"),
        F.log("rate"),
        F.log1p("missed_days"),
        *[
            F.log1p(F.col(f"{metric}_{n}") * horizon / F.least(days_observed, F.lit(n)))
            for metric, n in lookbacks
        ],
    )
