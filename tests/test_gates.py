from math import nan

import pytest

from daytally.errors import QualityGateError
from daytally.operators import gates
from daytally.schemas import COMPUTED_TOTALS
from tests.tables import make_df, january, make_serving_df


def verify_load(target_df, sent):
    return gates.require_verified(gates.build_verification_report(target_df, sent))


def test_quality_gate_reports_all_failed_rules_and_counts_duplicates_once(spark):
    totals_df = make_df(
        spark, [(None, None, 0.0)] * 2 + [(None, january(1), 1.0)], COMPUTED_TOTALS
    )
    with pytest.raises(QualityGateError) as exc_info:
        gates.require_valid_totals(totals_df)
    assert exc_info.value.failures == (
        "null_customer_id in 2 totals",
        "null_transaction_date in 1 totals",
        "non_positive_total in 1 totals",
    )


def test_quality_gate_accepts_empty_customer_id_and_nan_total(spark):
    gates.require_valid_totals(make_df(spark, [("", january(1), nan)], COMPUTED_TOTALS))


def test_min_row_count_defaults_to_100_and_is_configurable(spark):
    assert gates.require_min_rows(spark.range(100)) == 100
    assert gates.require_min_rows(spark.range(3), minimum=3) == 3
    with pytest.raises(QualityGateError) as exc_info:
        gates.require_min_rows(spark.range(99))
    assert exc_info.value.rows_checked == 99


def test_empty_serving_table_fails_verification(spark):
    empty_df = make_serving_df(spark, [])
    with pytest.raises(QualityGateError, match="empty"):
        gates.require_not_empty(empty_df)
    with pytest.raises(QualityGateError, match="empty"):
        verify_load(empty_df, sent=empty_df)


def test_verification_compares_as_float32_and_reports_missing_and_mismatched_rows(
    spark,
):
    day = january(1)
    target_df = make_serving_df(
        spark, [("a", day, 0.1), ("b", day, nan), ("c", day, None)]
    )
    matching_rows = [("a", day, 0.1), ("b", day, nan)]
    assert verify_load(target_df, make_df(spark, matching_rows, COMPUTED_TOTALS)) == 3
    with pytest.raises(QualityGateError, match="1 missing_rows; 1 different_rows"):
        verify_load(
            target_df, make_df(spark, [("c", day, 1), ("d", day, 1)], COMPUTED_TOTALS)
        )
