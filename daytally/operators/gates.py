"""Data quality gates that run between pipeline steps.

Each gate has a DataFrame report and a ``require_`` function that raises
:class:`~daytally.errors.QualityGateError`, so failures cannot go unnoticed.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.errors import QualityGateError
from daytally.operators.history import TableHistory
from daytally.operators.totals import join_totals
from daytally.schemas import TOTAL_KEY

MIN_INPUT_ROWS = 100

# Rules a total must pass to be loaded, expressed as violation predicates. Empty ids and NaN totals
# pass: an empty string is not null, and NaN is not below zero.
LOAD_RULES = {
    "null_customer_id": "customer_id IS NULL",
    "null_transaction_date": "transaction_date IS NULL",
    "non_positive_total": "daily_total <= 0",
}

_EMPTY_TARGET_MESSAGE = "the serving table is empty"


def first_violated_rule() -> Column:
    """Return the name of the first load rule a total violates, or null if it passes them all."""
    return F.coalesce(
        *[F.when(F.expr(predicate), name) for name, predicate in LOAD_RULES.items()]
    )


def violation_counts(among: Column | bool = True) -> list[Column]:
    """Return one violation count aggregate per load rule, aliased to the rule name."""
    return [
        F.count_if(F.expr(predicate) & among).alias(name)
        for name, predicate in LOAD_RULES.items()
    ]


def failed_rules() -> Column:
    """Return an array of the rule names with nonzero :func:`violation_counts`."""
    return F.array_compact(
        F.array(*[F.when(F.col(name) > 0, name) for name in LOAD_RULES])
    )


def require_no_violations(counts: Mapping[str, int], total_count: int) -> None:
    """Raise if any of the :func:`violation_counts` is nonzero, listing every failed rule."""
    failures = [
        f"{name} in {counts[name]} totals" for name in LOAD_RULES if counts[name]
    ]
    if failures:
        raise QualityGateError("quality gate", failures, total_count)


def require_valid_totals(totals: DataFrame) -> None:
    """Raise if any total in a batch violates a load rule. Exact duplicates count once."""
    distinct_totals = totals.select(*TOTAL_KEY, "daily_total").distinct()
    counts = distinct_totals.agg(
        F.count("*").alias("total_count"), *violation_counts()
    ).first()
    require_no_violations(counts, counts["total_count"])


def validate_batches(batches: DataFrame) -> DataFrame:
    """Return per-rule violation counts, ``failed_rules`` and ``passed`` for each ``batch_no``.

    Exact duplicates count once. Only invalid rows need to stay distinct for that, so the valid
    rows of a batch collapse into one before the shuffle.
    """
    invalid_row = F.when(
        first_violated_rule().isNotNull(), F.struct(*TOTAL_KEY, "daily_total")
    )
    return (
        batches.select("batch_no", invalid_row.alias("offender"))
        .distinct()
        .select("batch_no", "offender.*", F.isnotnull("offender").alias("offends"))
        .groupBy("batch_no")
        .agg(*violation_counts(among=F.col("offends")))
        .withColumn("failed_rules", failed_rules())
        .withColumn("passed", F.size("failed_rules") == 0)
    )


def build_quality_report(batches: DataFrame) -> DataFrame:
    """Return one row per batch and load rule, with its violation count and pass/fail flags."""
    return (
        validate_batches(batches)
        .withColumnRenamed("passed", "batch_passed")
        .unpivot(["batch_no", "batch_passed"], list(LOAD_RULES), "rule", "violations")
        .withColumn("passed", F.col("violations") == 0)
        .select("batch_no", "rule", "violations", "passed", "batch_passed")
    )


def build_input_report(
    history: TableHistory, minimum: int = MIN_INPUT_ROWS
) -> DataFrame:
    """Report whether each version has enough live rows. Overwritten rows are not counted."""
    counts = history.row_counts().select("commit_version", "live_rows", "stored_rows")
    return counts.withColumn("passed", F.col("live_rows") >= minimum)


def require_min_rows(live_rows: DataFrame, minimum: int = MIN_INPUT_ROWS) -> int:
    """Return a snapshot's row count, raising if it is below ``minimum``."""
    row_count = live_rows.count()
    if row_count < minimum:
        raise QualityGateError(
            "input gate",
            [f"{row_count} live rows, at least {minimum} needed"],
            row_count,
        )
    return row_count


def require_not_empty(target: DataFrame) -> int:
    """Return the serving table's row count, raising if the table is empty."""
    row_count = target.count()
    if not row_count:
        raise QualityGateError("load verification", [_EMPTY_TARGET_MESSAGE], row_count)
    return row_count


def build_verification_report(
    target: DataFrame, source: DataFrame, near_sent: DataFrame | None = None
) -> DataFrame:
    """Return a one-row report on whether ``target`` contains every ``source`` total.

    Totals are compared at 32-bit precision. If ``near_sent`` is given, totals are looked up there
    and the full target is only counted. It can be any subset of the target that includes all rows
    matching a source key.
    """
    lookup_df = target if near_sent is None else near_sent
    counts = join_totals(lookup_df, source, how="right").agg(
        F.count("*").alias("source_rows"),
        F.count_if(F.isnull("stored")).alias("missing_rows"),
        F.count_if(F.col("stored") != F.col("sent")).alias("different_rows"),
    )
    mismatch_count = F.col("missing_rows") + F.col("different_rows")
    return counts.select(
        target.agg(F.count("*")).scalar().alias("target_rows"), "*"
    ).withColumn("passed", (F.col("target_rows") > 0) & (mismatch_count == 0))


def require_verified(report_df: DataFrame) -> int:
    """Return the target row count from :func:`build_verification_report`, raising on failure."""
    report = report_df.first()
    if not report["passed"]:
        failures = [] if report["target_rows"] else [_EMPTY_TARGET_MESSAGE]
        failures += [
            f"{report[name]} {name}"
            for name in ("missing_rows", "different_rows")
            if report[name]
        ]
        raise QualityGateError("load verification", failures, report["target_rows"])
    return report["target_rows"]
