"""Diff two versions of the transaction table, or one version before and after timestamp repair.

Both sides are deduplicated in a single aggregation, so shared rows are read once and no join is
needed. A version of None means the empty table before the first commit.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.functions.amounts import is_valid_amount, round_to_cents
from daytally.functions.times import parse_leniently
from daytally.operators.cleaning import with_transaction_date
from daytally.operators.dedup import (
    TOTALS_TIE_BREAKERS,
    TIE_BREAKERS,
    parse_times,
    build_dedup_sort_key,
    unpack_dedup_sort_key,
)
from daytally.operators.history import TableHistory
from daytally.schemas import TOTAL_KEY

_SIDES = ("old", "new")


def _pair_latest_records(
    history: TableHistory,
    old_version: int | None,
    new_version: int | None,
    tie_breakers: Sequence[str],
) -> DataFrame:
    old_range = history.range_of(old_version)
    new_range = history.range_of(new_version)
    return (
        parse_times(history.rows_in(old_range, new_range))
        .withColumn("row", build_dedup_sort_key(tie_breakers))
        .groupBy("transaction_id")
        .agg(
            F.min(F.when(old_range.holds_row(), F.col("row"))).alias("old"),
            F.min(F.when(new_range.holds_row(), F.col("row"))).alias("new"),
        )
    )


def changed_transactions(
    history: TableHistory, old_version: int | None, new_version: int | None
) -> DataFrame:
    """Return ids whose latest row was 'inserted', 'deleted' or 'updated', with old/new values."""
    change_type = F.when(F.isnull("old"), "inserted").when(F.isnull("new"), "deleted")
    values_by_side = {side: unpack_dedup_sort_key(side) for side in _SIDES}
    return (
        _pair_latest_records(history, old_version, new_version, TIE_BREAKERS)
        .where(F.isnotnull("transaction_id") & ~F.equal_null("old", "new"))
        .select(
            "transaction_id",
            change_type.otherwise("updated").alias("change"),
            *[
                values_by_side[side][name].alias(f"{side}_{name}")
                for name in ("customer_id", "amount", "timestamp", "merchant")
                for side in _SIDES
            ],
        )
    )


def changed_totals(
    history: TableHistory, old_version: int | None, new_version: int | None
) -> DataFrame:
    """Return daily totals that were 'added', 'removed' or 'changed', with old/new values."""
    return _diff_paired_totals(
        _pair_latest_records(history, old_version, new_version, TOTALS_TIE_BREAKERS)
    )


def diff_totals_after_repair(raw: DataFrame) -> DataFrame:
    """Return daily totals that repairing unparseable timestamps would add, remove or change.

    A repaired row moves from the null date to its actual date, and may now supersede the row that
    deduplication previously kept.
    """
    paired_records = (
        raw.withColumn("time_text", F.col("timestamp"))
        .transform(parse_times)
        .withColumn("old", build_dedup_sort_key(TOTALS_TIE_BREAKERS))
        .withColumn("unreadable", F.when(F.isnull("timestamp"), F.col("time_text")))
        .withColumn(
            "timestamp", F.coalesce("timestamp", parse_leniently(F.col("unreadable")))
        )
        .withColumn("new", build_dedup_sort_key(TOTALS_TIE_BREAKERS))
        .groupBy("transaction_id")
        .agg(*[F.min(side).alias(side) for side in _SIDES])
    )
    return _diff_paired_totals(paired_records)


def _diff_paired_totals(paired_records: DataFrame) -> DataFrame:
    total_exprs = [
        round_to_cents(F.sum(F.when(F.col("side") == side, F.col("amount")))).alias(
            f"{side}_total"
        )
        for side in _SIDES
    ]
    change_type = F.when(F.isnull("old_total"), "added").when(
        F.isnull("new_total"), "removed"
    )
    return (
        paired_records.unpivot([], list(_SIDES), "side", "winner")
        .withColumns(unpack_dedup_sort_key("winner", TOTALS_TIE_BREAKERS))
        .where(is_valid_amount(F.col("amount")))
        .transform(with_transaction_date)
        .groupBy(*TOTAL_KEY)
        .agg(*total_exprs)
        .where(~F.equal_null("old_total", "new_total"))
        .select(
            *TOTAL_KEY,
            change_type.otherwise("changed").alias("change"),
            "old_total",
            "new_total",
        )
    )
