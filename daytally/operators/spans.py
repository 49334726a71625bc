"""Process all versions of the transaction table at once, without rebuilding each snapshot.

A span is a row with its validity interval in commit log steps: ``from_step`` (inclusive) to
``until_step`` (exclusive). Each stored row is read and shuffled once, however many snapshots
contain it. Hot ids and all totals are pre-aggregated to one row per commit before any window, so
the largest window partition is bounded by the length of the commit log, not by the data volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daytally.functions.amounts import round_to_cents, valid_amount
from daytally.operators.broadcasts import broadcast_if_small
from daytally.operators.cleaning import with_transaction_date
from daytally.operators.dedup import (
    TOTALS_TIE_BREAKERS,
    TIE_BREAKERS,
    parse_times,
    build_dedup_sort_key,
    unpack_dedup_sort_key,
)
from daytally.operators.gates import (
    LOAD_RULES,
    MIN_INPUT_ROWS,
    failed_rules,
    violation_counts,
)
from daytally.operators.history import TableHistory
from daytally.operators.skew import HotKeys
from daytally.operators.totals import (
    to_serving_schema,
    has_total,
    stage_count_aggregates,
)
from daytally.schemas import TOTAL_KEY


def _build_latest_record_spans(
    history: TableHistory, tie_breakers: Sequence[str]
) -> DataFrame:
    """Build spans of each id's latest record (``winner``), valid until superseded or overwritten."""
    records_df = parse_times(history.rows).select(
        "transaction_id",
        "commit_version",
        build_dedup_sort_key(tie_breakers).alias("winner"),
    )
    non_hot_df, hot_df = HotKeys.find(history.rows, "transaction_id").split(records_df)
    deduped_hot_df = hot_df.groupBy("transaction_id", "commit_version").agg(
        F.min("winner").alias("winner")
    )
    steps_df = broadcast_if_small(
        history.timeline().select("commit_version", "step", "end_step")
    )
    window = Window.partitionBy("transaction_id", "end_step").orderBy("step", "winner")
    previous_latest = F.min("winner").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        non_hot_df.unionByName(deduped_hot_df)
        .join(steps_df, "commit_version")
        .repartition("transaction_id")
        .withColumn("standing", previous_latest)
        .where(F.isnull("standing") | (F.col("winner") < F.col("standing")))
        .select(
            "transaction_id",
            "winner",
            "commit_version",
            "end_step",
            F.col("step").alias("from_step"),
            F.coalesce(F.lead("step").over(window), "end_step").alias("until_step"),
        )
    )


def build_transaction_states(history: TableHistory) -> DataFrame:
    """Return one row per id and contiguous version range in which its latest record is unchanged.

    An overwrite with identical values extends a range; absence from any snapshot ends it. Only
    spans that start a range are kept, and each supplies the end step of the previous range.
    """
    window = Window.partitionBy("transaction_id").orderBy("end_step", "from_step")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    previous_end = F.lag("end_step").over(window)
    is_unchanged = F.lag("winner").over(window) == F.col("winner")
    boundary_cols = {
        "continues": (previous_end == F.col("from_step")) & is_unchanged,
        "previous_until": F.least(previous_end, "from_step"),
        "last_until": F.max("end_step").over(full_window),
    }
    end_versions_df = history.timeline().select(
        (F.col("step") + 1).alias("until_step"),
        F.col("commit_version").alias("to_version"),
        F.lead("step").over(Window.orderBy("step")).isNull().alias("is_current"),
    )
    value_cols = unpack_dedup_sort_key("winner")
    return (
        _build_latest_record_spans(history, TIE_BREAKERS)
        .where(F.isnotnull("transaction_id"))
        .withColumns(boundary_cols)
        .where(~F.col("continues").eqNullSafe(True))
        .withColumn(
            "until_step",
            F.coalesce(F.lead("previous_until").over(window), "last_until"),
        )
        .join(broadcast_if_small(end_versions_df), "until_step")
        .select(
            "transaction_id",
            F.col("commit_version").alias("from_version"),
            "to_version",
            "is_current",
            *[
                value_cols[c].alias(c)
                for c in ("customer_id", "amount", "timestamp", "merchant")
            ],
        )
    )


def build_daily_stats_spans(history: TableHistory) -> DataFrame:
    """Build spans of ``daily_total``, ``transactions`` and ``kept_rows`` per customer and date.

    Most transactions stay current until the next overwrite; they are emitted once and carried
    forward by a running sum. Those superseded earlier are emitted at every step of their span.
    Nothing is subtracted, so a NaN or a huge amount cannot affect totals after it is corrected.
    """
    amount = valid_amount(F.col("amount"))
    measures = {
        "daily_total": amount,
        "transactions": amount.isNotNull().cast("int"),
        "kept_rows": F.lit(1),
    }
    from_step = F.col("from_step")
    until_step = F.col("until_step")
    is_final = until_step == F.col("end_step")
    is_interim = ~is_final & (F.col("step") < until_step)
    emit_steps = F.sequence(
        from_step, F.when(is_final, from_step).otherwise(until_step)
    )
    step_totals_df = (
        _build_latest_record_spans(history, TOTALS_TIE_BREAKERS)
        .withColumns(unpack_dedup_sort_key("winner", TOTALS_TIE_BREAKERS))
        .transform(with_transaction_date)
        .withColumn("step", F.explode(emit_steps))
        .groupBy(*TOTAL_KEY, "end_step", "step")
        .agg(
            *[
                F.sum(F.when(is_final, v)).alias(f"lasting_{n}")
                for n, v in measures.items()
            ],
            *[
                F.sum(F.when(is_interim, v)).alias(f"interim_{n}")
                for n, v in measures.items()
            ],
        )
    )
    window = Window.partitionBy(*TOTAL_KEY, "end_step").orderBy("step")

    def compute_measure(name: str) -> Column:
        running_sum = F.sum(f"lasting_{name}").over(window)
        return (F.zeroifnull(running_sum) + F.zeroifnull(f"interim_{name}")).alias(name)

    return step_totals_df.select(
        *TOTAL_KEY,
        F.col("step").alias("from_step"),
        F.coalesce(F.lead("step").over(window), "end_step").alias("until_step"),
        *map(compute_measure, measures),
    ).withColumn("daily_total", round_to_cents(F.col("daily_total")))


def validate_versions(
    history: TableHistory,
    stats_df: DataFrame | None = None,
    minimum: int = MIN_INPUT_ROWS,
) -> DataFrame:
    """Return the stage counts and quality gate results for every version's snapshot.

    Pass ``stats_df`` to reuse the history's :func:`build_daily_stats_spans` output. Each span adds
    its counts at ``from_step`` and subtracts them at ``until_step``; a running sum of these deltas
    over the commit log gives the counts per version.
    """
    stats_df = build_daily_stats_spans(history) if stats_df is None else stats_df
    count_cols = ["kept_rows", "valid_rows", "total_count", *LOAD_RULES]
    signs = F.create_map("from_step", F.lit(1), "until_step", F.lit(-1))
    deltas_df = (
        stats_df.groupBy("from_step", "until_step")
        .agg(*stage_count_aggregates(), *violation_counts(among=has_total()))
        .select(*count_cols, F.explode(signs).alias("step", "sign"))
        .groupBy("step")
        .agg(*[F.sum(F.col(name) * F.col("sign")).alias(name) for name in count_cols])
    )
    min_rows_violation = F.array(F.when(F.col("live_rows") < minimum, "too_few_rows"))
    return (
        history.row_counts()
        .join(deltas_df, "step", "left")
        .fillna(0, count_cols)
        .withColumns(
            {name: F.sum(name).over(Window.orderBy("step")) for name in count_cols}
        )
        .withColumn(
            "failed_rules",
            F.concat(F.array_compact(min_rows_violation), failed_rules()),
        )
        .select(
            "commit_version",
            F.col("live_rows").alias("raw_rows"),
            (F.col("live_rows") - F.col("kept_rows")).alias("duplicates_removed"),
            (F.col("kept_rows") - F.col("valid_rows")).alias("invalid_removed"),
            "total_count",
            F.col("null_customer_id").alias("null_customer_totals"),
            F.col("null_transaction_date").alias("null_date_totals"),
            F.col("non_positive_total").alias("non_positive_totals"),
            (F.size("failed_rules") == 0).alias("passed"),
            "failed_rules",
        )
    )


def get_last_loaded_totals(stats_df: DataFrame, validation_df: DataFrame) -> DataFrame:
    """Return each key's total and ``loaded_version`` from the last passing version containing it.

    This is equivalent to upserting every passing version in order.
    """
    window = Window.orderBy("commit_version")
    passing_version = F.when(F.col("passed"), F.struct("step", "commit_version"))
    last_load_df = validation_df.withColumn("step", F.row_number().over(window)).select(
        (F.col("step") + 1).alias("until_step"),
        F.max(passing_version).over(window).alias("load"),
    )
    loaded_df = (
        stats_df.where(has_total())
        .join(broadcast_if_small(last_load_df), "until_step")
        .where(F.col("load.step") >= F.col("from_step"))
        .groupBy(*TOTAL_KEY)
        .agg(
            F.max_by("daily_total", "load.commit_version").alias("daily_total"),
            F.max("load.commit_version").alias("loaded_version"),
        )
    )
    return to_serving_schema(loaded_df, "loaded_version")
