"""Per-commit statistics for the transaction table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daytally.functions.amounts import is_positive_finite
from daytally.functions.sketches import distinct_estimate, distinct_sketch
from daytally.operators.broadcasts import materialize_if_small
from daytally.operators.history import TableHistory

# Gives about 0.4% standard error and uses at most 64 KiB per commit.
_ID_SKETCH_BITS = 16

# Histogram bin width on the log scale; 32-bit amounts span 769 bins.
BIN_WIDTH = 0.25

# Two-sample Kolmogorov-Smirnov critical value at a significance level of 0.001.
_KS_CRITICAL_VALUE = 1.95


def distinct_ids(history: TableHistory) -> DataFrame:
    """Estimate the number of distinct transaction ids, per commit and cumulatively.

    Only one HyperLogLog sketch per commit is shuffled, instead of the ids.
    """
    sketches_df = history.rows.groupBy("commit_version").agg(
        F.count("*").alias("rows_written"),
        distinct_sketch(F.col("transaction_id"), _ID_SKETCH_BITS).alias("ids"),
    )
    cumulative_sketch = F.hll_union_agg("ids").over(Window.orderBy("commit_version"))
    return history.commits.join(sketches_df, "commit_version", "left").select(
        "commit_version",
        F.zeroifnull("rows_written").alias("rows_written"),
        distinct_estimate(F.col("ids")).alias("distinct_ids"),
        distinct_estimate(cumulative_sketch).alias("ids_ever_seen"),
    )


def compute_amount_drift(history: TableHistory, tolerance: float = 0.1) -> DataFrame:
    """Measure the drift of each commit's positive, finite amounts against all earlier commits.

    This detects a source switching to cents or another currency, which violates no load rule.
    ``distance`` is the Kolmogorov-Smirnov statistic over binned amounts, from 0 (identical) to 1
    (no overlap), and null if either sample is empty. A commit has ``drifted`` if its distance
    exceeds both ``tolerance`` and the significance threshold. Only one count per commit and bin
    is shuffled.
    """
    histogram_df = materialize_if_small(
        history.rows.where(is_positive_finite(F.col("amount")))
        .groupBy("commit_version", F.floor(F.log("amount") / BIN_WIDTH).alias("band"))
        .agg(F.count("*").alias("amounts"))
    )
    min_bin, max_bin = histogram_df.agg(
        F.zeroifnull(F.min("band")), F.zeroifnull(F.max("band"))
    ).first()
    start = Window.unboundedPreceding
    end = Window.unboundedFollowing
    baseline_window = (
        Window.partitionBy("band").orderBy("commit_version").rowsBetween(start, -1)
    )
    cdf_window = Window.partitionBy("commit_version").orderBy("band")

    def compute_cdf(col_name: str) -> Column:
        total = F.sum(col_name).over(cdf_window.rowsBetween(start, end))
        return F.try_divide(F.sum(col_name).over(cdf_window), total)

    distance = F.col("distance")
    sample_size_factor = F.sqrt(1 / F.col("amounts") + 1 / F.col("earlier_amounts"))
    has_drifted = distance > F.greatest(
        F.lit(tolerance), _KS_CRITICAL_VALUE * sample_size_factor
    )
    return (
        history.commits.select("commit_version")
        .withColumn("band", F.explode(F.sequence(F.lit(min_bin), F.lit(max_bin))))
        .join(histogram_df, ["commit_version", "band"], "left")
        .fillna(0)
        .withColumn(
            "earlier_amounts", F.zeroifnull(F.sum("amounts").over(baseline_window))
        )
        .withColumn(
            "gap", F.abs(compute_cdf("amounts") - compute_cdf("earlier_amounts"))
        )
        .groupBy("commit_version")
        .agg(
            F.sum("amounts").alias("amounts"),
            F.sum("earlier_amounts").alias("earlier_amounts"),
            F.max("gap").alias("distance"),
        )
        .withColumn("drifted", F.when(distance.isNull(), False).otherwise(has_drifted))
    )
