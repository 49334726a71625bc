"""Replay a static table through a streaming job."""

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.operators.skew import get_shuffle_partitions
from daytally.sources.scratch import create_scratch_folder
from daytally.streaming.feed import Feed

Result = TypeVar("Result")


def replay(
    df: DataFrame,
    job: Callable[[Feed], Result],
    arrival_col: str | None = None,
    num_batches: int = 2,
) -> Result:
    """Write ``df`` to a landing directory in batches, running ``job`` after each.

    The job stops between batches and resumes from its checkpoint, as it would under a scheduler.
    Rows are batched by the ``arrival_col`` timestamp if given, and by hash otherwise.
    Returns the result of the job's last run.
    """
    spark = df.sparkSession
    scratch_dir = create_scratch_folder(spark)
    batched_df = df.withColumn(
        "delivery", _assign_delivery_batch(df, arrival_col, num_batches)
    )
    batched_df.write.partitionBy("delivery").parquet(scratch_dir.path, mode="append")
    # Spark cannot coalesce small state partitions, so cap their number based on the input size.
    max_partitions = max(
        scratch_dir.count("*/*.parquet"), spark.sparkContext.defaultParallelism
    )
    feed = Feed(
        spark,
        scratch_dir.make("landing").path,
        (scratch_dir / "checkpoint").path,
        state_partitions=min(get_shuffle_partitions(df), max_partitions),
    )
    for batch_index in range(num_batches):
        if (scratch_dir / f"delivery={batch_index}").exists():
            scratch_dir.move(f"delivery={batch_index}", "landing")
        result = job(feed)
    return result


def _assign_delivery_batch(
    df: DataFrame, arrival_col: str | None, num_batches: int
) -> Column:
    if arrival_col is None:
        return F.pmod(F.xxhash64(*df.columns), F.lit(num_batches))
    arrival_seconds = F.unix_seconds(arrival_col)
    start, end = df.agg(
        F.zeroifnull(F.min(arrival_seconds)), F.zeroifnull(F.max(arrival_seconds))
    ).first()
    return F.floor(
        F.zeroifnull(arrival_seconds - start) * num_batches / (end - start + 1)
    )
