"""Compute the effect of loading totals into the serving table, for all batches at once."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daytally.operators.broadcasts import broadcast_if_small, materialize_if_small
from daytally.operators.gates import validate_batches
from daytally.operators.totals import to_serving_schema, join_totals
from daytally.schemas import TOTAL_KEY


def get_accepted_rows(batches: DataFrame, validation_results: DataFrame) -> DataFrame:
    """Return the rows from batches that passed the quality gate."""
    passed_batches = broadcast_if_small(
        validation_results.where("passed").select("batch_no")
    )
    return batches.join(passed_batches, "batch_no", "left_semi")


def get_latest_per_key(batches: DataFrame) -> DataFrame:
    """Return each key's total from its highest-numbered batch, recorded in ``last_batch_no``."""
    latest_totals = batches.groupBy(*TOTAL_KEY).agg(
        F.max_by("daily_total", "batch_no").alias("daily_total"),
        F.max("batch_no").alias("last_batch_no"),
    )
    return to_serving_schema(latest_totals, "last_batch_no")


def exclude_loaded_totals(incoming: DataFrame, loaded: DataFrame) -> DataFrame:
    """Drop ``incoming`` totals whose key was already ``loaded`` from the same or a later batch."""
    loaded_keys = loaded.select(*TOTAL_KEY, "last_batch_no").toDF(
        "customer", "date", "batch_no"
    )
    is_already_loaded = [
        F.col("customer_id") == F.col("customer"),
        F.col("transaction_date") == F.col("date"),
        F.col("last_batch_no") <= F.col("batch_no"),
    ]
    return incoming.join(loaded_keys, is_already_loaded, "left_anti")


def count_batch_changes(serving: DataFrame, batches: DataFrame) -> DataFrame:
    """Count inserted, changed and unchanged keys per batch, along with the resulting table size.

    A batch that fails the quality gate is not ``applied`` and changes nothing. Each write is
    compared with the previous write for its key, so the table is read once regardless of the
    number of batches. Existing rows are treated as an initial batch with a null ``batch_no``.
    """
    validation_results = materialize_if_small(
        validate_batches(batches).select("batch_no", "passed")
    )
    writes = to_serving_schema(serving).unionByName(
        to_serving_schema(
            get_accepted_rows(batches, validation_results), "batch_no"
        ).distinct(),
        allowMissingColumns=True,
    )
    current = F.struct("daily_total")
    previous = F.col("previous")
    counts = (
        writes.withColumn(
            "previous",
            F.lag(current).over(Window.partitionBy(*TOTAL_KEY).orderBy("batch_no")),
        )
        .groupBy("batch_no")
        .agg(
            F.count_if(previous.isNull()).alias("inserted_keys"),
            F.count_if(previous != current).alias("changed_keys"),
            F.count_if(previous == current).alias("unchanged_keys"),
        )
    )
    return (
        validation_results.withColumnRenamed("passed", "applied")
        .join(counts, "batch_no", "full")
        .fillna(0, ["inserted_keys", "changed_keys", "unchanged_keys"])
        .withColumn(
            "target_rows", F.sum("inserted_keys").over(Window.orderBy("batch_no"))
        )
        .where(F.isnotnull("batch_no"))
    )


def dry_run(serving: DataFrame, totals: DataFrame) -> DataFrame:
    """Preview an upsert of ``totals``: count new, changed, unchanged and untouched keys by date."""
    stored, incoming = F.col("stored"), F.col("sent")
    return (
        join_totals(serving, totals.dropna(subset=TOTAL_KEY))
        .groupBy("transaction_date")
        .agg(
            F.count_if(stored.isNull()).alias("new_keys"),
            F.count_if(stored != incoming).alias("changed_keys"),
            F.count_if(stored == incoming).alias("unchanged_keys"),
            F.count_if(incoming.isNull()).alias("untouched_keys"),
        )
    )


def diff_serving_totals(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return keys that differ between two serving snapshots, with ``change`` and old/new totals."""
    old_value = F.col("stored")
    new_value = F.col("sent")
    change_type = (
        F.when(old_value.isNull(), "inserted")
        .when(new_value.isNull(), "deleted")
        .otherwise("updated")
    )
    return (
        join_totals(old_df, new_df)
        .where(~F.equal_null(old_value, new_value))
        .select(
            *TOTAL_KEY,
            change_type.alias("change"),
            old_value["daily_total"].alias("old_total"),
            new_value["daily_total"].alias("new_total"),
        )
    )


def find_stale_keys(stored: DataFrame, totals: DataFrame) -> DataFrame:
    """Return the stored keys that are missing from ``totals``."""
    return stored.select(*TOTAL_KEY).join(totals, list(TOTAL_KEY), "left_anti")
