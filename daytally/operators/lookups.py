"""Customer lookups against the serving table.

Each customer has at most one row per calendar date, so per-customer window partitions stay small
regardless of transaction volume.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daytally.functions.names import canonical_id
from daytally.operators.skew import HotKeys


def newest_first(serving: DataFrame) -> DataFrame:
    """Add ``position``, the row number per customer, starting at 1 for the latest date."""
    customer_window = Window.partitionBy("customer_id").orderBy(
        F.desc("transaction_date")
    )
    return serving.withColumn("position", F.row_number().over(customer_window))


def get_customer_totals(
    serving: DataFrame, customer_id: str, since: date | None = None
) -> DataFrame:
    """Return a customer's totals ranked newest first, optionally from ``since`` onwards.

    Both filters are pushed down to the scan.
    """
    totals = serving.where(F.col("customer_id") == customer_id)
    if since is not None:
        totals = totals.where(F.col("transaction_date") >= since)
    return newest_first(totals)


def get_requested_totals(serving: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the totals matching each request, or one row with ``position`` 0 if none match.

    Positions start from the latest date, so they are independent of the request and computed once
    per customer. Requests for a hot customer are spread across tasks to mitigate skew.
    """
    requested_totals = serving.join(
        requests.select("customer_id").distinct(), "customer_id", "left_semi"
    )
    in_range = F.isnull("from_date") | (F.col("transaction_date") >= F.col("from_date"))
    results = HotKeys.find(requests, "customer_id").join(
        requests,
        newest_first(requested_totals),
        spread_by="request_id",
        how="left",
        condition=in_range,
    )
    return results.select(
        "request_id",
        F.coalesce("position", F.lit(0)).alias("position"),
        "customer_id",
        "transaction_date",
        "daily_total",
    )


def find_unmatched_requests(serving: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the requests that match no stored row, each with a ``reason``.

    The reason is 'no_customer_id', 'no_later_totals' (the customer's rows end at ``latest_date``),
    'other_spelling' (the id exists with different case or padding, given in ``stored_as``) or
    'unknown_customer'. Each customer is looked up once, regardless of the number of requests.
    """
    latest_dates = serving.groupBy("customer_id").agg(
        F.max("transaction_date").alias("latest_date")
    )
    canonical_id_col = canonical_id(F.col("customer_id")).alias("canonical_id")
    id_lookup = latest_dates.groupBy(canonical_id_col).agg(
        F.max_by("customer_id", F.struct("latest_date", "customer_id")).alias(
            "stored_as"
        )
    )
    customer_matches = (
        requests.select("customer_id")
        .distinct()
        .join(latest_dates, "customer_id", "left")
        .select("*", canonical_id_col)
        .join(id_lookup, "canonical_id")
    )
    latest_date = F.col("latest_date")
    is_stored = F.isnotnull("latest_date")
    reason = (
        F.when(F.isnull("customer_id"), "no_customer_id")
        .when(is_stored, "no_later_totals")
        .when(F.isnotnull("stored_as"), "other_spelling")
        .otherwise("unknown_customer")
    )
    return (
        HotKeys.find(requests, "customer_id")
        .join(requests, customer_matches, spread_by="request_id", how="left")
        .where(~is_stored | (latest_date < F.col("from_date")))
        .select(
            *requests.columns,
            reason.alias("reason"),
            latest_date,
            F.when(~is_stored, F.col("stored_as")).alias("stored_as"),
        )
    )


def get_latest_totals(serving: DataFrame) -> DataFrame:
    """Return each customer's latest total, date range, row count and last update time."""
    return serving.groupBy("customer_id").agg(
        F.max("transaction_date").alias("latest_date"),
        F.max_by("daily_total", "transaction_date").alias("latest_total"),
        F.min("transaction_date").alias("first_date"),
        F.count("*").alias("stored_days"),
        F.max("updated_at").alias("last_updated_at"),
    )
