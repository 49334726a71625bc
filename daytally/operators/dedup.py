"""Deduplicate transactions, keeping the latest row per id.

Rows with the same id are ordered by timestamp and amount descending, then customer and merchant
ascending. Nulls always sort last and NaN is the greatest amount. All null ids form one group.

The ordering is encoded in a struct sort key whose minimum is the row to keep. Unlike a ranking
window, ``min`` is partially aggregated before the shuffle, runs in the same pass as other
aggregates and works as streaming state. Even a hot id with a third of the rows therefore shuffles
only one row per input task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daytally.functions.times import parse_utc
from daytally.operators.skew import HotKeys

# Ascending tie-breakers applied after timestamp and amount, and the subset that affects totals.
TIE_BREAKERS = ("customer_id", "merchant")
TOTALS_TIE_BREAKERS = ("customer_id",)

_MAX_TIME_SENTINEL = 2**63 - 1


def parse_times(raw: DataFrame) -> DataFrame:
    """Parse the ``timestamp`` string and cast ``amount`` to float, its storage type."""
    return raw.withColumns(
        {
            "timestamp": parse_utc(F.col("timestamp")),
            "amount": F.col("amount").cast("float"),
        }
    )


def build_dedup_sort_key(tie_breakers: Sequence[str] = TIE_BREAKERS) -> Column:
    """Build a struct that sorts the row to keep first and can be unpacked into its values."""
    amount = F.col("amount")
    fields = [
        F.coalesce(-F.unix_micros("timestamp"), F.lit(_MAX_TIME_SENTINEL)).alias("age"),
        F.when(amount.isNull(), 2)
        .when(F.isnan(amount), 0)
        .otherwise(1)
        .alias("amount_kind"),
        (-amount).alias("negated_amount"),
    ]
    for name in tie_breakers:
        fields += [F.isnull(name).alias(f"lacks_{name}"), F.col(name)]
    return F.struct(*fields)


def unpack_dedup_sort_key(
    sort_key_col: str, tie_breakers: Sequence[str] = TIE_BREAKERS
) -> dict[str, Column]:
    """Extract the original values, keyed by name, from a :func:`build_dedup_sort_key` column."""
    negated_micros = F.col(f"{sort_key_col}.age")
    return {
        "timestamp": F.when(
            negated_micros != _MAX_TIME_SENTINEL, F.timestamp_micros(-negated_micros)
        ),
        "amount": -F.col(f"{sort_key_col}.negated_amount"),
        **{name: F.col(f"{sort_key_col}.{name}") for name in tie_breakers},
    }


def keep_latest(
    parsed: DataFrame, *passthrough_cols: str, **aggregates: Column
) -> DataFrame:
    """Return the latest row per ``transaction_id`` from a table or stream with parsed timestamps.

    ``passthrough_cols`` are taken from the latest row and break any remaining ties. ``aggregates``
    are computed over all rows of the id. Callers that do not need ``merchant`` drop it first: as
    the last tie-breaker, it affects no other field.
    """
    tie_breakers = [
        name for name in (*TIE_BREAKERS, *passthrough_cols) if name in parsed.columns
    ]
    values = unpack_dedup_sort_key("winner", tie_breakers)
    latest_cols = [
        values[name].alias(name) for name in parsed.columns if name in values
    ]
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return (
        parsed.withColumn("winner", build_dedup_sort_key(tie_breakers))
        .groupBy("transaction_id")
        .agg(F.min("winner").alias("winner"), *agg_exprs)
        .select("transaction_id", *latest_cols, *aggregates)
    )


def get_latest_transactions(raw: DataFrame) -> DataFrame:
    """Return the latest row of each raw transaction, valid or not, with its timestamp parsed."""
    return keep_latest(parse_times(raw))


def get_latest_with_raw_time(raw: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Like :func:`get_latest_transactions`, but also keep the raw timestamp in ``time_text``."""
    with_raw_time = raw.withColumn("time_text", F.col("timestamp"))
    return keep_latest(parse_times(with_raw_time), "time_text", *passthrough_cols)


def flag_unique_ids(raw: DataFrame) -> DataFrame:
    """Add ``is_single``, true for rows whose id occurs exactly once.

    Most ids are unique, so jobs that analyse duplicates can filter them out after one shuffle.
    Rows with a hot id are known duplicates and skip that shuffle.
    """
    regular_rows, hot_rows = HotKeys.find(raw, "transaction_id").split(raw)
    is_unique = F.count("*").over(Window.partitionBy("transaction_id")) == 1
    return regular_rows.withColumn("is_single", is_unique).unionByName(
        hot_rows.withColumn("is_single", F.lit(False))
    )


def get_records_to_upsert(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the incoming rows to upsert by id, with ``action`` set to 'inserted' or 'updated'.

    Both inputs must already be deduplicated. A stored row is updated only if the incoming
    timestamp is strictly later, or is non-null where the stored one is null.
    """
    existing = stored.select(
        "transaction_id",
        F.col("timestamp").alias("stored_time"),
        F.lit(True).alias("is_known"),
    )
    incoming_time = F.col("timestamp")
    stored_time = F.col("stored_time")
    is_later = (incoming_time > stored_time) | (
        incoming_time.isNotNull() & stored_time.isNull()
    )
    action = F.when(F.isnull("is_known"), "inserted").when(is_later, "updated")
    return (
        incoming.join(existing, "transaction_id", "left")
        .select(*incoming.columns, action.alias("action"))
        .where(F.isnotnull("action"))
    )
