"""Daily, weekly and monthly reports across all customers, from positive, finite serving totals."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, LongType

from daytally.functions.amounts import round_to_cents
from daytally.functions.sketches import distinct_estimate, distinct_sketch
from daytally.operators.totals import filter_spending_days
from daytally.schemas import columns
from daytally.sources.keyed import KeyedTable

DAY_SUMMARIES = columns(
    transaction_date=DateType(), customers=LongType(), sketch=BinaryType()
)

# About 0.6% standard error, for at most 32 KiB per date.
_CUSTOMER_SKETCH_BITS = 15


def compute_monthly_rollup(serving_df: DataFrame) -> DataFrame:
    """Roll up spend to the 'customer_month', 'customer', 'month' and 'all' levels.

    Each level is aggregated from a finer grain that is already grouped by customer, so the table is
    scanned and shuffled once and exact customer counts need no distinct aggregate.
    """

    def roll_up(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.sum("customer_days").alias("customer_days"),
            (F.lit(1).cast("long") if "customer_id" in keys else F.count("*")).alias(
                "customers"
            ),
            F.sum("spend").alias("spend"),
            F.max("largest_day").alias("largest_day"),
        )

    daily_df = filter_spending_days(serving_df).select(
        "customer_id",
        F.trunc("transaction_date", "month").alias("month"),
        F.lit(1).alias("customer_days"),
        F.col("daily_total").alias("spend"),
        F.col("daily_total").alias("largest_day"),
    )
    customer_months_df = roll_up(daily_df, "customer_id", "month")
    customers_df = roll_up(customer_months_df, "customer_id")
    levels = {
        "customer_month": customer_months_df,
        "customer": customers_df,
        "month": roll_up(customer_months_df, "month"),
        "all": roll_up(customers_df).where(F.col("customers") > 0),
    }
    level_dfs = [
        df.select(F.lit(level).alias("level"), "*") for level, df in levels.items()
    ]
    rollup_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), level_dfs
    )
    return rollup_df.withColumn("spend", round_to_cents(F.col("spend")))


def get_top_customers(serving_df: DataFrame, per_day: int = 10) -> DataFrame:
    """Return each day's top customers by spend, with their share of that day's total.

    Spark applies the limit in every task before the shuffle, so no task sorts a whole day.
    """
    daily_df = filter_spending_days(serving_df)
    window = Window.partitionBy("transaction_date").orderBy(
        F.desc("daily_total"), "customer_id"
    )
    day_spend_df = daily_df.groupBy("transaction_date").agg(
        F.sum("daily_total").alias("day_spend")
    )
    return (
        daily_df.withColumn("position", F.row_number().over(window))
        .where(F.col("position") <= per_day)
        .join(day_spend_df, "transaction_date")
        .withColumn("day_share", F.col("daily_total") / F.col("day_spend"))
        .select(
            "transaction_date", "position", "customer_id", "daily_total", "day_share"
        )
    )


def compute_weekly_cohorts(serving_df: DataFrame) -> DataFrame:
    """Compute weekly retention and spend for customer cohorts defined by first spending week."""
    first_week = F.min("week").over(Window.partitionBy("customer_id"))
    week_no = (F.datediff("week", "cohort_week") / 7).cast("int")
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_week"))
    return (
        filter_spending_days(serving_df)
        .groupBy("customer_id", F.trunc("transaction_date", "week").alias("week"))
        .agg(F.sum("daily_total").alias("spend"))
        .withColumn("cohort_week", first_week)
        .groupBy("cohort_week", week_no.alias("week_no"))
        .agg(
            F.count("*").alias("active_customers"),
            round_to_cents(F.sum("spend")).alias("spend"),
        )
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", F.col("active_customers") / F.col("cohort_size"))
        .select(
            "cohort_week",
            "week_no",
            "cohort_size",
            "active_customers",
            "retention",
            "spend",
        )
    )


def store_day_summaries(serving_df: DataFrame, path: str) -> KeyedTable:
    """Upsert each date's customer count and HyperLogLog sketch, leaving other dates unchanged."""
    table = KeyedTable.create(
        serving_df.sparkSession, path, DAY_SUMMARIES, ["transaction_date"]
    )
    sketch = distinct_sketch(F.col("customer_id"), _CUSTOMER_SKETCH_BITS)
    grouped_by_date = filter_spending_days(serving_df).groupBy("transaction_date")
    table.upsert(
        grouped_by_date.agg(F.count("*").alias("customers"), sketch.alias("sketch"))
    )
    return table


def active_customers(summaries_df: DataFrame) -> DataFrame:
    """Compute daily active customers and rolling 7- and 30-day estimates from daily summaries."""
    age, sketch = F.col("age"), F.col("sketch")
    return (
        summaries_df.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(29))))
        .groupBy(F.date_add("transaction_date", age).alias("transaction_date"))
        .agg(
            F.max(F.when(age == 0, F.col("customers"))).alias("active_1d"),
            distinct_estimate(F.hll_union_agg(F.when(age < 7, sketch))).alias(
                "active_7d"
            ),
            distinct_estimate(F.hll_union_agg(sketch)).alias("active_30d"),
        )
        .where(F.isnotnull("active_1d"))
    )
