"""Data profiling for the raw transaction table, before any cleaning."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from daytally.functions.amounts import is_finite
from daytally.functions.times import parse_utc

# Given the sketch error below, this reports every value in at least 1% of rows and none under 0.5%.
HOT_KEY_FRACTION = 0.0075

# Each sketch covers a subset of the rows and undercounts a value by at most about 0.2% of them.
_NUM_SKETCHES = 64
_SKETCH_ITEMS = 2000
_REPORTED_ITEMS = 1000


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute null and exact distinct counts, min/max and max length per string or numeric column.

    Each column is scanned separately, and all statistics are derived from its value counts.
    Numeric min and max exclude NaN and infinities.
    """
    return reduce(
        DataFrame.unionByName, [_profile_column(df, field) for field in df.schema]
    )


def _profile_column(df: DataFrame, field: StructField) -> DataFrame:
    value, row_count = F.col("value"), F.col("count")
    is_string = field.dataType == StringType()
    string_value = value if is_string else F.lit(None).cast("string")
    numeric_value = (
        F.lit(None).cast("float") if is_string else F.when(is_finite(value), value)
    )
    return (
        df.groupBy(F.col(field.name).alias("value"))
        .count()
        .agg(
            F.lit(field.name).alias("column_name"),
            F.zeroifnull(F.sum(row_count)).alias("row_count"),
            F.zeroifnull(F.sum(F.when(value.isNull(), row_count))).alias("null_rows"),
            F.count(value).alias("distinct_values"),
            F.min(string_value).alias("min_text"),
            F.max(string_value).alias("max_text"),
            F.max(F.length(string_value)).alias("max_length"),
            F.min(numeric_value).alias("min_number"),
            F.max(numeric_value).alias("max_number"),
        )
    )


def profile_timestamp_formats(raw_df: DataFrame) -> DataFrame:
    """Count parseable and unparseable rows per timestamp format, with digits masked as 9.

    Parseable rows aggregate directly into one group per format; only unparseable values are
    compared as strings.
    """
    raw_time = F.col("timestamp")
    parsed_time = F.col("time")
    row_count = F.col("rows")
    return (
        raw_df.select(raw_time, parse_utc(raw_time).alias("time"))
        .groupBy(
            F.translate(raw_time, "012345678", "9" * 9).alias("shape"),
            F.when(parsed_time.isNull(), raw_time).alias("unreadable_text"),
        )
        .agg(
            F.count("*").alias("rows"),
            F.count(parsed_time).alias("readable"),
            F.min(parsed_time).alias("first"),
            F.max(parsed_time).alias("last"),
        )
        .groupBy("shape")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum("readable").alias("readable_rows"),
            F.sum(row_count - F.col("readable")).alias("unreadable_rows"),
            F.min("first").alias("first_time"),
            F.max("last").alias("last_time"),
            F.min("unreadable_text").alias("example"),
        )
    )


def find_frequent_values(
    df: DataFrame, *col_names: str, share: float = HOT_KEY_FRACTION
) -> DataFrame:
    """Find string column values, including null, estimated to occur in at least ``share`` of rows.

    A single scan builds fixed-size frequent-item sketches, so the shuffle does not grow with
    cardinality. The estimation error is less than 0.25% of the table's row count.
    """
    sketches = [
        F.call_function(
            "approx_top_k", F.col(name), F.lit(_REPORTED_ITEMS), F.lit(_SKETCH_ITEMS)
        ).alias(name)
        for name in col_names
    ]
    total_rows = df.count()
    return (
        df.withColumn("sketch_no", F.spark_partition_id() % _NUM_SKETCHES)
        .groupBy("sketch_no")
        .agg(*sketches)
        .unpivot([], list(col_names), "column_name", "items")
        .select("column_name", F.inline("items"))
        .groupBy("column_name", F.col("item").alias("value"))
        .agg(F.sum("count").alias("estimated_rows"))
        .where(F.col("estimated_rows") >= share * total_rows)
        .withColumn("table_rows", F.lit(total_rows).cast("long"))
    )
