"""CSV export of the serving table, sorted by key when the files are read in name order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType, LongType, StringType

from daytally.operators.ordering import number_rows
from daytally.schemas import TOTAL_KEY, columns

EXPORTED_TOTALS = columns(
    position=LongType(),
    customer_id=StringType(),
    transaction_date=StringType(),
    daily_total=FloatType(),
)

# RFC 4180 quoting without trimming, so that any customer id round-trips unchanged.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_export(serving_df: DataFrame, path: str) -> None:
    """Write all totals, numbered from 1 by customer and date, to a folder that must not exist."""
    numbered_df = number_rows(
        serving_df, [F.col(name) for name in TOTAL_KEY], "position"
    )
    export_df = numbered_df.to(EXPORTED_TOTALS).sortWithinPartitions("position")
    export_df.write.csv(path, quoteAll=True, **_CSV_OPTIONS)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV export. Empty totals become null; empty ids stay empty, as keys are never null."""
    df = spark.read.csv(
        path, EXPORTED_TOTALS, multiLine=True, mode="FAILFAST", **_CSV_OPTIONS
    )
    return df.fillna({"customer_id": ""})
