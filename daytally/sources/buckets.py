"""Row lookups by transaction id, using Spark bucketing to avoid shuffling the table."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from daytally.operators.skew import get_shuffle_partitions
from daytally.sources.files import RecordLog
from daytally.sources.versioned import Commit, VersionedTable

_ID_COLUMN = "transaction_id"


def read_rows_by_ids(
    table: VersionedTable, commits: Sequence[Commit], ids_df: DataFrame
) -> DataFrame:
    """Read the rows of a snapshot's ``commits`` whose ``transaction_id`` is in ``ids_df`` or null.

    Rows are read from a copy bucketed by id, so only ``ids_df`` is shuffled, whatever its size. The
    copy is stored with the snapshot's first commit and updated incrementally with missing commits.
    A crash can leave duplicate rows in it, so it is safe for minimums but not for sums.
    """
    if not commits:
        return table.read_commits([])
    spark = table.spark
    folder = table.folder_of(commits[-1]) / "_by_id"
    progress_log = RecordLog(folder / "progress")
    data_path = (folder / "buckets").path
    checkpoint = progress_log.newest() or {
        "commits": 0,
        "buckets": get_shuffle_partitions(ids_df),
    }
    buckets = checkpoint["buckets"]
    missing_commits = commits[::-1][checkpoint["commits"] :]
    new_rows_df = table.read_commits(missing_commits)
    with _temp_bucketed_table(
        spark, data_path, new_rows_df.schema, buckets
    ) as table_name:
        if missing_commits:
            new_rows_df.repartition(buckets, _ID_COLUMN).write.insertInto(table_name)
            progress_log.append({"commits": len(commits), "buckets": buckets})
        bucketed_df = spark.table(table_name)
    keys_df = (
        ids_df.select(_ID_COLUMN)
        .distinct()
        .repartition(buckets, _ID_COLUMN)
        .hint("shuffle_hash")
    )
    return bucketed_df.join(keys_df, _ID_COLUMN, "left_semi").unionByName(
        bucketed_df.where(bucketed_df[_ID_COLUMN].isNull())
    )


@contextmanager
def _temp_bucketed_table(
    spark: SparkSession, path: str, schema: StructType, buckets: int
) -> Iterator[str]:
    """Temporarily register an external bucketed table and yield its name.

    Spark only supports bucketing through its catalog. Dropping the table keeps the data files.
    """
    table_name = f"daytally_{uuid.uuid4().hex}"
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet "
        f"CLUSTERED BY ({_ID_COLUMN}) INTO {buckets} BUCKETS LOCATION '{location}'"
    )
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE {table_name}")
