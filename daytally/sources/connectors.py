"""Connectors for external tables, using any data source on Spark's classpath."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from daytally.errors import TableNotFoundError
from daytally.schemas import require_columns
from daytally.sources.files import StoragePath, RecordLog

_PLAIN_FILE_FORMATS = {"avro", "csv", "json", "orc", "parquet", "text", "xml"}
_TABLE_NOT_FOUND_ERRORS = (
    "PATH_NOT_FOUND",
    "UNABLE_TO_INFER_SCHEMA",
    "TABLE_OR_VIEW_NOT_FOUND",
)


@dataclass(frozen=True)
class Connector:
    """A data source ``format`` and the ``options`` that identify one of its tables.

    Options may contain credentials, so they are excluded from the repr.
    """

    format: str
    options: Mapping[str, str] = field(repr=False)

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the columns in ``schema``, raising if any is missing or has the wrong type."""
        df = self.load(spark)
        require_columns(df.schema, schema, f"the {self.format} source")
        return df.select(schema.names)

    def load(self, spark: SparkSession) -> DataFrame:
        """Load the table without schema validation."""
        try:
            return spark.read.format(self.format).options(**self._current(spark)).load()
        except AnalysisException as error:
            if error.getCondition() in _TABLE_NOT_FOUND_ERRORS:
                raise TableNotFoundError(
                    f"the {self.format} source has no such table"
                ) from error
            raise

    def append(self, df: DataFrame) -> None:
        """Write in append mode, which a store with a primary key treats as an upsert."""
        options = self._current(df.sparkSession)
        df.write.format(self.format).options(**options).mode("append").save()

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the table, which is Spark's only generic way to delete rows.

        For plain file formats, an in-place overwrite would delete the existing files first. Rows
        are instead written to a new subfolder, which is committed to the ``_current`` log once the
        write completes.
        """
        writer = df.write.format(self.format).options(**self.options)
        if generation_log := self._generations(df.sparkSession):
            subfolder = f"_generation-{uuid.uuid4().hex}/rows"
            writer.option("path", f"{self.options['path']}/{subfolder}").save()
            generation_log.append({"folder": subfolder})
        else:
            writer.mode("overwrite").save()

    def _generations(self, spark: SparkSession) -> RecordLog | None:
        if _PLAIN_FILE_FORMATS.isdisjoint(self.format.lower().split(".")):
            return None
        return RecordLog(StoragePath(spark, self.options["path"]) / "_current")

    def _current(self, spark: SparkSession) -> Mapping[str, str]:
        generation_log = self._generations(spark)
        if latest_record := generation_log and generation_log.newest():
            return {
                **self.options,
                "path": f"{self.options['path']}/{latest_record['folder']}",
            }
        return self.options
