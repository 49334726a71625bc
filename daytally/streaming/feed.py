"""Checkpointed streaming source over a landing directory of Parquet files."""

import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from daytally.errors import TableNotFoundError
from daytally.sources.files import StoragePath
from daytally.sources.keyed import KeyedTable
from daytally.sources.versioned import IdempotencyKey

# Use RocksDB because per-transaction state does not fit on the heap. Session config takes precedence.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_WRITER_FILE = "writer.json"

# Prevents queries that start concurrently from picking up each other's temporary config overrides.
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class Feed:
    """The landing directory, checkpoint location and trigger settings of a file stream.

    Without ``interval_seconds``, a job processes all available files and stops; with it, the job
    keeps running and polls for new files at that interval. ``state_partitions`` defaults to the
    session's shuffle partition count and is fixed when a stateful query first starts.
    """

    spark: SparkSession
    folder: str
    checkpoint: str
    max_bytes_per_batch: int | None = None
    interval_seconds: int | None = None
    state_partitions: int | None = None

    def read(self, schema: StructType) -> DataFrame:
        """Read the landing directory as a streaming DataFrame."""
        reader = self.spark.readStream.schema(schema).option(
            "recursiveFileLookup", True
        )
        if self.max_bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", self.max_bytes_per_batch)
        try:
            return reader.parquet(self.folder)
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                raise TableNotFoundError(
                    f"there is no landing folder at {self.folder}"
                ) from error
            raise

    def run(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, IdempotencyKey], None],
        conf_overrides: Mapping[str, str] | None = None,
    ) -> None:
        """Call ``process_batch`` on each micro-batch of ``stream_df`` until the query terminates.

        After a crash, Spark replays the last batch. The replay gets the same idempotency key, so
        commits that use the key are applied exactly once.
        """
        writer_name = self._writer_name()
        trigger_options = (
            {"processingTime": f"{self.interval_seconds} seconds"}
            if self.interval_seconds
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.checkpoint}/progress")
            .foreachBatch(
                lambda df, batch_id: process_batch(
                    df, IdempotencyKey(writer_name, batch_id)
                )
            )
            .trigger(**trigger_options)
        )
        with _QUERY_START_LOCK, self._changed(conf_overrides or {}):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def keep_current(
        self,
        agg_df: DataFrame,
        table: KeyedTable,
        pre_batch_check: Callable[[], None] | None = None,
    ) -> None:
        """Upsert the updated groups of a streaming aggregation into ``table``.

        ``pre_batch_check`` runs after a batch's files are selected. If it raises, the query stops
        and the same files are reprocessed on restart.
        """

        def process_batch(
            updates_df: DataFrame, idempotency_key: IdempotencyKey
        ) -> None:
            if pre_batch_check:
                pre_batch_check()
            if table.versions.has_applied(idempotency_key):
                # Force evaluation: Spark only commits a batch's state if the batch is computed.
                updates_df.write.format("noop").mode("append").save()
            else:
                table.upsert(updates_df, idempotency_key)

        self.run(agg_df, process_batch, self._state_settings())

    def _state_settings(self) -> dict[str, str]:
        settings = {
            key: self.spark.conf.get(key, value)
            for key, value in _STATE_STORE_DEFAULTS.items()
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        return settings

    def _writer_name(self) -> str:
        """Get or create a per-checkpoint writer name, since batch IDs restart with each checkpoint."""
        checkpoint_dir = StoragePath(self.spark, self.checkpoint)
        if not (checkpoint_dir / _WRITER_FILE).exists():
            checkpoint_dir.publish_json(
                _WRITER_FILE, {"name": f"stream {uuid.uuid4()}"}
            )
        return (checkpoint_dir / _WRITER_FILE).read_json()["name"]

    @contextmanager
    def _changed(self, conf_overrides: Mapping[str, str]) -> Iterator[None]:
        """Temporarily override the session config, which a query copies at startup."""
        conf = self.spark.conf
        original_conf = {key: conf.get(key, None) for key in conf_overrides}
        for key, value in conf_overrides.items():
            conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_conf.items():
                if value is None:
                    conf.unset(key)
                else:
                    conf.set(key, value)
