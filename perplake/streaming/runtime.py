"""Shared streaming runtime: Parquet file source, checkpointing and upserts into a keyed table."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from perplake.folders import ScratchSpace
from perplake.sources.table import KeyedTable

_STATE_STORE_OPTION = "spark.sql.streaming.stateStore.providerClass"

# State is unbounded without a watermark, so store it on disk with incremental checkpoints.
_ROCKSDB_STATE_CONFIG = {
    _STATE_STORE_OPTION: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Inbox:
    """A Parquet landing directory and the settings of the streaming query that reads it.

    Attributes:
        checkpoint: Location that tracks processed files and state. Restarts resume from it.
        files_per_trigger: Maximum number of files per micro-batch, or None for all new files.
        interval: Processing-time trigger interval, e.g. ``"1 minute"``. If unset, the query
            stops after processing all data that was available when it started.
    """

    spark: SparkSession
    path: str
    checkpoint: str
    files_per_trigger: int | None = None
    interval: str | None = None

    def read(self, schema: str) -> DataFrame:
        reader = self.spark.readStream.schema(schema).option(
            "recursiveFileLookup", True
        )
        if self.files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.files_per_trigger)
        return reader.parquet(self.path)

    def start(
        self, stream_df: DataFrame, handler: Callable[[DataFrame, ScratchSpace], None]
    ) -> StreamingQuery:
        """Start a query that calls ``handler`` on each micro-batch with per-batch scratch space.

        The last micro-batch is replayed after a failure, so ``handler`` must be idempotent.
        """
        if self.spark.conf.get(_STATE_STORE_OPTION, None) is None:
            for option, value in _ROCKSDB_STATE_CONFIG.items():
                self.spark.conf.set(option, value)

        def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
            with ScratchSpace(self.spark) as scratch:
                handler(batch_df, scratch)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        return writer.option("checkpointLocation", self.checkpoint).start()

    def start_upserting(self, updates: DataFrame, table: KeyedTable) -> StreamingQuery:
        """Start a query that upserts a streaming aggregation's running totals into ``table``."""
        return self.start(
            updates, lambda batch_df, scratch: table.upsert(scratch.save(batch_df))
        )
