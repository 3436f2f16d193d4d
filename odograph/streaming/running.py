"""Run streaming queries and restart them on failure."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from odograph.retries import RetryPolicy
from odograph.session import temporary_settings
from odograph.sources.loads import KeyedTable
from odograph.workspace import cached

log = logging.getLogger(__name__)

BatchSink = Callable[[DataFrame, int], object]

DEFAULT_RESTART_POLICY = RetryPolicy(times=3, delay_s=10)

# Merge session windows before the shuffle instead of after it, to reduce skew from high-volume devices.
_QUERY_SETTINGS = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class RunConfig:
    """Run configuration for a streaming query, which resumes from ``checkpoint``.

    With a ``batch_interval`` such as ``"200 milliseconds"``, the query runs until stopped. Without one, it
    processes the available data and returns. State is kept on the heap, or in RocksDB if ``large_state`` is set.
    The state store provider and the number of shuffle partitions are fixed when the query first starts.
    """

    checkpoint: str
    batch_interval: str | None = None
    restarts: RetryPolicy = DEFAULT_RESTART_POLICY
    large_state: bool = False

    def into_sinks(self, df: DataFrame, *sinks: BatchSink) -> None:
        """Write each micro-batch to every sink, caching it so that it is read and computed only once."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df):
                for sink in sinks:
                    sink(batch_df, batch_id)

        self.into_sink(df, write_batch)

    def into_sink(self, df: DataFrame, sink: BatchSink, mode: str = "append") -> None:
        """Write each micro-batch to ``sink``, which must be idempotent: a failed batch is retried with the same ID."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            sink(batch_df, batch_id)
            log.info("wrote batch %d", batch_id)

        self._run(
            df.sparkSession, df.writeStream.outputMode(mode).foreachBatch(write_batch)
        )

    def into_files(self, df: DataFrame, path: str) -> None:
        """Append to a Parquet table with exactly-once semantics."""
        self._run(
            df.sparkSession, df.writeStream.format("parquet").option("path", path)
        )

    def into_keyed_table(self, aggregated_df: DataFrame, table: KeyedTable) -> None:
        """Upsert the rows of a streaming aggregation that each micro-batch updates."""

        def upsert(updates_df: DataFrame, batch_id: int) -> None:
            if table.versions.has(batch_id):
                # Force evaluation, as Spark only commits aggregation state if the batch is computed.
                updates_df.write.format("noop").mode("append").save()
            table.upsert(updates_df, batch_id)

        self.into_sink(aggregated_df, upsert, mode="update")

    def _run(self, spark: SparkSession, writer: DataStreamWriter) -> None:
        trigger = (
            {"processingTime": self.batch_interval}
            if self.batch_interval
            else {"availableNow": True}
        )
        writer = writer.option("checkpointLocation", self.checkpoint).trigger(**trigger)
        settings = _QUERY_SETTINGS | (
            _ROCKSDB_STATE_SETTINGS if self.large_state else {}
        )

        def run_query() -> None:
            # A query copies the session's settings when it starts.
            with temporary_settings(spark, settings):
                query = writer.start()
            try:
                query.awaitTermination()
            finally:
                query.stop()

        self.restarts.run(run_query)
        log.info("caught up; progress is stored in %s", self.checkpoint)
