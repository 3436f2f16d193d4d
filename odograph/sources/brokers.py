"""Brokers for topics of keyed messages, backed by Kafka or by a directory.

Messages to publish have the columns ``topic``, ``msg_key`` and ``msg_value``. Consumed messages follow
the ``POINT_MESSAGES`` schema. A broker can be configured with *headers*, extra columns sent with each message.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    current_timestamp,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from odograph.operators.ordering import SLICE_COL, group_and_sort
from odograph.schemas import POINT_MESSAGES
from odograph.sources.files import HadoopFolder
from odograph.sources.loads import LoadTable
from odograph.workspace import generate_temp_path

log = logging.getLogger(__name__)


class Broker(Protocol):
    # Upper bound on the number of partitions in any topic.
    partitions: int

    def publish(
        self, messages: DataFrame, order: Sequence[str], batch_id: int | None = None
    ) -> int:
        """Publish messages, sorted per key by the ``order`` columns, and return the number sent."""

    def read(self, topic: str) -> DataFrame:
        """Read all messages in a topic."""

    def subscribe(self, topic: str, batch_size: int | None = None) -> DataFrame:
        """Stream a topic, starting at the earliest offset unless the query has a checkpoint."""


class FolderBroker:
    """A broker backed by a ``LoadTable``. ``batch_size`` counts files; publishing is idempotent per ``batch_id``.

    Each publishing stream needs its own directory, since its batch IDs are used as load IDs. Offsets
    increase in publish order but are not contiguous.
    """

    def __init__(
        self, spark: SparkSession, path: str, headers: str = "", partitions: int = 12
    ):
        self.partitions = partitions
        schema = StructType([*POINT_MESSAGES, *_parse_header_schema(headers)]).add(
            "topic", "string"
        )
        self.table = LoadTable(spark, path, schema)

    def publish(
        self, messages: DataFrame, order: Sequence[str], batch_id: int | None = None
    ) -> int:
        load_id = self.table.next_load() if batch_id is None else batch_id
        if self.table.has(load_id):
            return _report_sent_count(self.table.read_loads([load_id]).count())
        # The ID encodes the range partition and row index. Both derive from the data, so it is stable on task retry.
        metadata_cols = {
            "msg_offset": monotonically_increasing_id()
            + (self._last_offset(before=load_id) + 1),
            "msg_partition": pmod(F.hash("msg_key"), lit(self.partitions)),
            "arrived_at": current_timestamp(),
        }
        with_headers = messages.unionByName(
            self.table.read_loads([]), allowMissingColumns=True
        )
        with_metadata = with_headers.orderBy(*order).withColumns(metadata_cols)
        return _report_sent_count(
            _write_and_count(with_metadata, lambda df: self.table.append(df, load_id))
        )

    def read(self, topic: str) -> DataFrame:
        return self.table.read().where(col("topic") == topic).drop("topic")

    def subscribe(self, topic: str, batch_size: int | None = None) -> DataFrame:
        return (
            self.table.read_stream(batch_size)
            .where(col("topic") == topic)
            .drop("topic")
        )

    def _last_offset(self, before: int) -> int:
        previous_loads = (
            self.table.read_loads([load_id])
            for load_id in self.table.newest_first(before)
        )
        offsets = (
            load_df.agg(F.max("msg_offset")).first()[0] for load_df in previous_loads
        )
        return next((offset for offset in offsets if offset is not None), 0)


class KafkaBroker:
    """A broker backed by the ``spark-sql-kafka`` connector. ``batch_size`` counts messages.

    Delivery is at least once. Kafka only guarantees ordering per producer, so each key is sent by one task
    at a time. A hot key's messages are first split in parallel into bounded slices, which are sent sequentially.
    """

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        headers: str = "",
        options: Mapping[str, str] | None = None,
        partitions: int = 4_096,
    ):
        self.spark = spark
        self.headers = _parse_header_schema(headers)
        self.partitions = partitions
        self.options = {
            "kafka.bootstrap.servers": servers,
            "includeHeaders": "true",
            **(options or {}),
        }

    def publish(
        self, messages: DataFrame, order: Sequence[str], batch_id: int | None = None
    ) -> int:
        by_key = group_and_sort(
            messages.withColumn("_key", xxhash64("msg_key")), ["_key"], order
        )
        if not by_key.is_cut:
            return _report_sent_count(self._send(messages, order))
        staging_dir = HadoopFolder(
            self.spark, generate_temp_path(self.spark, "outgoing")
        )
        by_key.rows.hint("rebalance", SLICE_COL).write.partitionBy(SLICE_COL).parquet(
            staging_dir.path
        )
        slice_dirs = sorted(
            staging_dir.find(f"{SLICE_COL}=*"),
            key=lambda name: int(name.partition("=")[2]),
        )
        reader = self.spark.read.schema(messages.schema)
        return _report_sent_count(
            sum(
                self._send(reader.parquet(staging_dir / name), order)
                for name in slice_dirs
            )
        )

    def _send(self, messages: DataFrame, order: Sequence[str]) -> int:
        records = self.to_records(
            messages.repartition("msg_key").sortWithinPartitions(*order)
        )
        return _write_and_count(
            records,
            lambda df: df.write.save(format="kafka", mode="append", **self.options),
        )

    def read(self, topic: str) -> DataFrame:
        return self.from_records(
            self.spark.read.load(format="kafka", subscribe=topic, **self.options)
        )

    def subscribe(self, topic: str, batch_size: int | None = None) -> DataFrame:
        rate_limit = {"maxOffsetsPerTrigger": batch_size} if batch_size else {}
        options = {
            "subscribe": topic,
            "startingOffsets": "earliest",
            **rate_limit,
            **self.options,
        }
        return self.from_records(self.spark.readStream.load(format="kafka", **options))

    def to_records(self, messages: DataFrame) -> DataFrame:
        """Convert messages to the Kafka connector's schema. Header values are serialized as strings."""
        headers = [
            struct(lit(field.name), col(field.name).cast("string").cast("binary"))
            for field in self.headers
        ]
        return messages.select(
            "topic",
            col("msg_key").alias("key"),
            col("msg_value").alias("value"),
            array(*headers)
            .cast("array<struct<key: string, value: binary>>")
            .alias("headers"),
        )

    def from_records(self, records: DataFrame) -> DataFrame:
        return records.select(
            col("offset").alias("msg_offset"),
            col("partition").alias("msg_partition"),
            col("key").alias("msg_key"),
            col("value").alias("msg_value"),
            col("timestamp").alias("arrived_at"),
            *(
                _get_header_value(field.name).try_cast(field.dataType).alias(field.name)
                for field in self.headers
            ),
        )


def _write_and_count(df: DataFrame, write: Callable[[DataFrame], object]) -> int:
    """Write a DataFrame and return the row count observed during the write."""
    observation = Observation()
    write(df.observe(observation, count("*").alias("rows")))
    return observation.get["rows"]


def _report_sent_count(sent_count: int) -> int:
    log.info("sent %d messages", sent_count)
    return sent_count


def _parse_header_schema(headers: str) -> StructType:
    return StructType.fromDDL(headers) if headers else StructType()


def _get_header_value(name: str) -> Column:
    return get(F.filter("headers", lambda header: header["key"] == name), 0)[
        "value"
    ].cast("string")
