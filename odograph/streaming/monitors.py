"""Topic monitoring: traffic per minute, upload sessions, inactive devices and redelivered points.

All monitors use arrival time as event time. With a watermark on the GPS fix time, one live device
would cause every other device's backlog to be treated as late data.
"""

from collections.abc import Iterator, Sequence
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lead,
    lit,
    lower,
    octet_length,
    pmod,
    session_window,
    timestamp_micros,
    try_validate_utf8,
    unix_micros,
    when,
    window,
)

from odograph.operators.delivery import ALLOWED_LATENESS_S
from odograph.operators.messages import POINT_COLUMNS, decode_points
from odograph.sources.files import HadoopFolder
from odograph.sources.loads import KeyedTable, LoadTable
from odograph.workspace import cached

SESSIONS_SCHEMA = "device_key string, first_at timestamp, last_at timestamp, messages long, value_bytes long"


def with_arrival_watermark(
    topic: DataFrame, delay_s: int = ALLOWED_LATENESS_S
) -> DataFrame:
    return topic.withWatermark("arrived_at", f"{delay_s} seconds")


def arrival_counts(topic: DataFrame) -> DataFrame:
    """Count messages, null-key messages and bytes per partition and minute, emitting each window once it closes."""
    return (
        with_arrival_watermark(topic)
        .groupBy(window("arrived_at", "1 minute"), "msg_partition")
        .agg(
            count("*").alias("messages"),
            count_if(isnull("msg_key")).alias("no_key"),
            _sum_value_bytes(),
        )
        .selectExpr(
            "window.start AS window_start",
            "msg_partition",
            "messages",
            "no_key",
            "value_bytes",
        )
    )


def upload_sessions(topic: DataFrame, max_pause_s: int = 60) -> DataFrame:
    """Sessionize messages by device, emitting each session once it closes. See also ``read_open_upload_sessions``."""
    return (
        with_arrival_watermark(topic.where(isnotnull("msg_key")))
        .groupBy("msg_key", session_window("arrived_at", f"{max_pause_s} seconds"))
        .agg(
            F.min("arrived_at").alias("first_at"),
            F.max("arrived_at").alias("last_at"),
            count("*").alias("messages"),
            _sum_value_bytes(),
        )
        .select(_format_key(), "first_at", "last_at", "messages", "value_bytes")
    )


def read_open_upload_sessions(spark: SparkSession, checkpoint_dir: str) -> DataFrame:
    """Read the sessions that an ``upload_sessions`` query has not yet emitted from its state store."""
    if not HadoopFolder(spark, checkpoint_dir).find("commits/[0-9]*"):
        return spark.createDataFrame([], SESSIONS_SCHEMA)
    state_df = (
        spark.read.format("statestore")
        .load(checkpoint_dir)
        .select("value.*")
        .drop("session_window")
    )
    agg_columns = ("first_at", "last_at", "messages", "value_bytes")
    return state_df.toDF("msg_key", *agg_columns).select(_format_key(), *agg_columns)


class InactivityMonitor:
    """Appends one row to ``alerts`` per device inactivity gap, as soon as the gap exceeds the timeout in stream time.

    Stream time is the latest arrival time seen so far. Watermarks and timers only have millisecond precision,
    so each device's last-seen time is stored in a table instead.
    """

    def __init__(
        self, spark: SparkSession, folder: str, timeout: timedelta = timedelta(days=1)
    ):
        self.silence_us = timeout // timedelta(microseconds=1)
        alerts_schema = (
            "device_key string, last_heard_at timestamp, messages_before long"
        )
        self.alerts = LoadTable(spark, f"{folder}/alerts", alerts_schema)
        # Null-key messages belong to no device, but still get a row because they advance stream time.
        devices_schema = "msg_key binary, last_us long, messages long, alerted_us long"
        self.devices = KeyedTable(
            spark, f"{folder}/devices", devices_schema, ["msg_key"]
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        arrived_us = unix_micros("arrived_at")
        # Buckets are one timeout wide, so no gap inside one can exceed it. Only its min, max and count matter.
        buckets_df = batch_df.groupBy(
            "msg_key", arrived_us - pmod(arrived_us, lit(self.silence_us))
        ).agg(
            F.min(arrived_us).alias("first_us"),
            F.max(arrived_us).alias("last_us"),
            count("*").alias("messages"),
        )
        with cached(
            buckets_df.unionByName(
                self.devices.read(before=batch_id), allowMissingColumns=True
            )
        ) as activity_df:
            stream_time_us = activity_df.agg(F.max("last_us")).first()[0]
            device_window = Window.partitionBy("msg_key").orderBy(
                asc_nulls_first("first_us")
            )
            timeline_df = activity_df.select(
                "msg_key",
                isnotnull("first_us").alias("is_new"),
                lead("first_us").over(device_window).alias("next_us"),
                F.sum("messages").over(device_window).alias("messages"),
                *(
                    F.max(name).over(device_window).alias(name)
                    for name in ("last_us", "alerted_us")
                ),
            )
            timed_out = (
                coalesce("next_us", lit(stream_time_us)) - col("last_us")
                > self.silence_us
            )
            should_alert = timed_out & expr(
                "msg_key IS NOT NULL AND NOT last_us <=> alerted_us"
            )
            alert_columns = timestamp_micros("last_us").alias("last_heard_at"), col(
                "messages"
            ).alias("messages_before")
            self.alerts.append(
                timeline_df.where(should_alert).select(
                    _format_key(escape_look_alikes=False), *alert_columns
                ),
                batch_id,
            )
            updates_df = timeline_df.where(
                isnull("next_us") & (should_alert | col("is_new"))
            )
            alerted_us = when(should_alert, col("last_us")).otherwise(col("alerted_us"))
            self.devices.upsert(
                updates_df.withColumn("alerted_us", alerted_us), batch_id
            )


def drop_redeliveries(
    topic: DataFrame, horizon: timedelta = timedelta(days=7)
) -> DataFrame:
    """Emit each valid point on first arrival and drop duplicates that arrive within ``horizon`` of it.

    The deduplication state grows large, so run the query with ``large_state``.
    """
    # Adding zero normalizes -0.0 to 0.0; otherwise the two would be treated as distinct values.
    normalized_columns = {
        name: col(name) + 0.0 for name in ("lat", "lon", "altitude", "speed")
    }
    points_df = (
        decode_points(topic)
        .withColumns(normalized_columns)
        .select(*POINT_COLUMNS, "arrived_at")
    )
    first_arrivals_df = _pre_aggregate(points_df, POINT_COLUMNS, arrived_at="min")
    watermarked_df = with_arrival_watermark(
        first_arrivals_df, int(horizon.total_seconds())
    )
    return watermarked_df.dropDuplicatesWithinWatermark(list(POINT_COLUMNS)).drop(
        "arrived_at"
    )


def _pre_aggregate(df: DataFrame, keys: Sequence[str], **aggregates: str) -> DataFrame:
    """Aggregate within each Arrow batch. Stateful operators shuffle raw rows, so a hot key would cause skew."""
    columns = [*keys, *aggregates]

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(list(keys), use_threads=False)
            yield from groups.aggregate(list(aggregates.items())).rename_columns(
                columns
            ).to_batches()

    df = df.select(*columns)
    return df.mapInArrow(
        aggregate_batches, ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)
    )


def _format_key(escape_look_alikes: bool = True) -> Column:
    """Format the key as text, or as ``0x``-prefixed hex if it is invalid UTF-8 or (by default) starts with ``0x``."""
    decoded_key = try_validate_utf8(col("msg_key").cast("string"))
    text_key = (
        when(~decoded_key.startswith("0x"), decoded_key)
        if escape_look_alikes
        else decoded_key
    )
    return coalesce(text_key, concat(lit("0x"), lower(F.hex("msg_key")))).alias(
        "device_key"
    )


def _sum_value_bytes() -> Column:
    return F.sum(coalesce(octet_length("msg_value"), lit(0))).alias("value_bytes")
