"""Queries that replay recorded tables through the streaming jobs.

Each table is replayed in several loads. The job processes one load, stops, and resumes from its
checkpoint for the next. The result is read back from the job's output.
"""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, unix_micros

from odograph.jobs.device_client import ClientSettings, with_client_settings
from odograph.jobs.spool import FORWARDING_HEADERS, as_messages
from odograph.operators import messages
from odograph.operators.cleaning import POINT_FIELDS
from odograph.operators.messages import MESSAGE_POSITION, POINT_COLUMNS, STORED_COLUMNS
from odograph.schemas import TABLES
from odograph.sources.brokers import FolderBroker
from odograph.sources.database import DatabaseSettings, resolve_database_settings
from odograph.sources.loads import KeyedTable, LoadTable
from odograph.sources.tables import read_table
from odograph.streaming import live_tables, monitors
from odograph.streaming.client import LiveCleaner, LiveClient, LiveSegmenter
from odograph.streaming.ingest import IngestJob, IngestSettings, PointLog
from odograph.streaming.replay import replay
from odograph.streaming.running import BatchSink, RunConfig
from odograph.workspace import generate_temp_path

TOPIC = "points"


def message_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic into a point table, including late uploads, and return the stored points."""
    job = _RecordedTopic(spark, data_dir, "ingest").ingest()
    return job.points.read().select(*MESSAGE_POSITION, *STORED_COLUMNS)


def message_ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest across restarts, including one with no new data, and summarise stored and rejected messages per partition."""
    job = _RecordedTopic(spark, data_dir, "ingest-restart").ingest()
    job.run()
    processed = job.points.read().unionByName(
        job.rejects.read(), allowMissingColumns=True
    )
    return processed.groupBy("msg_partition").agg(
        count("id").alias("stored"),
        count("reason").alias("rejected"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.max("ts").alias("newest_ts"),
    )


def message_ingest_database(
    spark: SparkSession, data_dir: str, database: DatabaseSettings | None = None
) -> DataFrame:
    """Ingest the topic into a SQL database and summarise each stored trip.

    Uses ``database`` if provided, falling back to ``spark.odograph.database.url`` and then an embedded database.
    """
    topic = _RecordedTopic(spark, data_dir, "ingest-database")
    database = database or resolve_database_settings(spark, f"{topic.folder}/database")
    trips = topic.ingest(database).database.read().groupBy("user_id", "trip_id")
    return trips.agg(
        count("*").alias("points"),
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.max("lat").alias("max_lat"),
        F.max("lon").alias("max_lon"),
        F.max("speed").alias("top_speed"),
    )


def stream_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out one point stream to a text log and a table, and return per-sink summaries for comparison."""
    topic = _RecordedTopic(spark, data_dir, "fan-out")
    points = messages.decode_points(topic.stream).select(*POINT_COLUMNS)
    log = PointLog(spark, f"{topic.folder}/log")
    table = LoadTable(spark, f"{topic.folder}/table", points.schema)
    for _ in topic.deliveries():
        topic.run.into_sinks(points, log.append, table.append)
    sink_outputs = (
        log.read()
        .withColumn("sink", lit("log"))
        .unionByName(table.read().withColumn("sink", lit("table")))
    )
    return sink_outputs.groupBy("sink", "user_id").agg(
        count("*").alias("points"),
        count_distinct("trip_id").alias("trips"),
        F.min("epoch_s").alias("first_epoch_s"),
        F.max("epoch_s").alias("last_epoch_s"),
    )


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the topic's points, dropping redeliveries that arrive within a week."""
    return _RecordedTopic(
        spark, data_dir, "distinct-points", large_state=True
    ).appended(monitors.drop_redeliveries)


def stream_arrival_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return message volume per partition for each closed one-minute window of arrival time."""
    return _RecordedTopic(spark, data_dir, "arrival-counts").appended(
        monitors.arrival_counts
    )


def stream_silent_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever a device sends no messages for more than a day."""
    topic = _RecordedTopic(spark, data_dir, "silent-devices")
    monitor = monitors.InactivityMonitor(spark, topic.folder)
    topic.feed(monitor.process)
    return monitor.alerts.read()


def stream_area_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever a vehicle enters or leaves a geofence, correcting alerts as late points arrive."""
    topic = _RecordedTopic(spark, data_dir, "area-alerts")
    alerts = live_tables.AreaAlerts(
        spark, topic.folder, read_table(spark, data_dir, "drawn_areas")
    )
    topic.feed(alerts.process)
    return alerts.read()


def stream_upload_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's closed and open upload sessions."""
    topic = _RecordedTopic(spark, data_dir, "upload-sessions")
    closed_sessions = topic.appended(monitors.upload_sessions)
    return closed_sessions.unionByName(
        monitors.read_open_upload_sessions(spark, topic.run.checkpoint)
    )


def stream_latest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live table of each vehicle's last known position."""
    return _RecordedTopic(spark, data_dir, "latest-positions").upserted(
        live_tables.latest_positions, "user_id"
    )


def stream_daily_top_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live table of daily top speeds, updating past days as late data arrives."""
    return _RecordedTopic(spark, data_dir, "daily-top-speed").upserted(
        live_tables.daily_top_speed, "dt"
    )


def stream_trip_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live table of each trip's point count, time span and distance."""
    work_dir = generate_temp_path(spark, "trip-progress")
    progress = live_tables.TripProgress(spark, work_dir)
    _replay_table_to_sink(
        spark, data_dir, "trip_points", "id", work_dir, progress.process
    )
    return progress.trips.read()


def stream_drop_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean streaming reports, dropping consecutive duplicates across micro-batches."""
    work_dir = generate_temp_path(spark, "live-cleaning")
    cleaner = LiveCleaner(spark, work_dir)
    _replay_table_to_sink(
        spark, data_dir, "gps_reports", "seq", work_dir, cleaner.process
    )
    return cleaner.points.read().select(*POINT_FIELDS)


def stream_segment_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment streaming reports at stationary periods and return the closed trips."""
    work_dir = generate_temp_path(spark, "live-trips")
    cleaner = LiveCleaner(spark, work_dir)
    segmenter = LiveSegmenter(spark, work_dir)

    def clean_and_segment(reports: DataFrame, batch_id: int) -> None:
        segmenter.process(cleaner.process(reports, batch_id), batch_id)

    _replay_table_to_sink(
        spark, data_dir, "gps_reports", "seq", work_dir, clean_and_segment
    )
    return segmenter.closed_trips.read()


def device_client_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buffer points while their device is offline and return those published once it reconnects."""
    work_dir = generate_temp_path(spark, "store-and-forward")
    broker = FolderBroker(spark, f"{work_dir}/topics", FORWARDING_HEADERS)
    client = LiveClient(spark, work_dir, broker, ClientSettings(TOPIC, window=None))
    _replay_table_to_sink(
        spark, data_dir, "gps_reports", "seq", work_dir, client.process
    )
    return messages.decode_points(broker.read(TOPIC)).select(
        *POINT_FIELDS, "sent_seq", "sent_at"
    )


def live_client_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full streaming client with per-device settings and return both published and spooled points."""
    work_dir = generate_temp_path(spark, "live-client")
    configs = read_table(spark, data_dir, "device_configs")
    broker = FolderBroker(spark, f"{work_dir}/topics", FORWARDING_HEADERS)
    client = LiveClient(spark, work_dir, broker, configs)
    _replay_table_to_sink(
        spark, data_dir, "gps_reports", "seq", work_dir, client.process
    )
    spooled = as_messages(with_client_settings(client.spool.entries(), configs)).drop(
        "user_id"
    )
    return messages.decode_points(
        broker.table.read().unionByName(spooled, allowMissingColumns=True)
    ).selectExpr(
        *("user_id", "seq", "trip_no", "trip_id AS new_trip_id", "topic"),
        *("lat", "lon", "altitude AS alt", "speed", "epoch_s", "sent_seq"),
    )


def _replay_table_to_sink(
    spark: SparkSession,
    data_dir: str,
    table: str,
    order: str,
    folder: str,
    sink: BatchSink,
) -> None:
    staging_table = LoadTable(spark, f"{folder}/inbox", TABLES[table])
    for _ in replay(read_table(spark, data_dir, table), col(order), staging_table):
        RunConfig(f"{folder}/progress").into_sink(
            staging_table.read_stream(_files_per_batch(spark)), sink
        )


def _files_per_batch(spark: SparkSession) -> int:
    """Return a limit of a few files per core, so a micro-batch's cache scales with the cluster rather than the backlog."""
    return 4 * spark.sparkContext.defaultParallelism


class _RecordedTopic:
    """Replays recorded messages into a new file-backed topic in arrival order."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        purpose: str,
        *,
        large_state: bool = False,
    ):
        self.spark = spark
        self.folder = generate_temp_path(spark, purpose)
        self.recorded = read_table(spark, data_dir, "point_messages").withColumn(
            "topic", lit(TOPIC)
        )
        self.broker = FolderBroker(spark, f"{self.folder}/topics")
        self.stream = self.broker.subscribe(TOPIC, _files_per_batch(spark))
        self.run = RunConfig(f"{self.folder}/progress", large_state=large_state)

    def deliveries(self) -> Iterator[int]:
        return replay(self.recorded, unix_micros("arrived_at"), self.broker.table)

    def feed(self, sink: BatchSink) -> None:
        for _ in self.deliveries():
            self.run.into_sink(self.stream, sink)

    def ingest(self, database: DatabaseSettings | None = None) -> IngestJob:
        settings = IngestSettings(
            self.broker, TOPIC, self.folder, database, _files_per_batch(self.spark)
        )
        job = IngestJob(self.spark, settings)
        for _ in self.deliveries():
            job.run()
        return job

    def appended(self, query: Callable[[DataFrame], DataFrame]) -> DataFrame:
        output_stream = query(self.stream)
        path = f"{self.folder}/output"
        for _ in self.deliveries():
            self.run.into_files(output_stream, path)
        return self.spark.read.schema(output_stream.schema).parquet(path)

    def upserted(self, query: Callable[[DataFrame], DataFrame], key: str) -> DataFrame:
        output_stream = query(self.stream)
        table = KeyedTable(
            self.spark, f"{self.folder}/output", output_stream.schema, [key]
        )
        for _ in self.deliveries():
            self.run.into_keyed_table(output_stream, table)
        return table.read()
