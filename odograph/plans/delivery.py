"""Queries for the delivery pipeline from device spool to message topic to point table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_seconds

from odograph.jobs.spool import Spool
from odograph.operators import cleaning, delivery, messages
from odograph.operators.messages import MESSAGE_POSITION, POINT_COLUMNS
from odograph.sources.brokers import FolderBroker
from odograph.sources.tables import read_table
from odograph.workspace import generate_temp_path, materialize_to_parquet


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all messages to Parquet and return each message's status and point fields.

    The written table also retains the raw bytes of rejected messages.
    """
    decoded = messages.decode(read_table(spark, data_dir, "point_messages"))
    output_df = decoded.selectExpr(
        *MESSAGE_POSITION,
        "status",
        *POINT_COLUMNS,
        "if(status = 'ok', NULL, msg_value) AS raw",
    )
    return materialize_to_parquet(
        output_df, generate_temp_path(spark, "decoded-messages")
    ).drop("raw")


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the stored points to a topic and read the messages back as strings."""
    points = read_table(spark, data_dir, "trip_points").withColumn(
        "epoch_s", unix_seconds("ts")
    )
    broker = FolderBroker(spark, generate_temp_path(spark, "topics"), headers="id long")
    broker.publish(messages.encode(points, "history", "id"), order=["id"])
    return broker.read("history").selectExpr(
        "id", "string(msg_key) AS msg_key", "string(msg_value) AS msg_value"
    )


def stage_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the spool entries in two batches and return each device's backlog in FIFO order."""
    entries = read_table(spark, data_dir, "spool_entries")
    spool = Spool(spark, generate_temp_path(spark, "spool"))
    in_first_batch = F.hash("user_id", "seq") < 0
    spool.append(entries.where(in_first_batch))
    spool.append(entries.where(~in_first_batch))
    return spool.backlog()


def spool_drain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain a copy of the spool once, compact it, and return sent and remaining counts per device."""
    work_dir = generate_temp_path(spark, "spool-drain")
    spool = Spool(spark, f"{work_dir}/spool")
    spool.append(read_table(spark, data_dir, "spool_entries"))
    report = spool.drain(
        read_table(spark, data_dir, "device_configs"),
        FolderBroker(spark, f"{work_dir}/topics"),
    )
    spool.compact()
    return report


def undelivered_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spooled points that are missing from the point table."""
    entries = read_table(spark, data_dir, "spool_entries")
    points = read_table(spark, data_dir, "trip_points")
    return delivery.undelivered_points(entries, points)


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether all of each device's spool entries were delivered to the topic."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("spool_entries", "point_messages", "device_configs")
    )
    return delivery.delivery_audit(*tables)


def lost_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the points accepted on the device but never stored, per client run."""
    cleaned = cleaning.clean(read_table(spark, data_dir, "gps_reports"))
    return delivery.lost_points(cleaned, read_table(spark, data_dir, "trip_points"))


def out_of_order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count out-of-order messages and those exceeding the topic monitors' allowed lateness of ten seconds."""
    return delivery.topic_lateness(read_table(spark, data_dir, "point_messages"))


def upload_lag_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily ingestion lag statistics, which indicate when a day's data is complete."""
    return delivery.daily_upload_lag(read_table(spark, data_dir, "trip_points"))
