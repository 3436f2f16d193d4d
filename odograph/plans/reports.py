"""Queries over raw receiver reports: cleaning, trip detection and receiver health."""

from pyspark.sql import DataFrame, SparkSession

from odograph.jobs.device_client import CLIENT_HEADERS, ClientSettings, DeviceClient
from odograph.operators import cleaning, messages, receivers, segmentation, trip_lines
from odograph.operators.cleaning import POINT_FIELDS
from odograph.schemas import REJECTED_REPORTS
from odograph.sources.brokers import FolderBroker
from odograph.sources.tables import read_table
from odograph.streaming.ingest import IngestJob, IngestSettings
from odograph.workspace import generate_temp_path, materialize_to_parquet

TOPIC = "points"


def clean_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fresh GPS fixes with valid coordinates, dropping consecutive duplicates."""
    return cleaning.clean(read_table(spark, data_dir, "gps_reports")).select(
        *POINT_FIELDS
    )


def clean_reports_by_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean reports using each device's configured drift limit and zero-value filter."""
    reports = read_table(spark, data_dir, "gps_reports")
    configs = read_table(spark, data_dir, "device_configs")
    return cleaning.clean_by_config(reports, configs).select(*POINT_FIELDS)


def rejected_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected reports to Parquet and return the first cleaning rule that each one fails."""
    validated = cleaning.with_rejection_reason(
        read_table(spark, data_dir, "gps_reports")
    )
    rejected = validated.where("reason IS NOT NULL").select(*REJECTED_REPORTS.names)
    return materialize_to_parquet(
        rejected, generate_temp_path(spark, "rejected-reports")
    ).select("user_id", "seq", "trip_id", "reason")


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reports remaining after each cleaning rule, per device."""
    return cleaning.funnel(read_table(spark, data_dir, "gps_reports"))


def segment_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each point a trip number and end-of-trip flag using the default window, without publishing."""
    reports = read_table(spark, data_dir, "gps_reports")
    points = cleaning.clean(reports).select(*segmentation.REQUIRED_COLUMNS)
    return segmentation.segment_trips(points, like=reports).select(
        "user_id", "seq", "trip_no", "ends_trip"
    )


def segment_trips_by_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's trips, ending a trip once the device is stationary at home for its configured window."""
    reports = read_table(spark, data_dir, "gps_reports")
    configs = read_table(spark, data_dir, "device_configs")
    points = cleaning.clean(reports).select(*segmentation.REQUIRED_COLUMNS)
    return segmentation.derived_trips(
        segmentation.segment_by_config(points, configs, like=reports)
    )


def device_client_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the client for the whole fleet and read back the published points."""
    work_dir = generate_temp_path(spark, "device-client")
    broker = FolderBroker(spark, f"{work_dir}/topics", CLIENT_HEADERS)
    DeviceClient(spark, work_dir, broker, ClientSettings(TOPIC)).run(
        read_table(spark, data_dir, "gps_reports")
    )
    return messages.decode_points(broker.read(TOPIC)).selectExpr(
        "user_id",
        "seq",
        "trip_no",
        "trip_id AS new_trip_id",
        "lat",
        "lon",
        "altitude",
        "speed",
        "epoch_s",
    )


def reports_to_trip_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end: publish reports, ingest them into a point table and return the per-trip view."""
    work_dir = generate_temp_path(spark, "whole-stack")
    broker = FolderBroker(spark, f"{work_dir}/topics")
    client = DeviceClient(
        spark, f"{work_dir}/client", broker, ClientSettings(TOPIC, window=None)
    )
    client.run(read_table(spark, data_dir, "gps_reports"))
    ingest_job = IngestJob(spark, IngestSettings(broker, TOPIC, f"{work_dir}/server"))
    ingest_job.run()
    # Row ids follow offsets, which follow device and reading order, so ids break timestamp ties.
    return trip_lines.publish_trip_lines(ingest_job.points.read())


def receiver_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return GPS fix counts and report lag per receiver and day."""
    return receivers.daily_quality(read_table(spark, data_dir, "gps_reports"))


def time_to_first_fix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time to first GPS fix for each client run."""
    return receivers.time_to_first_fix(read_table(spark, data_dir, "gps_reports"))


def offline_stretches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's offline periods and the number of fixes recorded during each."""
    return receivers.offline_stretches(read_table(spark, data_dir, "gps_reports"))
