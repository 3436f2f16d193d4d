"""Queries over logs and track files. Archive tables are unpacked into input directories for the loaders."""

from pyspark.sql import DataFrame, SparkSession

from odograph.jobs import imports
from odograph.sources import nmea, report_logs
from odograph.sources.files import unpack_track_files
from odograph.sources.tables import read_table
from odograph.workspace import generate_temp_path


def report_log_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse receiver JSON logs into typed reports, quarantining malformed lines."""
    log_dir = generate_temp_path(spark, "report-logs")
    report_logs.unpack_logs(read_table(spark, data_dir, "report_log_lines"), log_dir)
    return imports.import_report_logs(
        spark, log_dir, generate_temp_path(spark, "report-import")
    )


def nmea_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load recorded NMEA logs into a table of cleaned points."""
    return imports.import_nmea_logs(
        spark,
        _unpack_track_files(spark, data_dir, "nmea"),
        generate_temp_path(spark, "nmea-import"),
    )


def nmea_sentence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid and corrupt sentences per NMEA log to identify faulty receivers."""
    return nmea.audit_sentences(read_table(spark, data_dir, "nmea_files"))


def gpx_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load waypoints, route points and track points from GPX files, preserving their order."""
    points = imports.import_gpx_files(
        spark,
        _unpack_track_files(spark, data_dir, "gpx"),
        generate_temp_path(spark, "gpx-import"),
    )
    return points.drop("user_id", "name")


def csv_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV coordinate lists, which may contain repeated header rows."""
    return imports.import_coordinate_lists(
        spark,
        _unpack_track_files(spark, data_dir, "csv"),
        generate_temp_path(spark, "csv-import"),
    )


def _unpack_track_files(spark: SparkSession, data_dir: str, extension: str) -> str:
    output_dir = generate_temp_path(spark, f"{extension}-files")
    unpack_track_files(
        read_table(spark, data_dir, f"{extension}_files"), output_dir, extension
    )
    return output_dir
