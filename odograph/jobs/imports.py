"""Bulk imports of logs and track files. Corrupt input is quarantined alongside the output without failing the job.

Each import reads a directory of files, writes to a new ``target`` directory and returns the valid rows. Empty,
misnamed or malformed track files are listed in ``<target>/unreadable_files``.
"""

from pyspark.sql import DataFrame, SparkSession

from odograph.sources import coordinate_lists, gpx, nmea, report_logs
from odograph.sources.files import read_track_files, find_skipped_track_files
from odograph.workspace import stored, materialize_to_parquet


def import_nmea_logs(spark: SparkSession, folder: str, target: str) -> DataFrame:
    find_skipped_track_files(spark, folder, "nmea").write.parquet(
        f"{target}/unreadable_files"
    )
    is_corrupt = "verdict IN ('malformed', 'bad_checksum')"
    lines = nmea.classify_sentences(read_track_files(spark, folder, "nmea"))
    lines = stored(lines.where(f"{is_corrupt} OR kind IN ('RMC', 'GGA')"))
    lines.where(is_corrupt).drop("kind").write.parquet(f"{target}/damaged_lines")
    return materialize_to_parquet(nmea.points(lines), f"{target}/points")


def import_gpx_files(spark: SparkSession, folder: str, target: str) -> DataFrame:
    elements = materialize_to_parquet(
        gpx.elements(read_track_files(spark, folder, "gpx")), f"{target}/elements"
    )
    unreadable_files = find_skipped_track_files(spark, folder, "gpx")
    unreadable_files = unreadable_files.unionByName(
        gpx.unreadable_files(elements), allowMissingColumns=True
    )
    unreadable_files.write.parquet(f"{target}/unreadable_files")
    return gpx.points(elements)


def import_coordinate_lists(spark: SparkSession, folder: str, target: str) -> DataFrame:
    find_skipped_track_files(spark, folder, "csv").write.parquet(
        f"{target}/unreadable_files"
    )
    return coordinate_lists.points(read_track_files(spark, folder, "csv"))


def import_report_logs(spark: SparkSession, folder: str, target: str) -> DataFrame:
    lines = materialize_to_parquet(
        report_logs.parse_log_lines(report_logs.read_log_lines(spark, folder)),
        f"{target}/lines",
    )
    report_logs.damaged_lines(lines).write.parquet(f"{target}/quarantine")
    return report_logs.filter_valid_reports(lines)
