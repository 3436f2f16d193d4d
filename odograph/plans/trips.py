"""Queries for trip geometries, logbook entries and daily speed reports."""

from pyspark.sql import DataFrame, SparkSession

from odograph.operators import legacy, logbook, speeds, trip_lines
from odograph.sources.tables import read_table


def trip_lines_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the SQL view of each trip's GeoJSON route, mean speed, points, start and end."""
    return trip_lines.publish_trip_lines(read_table(spark, data_dir, "trip_points"))


def trip_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics of ``trip_lines_view`` without the geometry, shuffling only one row per trip."""
    return trip_lines.trip_stats(read_table(spark, data_dir, "trip_points"))


def trip_wkt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's route as well-known text (WKT) with its bounding box, for GIS tools."""
    return trip_lines.trip_wkt(read_table(spark, data_dir, "trip_points"))


def valid_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legacy points that have non-zero coordinates, with their timestamps parsed."""
    return legacy.valid_points(read_table(spark, data_dir, "legacy_points"))


def daily_top_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top speed per day from the legacy table, in miles per hour."""
    return speeds.daily_top_speed(read_table(spark, data_dir, "legacy_points"))


def fastest_trips_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten fastest trips per day, with the timestamp and location of their top speed."""
    return speeds.fastest_trips_per_day(read_table(spark, data_dir, "trip_points"))


def trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance, duration, mean speed, top speed and elevation gain of each trip."""
    return logbook.trip_summary(read_table(spark, data_dir, "trip_points"))


def daily_mileage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily and cumulative distance for each device."""
    return logbook.daily_mileage(read_table(spark, data_dir, "trip_points"))


def parking_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's parking duration and location between trips, and any unrecorded movement."""
    return logbook.parking_periods(read_table(spark, data_dir, "trip_points"))


def overlapping_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips that overlap in time for one ``user_id``, which means several vehicles share that ID."""
    return logbook.overlapping_trips(read_table(spark, data_dir, "trip_points"))


def daily_last_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's last known position per day, forward-filled over inactive days."""
    return logbook.daily_last_positions(read_table(spark, data_dir, "trip_points"))


def fleet_usage_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fleet usage by weekday and hour, with subtotals."""
    return logbook.fleet_usage_by_hour(read_table(spark, data_dir, "trip_points"))
