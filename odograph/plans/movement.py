"""Queries for step distances, standstill detection and track repair."""

from pyspark.sql import DataFrame, SparkSession

from odograph.operators import movement, segmentation, simplification, track_repair
from odograph.sources.tables import read_table


def step_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance (metres) and time (seconds) between consecutive points in each trip."""
    return movement.step_distances(read_table(spark, data_dir, "trip_points"))


def movement_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether the vehicle moved during each trip, based on mean step distance."""
    return movement.movement_check(read_table(spark, data_dir, "trip_points"))


def rolling_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling mean step distance over a trailing 300-point window within each trip."""
    return movement.rolling_movement(read_table(spark, data_dir, "trip_points"))


def standstill_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each complete block of 300 points for a standstill."""
    return movement.standstill_blocks(read_table(spark, data_dir, "trip_points"))


def segment_stored_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-segment each device's stored points into trips."""
    return segmentation.segment_stored_points(
        read_table(spark, data_dir, "trip_points")
    )


def signal_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect signal gaps longer than 30 seconds within trips."""
    return track_repair.signal_gaps(read_table(spark, data_dir, "trip_points"))


def position_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect single-point GPS outliers that imply implausible inbound and outbound speeds."""
    return track_repair.position_spikes(read_table(spark, data_dir, "trip_points"))


def resample_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all trips to aligned ten-second intervals."""
    return track_repair.resample(read_table(spark, data_dir, "trip_points"))


def smooth_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each track to reduce GPS jitter."""
    return track_repair.smooth(read_table(spark, data_dir, "trip_points"))


def simplify_trip_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each route with a tolerance of about 11 metres and return the retained vertices."""
    return simplification.simplify(read_table(spark, data_dir, "trip_points"))
