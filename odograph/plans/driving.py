"""Queries for driving events: stops, speeding, harsh speed changes and geofence visits."""

from pyspark.sql import DataFrame, SparkSession

from odograph.functions.positions import Polygon
from odograph.operators import driving
from odograph.sources.tables import read_table

# Default geofence polygon, as (lon, lat) vertices.
WATCHED_AREA = (
    (-98.3713, 39.6141),
    (-98.3407, 39.6113),
    (-98.3389, 39.6367),
    (-98.3541, 39.6283),
    (-98.3691, 39.6379),
)


def trip_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stops of at least 30 seconds within a trip."""
    return driving.trip_stops(read_table(spark, data_dir, "trip_points"))


def speeding_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods of at least ten seconds above 70 mph."""
    return driving.speeding_episodes(read_table(spark, data_dir, "trip_points"))


def harsh_speed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect braking and acceleration events of at least 3 m/s^2."""
    return driving.harsh_speed_changes(read_table(spark, data_dir, "trip_points"))


def safety_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each device's harsh speed changes and speeding relative to distance driven."""
    return driving.safety_scorecard(read_table(spark, data_dir, "trip_points"))


def area_visits(
    spark: SparkSession, data_dir: str, area: Polygon = WATCHED_AREA
) -> DataFrame:
    """Return the entry and exit times of each visit to a geofence polygon."""
    return driving.area_visits(read_table(spark, data_dir, "trip_points"), area)
