"""Spatial fleet queries: density, congestion, origin-destination flows, reachability and coverage."""

from pyspark.sql import DataFrame, SparkSession

from odograph.operators import sketches, traffic
from odograph.sources.tables import read_table
from odograph.workspace import generate_temp_path, materialize_to_parquet


def map_tile_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point, trip and device counts and mean speed per web map tile at four zoom levels."""
    return traffic.tile_heatmap(read_table(spark, data_dir, "trip_points"))


def busiest_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grid cells that contain at least 0.1% of all GPS fixes."""
    return traffic.busiest_cells(read_table(spark, data_dir, "trip_points"))


def zone_speed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure congestion by comparing each zone's hourly median speed with its free-flow speed."""
    return traffic.zone_speed_profile(read_table(spark, data_dir, "trip_points"))


def dead_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zones where trips lose signal, with the fraction of trips affected in each."""
    return traffic.dead_zones(read_table(spark, data_dir, "trip_points"))


def origin_destination_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count and median duration for each pair of origin and destination zones."""
    return traffic.origin_destination_flows(read_table(spark, data_dir, "trip_points"))


def travel_times_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells reachable within ten minutes of the busiest cell, based on recorded travel times."""
    return traffic.travel_times_from_hub(read_table(spark, data_dir, "trip_points"))


def approx_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 85th and 99th percentile speed for each day."""
    return sketches.daily_speed_percentiles(read_table(spark, data_dir, "trip_points"))


def approx_weekly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize daily sketches and use them to estimate coverage over each trailing week."""
    summaries = sketches.daily_coverage_summaries(
        read_table(spark, data_dir, "trip_points")
    )
    return sketches.trailing_coverage(
        materialize_to_parquet(summaries, generate_temp_path(spark, "daily-coverage"))
    )
