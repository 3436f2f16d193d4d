"""Queries that match trips to each other and to planned drives by location and route."""

from pyspark.sql import DataFrame, SparkSession

from odograph.operators import places, routes
from odograph.sources import gpx
from odograph.sources.files import repartition_files
from odograph.sources.tables import read_table


def nearest_waypoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each trip's destination with its owner's nearest GPX waypoint within 200 m."""
    return places.nearest_waypoints(
        read_table(spark, data_dir, "trip_points"), _read_gpx_points(spark, data_dir)
    )


def planned_track_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of each planned GPX track its owner has driven."""
    return places.planned_track_coverage(
        _read_gpx_points(spark, data_dir), read_table(spark, data_dir, "trip_points")
    )


def planned_vs_driven(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each planned GPX route's distance and duration with its owner's trips between the same endpoints."""
    planned_routes = gpx.extract_planned_routes(_read_gpx_elements(spark, data_dir))
    return places.planned_vs_driven(
        planned_routes, read_table(spark, data_dir, "trip_points")
    )


def vehicle_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicles that were within 100 m of each other in the same second."""
    return places.vehicle_encounters(read_table(spark, data_dir, "trip_points"))


def frequent_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each device's frequently visited places, such as home and work."""
    return places.frequent_places(read_table(spark, data_dir, "trip_points"))


def route_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each device's trips by route similarity to identify commutes and other recurring routes."""
    return routes.route_families(read_table(spark, data_dir, "trip_points"))


def approx_similar_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each trip to another trip in the fleet with a nearly identical route, if there is one."""
    return routes.similar_trips(read_table(spark, data_dir, "trip_points"))


def _read_gpx_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return gpx.points(_read_gpx_elements(spark, data_dir))


def _read_gpx_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    return gpx.elements(repartition_files(read_table(spark, data_dir, "gpx_files")))
