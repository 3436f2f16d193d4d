"""Queries that train models on historical fleet data. Predictions are made on data excluded from training."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from odograph.functions.positions import has_position
from odograph.models import habits, roads, styles, vehicles
from odograph.models.journeys import (
    DestinationModel,
    DurationModel,
    extract_journeys,
    split_train_test,
)
from odograph.models.terrain import TerrainModel, known_altitude
from odograph.sources.tables import read_table
from odograph.workspace import generate_temp_path, materialize_to_parquet

TRAINED_UNTIL = datetime(2024, 3, 11, tzinfo=UTC)


def predict_trip_duration(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINED_UNTIL
) -> DataFrame:
    """Return the actual and predicted duration of each journey starting at or after ``cutoff``."""
    train_df, test_df = split_train_test(
        extract_journeys(read_table(spark, data_dir, "trip_points")), cutoff
    )
    return (
        DurationModel.fit(train_df)
        .predict(test_df)
        .select("user_id", "trip_id", "duration_s", "predicted_s")
    )


def predict_destination(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINED_UNTIL
) -> DataFrame:
    """Return the actual and predicted destination zone of each journey starting at or after ``cutoff``.

    Predictions are made as of the journey's departure.
    """
    train_df, test_df = split_train_test(
        extract_journeys(read_table(spark, data_dir, "trip_points")), cutoff
    )
    predictions = DestinationModel.fit(train_df).predict(test_df)
    return predictions.select(
        "user_id", "trip_id", "to_lat", "to_lon", "predicted_lat", "predicted_lon"
    )


def fill_missing_altitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing altitudes. Every tenth trip is also held out and predicted to measure the error."""
    points = read_table(spark, data_dir, "trip_points").where(has_position())
    is_holdout = col("trip_id") % 10 == 0
    points_to_predict = points.withColumn("known_altitude", known_altitude()).where(
        is_holdout | isnull("known_altitude")
    )
    predictions = TerrainModel.fit(points.where(~is_holdout)).predict(points_to_predict)
    return predictions.select("id", "trip_id", "known_altitude", "predicted_altitude")


def driving_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster devices into three driving styles by speed, acceleration and braking."""
    return styles.cluster_driving_styles(read_table(spark, data_dir, "trip_points"))


def unusual_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each trip's deviation from its vehicle's usual routes, hours and speed."""
    return habits.detect_anomalous_trips(read_table(spark, data_dir, "trip_points"))


def split_shared_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each trip to one of the vehicles that share its device address."""
    return vehicles.split_shared_addresses(read_table(spark, data_dir, "trip_points"))


def infer_road_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the inferred junctions and roads to Parquet and return each trip's road traversals with centre lines."""
    road_map = roads.infer_road_map(read_table(spark, data_dir, "trip_points"))
    output_dir = generate_temp_path(spark, "road-map")
    road_map.junctions.write.parquet(f"{output_dir}/junctions")
    roads_df = materialize_to_parquet(
        road_map.roads, f"{output_dir}/roads"
    ).withColumnRenamed("trips", "road_trips")
    return road_map.passages.join(roads_df, "road_id", "left").select(
        *road_map.passages.columns, *roads_df.columns[1:]
    )


def road_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the typical travel time per inferred road, direction and hour, for use as routing weights."""
    return roads.travel_times(
        roads.infer_road_map(read_table(spark, data_dir, "trip_points"))
    )
