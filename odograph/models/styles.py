"""Cluster devices by driving style."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    get,
    isnotnull,
    lit,
    stddev_pop,
)

from odograph.functions.numbers import MOVING_SPEED
from odograph.operators.driving import acceleration
from odograph.operators.ordering import previous
from odograph.operators.tracks import DEVICE_TRIP_KEYS, tracks
from odograph.workspace import checkpoint_dataframe

FEATURE_COLUMNS = ("mean_speed", "mean_gain", "mean_loss")


def compute_driving_features(points: DataFrame) -> DataFrame:
    """Compute each device's mean speed, acceleration and deceleration while moving."""
    return (
        tracks(points, DEVICE_TRIP_KEYS)
        .along(prev_speed=previous("speed"))
        .rows.withColumn("acceleration", acceleration(min_speed=MOVING_SPEED))
        .where(isnotnull("acceleration"))
        .groupBy("user_id")
        .agg(
            avg("speed").alias("mean_speed"),
            expr("avg(greatest(acceleration, 0)) AS mean_gain"),
            expr("avg(greatest(0 - acceleration, 0)) AS mean_loss"),
        )
    )


def cluster_driving_styles(
    points: DataFrame, num_styles: int = 3, num_runs: int = 2
) -> DataFrame:
    """Add ``style_no`` to ``compute_driving_features`` using k-means on standardised features; 0 is the slowest.

    K-means can converge to a poor local optimum, so the lowest-cost model of ``num_runs`` runs is used.
    """
    devices = checkpoint_dataframe(compute_driving_features(points))
    moments = [array(avg(name), stddev_pop(name)) for name in FEATURE_COLUMNS]
    device_count, *stats = devices.agg(count("*"), *moments).first()
    if device_count < 2:
        return devices.withColumn("style_no", lit(0))
    standardised = [
        (col(name) - mean) / (stddev or 1)
        for name, (mean, stddev) in zip(FEATURE_COLUMNS, stats, strict=True)
    ]
    features = devices.withColumn("features", array_to_vector(array(*standardised)))
    candidates = (
        KMeans(k=num_styles, seed=seed, maxIter=50).fit(features)
        for seed in range(num_runs)
    )
    model = min(candidates, key=lambda candidate: candidate.summary.trainingCost)

    speed_ranks = np.argsort(
        np.argsort([centroid[0] for centroid in model.clusterCenters()])
    ).tolist()
    style = get(lit(speed_ranks), "prediction")
    return model.transform(features).select(*devices.columns, style.alias("style_no"))
