"""Detect trips that deviate from a vehicle's usual behaviour, which may indicate misuse or theft.

Each trip is compared with its device's *other* trips (leave-one-out), so it cannot bias its own baseline:

* route: the fraction of its grid cells that no other trip has visited;
* hour: how rarely other trips start within an hour of its start hour;
* speed: its mean speed while moving.

Each signal is then converted to a per-device z-score, so a new route is anomalous for a commuter but not
for a courier who regularly drives new roads.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, try_divide, when

from odograph.functions.numbers import MAX_PLAUSIBLE_SPEED, MOVING_SPEED
from odograph.functions.positions import cell_id, has_position
from odograph.functions.times import utc_hour
from odograph.operators.joins import join_lookup
from odograph.operators.tracks import (
    DEVICE_KEYS,
    DEVICE_TRIP_KEYS,
    deduplicate_by_timestamp,
)
from odograph.workspace import checkpoint_dataframe, stored

# Use cells of about 280 m so that GPS noise is not mistaken for a new route.
_CELLS_PER_DEGREE = 400

# Signal name -> (feature column, standard deviation floor for devices with very low variance).
_SIGNALS = {
    "route": ("new_route_share", 0.15),
    "hour": ("hour_surprise", 0.75),
    "speed": ("moving_speed", 2.0),
}


def detect_anomalous_trips(
    points: DataFrame, threshold: float = 4, min_history: int = 5
) -> DataFrame:
    """Compute an anomaly score for every trip, in standard deviations.

    A trip is flagged ``unusual`` if it scores at least ``threshold`` and its device has at least ``min_history``
    other trips.
    """
    trips = checkpoint_dataframe(
        _with_hour_surprise(checkpoint_dataframe(_compute_trip_features(points)))
    )
    agg_exprs = [
        expr(
            f"struct(count({feature}) AS n, sum({feature}) AS total, sum(pow({feature}, 2)) AS squares) AS {name}"
        )
        for name, (feature, _) in _SIGNALS.items()
    ]
    device_stats = trips.groupBy("user_id").agg(
        (count("*") - 1).alias("other_trips"), *agg_exprs
    )
    scores = {
        f"{name}_score": _positive_z_score(name, *signal)
        for name, signal in _SIGNALS.items()
    }
    top_signal = greatest(
        *(expr(f"struct({name}_score AS score, '{name}' AS name)") for name in _SIGNALS)
    )
    return (
        join_lookup(trips, device_stats, DEVICE_KEYS)
        .withColumns(scores)
        .withColumn(
            "score", expr(f"sqrt({' + '.join(f'pow({score}, 2)' for score in scores)})")
        )
        .withColumn(
            "unusual", (col("score") >= threshold) & (col("other_trips") >= min_history)
        )
        .withColumn("main_reason", when(col("unusual"), top_signal["name"]))
        .drop(*_SIGNALS)
    )


def _compute_trip_features(points: DataFrame) -> DataFrame:
    moving_speed = when(
        col("speed").between(MOVING_SPEED, MAX_PLAUSIBLE_SPEED), col("speed")
    )
    trip_cells = stored(
        deduplicate_by_timestamp(points.where(has_position()), DEVICE_TRIP_KEYS)
        .groupBy(*DEVICE_TRIP_KEYS, cell_id(per_degree=_CELLS_PER_DEGREE).alias("cell"))
        .agg(
            F.min("ts").alias("ts"),
            F.sum(moving_speed).alias("speed_sum"),
            count(moving_speed).alias("speeds"),
        )
    )
    visit_counts = trip_cells.groupBy("user_id", "cell").agg(count("*").alias("visits"))
    return (
        join_lookup(trip_cells, visit_counts, ["user_id", "cell"])
        .groupBy(*DEVICE_TRIP_KEYS)
        .agg(
            F.min("ts").alias("start_ts"),
            expr("count_if(visits = 1) / count(*) AS new_route_share"),
            try_divide(F.sum("speed_sum"), F.sum("speeds")).alias("moving_speed"),
        )
    )


def _with_hour_surprise(trips: DataFrame) -> DataFrame:
    """Add ``hour_surprise``: the surprisal, in bits, of the device starting a trip in this or an adjacent hour."""
    with_hour = trips.withColumn("hour_no", utc_hour("start_ts"))
    hourly_counts = expr(
        f"array({', '.join(f'count_if(hour_no = {hour})' for hour in range(24))})"
    )
    histograms = with_hour.groupBy("user_id").agg(
        hourly_counts.alias("starts"), count("*").alias("trips")
    )
    window_sum = " + ".join(
        f"starts[pmod(hour_no + {offset}, 24)]" for offset in (-1, 0, 1)
    )
    return join_lookup(with_hour, histograms, DEVICE_KEYS).selectExpr(
        *trips.columns, f"log2(trips / ({window_sum})) AS hour_surprise"
    )


def _positive_z_score(stats_col: str, feature_col: str, min_stddev: float) -> Column:
    mean = f"try_divide({stats_col}.total - {feature_col}, {stats_col}.n - 1)"
    variance = f"try_divide({stats_col}.squares - pow({feature_col}, 2), {stats_col}.n - 1) - pow({mean}, 2)"
    return expr(
        f"greatest(({feature_col} - {mean}) / sqrt(greatest({variance}, {min_stddev**2}D)), 0)"
    )
