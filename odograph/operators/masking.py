"""Privacy masking that makes routes shareable by hiding where vehicles start or park."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from odograph.functions.geometry_text import geojson_line, geojson_position
from odograph.functions.positions import has_position
from odograph.operators import proximity
from odograph.operators.ordering import group_and_sort, row_number, running_sum
from odograph.operators.proximity import AXES, in_space
from odograph.operators.tracks import (
    DEVICE_KEYS,
    DEVICE_TRIP_KEYS,
    track_endpoints,
    tracks,
)
from odograph.operators.trip_lines import aggregate_polylines
from odograph.workspace import stored


def masked_routes(points: DataFrame, radius_m: float = 200) -> DataFrame:
    """Return the track segments farther than ``radius_m`` from every track endpoint of the same device.

    Points that only pass near an endpoint are masked too. Segments with at least two points are numbered
    within their track and serialised as a GeoJSON ``line``.
    """
    endpoints = track_endpoints(points).selectExpr(
        "user_id", "stack(2, start_lat, start_lon, end_lat, end_lon) AS (lat, lon)"
    )
    masked = proximity.filter_probes_within_radius(
        in_space(points.where(has_position())),
        stored(in_space(endpoints)),
        DEVICE_KEYS,
        radius_m,
    )
    flagged = in_space(points).join(
        stored(masked).withColumn("hidden", lit(1)), ["user_id", *AXES], "left"
    )
    # Gaps and islands: visible points with the same running count of masked points form one segment.
    visible = (
        tracks(flagged.drop(*AXES).fillna(0, ["hidden"]), DEVICE_TRIP_KEYS, like=points)
        .along(piece=running_sum("hidden"))
        .where("hidden = 0")
    )
    segments = stored(
        aggregate_polylines(visible.subdivided("piece"), geojson_position()).where(
            "vertices >= 2"
        )
    )
    numbered = (
        group_and_sort(segments, DEVICE_TRIP_KEYS, ["piece"])
        .along(piece_no=row_number())
        .rows
    )
    line = geojson_line("positions", "vertices").alias("line")
    return numbered.select(
        *DEVICE_TRIP_KEYS, "piece_no", col("vertices").alias("points"), line
    )
