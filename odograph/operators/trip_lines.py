"""Per-trip statistics and route geometry as GeoJSON or well-known text (WKT)."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    expr,
    isnotnull,
    sort_array,
    struct,
    try_divide,
    when,
)

from odograph.functions import geometry_text as text
from odograph.functions.times import utc_date
from odograph.operators.ordering import SLICE_COL, OrderedGroups, group_and_sort
from odograph.operators.tracks import DEVICE_TRIP_KEYS, TIME_ORDER, TRIP_KEYS, tracks

TRIP_LINES_VIEW = "trip_lines"

# An aggregate expression over points, paired with the function that merges its partial results.
Measure = tuple[Column, Callable[[str], Column]]


def trip_stats(points: DataFrame) -> DataFrame:
    """Compute mean speed, row count, and start and end time per trip, without filtering any rows."""
    return points.groupBy("trip_id").agg(
        avg("speed").alias("average_speed"),
        count("*").alias("points"),
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
    )


def trip_lines(points: DataFrame) -> DataFrame:
    """Return ``trip_stats`` plus each trip's route as a GeoJSON LineString.

    Rows without coordinates count towards the statistics but are omitted from the geometry.
    """
    return build_trip_lines(group_and_sort(points, TRIP_KEYS, TIME_ORDER))


def build_trip_lines(trips: OrderedGroups, **extra_measures: Measure) -> DataFrame:
    """Build ``trip_lines`` using the caller's point ordering and optional extra measures."""
    lines = aggregate_polylines(
        trips,
        text.geojson_position(),
        speed_sum=(F.sum("speed"), F.sum),
        speeds=(count("speed"), F.sum),
        points=(count("*"), F.sum),
        start_ts=(F.min("ts"), F.min),
        end_ts=(F.max("ts"), F.max),
        **extra_measures,
    )
    return lines.select(
        "trip_id",
        text.geojson_line("positions", "vertices").alias("trip_line"),
        try_divide("speed_sum", "speeds").alias("average_speed"),
        *("points", "start_ts", "end_ts", *extra_measures),
    )


def publish_trip_lines(
    points: DataFrame, view_name: str = TRIP_LINES_VIEW
) -> DataFrame:
    """Create or replace a temporary view of ``trip_lines`` and return it as a DataFrame."""
    trip_lines(points).createOrReplaceTempView(view_name)
    return points.sparkSession.table(view_name)


def trip_wkt(points: DataFrame) -> DataFrame:
    """Return each trip's route as WKT, with its bounding box."""
    lat = when(isnotnull("lon"), col("lat"))
    lon = when(isnotnull("lat"), col("lon"))
    bbox_measures = {
        "min_lat": (F.min(lat), F.min),
        "max_lat": (F.max(lat), F.max),
        "min_lon": (F.min(lon), F.min),
        "max_lon": (F.max(lon), F.max),
    }
    trips = aggregate_polylines(
        group_and_sort(points, TRIP_KEYS, TIME_ORDER),
        text.wkt_position(),
        **bbox_measures,
    )
    return trips.select(
        "trip_id",
        text.wkt_line("positions", "vertices").alias("wkt"),
        "vertices",
        *bbox_measures,
    )


def daily_maps(points: DataFrame) -> DataFrame:
    """Build one GeoJSON FeatureCollection of tracks per device and UTC start date."""
    trips = aggregate_polylines(
        tracks(points, DEVICE_TRIP_KEYS),
        text.geojson_position(),
        start_ts=(F.min("ts"), F.min),
    )
    # Cast the ID to a string because JavaScript viewers lose precision on 64-bit integers.
    properties = struct(col("trip_id").cast("string").alias("tripId"))
    feature = text.geojson_feature(
        text.geojson_line("positions", "vertices"), properties
    ).alias("feature")
    daily_trips = (
        trips.where("vertices >= 2")
        .groupBy("user_id", utc_date("start_ts").alias("dt"))
        .agg(
            sort_array(collect_list(struct("start_ts", "trip_id", feature))).alias(
                "trips"
            ),
            F.sum("vertices").alias("vertices"),
        )
    )
    geojson = text.geojson_collection(col("trips.feature")).alias("geojson")
    return daily_trips.select(
        "user_id", "dt", col("trips.trip_id").alias("trip_ids"), "vertices", geojson
    )


def aggregate_polylines(
    trips: OrderedGroups, position: Column, **measures: Measure
) -> DataFrame:
    """Aggregate each trip into ordered, comma-separated ``positions``, a ``vertices`` count and the given measures.

    Very long trips are sorted and serialized per slice, so the final merge only concatenates the slice strings.
    """
    measures["vertices"] = (count("part"), F.sum)
    partial_results = (
        trips.rows.withColumn("part", position)
        .groupBy(*trips.slice_keys)
        .agg(
            _concat_ordered_parts(*trips.order),
            *(agg_expr.alias(name) for name, (agg_expr, _) in measures.items()),
        )
    )
    if not trips.is_cut:
        return partial_results
    final_aggs = [
        merge_fn(name).alias(name) for name, (_, merge_fn) in measures.items()
    ]
    return (
        partial_results.withColumnRenamed("positions", "part")
        .groupBy(*trips.keys)
        .agg(_concat_ordered_parts(SLICE_COL), *final_aggs)
    )


def _concat_ordered_parts(*order_cols: str) -> Column:
    return expr(
        f"listagg(part, ',') WITHIN GROUP (ORDER BY {', '.join(order_cols)}) AS positions"
    )
