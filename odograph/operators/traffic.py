"""Fleet traffic aggregations: heat maps, congestion, origin-destination flows and reachability."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    try_divide,
    when,
)

from odograph.functions.numbers import MAX_PLAUSIBLE_SPEED, MOVING_SPEED
from odograph.functions.positions import (
    CELLS_PER_DEGREE,
    ZONES_PER_DEGREE,
    grid_index,
    has_position,
    web_tile,
)
from odograph.functions.times import seconds_between, utc_hour
from odograph.operators.graphs import shortest_path_costs
from odograph.operators.ordering import lead_value, previous
from odograph.operators.quantiles import OCCURRENCES, histogram, percentiles
from odograph.operators.tracks import (
    DEVICE_TRIP_KEYS,
    ENDPOINT_ZONE_COLUMNS,
    deduplicate_by_timestamp,
    track_endpoints,
    tracks,
    with_endpoint_zones,
)
from odograph.workspace import checkpoint_dataframe, stored


def tile_heatmap(points: DataFrame, zooms: Sequence[int] = (5, 9, 13, 17)) -> DataFrame:
    """Compute point, trip and device counts and mean speed per web map tile.

    Lower zoom levels are rolled up from the highest one.
    """
    max_zoom = max(zooms)
    x, y = web_tile(max_zoom)
    tile_trip_stats = (
        deduplicate_by_timestamp(points.where(has_position()))
        .groupBy(x.alias("x"), y.alias("y"), *DEVICE_TRIP_KEYS)
        .agg(
            count("*").alias("points"),
            F.sum("speed").alias("speed_sum"),
            count("speed").alias("speeds"),
        )
    )
    tile_cols = [
        expr(f"shiftright({axis}, {max_zoom} - zoom)").alias(f"tile_{axis}")
        for axis in "xy"
    ]
    return (
        tile_trip_stats.withColumn("zoom", explode(lit(list(zooms))))
        .groupBy("zoom", *tile_cols)
        .agg(
            F.sum("points").alias("points"),
            count_distinct("trip_id").alias("trips"),
            count_distinct("user_id").alias("devices"),
            try_divide(F.sum("speed_sum"), F.sum("speeds")).alias("average_speed"),
        )
    )


def busiest_cells(points: DataFrame, one_in: int = 1000) -> DataFrame:
    """Return the grid cells containing at least ``1 / one_in`` of all points with a valid position.

    Points are concentrated on roads, so partial aggregation leaves little data to shuffle. This is
    exact, and cheaper than merging per-task frequent-items sketches on a single node.
    """
    cell_cols = [
        grid_index(name, CELLS_PER_DEGREE).alias(f"cell_{name}")
        for name in ("lat", "lon")
    ]
    cell_counts = checkpoint_dataframe(
        points.where(has_position()).groupBy(*cell_cols).agg(count("*").alias("points"))
    )
    total_points = lit(cell_counts.agg(F.sum("points")).first()[0]).cast("long")
    return cell_counts.where(col("points") * one_in >= total_points).withColumn(
        "total_points", total_points
    )


def zone_speed_profile(points: DataFrame) -> DataFrame:
    """Compare each zone's median speed per UTC hour with its free-flow speed (85th percentile over all hours)."""
    zone_keys = ["zone_lat", "zone_lon"]
    zone_hour_keys = ["zone_lat", "zone_lon", "hour_no"]
    moving_points = (
        deduplicate_by_timestamp(points.where(has_position()))
        .where(col("speed").between(MOVING_SPEED, MAX_PLAUSIBLE_SPEED))
        .select(
            grid_index("lat", ZONES_PER_DEGREE).alias("zone_lat"),
            grid_index("lon", ZONES_PER_DEGREE).alias("zone_lon"),
            utc_hour("ts").alias("hour_no"),
            "speed",
        )
    )
    speed_counts = histogram(moving_points, zone_hour_keys, "speed")
    hourly = percentiles(
        speed_counts,
        zone_hour_keys,
        "speed",
        {"median_speed": 50},
        F.sum(OCCURRENCES).alias("points"),
    )
    free_flow = percentiles(speed_counts, zone_keys, "speed", {"free_speed": 85})
    return hourly.join(free_flow, zone_keys).selectExpr(
        *zone_hour_keys,
        "points",
        "median_speed",
        "free_speed",
        "median_speed / free_speed AS speed_ratio",
    )


def dead_zones(points: DataFrame, gap_threshold_s: float = 30) -> DataFrame:
    """Return the zones where signal gaps start, with the fraction of each zone's trips affected.

    A high fraction across many devices suggests the cause is the location (e.g. a tunnel), not a receiver.
    """
    zone_cols = [
        grid_index(name, ZONES_PER_DEGREE).alias(f"zone_{name}")
        for name in ("lat", "lon")
    ]
    gap_s = seconds_between("ts", "next_ts")
    return (
        tracks(points, DEVICE_TRIP_KEYS)
        .along(next_ts=lead_value("ts"))
        .rows.groupBy(*zone_cols, *DEVICE_TRIP_KEYS)
        .agg(F.sum(when(gap_s > gap_threshold_s, gap_s)).alias("lost_s"))
        .groupBy("zone_lat", "zone_lon")
        .agg(
            count("*").alias("trips"),
            count("lost_s").alias("interrupted_trips"),
            count_distinct(when(isnotnull("lost_s"), col("user_id"))).alias(
                "interrupted_devices"
            ),
            F.sum("lost_s").alias("lost_s"),
        )
        .where("interrupted_trips > 0")
        .withColumn("interrupted_share", expr("interrupted_trips / trips"))
    )


def origin_destination_flows(points: DataFrame) -> DataFrame:
    """Compute trip count, device count and median duration per origin-destination zone pair."""
    zone_keys = list(ENDPOINT_ZONE_COLUMNS)
    trips = with_endpoint_zones(track_endpoints(points).where("duration_s > 0"))
    return percentiles(
        histogram(trips, [*zone_keys, "user_id"], "duration_s"),
        zone_keys,
        "duration_s",
        {"median_duration_s": 50},
        F.sum(OCCURRENCES).alias("trips"),
        count_distinct("user_id").alias("devices"),
    ).select(*zone_keys, "trips", "devices", "median_duration_s")


def travel_times_from_hub(
    points: DataFrame, max_travel_s: float = 600, cells_per_degree: int = 200
) -> DataFrame:
    """Compute the shortest travel time to each cell reachable from the hub within ``max_travel_s``.

    The hub is the cell entered by the most trips. Edge weights are the fleet's median times between cells.
    """
    cell_keys = ["cell_lat", "cell_lon"]
    edge_keys = ["from_lat", "from_lon", "cell_lat", "cell_lon"]
    cell_entries = stored(
        tracks(points)
        .with_columns(
            cell_lat=grid_index("lat", cells_per_degree),
            cell_lon=grid_index("lon", cells_per_degree),
        )
        .along(from_lat=previous("cell_lat"), from_lon=previous("cell_lon"))
        .where("NOT (cell_lat <=> from_lat AND cell_lon <=> from_lon)")
        .along(entered_before=previous("ts"))
        .rows.select(
            "trip_id",
            *edge_keys,
            seconds_between("entered_before", "ts").alias("move_s"),
        )
    )
    trip_counts = cell_entries.groupBy(*cell_keys).agg(
        count_distinct("trip_id").alias("trips")
    )
    hub = trip_counts.orderBy(desc("trips"), *cell_keys).limit(1).select(*cell_keys)
    duration_counts = histogram(
        cell_entries.where(isnotnull("move_s")), edge_keys, "move_s"
    )
    edge_costs = percentiles(duration_counts, edge_keys, "move_s", {"cost": 50})
    return shortest_path_costs(
        checkpoint_dataframe(hub), edge_costs, max_travel_s
    ).withColumnRenamed("cost", "travel_s")
