"""Proximity analyses: nearest waypoints, planned versus driven routes, vehicle encounters and frequent places."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    inline,
    lit,
    max_by,
    min_by,
    negative,
    struct,
)

from odograph.functions.geodesy import short_geodesic_m
from odograph.functions.positions import has_position
from odograph.functions.times import seconds_between, utc_date
from odograph.operators import proximity
from odograph.operators.graphs import connected_components, with_component
from odograph.operators.joins import join_lookup, skew_join
from odograph.operators.ordering import group_and_sort, row_number, running_sum
from odograph.operators.proximity import AXES, in_space
from odograph.operators.tracks import (
    DEVICE_KEYS,
    DEVICE_TRIP_KEYS,
    track_endpoints,
    tracks,
    with_steps,
)
from odograph.workspace import stored


def trip_destinations(points: DataFrame) -> DataFrame:
    """Return the ECEF coordinates of each trip's destination."""
    return stored(
        in_space(track_endpoints(points), "end_lat", "end_lon").select(
            *DEVICE_TRIP_KEYS, *AXES
        )
    )


def nearest_waypoints(
    points: DataFrame, gpx_points: DataFrame, radius_m: float = 200
) -> DataFrame:
    """Match each trip's destination to the same device's nearest waypoint; nulls if none is within the radius."""
    position_keys = ["user_id", *AXES]
    destinations = trip_destinations(points)
    # Deduplicate waypoints by position, since ties always resolve to the first one.
    first_waypoint = F.min(
        struct("file_id", "point_no", col("name").alias("label"))
    ).alias("waypoint")
    waypoints = (
        in_space(gpx_points.where("kind = 'wpt'"))
        .groupBy(*position_keys)
        .agg(first_waypoint)
    )
    waypoints = stored(proximity.with_patch(waypoints, radius_m))

    nearby_patches = proximity.with_candidate_patches(
        destinations.select(*position_keys), waypoints, DEVICE_KEYS, radius_m
    )
    candidates = (
        nearby_patches.select(
            *position_keys,
            array_min("nearby.sample_m").alias("to_beat_m"),
            inline("nearby"),
        )
        .where("least_m <= to_beat_m")
        .select(*position_keys, "patch")
    )
    nearest = (
        proximity.find_nearest_candidates(candidates, waypoints, DEVICE_KEYS, radius_m)
        .groupBy(*position_keys)
        .agg(F.min(struct("distance_m", "waypoint")).alias("nearest"))
    )
    return join_lookup(destinations, nearest, position_keys, "left").select(
        *DEVICE_TRIP_KEYS, "nearest.waypoint.*", "nearest.distance_m"
    )


def planned_track_coverage(
    gpx_points: DataFrame, points: DataFrame, radius_m: float = 50
) -> DataFrame:
    """For each GPX file, count the track points its owner visited and the longest run of missed points."""
    planned = stored(
        in_space(gpx_points.where("kind = 'trkpt'")).select(
            "file_id", "user_id", "point_no", *AXES
        )
    )
    visited = proximity.filter_probes_within_radius(
        planned, in_space(points.where(has_position())), DEVICE_KEYS, radius_m
    )
    visited = visited.withColumn("driven", lit(1))
    # Gaps and islands: consecutive missed points share the same running count of driven points.
    segments = (
        group_and_sort(planned, ["file_id"], ["point_no"])
        .transform(
            lambda df: df.join(visited, ["user_id", *AXES], "left").fillna(
                0, ["driven"]
            )
        )
        .along(stretch=running_sum("driven"))
        .rows.groupBy("file_id", "user_id", "stretch")
        .agg(count("*").alias("planned"), F.sum("driven").alias("driven"))
    )
    return segments.groupBy("file_id", "user_id").agg(
        F.sum("planned").alias("planned"),
        F.sum("driven").alias("driven"),
        F.max(col("planned") - col("driven")).alias("longest_missed"),
    )


def planned_vs_driven(
    routes: DataFrame, points: DataFrame, radius_m: float = 100
) -> DataFrame:
    """Return each planned route with the count, mean distance and mean duration of its owner's matching drives.

    A drive matches if it starts and ends within the radius of the route's endpoints. Routes are deduplicated by
    endpoints and both endpoints are join keys, which avoids a cross join of trips and routes that share an origin.
    """
    endpoint_keys = ["user_id", "start_lat", "start_lon", "end_lat", "end_lon"]
    routes = stored(routes)
    owner_tracks = tracks(points, DEVICE_TRIP_KEYS).transform(
        lambda df: df.join(routes, "user_id", "left_semi")
    )
    drives = (
        with_steps(owner_tracks)
        .rows.groupBy(*DEVICE_TRIP_KEYS)
        .agg(
            *(min_by(name, "ts").alias(f"first_{name}") for name in ("lat", "lon")),
            *(max_by(name, "ts").alias(f"last_{name}") for name in ("lat", "lon")),
            F.sum(coalesce("step_m", lit(0.0))).alias("driven_m"),
            seconds_between(F.min("ts"), F.max("ts")).alias("driven_s"),
        )
    )
    drive_ends = proximity.with_cube(
        in_space(stored(drives), "last_lat", "last_lon"), radius_m
    )
    route_ends = proximity.explode_to_nearby_cubes(
        in_space(routes.select(*endpoint_keys).distinct(), "end_lat", "end_lon"),
        radius_m,
    )
    drive_starts = in_space(
        drive_ends.withColumnRenamed("cube", "end_cube"), "first_lat", "first_lon"
    )
    route_starts = in_space(
        route_ends.withColumnRenamed("cube", "end_cube"), "start_lat", "start_lon"
    )
    drive_stats = (
        proximity.join_within_radius(
            drive_starts, route_starts, ["user_id", "end_cube"], radius_m
        )
        .where(
            short_geodesic_m("last_lat", "last_lon", "end_lat", "end_lon") <= radius_m
        )
        .groupBy(*endpoint_keys)
        .agg(
            count("*").alias("drives"),
            *(avg(name).alias(name) for name in ("driven_m", "driven_s")),
        )
    )
    routes_with_stats = join_lookup(routes, drive_stats, endpoint_keys, "left").fillna(
        0, ["drives"]
    )
    return routes_with_stats.select(
        "file_id", "user_id", "planned_m", "planned_s", "drives", "driven_m", "driven_s"
    )


def vehicle_encounters(points: DataFrame, radius_m: float = 100) -> DataFrame:
    """Summarize, per device pair and UTC day, the timestamps at which both reported within the radius of each other.

    Fixes are joined to bounding boxes built per device, timestamp and patch. Clones that share an address are
    therefore never compared pairwise, and other devices search only for the nearest clone.
    """
    ecef_points = in_space(points.where(has_position())).withColumn(
        "period", expr("unix_seconds(ts) div 30")
    )
    prefiltered = proximity.prefilter_near_other_owners(
        ecef_points, ["period"], "user_id", radius_m
    )
    fixes = in_space(
        stored(prefiltered.select("user_id", "ts", "lat", "lon").distinct())
    )
    probes, targets = (
        fixes.select(col("user_id").alias(name), "ts", *AXES)
        for name in ("user_a", "user_b")
    )
    targets = proximity.with_patch(targets, radius_m)
    target_keys = ["user_b", "ts"]
    boxes = proximity.patch_bounding_boxes(targets, target_keys, radius_m)
    pairs = skew_join(
        proximity.with_cube(probes, radius_m), boxes, ["cube", "ts"]
    ).where("user_a < user_b")
    candidate_cols = [*probes.columns, "user_b", "patch"]
    candidates = stored(
        proximity.with_box_distances(pairs, radius_m).select(
            *candidate_cols, "members", "sample_m"
        )
    )
    single_member_pairs = candidates.where("members = 1").withColumnRenamed(
        "sample_m", "distance_m"
    )
    multi_member_pairs = proximity.find_nearest_candidates(
        candidates.where("members > 1").select(*candidate_cols),
        targets,
        target_keys,
        radius_m,
    )
    return (
        single_member_pairs.unionByName(multi_member_pairs, allowMissingColumns=True)
        .where(col("distance_m") <= radius_m)
        .groupBy("user_a", "user_b", utc_date("ts").alias("dt"))
        .agg(
            count_distinct("ts").alias("meetings"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.min("distance_m").alias("closest_m"),
        )
    )


def with_place_id(visits: DataFrame, label_col: str, radius_m: float) -> DataFrame:
    """Cluster each device's materialized visits, linking those within the radius, and add ``place_id``.

    The ID is the cluster's minimum ``label_col``. Visits in a patch are connected by construction, so only
    edges between patches are searched. This avoids pairwise comparison of repeated visits to one location.
    """
    visits = proximity.with_patch(visits, radius_m)
    patch_keys = ["user_id", "patch"]
    nodes = stored(visits.groupBy(*patch_keys).agg(F.min(label_col).alias("node")))
    members = visits.select(*patch_keys, *AXES)
    probes = members.withColumnRenamed("patch", "own_patch")
    candidates = proximity.with_candidate_patches(
        probes, members, DEVICE_KEYS, radius_m
    )
    candidates = stored(
        candidates.select(*probes.columns, inline("nearby")).where("own_patch < patch")
    )

    edge_keys = [*patch_keys, "own_patch"]
    sample_matches = (
        candidates.where(col("sample_m") <= radius_m).select(*edge_keys).distinct()
    )
    refined_matches = proximity.find_nearest_candidates(
        candidates.join(sample_matches, edge_keys, "left_anti"),
        members,
        DEVICE_KEYS,
        radius_m,
    )
    edges = (
        sample_matches.unionByName(refined_matches.select(*edge_keys).distinct())
        .join(nodes.withColumnRenamed("node", "a"), patch_keys)
        .join(
            nodes.withColumnsRenamed({"node": "b", "patch": "own_patch"}),
            ["user_id", "own_patch"],
        )
    )
    places = with_component(
        nodes, connected_components(edges, DEVICE_KEYS), DEVICE_KEYS, "node", "place_id"
    )
    return visits.join(places, patch_keys).drop("patch", "node")


def frequent_places(points: DataFrame, radius_m: float = 50) -> DataFrame:
    """Return each trip's destination place, with its visit count and its rank among the device's places."""
    place_keys = ["user_id", "place_id"]
    destinations = stored(
        with_place_id(trip_destinations(points), "trip_id", radius_m).select(
            *place_keys, "trip_id"
        )
    )
    places = (
        destinations.groupBy(*place_keys)
        .agg(count("*").alias("visits"))
        .withColumn("rarity", negative("visits"))
    )
    ranked = (
        group_and_sort(places, DEVICE_KEYS, ["rarity", "place_id"])
        .along(place_rank=row_number())
        .rows
    )
    return destinations.join(ranked, place_keys).select(
        *DEVICE_TRIP_KEYS, "place_id", "visits", "place_rank"
    )
