import random
from collections import Counter
from itertools import (
    combinations,
    combinations_with_replacement,
    groupby,
    product,
    starmap,
)

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from odograph.operators import places
from odograph.operators.joins import skew_join
from odograph.plans import places as plans
from odograph.sources import gpx
from odograph.sources.tables import read_table
from tests import brute_force
from tests.brute_force import nearby_m
from tests.builders import (
    column,
    make_dataframe,
    place,
    make_point_rows,
    points,
    make_track_files,
)
from tests.comparison import assert_rows_equal, collect_sorted_rows

GPX_POINTS_SCHEMA = "file_id long, user_id long, kind string, point_no long, lat double, lon double, name string"


@pytest.fixture
def scatter():
    """Return a factory for tight position clusters across the antimeridian, so many pairs fall near any radius."""
    rng = random.Random(8)

    def make_positions(num_clusters, spread=0.004):
        centres = [
            (rng.uniform(-spread, spread), rng.uniform(-2 * spread, 2 * spread))
            for _ in range(num_clusters)
        ]
        offsets = [
            (lat + rng.gauss(0, 0.00004), lon + rng.gauss(0, 0.00008))
            for lat, lon in centres * 4
        ]
        return [
            {"lat": round(60 + lat, 8), "lon": round(lon % 360 - 180, 8)}
            for lat, lon in offsets
        ]

    return make_positions


def brute_force_nearest_waypoints(trip_points, gpx_points):
    for track in brute_force.tracks(trip_points, "user_id", "trip_id"):
        end = track[-1]
        candidates = [
            point
            for point in gpx_points
            if point["kind"] == "wpt" and point["user_id"] == end["user_id"]
        ]
        ranked = sorted(
            (nearby_m(end, point), point["file_id"], point["point_no"], point["name"])
            for point in candidates
        )
        distance, *waypoint = (
            ranked[0] if ranked and ranked[0][0] <= 200 else [None] * 4
        )
        yield end["user_id"], end["trip_id"], *waypoint, distance


def brute_force_coverage(trip_points, gpx_points):
    sorted_points = sorted(
        (p for p in gpx_points if p["kind"] == "trkpt"),
        key=lambda p: (p["file_id"], p["point_no"]),
    )
    for (file_id, user_id), planned_track in groupby(
        sorted_points, key=lambda p: (p["file_id"], p["user_id"])
    ):
        user_points = [
            row
            for row in brute_force.filter_valid_positions(trip_points)
            if row["user_id"] == user_id
        ]
        covered = [
            any(nearby_m(point, row) <= 50 for row in user_points)
            for point in planned_track
        ]
        gap_lengths = [
            len(list(run)) for is_covered, run in groupby(covered) if not is_covered
        ]
        yield file_id, user_id, len(covered), sum(covered), max(gap_lengths, default=0)


def test_waypoints_and_coverage_match_brute_force(spark, scatter, slice_at):
    slice_at(50)
    trip_points = [
        row | {"trip_id": n, "user_id": n % 2}
        for n, row in enumerate(scatter(60, spread=0.006))
    ]
    gpx_points = [
        row
        | {
            "file_id": 10 * copy + n % 2,
            "user_id": n % 2,
            "kind": kind,
            "point_no": n,
            "name": f"spot {n}",
        }
        for kind, num_clusters in (("wpt", 12), ("trkpt", 80))
        for n, row in enumerate(scatter(num_clusters))
        for copy in (2, 1)
    ]
    points_df = points(spark, trip_points)
    gpx_df = make_dataframe(spark, gpx_points, GPX_POINTS_SCHEMA)
    assert_rows_equal(
        places.nearest_waypoints(points_df, gpx_df),
        brute_force_nearest_waypoints(make_point_rows(trip_points), gpx_points),
    )
    assert_rows_equal(
        places.planned_track_coverage(gpx_df, points_df),
        brute_force_coverage(make_point_rows(trip_points), gpx_points),
    )


def test_waypoints_and_coverage_match_brute_force_on_sample_data(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    trip_points = brute_force.read_table_rows(data_dir, "trip_points")
    gpx_points = (
        gpx.points(gpx.elements(read_table(spark, data_dir, "gpx_files")))
        .toArrow()
        .to_pylist()
    )
    assert_rows_equal(
        plans.nearest_waypoints(spark, data_dir),
        brute_force_nearest_waypoints(trip_points, gpx_points),
    )
    assert_rows_equal(
        plans.planned_track_coverage(spark, data_dir),
        brute_force_coverage(trip_points, gpx_points),
    )


def test_frequent_places_match_brute_force_connected_components(
    spark, scatter, slice_at
):
    slice_at(80)
    endpoints = [row | {"trip_id": n} for n, row in enumerate(scatter(70))]
    pairs = combinations_with_replacement(endpoints, 2)
    place_by_trip = brute_force.find_connected_components(
        (a["trip_id"], b["trip_id"]) for a, b in pairs if nearby_m(a, b) <= 50
    )
    visits = Counter(place_by_trip.values())
    ranking = sorted(visits, key=lambda place_id: (-visits[place_id], place_id))
    expected = [
        (1, trip_id, place_id, visits[place_id], ranking.index(place_id) + 1)
        for trip_id, place_id in place_by_trip.items()
    ]
    assert_rows_equal(places.frequent_places(points(spark, endpoints)), expected)


def test_encounters_include_all_device_pairs_within_radius(spark, scatter):
    rows = [row | {"user_id": n, "t": 0} for n, row in enumerate(scatter(50))]
    pairs = [
        (a["user_id"], b["user_id"], 1, nearby_m(a, b))
        for a, b in combinations(rows, 2)
    ]
    expected = [pair for pair in pairs if pair[-1] <= 100]
    result = places.vehicle_encounters(points(spark, rows * 2))
    assert_rows_equal(
        result.select("user_a", "user_b", "meetings", "closest_m"), expected
    )


def test_encounters_between_cloned_devices_use_closest_point_pair(spark):
    rng = random.Random(3)
    clusters = {
        device: [
            place(north + rng.random(), rng.random()) | {"user_id": device, "t": 0}
            for _ in range(size)
        ]
        for device, north, size in (
            (1, 0, 1_100),
            (2, 100.5, 150),
            (3, -99, 1),
            (4, -101.5, 70),
        )
    }
    device_points = {device: make_point_rows(rows) for device, rows in clusters.items()}
    min_distances = [
        (a, b, min(starmap(nearby_m, product(device_points[a], device_points[b]))))
        for a, b in combinations(clusters, 2)
    ]
    result = places.vehicle_encounters(
        points(spark, [row for rows in clusters.values() for row in rows])
    )
    assert_rows_equal(
        result.select("user_a", "user_b", "closest_m"),
        [pair for pair in min_distances if pair[2] <= 100],
    )


@pytest.mark.parametrize(("bridge_m", "found"), [(50.02, 2), (49.99, 1)])
def test_dense_endpoint_clusters_merge_only_when_linked_within_radius(
    spark, bridge_m, found
):
    rows = [
        place(0.6 * n / 100 + 0.8 * gap, 0.8 * n / 100 - 0.6 * gap)
        for gap in (0, 50.02)
        for n in range(1_000)
    ]
    rows.append(place(3 + 0.8 * bridge_m, 4 - 0.6 * bridge_m))
    endpoints = points(spark, [row | {"trip_id": n} for n, row in enumerate(rows)])
    assert len(set(column(places.frequent_places(endpoints), "place_id"))) == found


def test_skew_join_matches_plain_join_and_spreads_hot_key_across_tasks(spark):
    left_df, right_df = (
        spark.range(size).selectExpr("least(id, 3) AS key", f"id AS n{size}")
        for size in (60, 5)
    )
    joined = skew_join(left_df, right_df, ["key"], rows_per_task=5).withColumn(
        "task", spark_partition_id()
    )
    assert_rows_equal(
        joined.drop("task"), collect_sorted_rows(left_df.join(right_df, "key"))
    )
    assert len(set(column(joined.where("key = 3"), "task"))) > 2


def test_planned_routes_match_trips_by_user_and_endpoints(spark):
    def make_route_gpx(*stops):
        template = '<rtept lat="{lat}" lon="{lon}"><time>9</time><extensions>{}</extensions></rtept>'
        return f"<gpx><rte>{''.join(template.format(leg_xml, **position) for position, leg_xml in stops)}</rte></gpx>"

    def make_trip(trip_id, *route, **overrides):
        return [
            position | {"trip_id": trip_id, "t": 60 * trip_id * n, **overrides}
            for n, position in enumerate(route)
        ]

    leg_xml = "<distance>400</distance><time>30000</time>"
    outbound_gpx = make_route_gpx(
        (place(0), leg_xml),
        ({"lat": "", "lon": ""}, leg_xml + "<distance>NaN</distance>"),
        (place(1000), ""),
    )
    invalid_gpx = (
        make_route_gpx((place(0), leg_xml)),
        make_route_gpx((place(0), leg_xml), ({"lat": 91, "lon": 0}, "")),
        "<gpx",
    )
    files = make_track_files(
        spark,
        outbound_gpx,
        outbound_gpx,
        make_route_gpx((place(1000), ""), (place(0), "")),
        *invalid_gpx,
    )
    rows = make_trip(1, place(0), place(1000)) + make_trip(
        2, place(99.9), place(1200), place(1099.9)
    )
    rows += make_trip(3, place(100.1), place(1000)) + make_trip(
        4, place(0), place(899.9)
    )
    rows += make_trip(5, place(0), place(1000), user_id=2)
    result = places.planned_vs_driven(
        gpx.extract_planned_routes(gpx.elements(files)), points(spark, rows)
    )
    expected = [
        (1, 1, 800, 60, 2, 1100.1, 150),
        (2, 1, 800, 60, 2, 1100.1, 150),
        (3, 1, None, None, 0, None, None),
    ]
    assert_rows_equal(result.withColumn("driven_m", F.round("driven_m", 1)), expected)
