"""Boundary-case tests for traffic reports, with hand-computed expected values."""

from odograph.operators import traffic
from tests.builders import points
from tests.comparison import assert_rows_equal


def test_tile_heatmap_rolls_up_zoom_levels_and_deduplicates_timestamps(spark):
    rows = [
        {"t": 0, "speed": 2.0},
        {"t": 0, "speed": 50.0},
        {"t": 1, "lat": -89, "lon": -180, "speed": None},
    ]
    rows += [
        {"lat": 89, "lon": 180, "trip_id": 2, "user_id": 2, "speed": 4.0},
        {"lat": 0},
    ]
    expected = [(0, 0, 0, 3, 2, 2, 3), (1, 1, 0, 2, 2, 2, 3), (1, 0, 1, 1, 1, 1, None)]
    assert_rows_equal(traffic.tile_heatmap(points(spark, rows), zooms=(0, 1)), expected)


def test_busiest_cells_uses_inclusive_threshold_and_floors_coordinates(spark):
    rows = (
        [{"lat": 10.001}] * 5
        + [{"lat": -0.0001}] * 2
        + [{"lat": 10.00099999}, {"lat": None}]
    )
    assert_rows_equal(
        traffic.busiest_cells(points(spark, rows), one_in=4),
        [(10_001, 20_000, 5, 8), (-1, 20_000, 2, 8)],
    )


def test_zone_speed_profile_uses_lower_median_for_even_counts(spark):
    rows = [{"speed": speed} for speed in (0.5, 2.0, 4.0, 6.0, 0.49, 70.1, None)]
    rows += [
        {"t": 3_600 + n, "speed": speed} for n, speed in enumerate((8.0, 10.0, 70.0))
    ]
    expected = [(1_000, 2_000, 8, 4, 2, 10, 0.2), (1_000, 2_000, 9, 3, 10, 10, 1)]
    assert_rows_equal(traffic.zone_speed_profile(points(spark, rows)), expected)


def test_gap_is_attributed_to_its_start_zone(spark):
    rows = [
        {"t": 0},
        {"t": 30.5, "lat": 11},
        {"t": 0, "trip_id": 2},
        {"t": 30, "trip_id": 2, "lat": 11},
    ]
    assert_rows_equal(
        traffic.dead_zones(points(spark, rows)), [(1_000, 2_000, 2, 1, 1, 30.5, 0.5)]
    )


def test_flows_are_directed_and_require_two_distinct_timestamps(spark):
    def make_trip_rows(trip_id, seconds, start_lat=10, end_lat=11, user_id=1):
        ids = {"trip_id": trip_id, "user_id": user_id}
        return [ids | {"t": 0, "lat": start_lat}, ids | {"t": seconds, "lat": end_lat}]

    rows = (
        make_trip_rows(1, 60)
        + make_trip_rows(2, 90, user_id=2)
        + make_trip_rows(3, 0)
        + make_trip_rows(4, 5, start_lat=11, end_lat=10)
    )
    expected = [
        (1_000, 2_000, 1_100, 2_000, 2, 2, 60),
        (1_100, 2_000, 1_000, 2_000, 1, 1, 5),
    ]
    assert_rows_equal(traffic.origin_destination_flows(points(spark, rows)), expected)


def test_hub_travel_times_combine_trips_up_to_ten_minutes_inclusive(spark):
    edges = [(1, 2, 200), (1, 3, 700), (1, 5, 601), (2, 3, 400), (3, 4, 1)]
    rows = [
        {"trip_id": trip_id, "lat": lat, "t": offset_seconds}
        for trip_id, (start_lat, end_lat, seconds) in enumerate(edges)
        for lat, offset_seconds in ((start_lat, 0), (end_lat, seconds))
    ]
    travel_times_df = traffic.travel_times_from_hub(
        points(spark, rows), cells_per_degree=1
    )
    assert_rows_equal(travel_times_df, [(1, 20, 0), (2, 20, 200), (3, 20, 600)])
