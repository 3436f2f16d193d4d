"""Boundary tests for driving event detection, with hand-computed expected values."""

from pyspark.sql import functions as F

from odograph.operators import driving, track_repair
from tests.builders import at, place, points
from tests.comparison import assert_rows_equal


def make_speed_readings(spark, *readings):
    return points(spark, [{"t": second, "speed": speed} for second, speed in readings])


def test_stop_requires_thirty_seconds_below_half_a_metre_per_second(spark):
    long_enough = [(0, 0.0), (30, 0.49), (31, 0.5)]
    too_short = [(40, 0.0), (69.999, 0.0), (70, 3.0)]
    interrupted = [(100, 0.0), (120, None), (140, 0.0), (160, -1.0), (180, 0.0)]
    stops_df = driving.trip_stops(
        make_speed_readings(spark, *long_enough, *too_short, *interrupted)
    )
    assert_rows_equal(
        stops_df.select("start_ts", "end_ts", "points"), [(at(0), at(30), 2)]
    )


def test_speeding_requires_ten_seconds_above_seventy_mph_and_ends_at_longer_gap(spark):
    # 70 mph is 31.292 m/s.
    sustained = [(0, 31.3), (10, 40.0), (11, 31.29)]
    too_short = [(20, 50.0), (29.999, 50.0), (30, 0.0)]
    episodes_df = driving.speeding_episodes(
        make_speed_readings(spark, *sustained, *too_short, (40, 50.0), (50.001, 50.0))
    )
    assert_rows_equal(
        episodes_df.select("start_ts", "end_ts", "points", "top_speed_mph"),
        [(at(0), at(10), 2, 89.48)],
    )


def test_harsh_speed_change_is_at_least_three_metres_per_second_squared_within_five_seconds(
    spark,
):
    valid_readings = [
        (0, 1.1),
        (1, 4.1),
        (2, 7.09),
        (3, 20.0),
        (8, 5.0),
        (13.001, 40.0),
    ]
    faulty_readings = [
        (14, None),
        (15, 0.0),
        (16, 70.1),
        (17, 0.0),
        (17.1, -1.0),
        (30, 67.0),
        (31, 70.0),
    ]
    changes_df = driving.harsh_speed_changes(
        make_speed_readings(spark, *valid_readings, *faulty_readings)
    ).select("ts", "kind", "acceleration")
    expected = [
        (1, "acceleration", 3),
        (3, "acceleration", 12.91),
        (8, "braking", -3),
        (31, "acceleration", 3),
    ]
    assert_rows_equal(changes_df, [(at(second), *rest) for second, *rest in expected])


def test_scorecard_excludes_gps_spikes_from_distance(spark):
    route = [
        (0, 0, 10.0),
        (1, 10, 13.0),
        (2, 20, 10.0),
        (102, 4000, 35.0),
        (110, 90_000, 35.0),
        (120, 4000, 35.0),
    ]
    rows = [
        place(north_m) | {"t": second, "speed": speed}
        for second, north_m, speed in route
    ] + [{"trip_id": 2}]
    scorecard_df = driving.safety_scorecard(points(spark, rows))
    assert_rows_equal(
        scorecard_df.select(*(F.round(name, 1) for name in scorecard_df.columns)),
        [(1, 2, 4000, 3980, 1, 1, 50)],
    )


def test_area_visit_includes_boundary_and_stays_open_if_track_ends_inside(spark):
    track_df = points(
        spark, [{"lon": lon, "lat": 1.5} for lon in (0.9, 1, 2, 2.00000001, 1.5)]
    )
    visits_df = driving.area_visits(track_df, [(1, 1), (2, 1), (2, 2), (1, 2)])
    assert_rows_equal(
        visits_df, [(1, at(1), at(2), at(3), 2), (1, at(4), at(4), None, 1)]
    )


def test_signal_gap_requires_over_thirty_seconds_between_valid_positions(spark):
    rows = [{"t": 0}, {"t": 30}, {"t": 45, "lat": 0}, place(500) | {"t": 60.001}]
    gaps_df = track_repair.signal_gaps(points(spark, rows)).select(
        "gap_start", "gap_s", F.round("gap_m")
    )
    assert_rows_equal(gaps_df, [(at(30), 30.001, 500)])
