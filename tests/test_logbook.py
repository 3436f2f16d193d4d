"""Logbook and speed ranking tests, with hand-computed expected values. t=0 is 08:00 on Monday, 4 March."""

from datetime import date

from pyspark.sql import functions as F

from odograph.operators import logbook, segmentation, speeds, trip_lines
from tests.builders import at, place, points
from tests.comparison import assert_rows_equal

HOUR, DAY = 3_600, 86_400
MIDNIGHT = 16 * HOUR


def make_march_date(day: int) -> date:
    return date(2024, 3, day)


def round_double_columns(df):
    return df.withColumns(
        {name: F.round(name, 1) for name, dtype in df.dtypes if dtype == "double"}
    )


def test_trip_summary_ignores_duplicates_and_unknown_altitudes(spark):
    route = [
        (0, 0, 100.0, 5.0),
        (10, 300, 0.0, None),
        (10, 900, 500.0, 60.0),
        (20, 200, 110.0, 10.0),
    ]
    route += [(50, 100, 90.0, 1.0)]
    rows = [
        place(north_m) | {"t": t, "altitude": altitude, "speed": speed}
        for t, north_m, altitude, speed in route
    ]
    summary_df = round_double_columns(
        logbook.trip_summary(
            points(spark, [*rows, {"trip_id": 2, "t": 0, "speed": None}])
        )
    )
    assert_rows_equal(
        summary_df,
        [
            (1, 4, at(0), 50, 500, 100, 10, 22.4, 10),
            (2, 1, at(0), 0, 0, 0, None, None, 0),
        ],
    )


def test_daily_mileage_assigns_segment_spanning_midnight_to_end_date(spark):
    rows = [
        place(north_m) | {"t": MIDNIGHT + t}
        for t, north_m in ((-9, 0), (-1, 100), (0, 130))
    ]
    rows += [
        place(north_m) | {"t": MIDNIGHT + north_m, "trip_id": 2} for north_m in (10, 15)
    ]
    mileage_df = round_double_columns(logbook.daily_mileage(points(spark, rows)))
    assert_rows_equal(
        mileage_df,
        [(1, make_march_date(4), 1, 100, 100), (1, make_march_date(5), 2, 35, 135)],
    )


def test_parking_period_spans_trip_end_to_next_trip_start(spark):
    endpoints = [(9, 0, 0), (9, 10, 50), (2, 70, 80), (2, 100, 0), (5, 90, 0)]
    rows = [
        place(north_m) | {"trip_id": trip_id, "t": second}
        for trip_id, second, north_m in endpoints
    ]
    periods_df = round_double_columns(
        logbook.parking_periods(points(spark, rows)).drop("lat", "lon")
    )
    assert_rows_equal(
        periods_df, [(1, 9, 2, at(10), 60, 30), (1, 2, 5, at(100), -10, 0)]
    )


def test_trip_overlap_uses_inclusive_time_bounds(spark):
    intervals = {1: (0, 10), 2: (10, 20), 3: (12, 12), 4: (20.001, 30)}
    rows = [
        {"trip_id": trip_id, "t": second}
        for trip_id, bounds in intervals.items()
        for second in bounds
    ]
    overlaps_df = logbook.overlapping_trips(
        points(spark, [*rows, {"trip_id": 5, "user_id": 2, "t": 25}])
    )
    assert_rows_equal(
        overlaps_df.select("trip_id", "overlap_count", "running_at_start"),
        [(1, 1, 1), (2, 2, 2), (3, 1, 2)],
    )


def test_last_position_is_forward_filled_over_days_with_fleet_activity(spark):
    rows = [
        {"t": 0},
        {"t": 5, "trip_id": 2},
        {"t": 5, "trip_id": 3},
        {"t": DAY, "lat": 0},
    ]
    last_positions_df = logbook.daily_last_positions(
        points(spark, [*rows, {"t": 3 * DAY, "user_id": 2}])
    )
    expected = [
        (1, make_march_date(4), 3, 0),
        (1, make_march_date(7), 3, 3),
        (2, make_march_date(7), 1, 0),
    ]
    assert_rows_equal(
        last_positions_df.select("user_id", "dt", "trip_id", "days_silent"), expected
    )


def test_fleet_usage_subtotals_count_distinct_trips(spark):
    rows = [
        {"t": HOUR - 1, "speed": 0.5},
        {"t": HOUR, "speed": 0.4},
        {"t": HOUR, "speed": 9.0},
    ]
    usage_df = logbook.fleet_usage_by_hour(
        points(spark, [*rows, {"t": HOUR + 1, "speed": None}])
    )
    hourly_rows = [(8, 1, 1, 1, 1, 0.5), (9, 2, 1, 1, 0, 0.4), (-1, 3, 1, 1, 1, 0.45)]
    assert_rows_equal(
        usage_df, [(weekday, *row) for weekday in (1, -1) for row in hourly_rows]
    )


def test_speed_ranking_breaks_ties_by_earliest_time_and_excludes_invalid_speeds(spark):
    readings = [
        (1, 9, 70.0),
        (1, 20, 70.0),
        (2, 5, 70.0),
        (3, 0, 70.1),
        (3, 1, 8.0),
        (4, 0, 7.0),
        (5, DAY, None),
    ]
    rows = [
        {"trip_id": trip_id, "t": second, "speed": speed}
        for trip_id, second, speed in readings
    ]
    ranking_df = speeds.fastest_trips_per_day(points(spark, rows), places=3)
    assert_rows_equal(
        ranking_df.select("place", "trip_id", "ts"),
        [(1, 2, at(5)), (2, 1, at(9)), (3, 3, at(1))],
    )


def test_trip_wkt_excludes_points_with_null_coordinate(spark):
    rows = [
        {"t": 2, "lat": 0, "lon": -1.5},
        {"t": 1, "lat": 3, "lon": 4},
        {"t": 3, "lat": 80, "lon": None},
    ]
    wkt_df = trip_lines.trip_wkt(points(spark, [*rows, {"trip_id": 2}]))
    expected_wkt = "LINESTRING(4.00000000 3.00000000,-1.50000000 0.00000000)"
    assert_rows_equal(
        wkt_df, [(1, expected_wkt, 2, 0, 3, -1.5, 4), (2, None, 1, 10, 10, 20, 20)]
    )


def test_stored_points_are_segmented_after_each_stationary_window(spark):
    # After deduplication, the three-point windows are moving, stationary and barely moving, with one point left over.
    route = [0, 50, 100, 200, 200, 200.09, 200.18, 300, 300.11, 300.22, 400]
    rows = [place(north_m) | {"trip_id": 1 + (north_m > 0)} for north_m in route]
    trips_df = segmentation.segment_stored_points(points(spark, rows), window=3)
    assert_rows_equal(
        trips_df, [(1, 1, at(0), at(6), 6, 2, True), (1, 2, at(7), at(10), 4, 1, False)]
    )
