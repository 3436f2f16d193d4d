import json
from datetime import date

from odograph.operators import legacy, speeds, trip_lines
from odograph.schemas import LEGACY_POINTS
from tests.builders import at, column, make_dataframe, points
from tests.comparison import assert_rows_equal


def test_lines_are_ordered_by_timestamp_then_id_and_count_points_with_null_coordinates(
    spark, slice_at
):
    slice_at(1)
    rows = [
        {"t": 9, "lat": 3, "lon": 0, "speed": None},
        {"t": 1, "lat": 1, "lon": -0.5, "speed": 2.0},
        {"t": 1, "lat": 2, "lon": 200, "speed": 4.0},
        {"t": 5, "lat": None, "speed": 9.0},
        {"t": 0, "trip_id": 2, "speed": None},
    ]
    positions = (
        "[-0.50000000,1.00000000],[200.00000000,2.00000000],[0.00000000,3.00000000]"
    )
    geojson = f'{{"type":"LineString","coordinates":[{positions}]}}'
    expected = [(1, geojson, 5.0, 4, at(1), at(9)), (2, None, None, 1, at(0), at(0))]
    assert_rows_equal(trip_lines.trip_lines(points(spark, rows)), expected)


def test_long_line_is_not_truncated(spark, slice_at):
    slice_at(700)
    points_df = points(spark, [{"t": -n, "lat": n / 1000} for n in range(5000)])
    (geojson,) = column(trip_lines.trip_lines(points_df), "trip_line")
    assert [lat for _, lat in json.loads(geojson)["coordinates"]] == [
        n / 1000 for n in reversed(range(5000))
    ]


def test_view_can_be_replaced_and_queried(spark):
    trip_lines.publish_trip_lines(points(spark, [{}]), "lines")
    trip_lines.publish_trip_lines(points(spark, [{}, {}, {}]), "lines")
    assert_rows_equal(spark.sql("SELECT trip_id, points FROM lines"), [(1, 3)])


def test_current_and_legacy_schemas_produce_same_reports(spark):
    readings = [(0, 1.5, 10.0), (60, 0, 20.0), (86_400, 1.5, None)]
    current_df = points(
        spark, [{"t": t, "lat": lat, "speed": speed} for t, lat, speed in readings]
    )
    legacy_df = make_dataframe(
        spark,
        [(lat, 20, speed, f" {at(t).isoformat()} ") for t, lat, speed in readings],
        LEGACY_POINTS,
    )
    for df in (current_df, legacy_df):
        assert_rows_equal(
            speeds.daily_top_speed(df),
            [(date(2024, 3, 4), 44.74), (date(2024, 3, 5), None)],
        )
        assert column(legacy.valid_points(df), "ts") == [at(0), at(86_400)]
