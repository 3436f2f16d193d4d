from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col

from odograph.functions import geometry_text, positions, times
from odograph.functions.numbers import parse_number
from tests.builders import make_dataframe, points


def evaluate(df, expression):
    return df.select(expression).toArrow()[0].to_pylist()


def make_text_dataframe(spark, values):
    return make_dataframe(spark, [(value,) for value in values], "text string")


@pytest.fixture(
    params=[("UTC", "true"), ("America/St_Johns", "false")],
    ids=["standard", "local-and-lenient"],
)
def any_session(request, configure):
    configure("spark.sql.session.timeZone", request.param[0])
    configure("spark.sql.ansi.enabled", request.param[1])


def test_parse_iso_is_strict_and_defaults_to_utc(spark, any_session):
    noon = datetime(2024, 2, 29, 12, tzinfo=UTC)
    valid_cases = {
        "2024-02-29T12:00:00Z": noon,
        "2024-02-29T12:00:00": noon,
        "2024-02-29T17:30:00+05:30": noon,
        "2024-02-29T12:00:00.1234567Z": noon.replace(microsecond=123456),
    }
    invalid_cases = [
        None,
        "",
        "2024",
        "2024-02-29",
        "2024-02-29 12:00:00",
        "2023-02-29T12:00:00Z",
        "2024-02-29T24:00:00Z",
    ]
    parsed = evaluate(
        make_text_dataframe(spark, [*valid_cases, *invalid_cases]),
        times.parse_iso(col("text")),
    )
    assert parsed == [*valid_cases.values(), *[None] * len(invalid_cases)]


def test_calendar_fields_are_utc(spark, any_session):
    df = make_dataframe(
        spark,
        [(datetime(1969, 12, 28, 23, 59, 59, 500_000, tzinfo=UTC),)],
        "ts timestamp",
    )
    fields = df.select(
        times.utc_date("ts"), times.utc_hour("ts"), times.utc_weekday("ts")
    ).first()
    assert tuple(fields) == (date(1969, 12, 28), 23, 7)


def test_coordinates_are_formatted_with_eight_decimals(spark, any_session):
    points_df = points(spark, [{"lat": 0, "lon": -0.0000001}, {"lat": None}])
    assert evaluate(points_df, geometry_text.geojson_position()) == [
        "[-0.00000010,0.00000000]",
        None,
    ]


def test_parse_number_accepts_only_finite_decimals(spark):
    inputs = [
        "1",
        "-.5",
        "+2.",
        "1e-3",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x1p3",
        "",
        "1 2",
        None,
    ]
    assert evaluate(make_text_dataframe(spark, inputs), parse_number(col("text"))) == [
        1,
        -0.5,
        2,
        0.001,
        *[None] * 8,
    ]


def test_grid_index_avoids_floating_point_error_at_cell_boundaries(spark):
    points_df = points(spark, [{"lat": 0.29}, {"lat": -0.07}, {"lat": -0.00000001}])
    assert evaluate(points_df, positions.grid_index("lat", 100)) == [29, -7, -1]


def test_web_tiles_are_clamped_to_map_bounds(spark):
    points_df = points(
        spark,
        [
            {"lat": 90, "lon": 180},
            {"lat": -90, "lon": -180},
            {"lat": 48.85, "lon": 2.35},
        ],
    )
    assert [
        tuple(tile) for tile in points_df.select(*positions.web_tile(9)).collect()
    ] == [(511, 0), (0, 511), (259, 176)]


def test_concave_polygon_includes_boundary_and_excludes_notch(spark):
    concave_polygon = [(1, 1), (5, 1), (5, 5), (3, 3), (1, 5)]
    inside = [(2, 2), (1, 1), (3, 1), (3, 3), (4.1, 4.1), (5, 5), (1.5, 3)]
    outside = [(3, 3.00000001), (3, 5), (0, 3), (0, 5), (6, 1), (4.1, 4.10000001)]
    points_df = points(
        spark, [{"lon": lon, "lat": lat} for lon, lat in inside + outside]
    )
    assert evaluate(points_df, positions.inside_polygon(concave_polygon)) == [
        True
    ] * len(inside) + [False] * len(outside)
