import random
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pytest

from odograph.operators import simplification, track_repair
from odograph.sources.tables import read_table
from tests import brute_force
from tests.builders import at, column, place, make_point_rows, points
from tests.comparison import assert_rows_equal


def test_resampling_wraps_at_antimeridian_and_does_not_interpolate_across_gaps(spark):
    rows = [
        {"t": 5, "lon": 179.9, "speed": 2.0},
        {"t": 25, "lon": -179.9, "speed": 6.0},
        {"t": 90, "lon": 1},
    ]
    expected = [
        (at(10), 179.95, 3.0, True),
        (at(20), -179.95, 5.0, True),
        (at(90), 1.0, 5.0, False),
    ]
    assert_rows_equal(
        track_repair.resample(points(spark, rows)).select(
            "ts", "lon", "speed", "interpolated"
        ),
        expected,
    )


def test_position_spike_must_be_far_from_both_neighbors(spark):
    rows = [
        place(9000),
        place(0),
        place(10),
        place(5000),
        place(20),
        place(30),
        place(7000),
        place(7010),
    ]
    assert column(track_repair.position_spikes(points(spark, rows)), "id") == [4]


def smooth_track(track):
    lat = float(track[0]["lat"])
    lon = float(track[0]["lon"])
    variance = 25
    yield track[0]["id"], lat, lon, variance
    for prev_point, point in pairwise(track):
        variance += 9 * (point["ts"] - prev_point["ts"]).total_seconds()
        gain = variance / (variance + 25)
        lat += gain * (float(point["lat"]) - lat)
        lon = (
            lon + gain * ((float(point["lon"]) - lon + 180) % 360 - 180) + 180
        ) % 360 - 180
        variance -= gain * variance
        yield point["id"], lat, lon, variance


def test_smoothing_matches_sequential_kalman_filter(spark, any_data_dir):
    tracks = brute_force.tracks(
        brute_force.read_table_rows(any_data_dir, "trip_points"), "trip_id"
    )
    result_df = track_repair.smooth(
        read_table(spark, any_data_dir, "trip_points")
    ).drop("trip_id", "ts")
    assert_rows_equal(
        result_df, [row for track in tracks for row in smooth_track(track)]
    )


def test_smoothing_is_continuous_across_slices_of_track_longer_than_filter_warmup(
    spark, slice_at
):
    slice_at(900)
    rng = random.Random(2)
    rows = [
        {"t": n / 10, "lat": rng.uniform(9, 11), "lon": rng.choice([179.9, -179.9])}
        for n in range(5000)
    ]
    assert_rows_equal(
        track_repair.smooth(points(spark, rows)).drop("trip_id", "ts"),
        smooth_track(make_point_rows(rows)),
    )


def test_smoothing_is_exact_when_filter_remains_dependent_on_initial_state(
    spark, slice_at
):
    slice_at(1_200)
    # When points alternate between opposite longitudes, the estimate never leaves its initial hemisphere.
    rows = [{"lon": -98.35}, *({"lon": (0.01, 179.99)[n % 2]} for n in range(4_000))]
    assert_rows_equal(
        track_repair.smooth(points(spark, rows)).drop("trip_id", "ts"),
        smooth_track(make_point_rows(rows)),
    )


def squared_distance(point, start, end):
    (px, py), (dx, dy) = (
        [Fraction(row[axis] - start[axis]) for axis in ("lon", "lat")]
        for row in (point, end)
    )
    segment_fraction = (
        min(max((px * dx + py * dy) / (dx * dx + dy * dy), 0), 1) if dx or dy else 0
    )
    return (px - segment_fraction * dx) ** 2 + (py - segment_fraction * dy) ** 2


def simplify_track(track):
    if len(track) <= 2:
        return track
    distances = [squared_distance(point, track[0], track[-1]) for point in track]
    if max(distances) <= Fraction(1, 10_000) ** 2:
        return [track[0], track[-1]]
    farthest_index = distances.index(max(distances))
    return (
        simplify_track(track[: farthest_index + 1])
        + simplify_track(track[farthest_index:])[1:]
    )


def test_simplification_matches_recursive_douglas_peucker_in_exact_arithmetic(
    spark, any_data_dir, slice_at
):
    slice_at(150)
    tracks = brute_force.tracks(
        brute_force.read_table_rows(any_data_dir, "trip_points"), "trip_id"
    )
    expected = [
        (
            point["trip_id"],
            point_number,
            point["id"],
            point["ts"],
            point["lat"],
            point["lon"],
        )
        for track in tracks
        for point_number, point in enumerate(simplify_track(track), start=1)
    ]
    assert_rows_equal(
        simplification.simplify(read_table(spark, any_data_dir, "trip_points")),
        expected,
    )


@pytest.mark.parametrize(
    ("corners", "kept"),
    [
        ([(1, 1), (2, 1.0001), (3, 1), (4, 1)], [1, 4]),
        ([(1, 1), (5, 1), (3, 1), (2, 1)], [1, 2, 4]),
        ([(1, 1), (2, 1.00015), (3, 1.00015), (4, 1)], [1, 2, 4]),
    ],
    ids=["exactly the tolerance", "beyond the segment's end", "a tie"],
)
def test_simplification_edge_cases(spark, slice_at, corners, kept):
    slice_at(3)
    track_df = points(spark, [{"lon": lon, "lat": lat} for lon, lat in corners])
    assert column(simplification.simplify(track_df), "id") == kept


@pytest.mark.parametrize("shape", ["laps", "noisy laps", "widening zigzag"])
def test_simplification_of_repeated_laps_is_exact_and_scales_near_linearly(
    monkeypatch, shape
):
    def compute_keep_mask(num_points):
        step = np.arange(num_points)
        noise = np.random.default_rng(0).normal(
            0, 3e3 * (shape == "noisy laps"), (2, num_points)
        )
        x, y = np.round(
            1e6
            * np.array([np.cos(step % 12 * np.pi / 6), np.sin(step % 12 * np.pi / 6)])
            + noise
        )
        if shape == "widening zigzag":
            x = 2e4 * step * (-1.0) ** step
            y = np.zeros(num_points)
        return simplification._douglas_peucker_mask(x, y, np.array([0]), 1e8).tolist()

    def spy_squared_distances(x, y, point_indices, *endpoints):
        evaluation_counts[-1] += len(point_indices)
        return original_squared_distances(x, y, point_indices, *endpoints)

    original_squared_distances = simplification._squared_distances
    evaluation_counts = []
    monkeypatch.setattr(simplification, "_squared_distances", spy_squared_distances)
    for num_points in (12_000, 3_000):
        evaluation_counts.append(0)
        mask_with_hulls = compute_keep_mask(num_points)
    assert evaluation_counts[0] < 6 * evaluation_counts[1]
    monkeypatch.setattr(simplification, "_EVEN_LEVELS", 3_000)
    assert mask_with_hulls == compute_keep_mask(3_000)
