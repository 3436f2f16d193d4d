import random
from itertools import pairwise
from statistics import fmean

import pytest
from pyspark.sql.functions import col

from odograph.operators import movement, segmentation
from odograph.operators.ordering import SLICE_ROWS_SETTING, group_and_sort
from odograph.operators.tracks import DEVICE_TRIP_KEYS, TIME_ORDER
from odograph.workspace import stored
from tests.brute_force import nearby_m
from tests.builders import at, column, make_dataframe, place, points, reports
from tests.comparison import assert_rows_equal

JITTER = [place(0.01 * n) for n in range(6)]


def test_movement_is_determined_by_mean_step_distance(spark):
    on_equator = points(
        spark, [{"lat": 0, "lon": 0.1}, {"lat": 0, "lon": 0}, {"lat": 0, "lon": 0}]
    )
    trip = group_and_sort(on_equator, DEVICE_TRIP_KEYS, TIME_ORDER)
    assert_rows_equal(
        movement.has_moved(trip, threshold_m=5567),
        [(1, 1, 3, 5565.974539663679, False)],
    )
    far_apart = points(
        spark,
        [{"lat": 41.49008, "lon": -71.312796}, {"lat": 41.499498, "lon": -81.695391}],
    )
    assert column(movement.movement_check(far_apart, threshold_m=10), "moved") == [True]


def test_moved_is_true_for_round_trip_and_null_for_single_point(spark):
    df = points(spark, [place(0), place(30), place(0), {"trip_id": 2}])
    assert column(movement.movement_check(df), "moved", by="trip_id") == [True, None]


def test_standstill_blocks_ignore_steps_between_blocks_and_partial_last_block(spark):
    df = points(
        spark, [*JITTER[:3], place(500), place(500.01), place(500.02), place(900)]
    )
    blocks = movement.standstill_blocks(df, size=3).select(
        "block_no", "start_ts", "end_ts", "still"
    )
    assert_rows_equal(blocks, [(1, at(0), at(2), True), (2, at(3), at(5), True)])


def test_rolling_window_is_row_based_not_time_based(spark):
    df = points(spark, [place(0) | {"t": -9000}, place(4), place(4), place(4)])
    rolling = movement.rolling_movement(df, window=3).select(
        "id", "window_start", "still"
    )
    assert_rows_equal(rolling, [(3, at(-9000), False), (4, at(1), True)])


def test_segmentation_rejects_window_smaller_than_two_points(spark):
    with pytest.raises(ValueError, match="two points"):
        segmentation.segment_trips(reports(spark, JITTER), window=1)


@pytest.mark.parametrize(
    ("changes", "expected"),
    [
        ({}, [1, 1, 1, 2, 2, 2]),
        (dict.fromkeys(range(4), {"is_online": False}), [1, 1, 1, 1, 1, 2]),
        (dict.fromkeys(range(6), {"is_online": False}), [1] * 6),
        (dict.fromkeys(range(3), {"lat": 95.0}), [1] * 6),
    ],
    ids=["at home", "home from the fifth point", "never home", "off the globe"],
)
def test_standstill_ends_trip_only_when_online(spark, changes, expected):
    df = reports(
        spark, [row | changes.get(index, {}) for index, row in enumerate(JITTER)]
    )
    assert (
        column(segmentation.segment_trips(df, window=3), "trip_no", by="seq")
        == expected
    )


def generate_random_history(rng, user_id, window):
    rows, north, online, step_m = [], 0.0, True, 0.01
    toggle_probability = rng.choice([0.02, 0.2, 0.6])
    for index in range(300):
        online = not online if rng.random() < toggle_probability else online
        step_m = rng.choice([0.01, 0.01, 0.37]) if rng.random() < 0.1 else step_m
        north += step_m * rng.uniform(0.5, 1.5)
        rows.append(
            {
                "user_id": user_id,
                "seq": 3 * index - 99,
                "is_online": online,
                "size": window,
                **place(north),
            }
        )
    return rows


def brute_force_trip_numbers(history):
    trip_no, next_window_start = 1, 0
    for index, row in enumerate(history):
        yield row["user_id"], row["seq"], trip_no
        window_start = index + 1 - row["size"]
        if row["is_online"] and window_start >= next_window_start:
            trip_no += (
                fmean(
                    nearby_m(*step)
                    for step in pairwise(history[window_start : index + 1])
                )
                < 0.1
            )
            next_window_start = index + 1


def test_segmentation_matches_sequential_reference_for_any_slice_size(spark, configure):
    rng = random.Random(5)
    histories = [
        generate_random_history(rng, user_id, window)
        for user_id, window in enumerate([2, 3, 7, 7, 20, 20, 45, 400])
    ]
    schema = (
        "user_id long, seq long, is_online boolean, size int, lat double, lon double"
    )
    # Spark evaluates projections of an in-memory table during planning, which is slow with hundreds of slices.
    df = stored(
        make_dataframe(spark, [row for history in histories for row in history], schema)
    )
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 17)
    trip_ids = []
    for slice_rows in (9, 33, 110, 10_000):
        configure(SLICE_ROWS_SETTING, slice_rows)
        result = segmentation.segment_trips(df, col("size")).collect()
        assert sorted((r.user_id, r.seq, r.trip_no) for r in result) == [
            row for h in histories for row in brute_force_trip_numbers(h)
        ]
        trip_ids.append({(r.user_id, r.trip_no, r.new_trip_id) for r in result})

    assert all(ids == trip_ids[0] for ids in trip_ids)
    assert (
        len({trip[:2] for trip in trip_ids[0]})
        == len({trip[2] for trip in trip_ids[0]})
        == len(trip_ids[0])
    )
    assert min(trip[2] for trip in trip_ids[0]) >= 0
