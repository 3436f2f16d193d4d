"""Boundary tests for delivery checks, with hand-computed expected values. Malformed payloads are synthetic."""

from datetime import date

from odograph.operators import cleaning, delivery
from odograph.schemas import SPOOL_ENTRIES
from odograph.streaming import live_tables
from tests.builders import (
    START_S,
    at,
    column,
    make_dataframe,
    payload,
    place,
    points,
    reports,
    topic,
)
from tests.comparison import assert_rows_equal

HOUR, DAY = 3_600, 86_400


def test_entry_is_delivered_only_if_stored_row_matches_all_seven_fields(spark):
    overrides = [
        {},
        {},
        {"lat": 10.500000004},
        {"lat": 10.500000005},
        {"speed": 0},
        {"tripId": 2},
        {"lat": 1000},
    ]
    entries = [
        (9, seq, payload(**override)) for seq, override in enumerate(overrides)
    ] + [(9, 99, "{")]
    stored_df = points(
        spark,
        [{"t": 0.9, "lat": 10.5, "lon": 20.5, "speed": speed} for speed in (5.0, None)],
    )
    assert column(
        delivery.undelivered_points(
            make_dataframe(spark, entries, SPOOL_ENTRIES), stored_df
        ),
        "seq",
    ) == [3, 4, 5, 6]


def test_audit_marks_spool_complete_only_if_every_entry_is_published(spark):
    entries = [
        (1, 1, payload()),
        (1, 2, payload()),
        (2, 1, payload()),
        (2, 2, "{"),
        (3, 1, payload(speed=6)),
    ]
    messages_df = topic(spark, [{"value": payload(speed=5.0)}, {"value": "{"}])
    configs_df = make_dataframe(spark, [(4,)], "user_id long")
    audit_df = delivery.delivery_audit(
        make_dataframe(spark, entries, SPOOL_ENTRIES), messages_df, configs_df
    )
    assert_rows_equal(
        audit_df,
        [
            (1, 2, 2, "complete"),
            (2, 2, 1, "mismatch"),
            (3, 1, 0, "mismatch"),
            (4, 0, 0, "empty"),
        ],
    )


def test_tail_loss_counts_points_missing_after_last_stored_point(spark):
    cleaned_df = cleaning.clean(reports(spark, [{}] * 5 + [{"trip_id": 2}] * 2))
    stored_df = points(spark, [place(20) | {"t": 2}] * 2 + [place(30) | {"t": 4}])
    assert_rows_equal(
        delivery.lost_points(cleaned_df, stored_df), [(1, 1, 5, 4, 2), (1, 2, 2, 2, 2)]
    )


def test_deduplication_keeps_lowest_id_and_treats_nulls_as_equal(spark):
    duplicate = {"t": 0, "speed": None}
    rows = [
        duplicate | {"id": 7, "updated_at": at(1)},
        duplicate | {"id": 3, "updated_at": at(9)},
        {"t": 0, "id": 5},
    ]
    deduplicated_df = delivery.deduplicate_points(points(spark, rows)).select(
        "id", "updated_at", "copies", "last_written_at"
    )
    assert_rows_equal(deduplicated_df, [(3, at(9), 2, at(9)), (5, at(0), 1, at(0))])


def test_message_exactly_ten_seconds_behind_is_out_of_order_but_not_too_late(spark):
    rows = [{"t": second} for second in (20, 20, 10, 9.999, 30)] + [
        {"t": 0, "msg_partition": 1}
    ]
    expected = [
        (0, date(2024, 3, 4), 5, 2, 1, 10.001),
        (1, date(2024, 3, 4), 1, 0, 0, 0),
    ]
    assert_rows_equal(delivery.topic_lateness(topic(spark, rows)), expected)


def test_upload_lag_ignores_later_duplicates_and_uses_exclusive_thresholds(spark):
    lags = [(0, -5), (1, HOUR), (2, DAY), (3, DAY + 1), (0, 9 * DAY)]
    rows = [{"t": second, "updated_at": at(second + lag)} for second, lag in lags]
    assert_rows_equal(
        delivery.daily_upload_lag(points(spark, rows)),
        [(date(2024, 3, 4), 4, HOUR, DAY + 1, DAY + 1, 2, 1)],
    )


def test_latest_position_is_chosen_by_fix_time_then_offset(spark):
    overrides = [
        {"speed": 1},
        {"speed": 2},
        {"timestamp": START_S - 1},
        {"timestamp": START_S * 1000},
    ]
    overrides.append({"timestamp": START_S + 1, "lat": 0})
    latest_df = live_tables.latest_positions(
        topic(spark, [{"value": payload(**override)} for override in overrides])
    )
    assert_rows_equal(latest_df.select("speed", "ts"), [(2, at(0))])
