"""Boundary tests for receiver health metrics, with hand-computed expected values."""

from datetime import date

from odograph.operators import cleaning, receivers
from tests.builders import at, place, reports
from tests.comparison import assert_rows_equal


def make_delayed_report(delay_s: float, **overrides) -> dict:
    return {"fix_time": at(0).isoformat(), "received_at": at(delay_s), **overrides}


def test_five_second_delay_is_stale_and_drift_uses_only_position_reports(spark):
    rows = [
        make_delayed_report(-1, fix_mode=None),
        make_delayed_report(2, fix_mode=1),
        make_delayed_report(4.999, fix_mode=2),
        make_delayed_report(5),
    ]
    rows += [make_delayed_report(99, report_class="SKY"), {"fix_time": "soon"}]
    assert_rows_equal(
        receivers.daily_quality(reports(spark, rows)),
        [(1, date(2024, 3, 4), 6, 2, 1, 2, 1, 2)],
    )


def test_time_to_first_fix_orders_by_sequence_not_timestamp(spark):
    rows = [
        {"report_class": "SKY", "received_at": at(3)},
        {"fix_mode": 1},
        {"fix_mode": 2, "received_at": at(10)},
        {},
    ]
    result = receivers.time_to_first_fix(
        reports(spark, [*rows, {"trip_id": 2, "fix_mode": None}])
    )
    assert_rows_equal(result, [(1, 1, at(3), 3, 7, 2), (1, 2, at(4), None, None, 1)])


def test_offline_period_ends_at_next_non_offline_report(spark):
    offline = {"is_online": False}
    rows = [
        {},
        offline,
        offline | {"trip_id": 2, "fix_mode": 1},
        {"is_online": None},
        offline,
    ]
    expected = [(1, 2, 3, at(1), at(3), 2, 1), (1, 5, 5, at(4), None, 1, 1)]
    assert_rows_equal(receivers.offline_stretches(reports(spark, rows)), expected)


def test_funnel_drops_each_report_at_first_failed_check(spark):
    invalid_rows = [
        {"report_class": "tpv", "fix_time": "?"},
        {"fix_time": "?", "fix_mode": 1},
        make_delayed_report(9, fix_mode=1),
    ]
    invalid_rows += [make_delayed_report(5, lat=0.0), {"fix_time": None}, {"lon": None}]
    assert_rows_equal(
        cleaning.funnel(reports(spark, [place(), *invalid_rows, place()])),
        [(1, 8, 7, 6, 5, 3, 2, 1)],
    )
