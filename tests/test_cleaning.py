from hypothesis import given
from hypothesis import strategies as st

from odograph.operators import cleaning
from odograph.operators.cleaning import POINT_FIELDS, CleaningRules
from odograph.schemas import DEVICE_CONFIGS
from tests.builders import START_S, at, column, make_dataframe, place, reports
from tests.comparison import assert_rows_equal

A, B = place(0), place(50)


def kept(spark, rows, **rules):
    return column(cleaning.clean(reports(spark, rows), CleaningRules(**rules)), "seq")


def test_fix_without_altitude_is_converted_to_point(spark):
    report = {
        "fix_mode": 2,
        "lat": 10,
        "lon": -10,
        "speed": 39.3395,
        "fix_time": at(0.9).isoformat(),
    }
    cleaned_df = cleaning.clean(reports(spark, [report])).select(*POINT_FIELDS)
    assert_rows_equal(cleaned_df, [(1, 1, 1, 10, -10, 0, 39.3395, START_S)])


def test_keeps_only_position_reports_with_gps_fix(spark):
    class_rows = [{"report_class": name} for name in ("TPV", "SKY", "tpv", None)]
    assert kept(
        spark, class_rows + [{"fix_mode": mode} for mode in (None, 0, 1, 2, 3)]
    ) == [1, 8, 9]


def test_drift_check_uses_microsecond_precision(spark):
    drift_rows = [
        {"fix_time": at(0).isoformat(), "received_at": at(drift)}
        for drift in (4.999999, 5, -60)
    ]
    assert kept(spark, [*drift_rows, {"fix_time": None}, {"fix_time": "soon"}]) == [
        1,
        3,
    ]


def test_empty_filter_drops_zero_or_null_coordinates_unless_disabled(spark):
    rows = [{"lat": 0, "lon": 5}, {"lat": 5, "lon": 0}, {"lat": None, "lon": 5}]
    assert (kept(spark, rows), kept(spark, rows, filter_empty=False)) == ([], [1, 2, 3])


def test_removes_only_consecutive_duplicates_within_trip(spark):
    assert kept(spark, [A, A, B, A]) == [1, 3, 4]
    assert kept(spark, [A, B | {"fix_mode": 1}, A]) == [1]
    assert kept(spark, [A, A | {"trip_id": 2}, A | {"user_id": 2}]) == [1, 2, 3]


def test_empty_filter_is_disabled_for_device_without_config(spark):
    base_config = {"user_id": 1, "expected_wifi_network": "home", "topic": "t"}
    configs_df = make_dataframe(
        spark,
        [base_config | {"max_drift_s": 30, "filter_empty_records": True}],
        DEVICE_CONFIGS,
    )
    rows = [
        {"user_id": user_id} | violation
        for user_id in (1, 2)
        for violation in ({"received_at": at(20)}, {"lat": None})
    ]
    assert column(
        cleaning.clean_by_config(reports(spark, rows), configs_df), "seq"
    ) == [1, 4]


def test_rejection_reason_is_first_failing_rule(spark):
    violations = [
        {"lat": 0},
        {"received_at": at(99)},
        {"fix_mode": 1},
        {"fix_time": ""},
        {"report_class": "SKY"},
    ]
    rows = [A, A]
    for violation in violations:
        rows.append(rows[-1] | violation)
    reasons = column(
        cleaning.with_rejection_reason(reports(spark, rows)), "reason", by="seq"
    )
    assert reasons == [
        None,
        "duplicate",
        "empty",
        "stale",
        "no_fix",
        "bad_time",
        "class",
    ]


REPORT_STRATEGY = st.fixed_dictionaries(
    {
        "trip_id": st.integers(1, 2),
        "fix_mode": st.sampled_from([3, 3, 1]),
        "lat": st.sampled_from([1.0, 2.0, 0.0, None]),
    }
)


@given(st.lists(REPORT_STRATEGY, min_size=20, max_size=60), st.booleans())
def test_cleaning_and_rejection_match_sequential_reference(
    spark, slice_at, rows, filter_empty
):
    slice_at(5)
    expected, last_lat_by_trip = [], {}
    for seq, row in enumerate(rows, start=1):
        lat = row["lat"] or 0
        if (
            row["fix_mode"] > 1
            and (lat or not filter_empty)
            and last_lat_by_trip.get(row["trip_id"]) != lat
        ):
            last_lat_by_trip[row["trip_id"]] = lat
            expected.append(seq)
    annotated_df = cleaning.with_rejection_reason(
        reports(spark, rows), CleaningRules(filter_empty=filter_empty)
    )
    assert kept(spark, rows, filter_empty=filter_empty) == expected
    assert column(annotated_df.where("reason IS NULL"), "seq") == expected
