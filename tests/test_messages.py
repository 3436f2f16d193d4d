import json
from decimal import Decimal

from pyspark.sql.types import StructType

from odograph.operators import messages
from odograph.operators.messages import POINT_COLUMNS
from odograph.plans import delivery
from tests.brute_force import read_table_rows
from tests.builders import START_S, at, column, make_dataframe, payload, topic
from tests.comparison import assert_rows_equal

POINT_SCHEMA = "trip_id long, user_id long, lat double, lon double, altitude double, speed double, epoch_s long"


def test_point_round_trips_through_compact_json(spark):
    point = (100, 85383823942605, 10.0, -10.0, 0.0, 0.0, 1660690181680)
    encoded_df = messages.encode(make_dataframe(spark, [point], POINT_SCHEMA), "points")
    expected_prefix = b'{"tripId":100,"userId":85383823942605,"lat":10.0,"lon":-10.0,"altitude":0.0,"speed":0.0,'
    assert_rows_equal(
        encoded_df,
        [
            (
                "points",
                b"85383823942605",
                expected_prefix + b'"timestamp":1660690181680}',
            )
        ],
    )
    assert_rows_equal(
        messages.decode_points(encoded_df).select(*POINT_COLUMNS), [point]
    )


def test_null_and_non_finite_measurements_are_encoded_as_zero(spark):
    point_df = make_dataframe(
        spark, [(1, 2, None, float("inf"), float("nan"), -1.0, 3)], POINT_SCHEMA
    )
    assert_rows_equal(
        messages.decode_points(messages.encode(point_df, "t")).select(*POINT_COLUMNS),
        [(1, 2, 0, 0, 0, -1, 3)],
    )


def test_decode_accepts_device_payload_with_type_tag_and_whitespace(spark):
    value = """{"py/object": "unit.Fix", "tripId": 2147483647, "lat": 41.49008, "lon": -71.312796, "altitude": 0,
                "speed": 0, "timestamp": 1661172024963, "debug": {"lat": 1}, "userId": 32230107204254}\n"""
    decoded_df = messages.decode_points(topic(spark, [{"value": value}])).select(
        *POINT_COLUMNS
    )
    assert_rows_equal(
        decoded_df,
        [(2147483647, 32230107204254, 41.49008, -71.312796, 0, 0, 1661172024963)],
    )


def test_decode_rejects_malformed_payloads_without_partial_results(spark):
    # The malformed payloads are synthetic.
    valid = payload()
    malformed = [
        *(
            "",
            " ",
            "42",
            "null",
            "ping",
            "{}",
            f"[{valid}]",
            valid[:-1],
            valid + "x",
            valid * 2,
            f"{valid},null",
        ),
        *(
            valid + ",null]}",
            valid + ",null]} junk",
            'null],"items":[' + valid,
            valid + ",{}]}",
            f"{valid},{valid}",
        ),
        *(
            valid.replace('"', "'"),
            valid.replace("tripId", "tripid"),
            valid.replace("10.5", "1e999"),
        ),
        *(
            payload(lat=None),
            payload(lat="10.5"),
            payload(lat="NaN"),
            payload(lat=float("nan")),
            payload(lat=[1]),
        ),
        *(
            payload(tripId=1.5),
            payload(tripId=2**63),
            payload(timestamp=True),
            payload(note=float("nan")),
        ),
        payload(note="?").encode().replace(b"?", b"\xff"),
    ]
    decoded_df = messages.decode(
        topic(spark, [{"value": value} for value in [None, *malformed]])
    )
    nulls = [None] * len(POINT_COLUMNS)
    assert_rows_equal(
        decoded_df.select("status", *POINT_COLUMNS),
        [("no_value", *nulls), *[("invalid", *nulls)] * len(malformed)],
    )


def test_decode_accepts_custom_schema(spark):
    schema = StructType().add("door", "string", nullable=False).add("open", "boolean")
    values = [
        '{"door":"left","open":true}',
        '{"door":"rear"}',
        '{"door":7}',
        '{"door":null}',
        '{"door":"x","open":1}',
    ]
    decoded_df = messages.decode(
        topic(spark, [{"value": value} for value in values]), schema
    )
    expected = [
        ("ok", "left", True),
        ("ok", "rear", None),
        *[("invalid", None, None)] * 3,
    ]
    assert_rows_equal(decoded_df.select("status", "door", "open"), expected)


def test_json_is_parsed_once_regardless_of_downstream_filters(spark, data_root, capsys):
    messages_df = spark.read.parquet(f"{data_root}/sf0.001/point_messages.parquet")
    messages.to_trip_rows(messages.decode_points(messages_df)).explain()
    assert capsys.readouterr().out.count("from_json(") == 1


def test_to_trip_rows_rounds_half_away_from_zero_and_drops_out_of_range_rows(spark):
    out_of_range = [payload(lat=1000), payload(timestamp=0), payload(timestamp=2**62)]
    values = [payload(lat=1.000000005, lon=-1.000000005), *out_of_range]
    result_df = messages.to_trip_rows(
        messages.decode_points(topic(spark, [{"value": value} for value in values]))
    )
    assert_rows_equal(
        result_df.select("lat", "lon", "ts"),
        [(Decimal("1.00000001"), Decimal("-1.00000001"), at(0))],
    )


def test_to_trip_rows_supports_millisecond_timestamps_when_configured(spark):
    decoded_df = messages.decode_points(
        topic(spark, [{"value": payload(timestamp=START_S * 1000 + 999)}])
    )
    assert column(messages.to_trip_rows(decoded_df), "ts") == []
    assert column(messages.to_trip_rows(decoded_df, ticks_per_second=1000), "ts") == [
        at(0)
    ]


def test_encoded_messages_match_stored_points_exactly(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    messages_by_id = {
        row.id: row for row in delivery.encode_messages(spark, data_dir).collect()
    }
    stored_rows = read_table_rows(data_dir, "trip_points")
    assert len(messages_by_id) == len(stored_rows)
    for row in stored_rows:
        measurements = [
            (name, float(row[name] or 0))
            for name in ("lat", "lon", "altitude", "speed")
        ]
        ids = [("tripId", row["trip_id"]), ("userId", row["user_id"])]
        expected = [*ids, *measurements, ("timestamp", row["ts"].timestamp())]
        assert list(json.loads(messages_by_id[row["id"]].msg_value).items()) == expected
        assert messages_by_id[row["id"]].msg_key == str(row["user_id"])
