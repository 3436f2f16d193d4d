"""Test streaming jobs at micro-batch boundaries and under failures. See ``test_queries`` for full-table runs."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from odograph.retries import RetryPolicy
from odograph.schemas import DRAWN_AREAS, TRIP_POINTS
from odograph.sources.brokers import FolderBroker
from odograph.sources.loads import KeyedTable, LoadTable
from odograph.streaming import live_tables, monitors
from odograph.streaming.replay import replay
from odograph.streaming.running import RunConfig
from tests.builders import (
    START_S,
    at,
    column,
    make_dataframe,
    make_batched_stream,
    payload,
    place,
    points,
    topic,
)
from tests.comparison import assert_rows_equal

SECONDS_PER_DAY = 86_400
IMMEDIATE_RETRIES = RetryPolicy(times=3, delay_s=0)


@pytest.fixture(autouse=True)
def few_partitions(configure):
    configure("spark.sql.shuffle.partitions", 2)


@pytest.fixture
def large_state():
    return False


@pytest.fixture
def run(tmp_path, large_state):
    return RunConfig(
        f"{tmp_path}/progress", restarts=IMMEDIATE_RETRIES, large_state=large_state
    )


@pytest.fixture
def broker(spark, tmp_path):
    return FolderBroker(spark, f"{tmp_path}/topics")


@pytest.fixture
def send(spark, broker):
    return lambda *rows: broker.table.append(
        topic(spark, rows).withColumn("topic", lit("points")).coalesce(1)
    )


@pytest.fixture
def emitted_after(spark, tmp_path, run, broker, send):
    """Return a helper that sends messages, runs a monitor until it catches up, and reads all output so far."""

    def send_and_process(monitor, *rows):
        send(*rows)
        stream = monitor(broker.subscribe("points"))
        run.into_files(stream, f"{tmp_path}/out")
        return spark.read.schema(stream.schema).parquet(f"{tmp_path}/out")

    return send_and_process


def test_replay_delivers_all_rows_in_ordered_loads(spark, tmp_path):
    table = LoadTable(spark, str(tmp_path), "id long")
    snapshots = [
        column(table.read(), "id")
        for _ in replay(spark.range(90).repartition(3), col("id"), table)
    ]
    assert 0 < len(snapshots[0]) < len(snapshots[1]) < len(snapshots[2]) == 90
    assert all(ids == list(range(len(ids))) for ids in snapshots)


def test_failing_job_raises_after_max_restarts(run, broker, send):
    attempts = []

    def failing_sink(batch_df, batch_id):
        attempts.append(batch_id)
        raise OSError("a full disk made up for the test")

    send({})
    with pytest.raises(StreamingQueryException, match="full disk"):
        run.into_sink(broker.subscribe("points"), failing_sink)
    assert attempts == [0] * 4


def test_job_with_trigger_interval_keeps_processing_new_messages(
    tmp_path, broker, send
):
    def sink(batch_df, batch_id):
        if batch_id:
            raise InterruptedError("the second batch arrived")
        send({"msg_offset": 1})

    send({})
    with pytest.raises(StreamingQueryException, match="second batch"):
        RunConfig(
            f"{tmp_path}/progress", "200 milliseconds", RetryPolicy(0, 0)
        ).into_sink(broker.subscribe("points"), sink)


def test_stream_rejects_table_written_by_another_job(
    spark, tmp_path, run, broker, send
):
    table = LoadTable(spark, f"{tmp_path}/offsets", "msg_offset long")
    table.append(topic(spark, [{}]))
    send({})
    with pytest.raises(StreamingQueryException, match="another job's"):
        run.into_sink(broker.subscribe("points"), table.append)


def test_live_table_is_idempotent_on_batch_retry(
    spark, tmp_path, run, broker, send, crash_once
):
    for speed, offset_s in [(10, SECONDS_PER_DAY), (20, 0), (5, 0)]:
        send({"value": payload(speed=speed, timestamp=START_S + offset_s)})
    daily_speeds = live_tables.daily_top_speed(broker.subscribe("points", batch_size=1))
    table = KeyedTable(spark, f"{tmp_path}/days", daily_speeds.schema, ["dt"])
    crash_once("after", "days", 1)
    run.into_keyed_table(daily_speeds, table)
    assert_rows_equal(
        table.read(), [(date(2024, 3, 4), 44.74, 2), (date(2024, 3, 5), 22.37, 1)]
    )
    assert column(table.versions.read_loads([2]), "dt") == [date(2024, 3, 4)]


def test_minute_window_closes_after_ten_second_watermark_delay(emitted_after):
    assert_rows_equal(
        emitted_after(monitors.arrival_counts, {"t": 0}, {"t": 69.999}), []
    )
    closed_windows = emitted_after(
        monitors.arrival_counts, {"t": 70, "msg_partition": 5}
    )
    assert_rows_equal(closed_windows.select("window_start", "messages"), [(at(0), 1)])


def test_upload_session_spans_batches_and_gaps_of_exactly_one_minute(
    spark, run, emitted_after
):
    emitted_after(monitors.upload_sessions, {"t": 0}, {"t": 60, "msg_key": b"2"})
    closed_sessions = emitted_after(
        monitors.upload_sessions, {"t": 60}, {"t": 120.001}, {"t": 140}
    )
    assert_rows_equal(
        closed_sessions.drop("value_bytes"),
        [("1", at(0), at(60), 2), ("2", at(60), at(60), 1)],
    )
    open_sessions = monitors.read_open_upload_sessions(spark, run.checkpoint)
    assert_rows_equal(
        open_sessions.drop("value_bytes"), [("1", at(120.001), at(140), 2)]
    )


def test_binary_and_hex_like_keys_do_not_collide(spark, run, emitted_after):
    emitted_after(
        monitors.upload_sessions,
        *({"msg_key": key} for key in (b"\xff", b"\xfe", b"0xff", b"0Xff")),
    )
    keys = column(
        monitors.read_open_upload_sessions(spark, run.checkpoint), "device_key"
    )
    assert keys == ["0Xff", "0x30786666", "0xfe", "0xff"]


def test_inactivity_alert_fires_once_when_gap_exceeds_one_day(
    spark, tmp_path, run, broker, send
):
    def send_and_read_alerts(*rows):
        send(*rows)
        monitor = monitors.InactivityMonitor(spark, str(tmp_path))
        run.into_sink(broker.subscribe("points"), monitor.process)
        return monitor.alerts.read()

    assert_rows_equal(send_and_read_alerts({"t": -5}, {"t": 0}), [])
    assert_rows_equal(
        send_and_read_alerts({"t": 0}, {"t": SECONDS_PER_DAY, "msg_key": None}), []
    )
    assert_rows_equal(
        send_and_read_alerts({"t": SECONDS_PER_DAY + 0.000001, "msg_key": None}),
        [("1", at(0), 3)],
    )
    alerts_after_resume = send_and_read_alerts(
        {"t": 2 * SECONDS_PER_DAY},
        {"t": 3 * SECONDS_PER_DAY},
        {"t": 5 * SECONDS_PER_DAY},
    )
    assert_rows_equal(
        alerts_after_resume, [("1", at(0), 3), ("1", at(3 * SECONDS_PER_DAY), 5)]
    )


@pytest.mark.parametrize("large_state", [True])
def test_deduplicates_within_one_week_and_keeps_old_points(tmp_path, emitted_after):
    emitted_after(
        monitors.drop_redeliveries,
        {"t": 0},
        {"t": 7 * SECONDS_PER_DAY, "value": payload(speed=6)},
    )
    reformatted_duplicate = payload(speed=5.0, note="again")
    old_point = payload(speed=7, timestamp=5)
    week_later_rows = [
        {"t": 7 * SECONDS_PER_DAY, "value": value}
        for value in (reformatted_duplicate, old_point)
    ]
    deduplicated = emitted_after(monitors.drop_redeliveries, *week_later_rows)
    assert column(deduplicated, "speed") == [5, 6, 7]
    assert any(tmp_path.glob("progress/state/**/*.changelog"))


def test_late_point_splits_earlier_step(spark, tmp_path, run, crash_once):
    late_rows = [place(300) | {"t": 10}, place(900) | {"t": 20}]
    df = points(spark, [{"t": 0}, place(100) | {"t": 20}, {"trip_id": 2}, *late_rows])
    progress = live_tables.TripProgress(spark, str(tmp_path))
    crash_once("before", "trips", 2)
    run.into_sink(
        make_batched_stream(
            spark, tmp_path, df, TRIP_POINTS, "id < 3", "id = 3", "id > 3"
        ),
        progress.process,
    )
    trips = progress.trips.read().select("trip_id", "points", F.round("distance_m"))
    assert_rows_equal(trips, [(1, 3, 500), (2, 1, 0)])


def test_in_order_points_extend_trip_without_reading_history(spark, tmp_path):
    df = points(spark, [place(100 * index) for index in range(4)])
    progress = live_tables.TripProgress(spark, str(tmp_path))
    progress.process(df.where("id <= 2"), 0)
    for file in tmp_path.glob("positions/*/*.parquet"):
        file.write_text("spoiled on purpose for the test")
    progress.process(df.where("id > 2"), 1)
    assert_rows_equal(
        progress.trips.read().select("points", "end_ts", F.round("distance_m")),
        [(4, at(3), 300)],
    )


def test_late_points_update_and_retract_area_alerts(
    spark, tmp_path, run, broker, send, crash_once
):
    def make_message(offset_s, lon, partition=5, lat=0.5):
        return {
            "value": payload(timestamp=START_S + offset_s, lon=lon, lat=lat),
            "msg_partition": partition,
        }

    # A triangle spanning the antimeridian, whose diagonal edge passes exactly through (-179.7, 0.3).
    vertices = [
        {"lon": lon, "lat": lat}
        for lon, lat in ((179.9, 0.1), (-179.5, 0.1), (179.9, 0.7))
    ]
    areas = make_dataframe(
        spark, [(1, None, None, vertices), (2, 99, None, vertices)], DRAWN_AREAS
    )
    alerts = live_tables.AreaAlerts(spark, str(tmp_path), areas)

    def send_and_read_alerts(*rows):
        send(*rows)
        run.into_sink(broker.subscribe("points"), alerts.process)
        return alerts.read().select("area_id", "ts", "kind")

    boundary_message = make_message(20, -179.7, lat=0.3)
    assert_rows_equal(
        send_and_read_alerts(
            make_message(0, 179), boundary_message, make_message(30, -179)
        ),
        [(1, at(20), "enter"), (1, at(30), "leave")],
    )
    crash_once("before", "crossings", 1)
    assert_rows_equal(
        send_and_read_alerts(
            make_message(10, 180),
            make_message(30, 180, partition=4),
            make_message(0, 180, partition=6),
        ),
        [(1, at(10), "enter")],
    )
