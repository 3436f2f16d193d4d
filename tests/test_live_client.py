"""Tests for the streaming client across micro-batch boundaries and under failures."""

import pytest

from odograph.jobs.device_client import ClientSettings, DeviceClient
from odograph.jobs.spool import FORWARDING_HEADERS, Spool
from odograph.operators.messages import decode_points
from odograph.plans import streams, streams_sql
from odograph.retries import RetryPolicy
from odograph.schemas import DEVICE_CONFIGS, GPS_REPORTS
from odograph.sources.brokers import FolderBroker
from odograph.streaming.client import LiveCleaner, LiveClient
from odograph.streaming.running import RunConfig
from tests.builders import (
    at,
    column,
    make_dataframe,
    make_batched_stream,
    payload,
    place,
    reports,
)
from tests.comparison import (
    assert_rows_equal,
    assert_dataframes_equal,
    collect_sorted_rows,
    sql_result,
)

ENTRIES_SCHEMA = "user_id long, seq long, is_online boolean, payload string, topic string, trip_no long, received_at timestamp"


@pytest.fixture(autouse=True)
def few_partitions(configure):
    configure("spark.sql.shuffle.partitions", 2)


@pytest.fixture
def run(tmp_path):
    return RunConfig(f"{tmp_path}/progress", restarts=RetryPolicy(times=3, delay_s=0))


@pytest.fixture
def broker(spark, tmp_path):
    return FolderBroker(spark, f"{tmp_path}/topics", FORWARDING_HEADERS)


def entries(spark, *rows):
    return make_dataframe(
        spark, [(*row, payload(), "points", 1, at(0)) for row in rows], ENTRIES_SCHEMA
    )


def test_every_point_is_published_or_spooled_per_device_settings(spark, any_data_dir):
    result_df = streams.live_client_job(spark, any_data_dir)
    assert_dataframes_equal(
        result_df.drop("new_trip_id"),
        sql_result(any_data_dir, streams_sql.LIVE_CLIENT_POINTS),
    )
    trips = result_df.select("user_id", "trip_no", "new_trip_id").distinct().collect()
    assert (
        len(trips)
        == len({trip[:2] for trip in trips})
        == len({trip.new_trip_id for trip in trips})
    )


def test_standstill_is_detected_across_batches_despite_duplicates_and_crashes(
    spark, tmp_path, run, broker, crash_once
):
    reports_df = reports(
        spark,
        [
            place(north_m)
            for north_m in (0, 50, 99, 99.01, 99.01, 99.02, 99.03, 99.04, 99.05, 99.06)
        ],
    )
    stream = make_batched_stream(
        spark,
        tmp_path,
        reports_df,
        GPS_REPORTS,
        "seq <= 4",
        "seq BETWEEN 5 AND 7",
        "seq > 7",
    )
    settings = ClientSettings("points", window=3)
    client = LiveClient(spark, str(tmp_path), broker, settings)
    crash_once("before", "latest_trips", 1)
    crash_once("after", "last_positions", 2)
    run.into_sink(stream, client.process)
    assert_rows_equal(
        client.segmenter.closed_trips.read(), [(1, 1, 1, 7, 6), (1, 2, 8, 10, 3)]
    )

    batch_broker = FolderBroker(spark, f"{tmp_path}/batch-topics")
    DeviceClient(spark, f"{tmp_path}/batch", batch_broker, settings).run(reports_df)
    assert_rows_equal(
        broker.read("points").select("msg_value"),
        collect_sorted_rows(batch_broker.read("points").select("msg_value")),
    )


def test_points_stay_spooled_across_crash_until_device_is_online(
    spark, tmp_path, run, broker, crash_once
):
    reports_df = reports(
        spark, [{"is_online": is_online} for is_online in (False, False, None, False)]
    )
    stream = make_batched_stream(
        spark, tmp_path, reports_df, GPS_REPORTS, "seq = 1", "seq > 1"
    )
    client = LiveClient(
        spark, str(tmp_path), broker, ClientSettings("points", window=None)
    )
    crash_once("before", "forwarded", 1)
    run.into_sink(stream, client.process)
    published_df = decode_points(broker.read("points")).select(
        "seq", "trip_id", "sent_seq", "sent_at"
    )
    assert_rows_equal(published_df, [(seq, 1, 3, at(2)) for seq in (1, 2, 3)])
    assert column(client.spool.entries(), "seq") == [4]


def test_backlog_is_not_rewritten_by_batches_from_other_devices(
    spark, tmp_path, broker
):
    spool = Spool(spark, f"{tmp_path}/spool")
    spool.forward(
        entries(spark, *((1, seq, False) for seq in range(100, 150))), broker, 0
    )
    for batch_id in range(1, 18):
        spool.forward(entries(spark, (2, batch_id, True)), broker, batch_id)
    assert (
        spool.table.read_loads(spool.table.loads()).count()
        == spool.entries().count()
        == 50
    )
    spool.forward(entries(spark, (1, 150, True)), broker, 18)
    assert column(broker.read("points"), "seq", by="msg_offset") == [
        *range(1, 18),
        *range(100, 151),
    ]
    assert spool.entries().isEmpty()


def test_drain_between_batches_does_not_duplicate_messages(spark, tmp_path, broker):
    config = {
        "user_id": 1,
        "expected_wifi_network": "Home",
        "current_network": "Home",
        "topic": "points",
    }
    spool = Spool(spark, f"{tmp_path}/spool")
    drain_broker = FolderBroker(spark, f"{tmp_path}/drained", "seq long")
    spool.forward(entries(spark, (1, 1, False)), broker, 0)
    spool.forward(entries(spark, (1, 2, True), (1, 3, False)), broker, 1)
    spool.drain(make_dataframe(spark, [config], DEVICE_CONFIGS), drain_broker)
    spool.forward(entries(spark, (1, 4, False)), broker, 2)
    spool.forward(entries(spark, (1, 5, True)), broker, 3)
    assert (
        column(broker.read("points"), "seq"),
        column(drain_broker.read("points"), "seq"),
    ) == ([1, 2, 4, 5], [3])


def test_duplicate_position_is_detected_after_state_compaction(spark, tmp_path):
    cleaner = LiveCleaner(spark, str(tmp_path))
    cleaner.last_positions.compact_after = 1
    reports_df = reports(spark, [place(0), {"user_id": 2}, {"user_id": 2}, place(0)])
    for batch_id in range(4):
        cleaner.process(reports_df.where(f"seq = {batch_id + 1}"), batch_id)
    assert column(cleaner.points.read(), "seq") == [1, 2, 3]
    assert "updated_at" not in cleaner.last_positions.columns
