import csv
import json
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import expr

from odograph.jobs import exports
from odograph.jobs.device_client import CLIENT_HEADERS, ClientSettings, DeviceClient
from odograph.jobs.point_table import (
    PointTable,
    read_daily_partitions,
    write_daily_partitions,
)
from odograph.jobs.spool import Spool
from odograph.jobs.trip_line_table import TripLineTable
from odograph.operators.messages import decode_points
from odograph.plans import reports as report_plans
from odograph.plans import reports_sql
from odograph.schemas import DEVICE_CONFIGS, LEGACY_POINTS, SPOOL_ENTRIES, TRIP_POINTS
from odograph.sources.brokers import FolderBroker
from odograph.sources.loads import LoadTable
from odograph.sources.tables import check_schema
from tests.builders import (
    NORTH,
    at,
    column,
    make_dataframe,
    payload,
    place,
    points,
    reports,
    topic,
)
from tests.comparison import (
    assert_rows_equal,
    assert_dataframes_equal,
    collect_sorted_rows,
    sql_result,
)

SECONDS_PER_DAY = 86_400


def test_client_job_publishes_segmented_points(spark, any_data_dir):
    published_df = report_plans.device_client_job(spark, any_data_dir)
    assert_dataframes_equal(
        published_df.drop("new_trip_id"),
        sql_result(any_data_dir, reports_sql.CLIENT_POINTS),
    )
    trips = (
        published_df.select("user_id", "trip_no", "new_trip_id").distinct().collect()
    )
    assert (
        len(trips)
        == len({trip[:2] for trip in trips})
        == len({trip.new_trip_id for trip in trips})
    )


def test_client_applies_settings_and_records_rejected_reports(spark, tmp_path):
    rows = [
        place(0) | {"received_at": at(8)},
        place(0.01),
        {"lat": None},
        {"fix_time": "?"},
    ]
    broker = FolderBroker(spark, f"{tmp_path}/topics")
    settings = ClientSettings("trial", max_drift_s=9, filter_empty=False, window=2)
    client = DeviceClient(spark, str(tmp_path), broker, settings)
    assert client.run(reports(spark, rows)) == client.spool.table.read().count() == 3
    first_id, second_id, third_id = column(
        decode_points(broker.read("trial")), "trip_id", by="msg_offset"
    )
    assert first_id == second_id != third_id
    assert_rows_equal(
        client.rejected.read().select("seq", "fix_time", "reason"),
        [(4, "?", "bad_time")],
    )


def test_client_applies_per_device_config_and_later_drain_sends_nothing(
    spark, tmp_path
):
    home_config = {
        "user_id": 1,
        "expected_wifi_network": "Home",
        "current_network": "Home",
    }
    configs_df = make_dataframe(
        spark,
        [home_config | {"topic": "own", "max_drift_s": 9.0, "shutdown_timer_s": 2}],
        DEVICE_CONFIGS,
    )
    stationary_rows = [place(0) | {"received_at": at(8)}, place(0.01), place(0.02)]
    rows = stationary_rows + [
        row | {"user_id": 2}
        for row in (place(0) | {"received_at": at(11)}, {"lat": None})
    ]
    broker = FolderBroker(spark, f"{tmp_path}/topics", CLIENT_HEADERS)
    client = DeviceClient(spark, str(tmp_path), broker, configs_df)
    assert client.run(reports(spark, rows)) == 4
    assert_rows_equal(client.spool.drain(configs_df, broker), [(1, "empty", 0, 0, 0)])
    assert_rows_equal(
        broker.read("own").select("seq", "trip_no"), [(1, 1), (2, 1), (3, 2)]
    )
    assert column(broker.read("MyTopic"), "seq") == [5]


def test_spool_is_cleared_only_after_all_entries_are_sent(spark, tmp_path):
    networks = {1: "Home\n", 2: "Home", 3: "home\n", 4: "Home\n"}
    config_rows = [
        {
            "user_id": device_id,
            "expected_wifi_network": "Home",
            "current_network": network,
            "topic": f"t{device_id}",
        }
        for device_id, network in networks.items()
    ]
    configs_df = make_dataframe(spark, config_rows, DEVICE_CONFIGS)
    entries = [(1, 9, payload(speed=-1)), (1, 4, payload(speed=7)), (2, 2, "{")]
    entries += [(device_id, 1, payload()) for device_id in (2, 3, 5)]
    spool = Spool(spark, f"{tmp_path}/spool")
    broker = FolderBroker(spark, f"{tmp_path}/topics")
    spool.append(make_dataframe(spark, entries, SPOOL_ENTRIES))

    other_device_results = [
        (2, "mismatch", 2, 1, 2),
        (3, "away", 1, 0, 1),
        (4, "empty", 0, 0, 0),
        (5, "away", 1, 0, 1),
    ]
    assert_rows_equal(
        spool.drain(configs_df, broker),
        [(1, "complete", 2, 2, 0), *other_device_results],
    )
    assert_rows_equal(spool.entries().drop("trip_no"), entries[2:])
    spool.compact()
    assert spool.table.read().count() == len(entries[2:])
    files_before = set(tmp_path.glob("spool/**/*"))
    assert_rows_equal(
        spool.drain(configs_df, broker), [(1, "empty", 0, 0, 0), *other_device_results]
    )
    assert set(tmp_path.glob("spool/**/*")) == files_before
    assert column(decode_points(broker.read("t1")), "speed", by="msg_offset") == [7, -1]
    assert (broker.read("t2").count(), broker.read("t3").count()) == (2, 0)


def test_failed_publish_leaves_spool_unchanged(spark, tmp_path, crash_once):
    config = {
        "user_id": 1,
        "expected_wifi_network": "Home",
        "current_network": "Home",
        "topic": "t",
    }
    spool = Spool(spark, f"{tmp_path}/spool")
    spool.append(make_dataframe(spark, [(1, 1, payload())], SPOOL_ENTRIES))
    crash_once("before", "topics", 0)
    with pytest.raises(OSError, match="made up"):
        spool.drain(
            make_dataframe(spark, [config], DEVICE_CONFIGS),
            FolderBroker(spark, f"{tmp_path}/topics"),
        )
    assert column(spool.backlog(), "queue_pos") == [1]


def test_entries_appended_during_drain_are_not_cleared(spark, tmp_path):
    config = {
        "user_id": 1,
        "expected_wifi_network": "Home",
        "current_network": "Home",
        "topic": "t",
    }
    spool = Spool(spark, str(tmp_path))
    spool.append(make_dataframe(spark, [(1, 1, payload())], SPOOL_ENTRIES))
    stub_broker = SimpleNamespace(
        publish=lambda *_: spool.append(
            make_dataframe(spark, [(1, 2, payload())], SPOOL_ENTRIES)
        )
    )
    spool.drain(make_dataframe(spark, [config], DEVICE_CONFIGS), stub_broker)
    assert column(spool.entries(), "seq") == [2]


def test_ids_start_at_one_and_merge_is_idempotent(spark, tmp_path):
    table = PointTable(spark, str(tmp_path))
    table.append_messages(
        topic(
            spark,
            [{"value": payload(speed=1), "t": 5}, {"value": payload(speed=2), "t": 0}],
        )
    )
    rows_before = collect_sorted_rows(table.read())
    replayed_df = topic(spark, [{"value": payload(speed=speed)} for speed in (1, 3, 3)])
    assert [table.merge_messages(replayed_df).count() for _ in range(2)] == [1, 0]
    assert_rows_equal(
        table.read().select("id", "speed"), [(1, 2.0), (2, 1.0), (3, 3.0)]
    )
    assert_rows_equal(table.read().where("id <= 2"), rows_before)
    check_schema(table.read(), TRIP_POINTS)


def test_migration_assigns_new_ids_and_quarantines_rows_with_invalid_timestamps(
    spark, tmp_path
):
    table = PointTable(spark, f"{tmp_path}/points")
    quarantine = LoadTable(spark, f"{tmp_path}/bad", LEGACY_POINTS)
    table.append(points(spark, [{"id": 70}]))
    legacy_rows = [(1234.0, 2.0, 3.0, at(0.75).isoformat())] * 2 + [
        (1.0, 2.0, 3.0, " n/a ")
    ]
    migrated_df = table.migrate(
        make_dataframe(spark, legacy_rows, LEGACY_POINTS), quarantine
    )
    assert_rows_equal(
        migrated_df.drop("id", "updated_at"), [(-1, -1, None, 2, None, 3.0, at(0))] * 2
    )
    first_id, second_id, third_id = column(table.read(), "id")
    assert 70 == first_id < second_id < third_id
    assert_rows_equal(quarantine.read(), legacy_rows[2:])


def test_daily_partition_writes_accept_late_rows_and_are_idempotent(spark, tmp_path):
    points_df = points(
        spark,
        [
            {"t": 0},
            {"t": SECONDS_PER_DAY},
            {"t": 5, "updated_at": at(9 * SECONDS_PER_DAY)},
        ],
    )
    for batch_df in (points_df.where("id < 3"), points_df, points_df):
        write_daily_partitions(batch_df, str(tmp_path))
    assert_rows_equal(
        read_daily_partitions(spark, str(tmp_path)).drop("dt"),
        collect_sorted_rows(points_df),
    )
    assert column(spark.read.parquet(f"{tmp_path}/dt=2024-03-04"), "id") == [1, 3]


@pytest.mark.parametrize(
    ("change", "complaint"),
    [("timestamp(NULL)", "NOT NULL"), ("string(ts)", "expected the")],
)
def test_schema_violations_raise_before_anything_is_written(
    spark, tmp_path, change, complaint
):
    with pytest.raises(ValueError, match=complaint):
        write_daily_partitions(
            points(spark, [{}]).withColumn("ts", expr(change)), str(tmp_path)
        )
    assert list(tmp_path.iterdir()) == []


def test_incremental_refresh_writes_only_changed_trips_and_is_idempotent(
    spark, tmp_path
):
    late_arrival = {"updated_at": at(SECONDS_PER_DAY)}
    points_df = points(
        spark,
        [
            {"trip_id": 1},
            {"trip_id": 2},
            {"trip_id": 2} | late_arrival,
            {"trip_id": 3} | late_arrival,
        ],
    )
    table = TripLineTable(spark, str(tmp_path))
    table.refresh(points_df.where("id <= 2"))
    table.refresh(points_df, since=at(SECONDS_PER_DAY))
    assert column(table.versions.read_loads([1]), "trip_id") == [2, 3]
    outcomes_df = table.changes(at(SECONDS_PER_DAY)).select(
        "trip_id", "points", "outcome"
    )
    assert_rows_equal(
        outcomes_df, [(1, 1, "unchanged"), (2, 2, "updated"), (3, 1, "inserted")]
    )
    rows_before = collect_sorted_rows(table.read())
    table.refresh(points_df, since=at(SECONDS_PER_DAY))
    assert_rows_equal(table.read(), rows_before)


def test_csv_export_is_chronological_in_filename_order(spark, tmp_path, slice_at):
    slice_at(8)
    exports.export_points_csv(
        points(spark, [{"t": -i, "lat": 0} for i in range(100)]), f"{tmp_path}/csv"
    )
    files = sorted(tmp_path.glob("csv/*.csv"))
    rows = [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert [(int(row["row_no"]), int(row["id"])) for row in rows] == [
        (n, 101 - n) for n in range(1, 101)
    ]
    assert (rows[-1]["lat"], rows[-1]["ts"]) == (
        "0.00000000",
        "2024-03-04T08:00:00.000000Z",
    )


def test_daily_maps_are_partitioned_by_trip_start_date(spark, tmp_path):
    overnight_rows = [
        {"trip_id": 2**62 + 1, "t": second} for second in (0, SECONDS_PER_DAY)
    ]
    rows = [*overnight_rows, {"trip_id": 3}, {"trip_id": 3}, {"trip_id": 4}]
    exports.export_daily_maps(points(spark, rows), str(tmp_path))
    (file,) = tmp_path.glob("*/*")
    assert file == tmp_path / "dt=2024-03-04" / "1.geojson"
    features = json.loads(file.read_text())["features"]
    assert [feature["properties"]["tripId"] for feature in features] == [
        str(2**62 + 1),
        "3",
    ]
    assert features[0]["geometry"] == {
        "type": "LineString",
        "coordinates": [[20, 10], [20, 10]],
    }


def test_route_export_masks_all_trip_endpoints_per_device_and_omits_identifiers(
    spark, tmp_path, slice_at
):
    slice_at(6)
    # The first trip passes the second trip's endpoint and is masked there. Another device's endpoint does not mask it.
    rows = [
        place(north_m) | {"trip_id": 4711}
        for north_m in (0, 199.9, 200.1, 299, 500, 701, 950, 1200, 1300, 1600)
    ]
    rows += [
        place(500) | {"trip_id": 2},
        place(950) | {"trip_id": 3},
        place(1200) | {"trip_id": 4, "user_id": 2},
    ]
    segments_df = exports.export_masked_routes(
        points(spark, rows), f"{tmp_path}/routes"
    )
    assert_rows_equal(segments_df.drop("line"), [(1, 4711, 1, 2), (1, 4711, 2, 2)])
    geometries = [
        json.loads(line)
        for file in tmp_path.glob("routes/*.txt")
        for line in file.read_text().splitlines()
    ]
    assert all(geometry.keys() == {"type", "coordinates"} for geometry in geometries)
    north_offsets_m = sorted(
        [round((lat - 10) / NORTH) for _, lat in geometry["coordinates"]]
        for geometry in geometries
    )
    assert north_offsets_m == [[200, 299], [1200, 1300]]
