from datetime import date

import pyarrow.parquet as pq
import pytest

from odograph.jobs.erasure import FleetStores, erase_devices
from odograph.schemas import SPOOL_ENTRIES
from tests.builders import column, make_dataframe, payload, points
from tests.comparison import assert_rows_equal, collect_sorted_rows

SECONDS_PER_DAY = 86_400
# Only the erased device has this id, latitude and speed.
ERASED, LATITUDE, SPEED = 424_242, 55.5555, 50.0


@pytest.fixture
def stores(spark, tmp_path):
    erased_point = {"user_id": ERASED, "lat": LATITUDE, "speed": SPEED}
    points_df = points(
        spark,
        [
            {"trip_id": 3},
            {},
            {},
            erased_point,
            erased_point | {"trip_id": 2, "t": SECONDS_PER_DAY},
        ],
    )
    stores = FleetStores.at(spark, str(tmp_path))
    for load_filter in ("id = 1", "id > 1"):
        stores.points.append(points_df.where(load_filter))
        stores.trips.refresh(stores.points.read())
        stores.days.refresh(stores.points.read())
    stores.spool.append(
        make_dataframe(spark, [(1, 1, payload()), (ERASED, 1, "{")], SPOOL_ENTRIES)
    )
    stores.spool.compact()
    return stores


@pytest.fixture
def requests(spark):
    return make_dataframe(spark, [(ERASED,), (ERASED,), (None,), (99,)], "user_id long")


def find_files_with_residual_data(directory) -> list[str]:
    erased_values = [str(value) for value in (ERASED, LATITUDE, SPEED * 2.237)]
    contents = {
        str(file): str(pq.ParquetFile(file).read().to_pylist())
        for file in directory.glob("**/*.parquet")
    }
    return [
        file
        for file, text in contents.items()
        if any(value in text for value in erased_values)
    ]


def test_interrupted_erasure_completes_on_rerun_and_leaves_no_residual_data(
    tmp_path, stores, requests, crash_once
):
    retained_rows = collect_sorted_rows(
        stores.points.read().where(f"user_id <> {ERASED}")
    )
    unaffected_files = set(tmp_path.glob("points/load=0000000000/*"))
    crash_once("before", "days", 2)
    with pytest.raises(OSError, match="made up"):
        erase_devices(stores, requests)
    assert erase_devices(stores, requests) == []

    assert find_files_with_residual_data(tmp_path) == []
    assert_rows_equal(stores.points.read(), retained_rows)
    assert column(stores.spool.entries(), "user_id") == [1]
    assert_rows_equal(
        stores.trips.read().select("trip_id", "points", "average_speed"),
        [(1, 2, 5), (3, 1, 5)],
    )
    assert_rows_equal(stores.days.read(), [(date(2024, 3, 4), 5 * 2.237, 3)])
    files_before = set(tmp_path.glob("**/*"))
    assert erase_devices(stores, requests) == []
    assert unaffected_files < files_before == set(tmp_path.glob("**/*"))


def test_directories_from_earlier_run_are_superseded_but_not_deleted(
    spark, tmp_path, stores, requests
):
    files_before = find_files_with_residual_data(tmp_path)
    superseded_dirs = erase_devices(FleetStores.at(spark, str(tmp_path)), requests)
    assert set(superseded_dirs) >= {
        f"file:{file.rpartition('/')[0]}" for file in files_before
    }
    assert sorted(find_files_with_residual_data(tmp_path)) == sorted(files_before)
    assert column(stores.points.read(), "id") == [1, 2, 3]
