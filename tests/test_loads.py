import pytest

from odograph import workspace
from odograph.sources.loads import KeyedTable, LoadTable
from tests.builders import column, make_dataframe
from tests.comparison import assert_rows_equal


def test_append_is_idempotent_per_load_and_failed_load_is_not_visible(
    spark, tmp_path, crash_once
):
    table = LoadTable(spark, f"{tmp_path}/numbers", "id long")
    assert table.read().collect() == []
    table.append(spark.range(2), load=0)
    table.append(spark.range(50), load=0)
    crash_once("before", "numbers", 1)
    with pytest.raises(OSError, match="made up"):
        table.append(spark.range(5, 7))
    assert (
        column(table.read(), "id")
        == column(spark.read.parquet(table.folder.path), "id")
        == [0, 1]
    )
    table.append(spark.range(5, 7))
    assert column(table.read(), "id") == [0, 1, 5, 6]


def test_replace_supersedes_earlier_loads_without_deleting_them(spark, tmp_path):
    table = LoadTable(spark, str(tmp_path), "id long")
    table.append(spark.range(2))
    table.replace(spark.range(5, 6))
    table.append(spark.range(9, 10))
    assert (column(table.read(), "id"), column(table.read(before=1), "id")) == (
        [5, 9],
        [0, 1],
    )


def test_upsert_keeps_latest_row_per_key_across_compaction(spark, tmp_path):
    schema = "key long, value string"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], compact_after=2)
    for version, rows in enumerate(
        [[(1, "a"), (2, "b")], [(2, None)], [(3, "c")], [(1, "d")]]
    ):
        table.upsert(make_dataframe(spark, rows, schema), version)
    assert table.versions.current_loads() == [2, 3]
    assert_rows_equal(table.read(), [(1, "d"), (2, None), (3, "c")])
    assert_rows_equal(table.read(before=2), [(1, "a"), (2, None)])
    assert_rows_equal(
        table.read(matching=make_dataframe(spark, [(1,)], "key long")), [(1, "d")]
    )


def test_read_filters_by_large_key_set(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id long", ["id"])
    table.upsert(spark.range(2_000), 0)
    assert column(table.read(matching=spark.range(1_000, 3_000)), "id") == list(
        range(1_000, 2_000)
    )


def test_workspace_uses_directory_from_session_config(spark, tmp_path, configure):
    configure("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    configure(workspace.SHARED_FOLDER_SETTING, tmp_path)
    assert (
        workspace.stored(spark.range(1)).inputFiles()[0].startswith(tmp_path.as_uri())
    )
