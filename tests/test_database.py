from dataclasses import replace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import col
from odograph.operators import messages
from odograph.retries import RetryPolicy
from odograph.schemas import TRIP_POINTS
from odograph.sources.database import PointDatabase, create_embedded_database
from odograph.sources.tables import check_schema
from tests.builders import at, column, payload, points, topic


@pytest.fixture
def open_database(spark, tmp_path):
    def make_database(**overrides):
        settings = replace(
            create_embedded_database(spark, str(tmp_path)),
            retries=RetryPolicy(2, delay_s=0),
            **overrides
        )
        database = PointDatabase(spark, settings)
        database.create_table()
        return database

    return make_database


@pytest.fixture
def batch(spark):
    return messages.decode_points(
        topic(spark, [{"value": payload(speed=speed)} for speed in (1, 2, 2)])
    )


@pytest.fixture(params=["UTC", "America/New_York"])
def machine_zone(request, spark):
    timezone_class = spark._jvm.java.util.TimeZone
    original_timezone = timezone_class.getDefault()
    timezone_class.setDefault(timezone_class.getTimeZone(request.param))
    yield
    timezone_class.setDefault(original_timezone)


def test_append_is_idempotent_but_keeps_points_resent_at_new_offsets(
    open_database, batch
):
    open_database().append(batch.where("msg_offset = 1"))
    reopened = open_database()
    for _ in range(2):
        reopened.append(batch.union(batch))
    assert column(reopened.read(), "speed") == [1, 2, 2]
    reopened.append(batch.withColumn("msg_offset", col("msg_offset") + 3))
    assert len(set(column(reopened.read(), "id"))) == 6
    check_schema(reopened.read(), TRIP_POINTS)


def test_ids_are_assigned_in_offset_order(spark, open_database):
    messages_df = topic(
        spark,
        [
            {"value": payload(speed=offset), "msg_offset": offset}
            for offset in reversed(range(250))
        ],
    )
    database = open_database(driver_class="org.apache.derby.jdbc.EmbeddedDriver")
    database.append(messages.decode_points(messages_df.repartition(3)))
    assert column(database.read(), "speed", by="id") == list(range(250))


def test_unknown_jdbc_driver_error_includes_class_name(open_database):
    with pytest.raises(Py4JJavaError, match="no.such.Class"):
        open_database(driver_class="no.such.Class")


def test_column_mapping_is_configurable(open_database, batch):
    def to_trip_rows_kmh(decoded_df):
        return messages.to_trip_rows(decoded_df).withColumn("speed", col("speed") * 3.6)

    database = open_database(to_columns=to_trip_rows_kmh)
    database.append(batch)
    assert column(database.read(), "speed") == [3.6, 7.2, 7.2]


@pytest.mark.parametrize("failures", [2, 3])
def test_failed_write_is_retried_up_to_retry_limit(
    open_database, batch, monkeypatch, failures
):
    database = open_database()
    writer_class = type(batch.write)
    attempts = []
    original_write = writer_class.jdbc

    def flaky_write(*args):
        attempts.append(original_write(*args))
        if len(attempts) <= failures:
            raise ConnectionError("a lost connection made up for the test")

    monkeypatch.setattr(writer_class, "jdbc", flaky_write)
    if failures > 2:
        with pytest.raises(ConnectionError):
            database.append(batch)
        # Each attempt failed after committing, so the rows are stored, and without duplicates.
        assert (len(attempts), database.read().count()) == (3, 3)
    database.append(batch)
    assert column(database.read(), "speed") == [1, 2, 2]
