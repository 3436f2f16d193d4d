from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.functions import lit, spark_partition_id
from pyspark.sql.streaming import DataStreamReader

from odograph.sources.brokers import FolderBroker, KafkaBroker
from tests.builders import at, make_dataframe
from tests.comparison import assert_rows_equal

OUTGOING_SCHEMA = "topic string, msg_key binary, msg_value binary, seq long"


def test_folder_broker_preserves_per_key_order_and_partition_across_publishes(
    spark, tmp_path, slice_at
):
    slice_at(7)
    broker = FolderBroker(spark, str(tmp_path), headers="seq long")

    def publish(seq_numbers, **options):
        rows = [
            ("a" if n % 5 else "b", str(n % 3).encode(), b"x", n)
            for n in reversed(seq_numbers)
        ]
        return broker.publish(
            make_dataframe(spark, rows, OUTGOING_SCHEMA), ["seq"], **options
        )

    assert [publish(range(30)), publish(range(0)), publish(range(30, 40))] == [
        30,
        0,
        10,
    ]
    assert publish(range(9), batch_id=0) == 30
    received = broker.read("a").orderBy("msg_offset").collect()
    assert [message.seq for message in received] == [n for n in range(40) if n % 5]
    assert len({message.msg_offset for message in received}) == len(received)
    assert (
        len({(bytes(message.msg_key), message.msg_partition) for message in received})
        == 3
    )


def test_messages_round_trip_through_kafka_connector_schema(spark):
    broker = KafkaBroker(spark, "kafka.invalid:9092", headers="seq long")
    records_df = broker.to_records(
        make_dataframe(spark, [("points", b"7", b"{}", 42)], OUTGOING_SCHEMA)
    )
    assert records_df.columns == ["topic", "key", "value", "headers"]
    consumed_df = records_df.withColumns(
        {"offset": lit(5), "partition": lit(2), "timestamp": lit(at(0))}
    )
    assert_rows_equal(
        broker.from_records(consumed_df), [(5, 2, b"7", b"{}", at(0), 42)]
    )


def test_kafka_publish_preserves_per_key_order_and_bounds_hot_key_batches(
    spark, slice_at, monkeypatch
):
    batches = []

    def fake_save(writer, **options):
        assert (
            options["format"] == "kafka"
            and options["kafka.bootstrap.servers"] == "kafka.invalid:9092"
        )
        batches.append(writer._df.withColumn("task", spark_partition_id()).collect())

    monkeypatch.setattr(DataFrameWriter, "save", fake_save)
    slice_at(16)
    rows = [
        ("points", b"busy" if n % 5 else str(n % 3).encode(), str(n).encode(), n)
        for n in range(60)
    ]
    assert (
        KafkaBroker(spark, "kafka.invalid:9092").publish(
            make_dataframe(spark, rows[::-1], OUTGOING_SCHEMA), ["seq"]
        )
        == 60
    )
    for key in {row[1] for row in rows}:
        key_batches = [
            [record for record in batch if record.key == key] for batch in batches
        ]
        assert [record.value for batch in key_batches for record in batch] == [
            row[2] for row in rows if row[1] == key
        ]
        assert all(len({record.task for record in batch}) <= 1 for batch in key_batches)
        assert len(batches) == 1 or max(map(len, key_batches)) <= 16


def test_kafka_reads_from_earliest_offset_with_configured_batch_size(
    spark, monkeypatch
):
    captured_options = []

    def fake_load(reader, **options):
        captured_options.append(options)
        return make_dataframe(
            spark,
            [],
            "offset long, partition int, key binary, value binary, timestamp timestamp",
        )

    for reader_cls in (DataFrameReader, DataStreamReader):
        monkeypatch.setattr(reader_cls, "load", fake_load)
    broker = KafkaBroker(
        spark, "kafka.invalid:9092", options={"kafka.group.id": "fleet"}
    )
    broker.read("points")
    broker.subscribe("points", batch_size=500)
    connection_options = {
        "kafka.bootstrap.servers": "kafka.invalid:9092",
        "kafka.group.id": "fleet",
        "includeHeaders": "true",
    }
    assert captured_options[0] == {
        "format": "kafka",
        "subscribe": "points",
        **connection_options,
    }
    assert captured_options[1] == captured_options[0] | {
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": 500,
    }
