"""Per-device FIFO spools that buffer points until the device is on its home network."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    bool_or,
    col,
    count,
    expr,
    lit,
    translate,
    when,
)

from odograph.operators import joins, messages
from odograph.operators.delivery import delivery_status
from odograph.operators.ordering import last_non_null, group_and_sort, row_number
from odograph.operators.tracks import DEVICE_KEYS
from odograph.sources.brokers import Broker
from odograph.sources.loads import KeyedTable, LoadTable
from odograph.workspace import cached, stored

# Headers available on messages sent by ``forward``. They identify the entry and the online point that triggered it.
FORWARDING_HEADERS = "seq long, trip_no long, sent_seq long, sent_at timestamp"

_ENTRY_SCHEMA = "user_id long, seq long, payload string, trip_no long"


class Spool:
    """Stores all devices' spool entries in one table. ``seq`` defines the order, so writes may be out of order.

    The table is append-only. Clearing a device's spool records a watermark, the first load whose entries are still
    pending, so it writes one row and leaves other devices untouched. Batch jobs store watermarks in ``drained``.
    Streaming jobs store them in ``forwarded``, which is versioned by batch id.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = LoadTable(
            spark, f"{path}/entries", f"{_ENTRY_SCHEMA}, in_load long"
        )
        self.drained = KeyedTable(
            spark, f"{path}/drained", "user_id long, kept_from long", DEVICE_KEYS
        )
        self.forwarded = KeyedTable(
            spark,
            f"{path}/forwarded",
            "user_id long, kept_from long, waits boolean",
            DEVICE_KEYS,
        )

    def append(self, entries: DataFrame, load: int | None = None) -> DataFrame:
        """Append entries and return them as stored. The ``trip_no`` column is optional."""
        load = self.table.next_load() if load is None else load
        aligned_entries = entries.unionByName(
            self.table.read_loads([]), allowMissingColumns=True
        )
        load_entries = aligned_entries.withColumn("in_load", lit(load).cast("long"))
        return self.table.append(load_entries.sortWithinPartitions("user_id"), load)

    def entries(self, before: int | None = None) -> DataFrame:
        """Return the pending entries, optionally limited to loads earlier than ``before``."""
        pending = self.table.read(before)
        for watermarks in (self.drained, self.forwarded):
            pending = (
                _drop_cleared_entries(pending, watermarks.read())
                if watermarks.versions.loads()
                else pending
            )
        return pending.drop("in_load")

    def clear(self, devices: DataFrame, before: int) -> None:
        """Mark the given devices' entries in loads earlier than ``before`` as cleared. Later entries are kept."""
        watermarks = devices.select(
            "user_id", lit(before).cast("long").alias("kept_from")
        ).distinct()
        self.drained.upsert(watermarks, self.drained.versions.next_load())

    def compact(self) -> None:
        """Replace all loads with a single load of pending entries. Do not use if a stream will resume on this spool."""
        load = self.table.next_load()
        self.table.replace(
            self.entries(before=load).withColumn("in_load", lit(load).cast("long")),
            load,
        )

    def forward(self, entries: DataFrame, broker: Broker, batch_id: int) -> None:
        """Process a micro-batch of entries that also have ``topic``, ``is_online`` and ``received_at`` columns.

        An online entry is published together with its device's backlog. Other entries are appended to the spool.
        Only loads with entries for reconnected devices are read, and the batch is safe to retry after a failure.
        """
        entries = entries.select(
            "user_id", "seq", "payload", "trip_no", "topic", "is_online", "received_at"
        )
        last_online_seq = F.max(when(col("is_online"), col("seq"))).alias("home_seq")
        batch_devices = entries.groupBy("user_id").agg(
            last_online_seq, F.max("seq").alias("last_seq")
        )
        previous_watermarks = self.forwarded.read(
            before=batch_id, matching=entries.select(*DEVICE_KEYS)
        )
        with cached(
            batch_devices.join(previous_watermarks, "user_id", "left")
        ) as devices:
            enriched = entries.join(devices.select("user_id", "home_seq"), "user_id")
            backlog = self._backlog_of(
                devices.where("waits AND home_seq IS NOT NULL"), before=batch_id
            )
            with cached(
                enriched.where("seq <= home_seq").unionByName(
                    backlog, allowMissingColumns=True
                )
            ) as outgoing:
                broker.publish(
                    as_messages(_with_publish_metadata(outgoing)),
                    ["user_id", "seq"],
                    batch_id,
                )
            self.append(enriched.where("home_seq IS NULL OR seq > home_seq"), batch_id)
            kept_from = (
                f"if(waits AND home_seq IS NULL, kept_from, {batch_id}L) AS kept_from"
            )
            watermarks = devices.selectExpr(
                "user_id", kept_from, "NOT last_seq <=> home_seq AS waits"
            )
            self.forwarded.upsert(watermarks, batch_id)

    def _backlog_of(self, devices: DataFrame, before: int) -> DataFrame:
        first_load = devices.agg(F.min("kept_from")).first()[0]
        if first_load is None:
            return self.table.read_loads([])
        keys = devices.select(*DEVICE_KEYS)
        backlog = _drop_cleared_entries(
            joins.filter_by_keys(
                self.table.read_loads(range(first_load, before)), keys
            ),
            devices,
        )
        return _drop_cleared_entries(backlog, self.drained.read(matching=keys))

    def backlog(self) -> DataFrame:
        """Return the valid pending entries, decoded, with their position in each device's queue."""
        entries = self.entries().withColumnRenamed("user_id", "owner_id")
        return (
            group_and_sort(entries, ["owner_id"], ["seq"])
            .transform(messages.decode_spool)
            .where("status = 'ok'")
            .along(queue_pos=row_number())
            .rows.selectExpr(
                "owner_id AS user_id",
                "seq",
                "queue_pos",
                "trip_id",
                "lat",
                "lon",
                "altitude",
                "speed",
                "epoch_s",
            )
        )

    def drain(self, configs: DataFrame, broker: Broker) -> DataFrame:
        """Publish the valid entries of every device on its home network and return a per-device report.

        A spool is cleared only after all of its entries are sent. If any entry is corrupt, the whole spool
        is kept for redelivery: duplicates can be removed downstream, but a lost point cannot be recovered.
        """
        load = self.table.next_load()
        entries = self.entries(before=load)
        decoded = messages.decode_spool(
            entries.join(devices_at_home(configs), "user_id")
        )
        valid_entries = decoded.where("status = 'ok'")
        outgoing = stored(
            valid_entries.selectExpr(
                "topic", "owner_id AS user_id", "seq", "payload", "trip_no"
            )
        )
        broker.publish(as_messages(outgoing), ["user_id", "seq"])

        device_counts = (
            entries.selectExpr("user_id", "1 AS entries")
            .unionByName(
                outgoing.selectExpr("user_id", "1 AS sent"), allowMissingColumns=True
            )
            .unionByName(
                configs.select("user_id", is_home().alias("home")),
                allowMissingColumns=True,
            )
            .groupBy("user_id")
            .agg(
                count("entries").alias("entries"),
                count("sent").alias("sent"),
                bool_or("home").alias("home"),
            )
        )
        status = when(col("home"), delivery_status("entries", "sent")).otherwise("away")
        report = stored(
            device_counts.select("user_id", status.alias("status"), "entries", "sent")
        )

        completed_devices = report.where("status = 'complete'")
        if not completed_devices.isEmpty():
            self.clear(completed_devices, before=load)
        remaining = self.entries().groupBy("user_id").agg(count("*").alias("remaining"))
        return report.join(remaining, "user_id", "left").fillna(0, ["remaining"])


def _drop_cleared_entries(entries: DataFrame, watermarks: DataFrame) -> DataFrame:
    joined = entries.join(watermarks.select("user_id", "kept_from"), "user_id", "left")
    return joined.where("in_load >= nvl(kept_from, 0)").drop("kept_from")


def _with_publish_metadata(entries: DataFrame) -> DataFrame:
    """Backfill ``topic``, ``sent_seq`` and ``sent_at`` from the device's first online entry at or after each entry."""
    newest_first = group_and_sort(
        entries.withColumn("countdown", bitwise_not("seq")), DEVICE_KEYS, ["countdown"]
    )
    online_metadata = expr(
        "if(is_online, struct(topic, seq AS sent_seq, received_at AS sent_at), NULL)"
    )
    backfilled = newest_first.along(publisher=last_non_null(online_metadata)).rows
    return backfilled.select("user_id", "seq", "payload", "trip_no", "publisher.*")


def is_home() -> Column:
    """Check whether a device is on its expected network, ignoring the newline in the probe's output."""
    return translate("current_network", "\n", "") == col("expected_wifi_network")


def devices_at_home(configs: DataFrame) -> DataFrame:
    return configs.where(is_home()).select("user_id", "topic")


def as_messages(entries: DataFrame) -> DataFrame:
    """Convert spool entries with a ``topic`` to broker messages, leaving the stored payload unchanged."""
    return entries.withColumns(
        {"msg_key": messages.device_key(), "msg_value": col("payload").cast("binary")}
    )
