"""JDBC reader and writer for the point table in a SQL database."""

from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, lit, trim, when

from odograph.functions.numbers import is_finite
from odograph.operators.messages import MESSAGE_POSITION, to_trip_rows, with_write_time
from odograph.retries import RetryPolicy
from odograph.schemas import TRIP_POINTS
from odograph.sources.files import HadoopFolder
from odograph.workspace import is_local_mode

DATABASE_URL_SETTING = "spark.odograph.database.url"

_POINT_COLUMNS = """
    trip_id BIGINT NOT NULL, user_id BIGINT NOT NULL, lat DECIMAL(11, 8), lon DECIMAL(11, 8),
    altitude DOUBLE PRECISION, speed DOUBLE PRECISION, ts TIMESTAMP NOT NULL, updated_at TIMESTAMP NOT NULL"""
_MESSAGE_COLUMNS = "msg_partition INTEGER NOT NULL, msg_offset BIGINT NOT NULL, UNIQUE (msg_partition, msg_offset)"
_TIMESTAMP_COLUMNS = ("ts", "updated_at")

# Derby's defaults are tuned for single-row writes. These settings make bulk inserts about twice as fast.
_DERBY_BULK_SETTINGS = {
    "derby.language.sequence.preallocator": 100_000,
    "derby.storage.pageSize": 32 << 10,
    "derby.storage.logBufferSize": 1 << 20,
    "derby.storage.logSwitchInterval": 16 << 20,
    "derby.storage.checkpointInterval": 128 << 20,
}


@dataclass(frozen=True)
class DatabaseSettings:
    """Connection and write settings for the table. The database's JDBC jar must be on Spark's classpath.

    ``driver_class`` names the JDBC driver, which Java does not auto-discover in a jar passed with ``--jars``.
    ``to_columns`` maps decoded points to the table's columns and must preserve partition and offset.
    """

    url: str
    table: str = "trip_points"
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    driver_class: str | None = None
    to_columns: Callable[[DataFrame], DataFrame] = to_trip_rows
    batch_rows: int = 100
    connections: int = 8
    retries: RetryPolicy = RetryPolicy(times=5, delay_s=1)

    def __post_init__(self):
        if not self.url or not self.table:
            raise ValueError("a database needs a url and a table")


def create_embedded_database(
    spark: SparkSession, database_dir: str
) -> DatabaseSettings:
    """Set up an in-process Derby database for local testing. It opens no port, so other processes cannot connect."""
    if not is_local_mode(spark):
        raise ValueError(
            "executors cannot reach an embedded database; give the URL of a shared one"
        )
    derby_home = HadoopFolder(spark, database_dir)
    derby_home.create()
    path = derby_home.path.removeprefix("file:")
    for name, value in {
        **_DERBY_BULK_SETTINGS,
        "derby.stream.error.file": f"{path}/derby.log",
    }.items():
        spark._jvm.System.setProperty(name, str(value))
    return DatabaseSettings(f"jdbc:derby:{path}/points;create=true")


def resolve_database_settings(
    spark: SparkSession, database_dir: str
) -> DatabaseSettings:
    """Return settings for ``spark.odograph.database.url``, or for an embedded database in ``database_dir`` if unset."""
    url = spark.conf.get(DATABASE_URL_SETTING, None)
    return (
        DatabaseSettings(url) if url else create_embedded_database(spark, database_dir)
    )


class PointDatabase:
    """JDBC access to the point table. Executors read and write directly, each over its own connection.

    Timestamps are stored in UTC and transferred as strings, because JDBC would apply the system time zone.
    """

    def __init__(self, spark: SparkSession, settings: DatabaseSettings):
        self.spark = spark
        self.settings = settings
        self.table = settings.table
        properties = {
            "user": settings.user,
            "password": settings.password,
            "driver": settings.driver_class,
        }
        self._properties = {
            name: value for name, value in properties.items() if value is not None
        }
        if settings.url.startswith("jdbc:postgresql"):
            self._properties["stringtype"] = "unspecified"
        if settings.url.startswith("jdbc:derby") and is_local_mode(spark):
            _set_jvm_utc_if_dst(spark)

    def create_table(self, *, for_messages: bool = True) -> None:
        """Create the table if it does not exist. ``for_messages`` adds partition and offset columns as a unique key."""
        is_mysql = self.settings.url.startswith(("jdbc:mysql", "jdbc:mariadb"))
        identity = "AUTO_INCREMENT" if is_mysql else "GENERATED BY DEFAULT AS IDENTITY"
        columns = [
            f"id BIGINT NOT NULL {identity} PRIMARY KEY",
            _POINT_COLUMNS,
            *[_MESSAGE_COLUMNS] * for_messages,
        ]
        with self._connection() as connection:
            if not _table_exists(connection, self.table):
                connection.createStatement().execute(
                    f"CREATE TABLE {self.table} ({', '.join(columns)})"
                )

    def append(self, points: DataFrame) -> None:
        """Insert one topic's decoded messages, skipping existing rows. Within a partition, IDs follow offset order.

        Each task commits independently. A task retried after its commit fails on the unique key, and the next
        attempt skips the committed rows. The write is therefore idempotent across task retries and batch replays.
        """
        df = with_write_time(self.settings.to_columns(points)).select(
            *TRIP_POINTS.names[1:], *MESSAGE_POSITION
        )
        offset_ranges = (
            df.groupBy("msg_partition")
            .agg(F.min("msg_offset"), F.max("msg_offset"))
            .collect()
        )
        predicates = [
            "msg_partition = {} AND msg_offset BETWEEN {} AND {}".format(*row)
            for row in offset_ranges
        ]

        def insert_new_rows() -> None:
            url = self.settings.url
            connections = self.settings.connections
            existing_df = self.spark.read.jdbc(
                url, self.table, predicates=predicates, properties=self._properties
            )
            new_df = df.join(
                existing_df.coalesce(connections), list(MESSAGE_POSITION), "left_anti"
            )
            deduplicated_df = new_df.repartition(
                connections, "msg_partition"
            ).dropDuplicates(MESSAGE_POSITION)
            self._insert(deduplicated_df.sortWithinPartitions(*MESSAGE_POSITION))

        if predicates:
            self.settings.retries.run(insert_new_rows)

    def restore(self, points: DataFrame) -> None:
        """Insert points with their original IDs. Non-finite numbers become null for SQL compatibility."""
        finite_cols = {
            name: when(is_finite(col(name)), col(name))
            for name in ("altitude", "speed")
        }
        df = points.select(*TRIP_POINTS.names).withColumns(finite_cols)
        self._insert(
            df.repartitionByRange(self.settings.connections, "id").sortWithinPartitions(
                "id"
            )
        )

    def id_range(self, after_id: int | None = None) -> tuple[int, int] | None:
        """Return the min and max ID, limited to IDs above ``after_id`` if given, or None if no rows match."""
        where = "" if after_id is None else f"WHERE id > {after_id:d}"
        with self._connection() as connection:
            low, high = (
                _value(connection, f"SELECT {agg}(id) FROM {self.table} {where}")
                for agg in ("MIN", "MAX")
            )
        return None if low is None else (low, high)

    def read(self, id_bounds: tuple[int, int] | None = None) -> DataFrame:
        """Read the rows within ``id_bounds`` (all by default) in parallel, pushing the filter down to the database."""
        low, high = id_bounds or self.id_range() or (0, 0)
        columns = [
            (
                f"CAST({name} AS CHAR(29)) AS {name}"
                if name in _TIMESTAMP_COLUMNS
                else name
            )
            for name in TRIP_POINTS.names
        ]
        subquery = f"(SELECT {', '.join(columns)} FROM {self.table} WHERE id BETWEEN {low:d} AND {high:d}) AS points"
        partitions = self.settings.connections
        df = self.spark.read.jdbc(
            self.settings.url,
            subquery,
            "id",
            low,
            high,
            partitions,
            properties=self._properties,
        )
        timestamp_cols = {
            name: concat(trim(name), lit("Z")).cast("timestamp")
            for name in _TIMESTAMP_COLUMNS
        }
        return df.toDF(*TRIP_POINTS.names).withColumns(timestamp_cols)

    def _insert(self, df: DataFrame) -> None:
        formatted_df = df.withColumns(
            {name: _to_utc_string(name) for name in _TIMESTAMP_COLUMNS}
        )
        writer = formatted_df.write.option("batchsize", self.settings.batch_rows)
        writer.jdbc(self.settings.url, self.table, "append", self._properties)

    @contextmanager
    def _connection(self) -> Iterator[JavaObject]:
        java = self.spark._jvm.java
        url = self.settings.url
        driver_class = self.settings.driver_class
        properties = java.util.Properties()
        properties.update(self._properties)
        if driver_class:
            loader = java.lang.Thread.currentThread().getContextClassLoader()
            connection = (
                loader.loadClass(driver_class).newInstance().connect(url, properties)
            )
            if connection is None:
                raise ValueError(f"{driver_class} does not serve this database's URL")
        else:
            connection = java.sql.DriverManager.getConnection(url, properties)
        with closing(connection):
            yield connection


def _set_jvm_utc_if_dst(spark: SparkSession) -> None:
    """Set the JVM time zone to UTC unless it has a fixed offset, leaving the session time zone unchanged.

    Embedded Derby converts even timestamp strings using the JVM time zone, which would shift times in the DST gap.
    """
    time_zone_cls = spark._jvm.java.util.TimeZone
    if not spark._jvm.java.time.ZoneId.systemDefault().getRules().isFixedOffset():
        spark.conf.set(
            "spark.sql.session.timeZone", spark.conf.get("spark.sql.session.timeZone")
        )
        time_zone_cls.setDefault(time_zone_cls.getTimeZone("UTC"))


def _to_utc_string(timestamp_col: str) -> Column:
    since_epoch = f"make_dt_interval(0, 0, 0, 0.000001) * unix_micros({timestamp_col})"
    return expr(f"string(TIMESTAMP_NTZ '1970-01-01 00:00:00' + {since_epoch})")


def _value(connection: JavaObject, query: str) -> int | None:
    result_set = connection.createStatement().executeQuery(query)
    result_set.next()
    return result_set.getObject(1)


def _table_exists(connection: JavaObject, table: str) -> bool:
    metadata = connection.getMetaData()
    if metadata.storesUpperCaseIdentifiers():
        table = table.upper()
    elif metadata.storesLowerCaseIdentifiers():
        table = table.lower()
    schema, _, name = table.rpartition(".")
    return metadata.getTables(
        connection.getCatalog(), schema or connection.getSchema(), name, None
    ).next()
