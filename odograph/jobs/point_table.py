"""Point table maintenance: append and merge messages, migrate the legacy table and write daily partitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, monotonically_increasing_id
from pyspark.sql.types import StructType

from odograph.functions.times import utc_date
from odograph.operators import legacy, messages
from odograph.operators.messages import MESSAGE_POSITION, STORED_COLUMNS
from odograph.operators.ordering import with_global_row_number
from odograph.schemas import TRIP_POINTS
from odograph.sources.files import HadoopFolder
from odograph.sources.loads import LoadTable
from odograph.sources.tables import check_schema
from odograph.workspace import stored


class PointTable(LoadTable):
    """Append-only point table. Each write adds one load, with new ids and a write timestamp, and returns it."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, TRIP_POINTS)

    def last_id(self) -> int:
        return self.read().agg(coalesce(F.max("id"), lit(0))).first()[0]

    def append_messages(self, messages_df: DataFrame) -> DataFrame:
        """Insert every valid message, assigning consecutive ids in arrival order."""
        order_cols = ["arrived_at", *MESSAGE_POSITION]
        return self._insert(
            stored(_decode_trip_rows(messages_df).select(*STORED_COLUMNS, *order_cols)),
            order_cols,
        )

    def merge_messages(self, messages_df: DataFrame) -> DataFrame:
        """Deduplicate valid points and insert those not already in the table. The merge is idempotent."""
        incoming_df = stored(
            _decode_trip_rows(messages_df).select(*STORED_COLUMNS).distinct()
        )
        # Only rows from the incoming trips can match, so filter first to avoid shuffling the whole table.
        existing_df = self.read().join(
            stored(incoming_df.select("trip_id").distinct()), "trip_id", "left_semi"
        )
        new_df = incoming_df.join(
            existing_df.select(*STORED_COLUMNS).distinct(),
            list(STORED_COLUMNS),
            "left_anti",
        )
        return self._insert(stored(new_df), ["ts", "trip_id", "user_id"])

    def migrate(self, legacy_df: DataFrame, quarantine: LoadTable) -> DataFrame:
        """Migrate the legacy table, writing rows without a valid timestamp to ``quarantine``."""
        quarantine.append(legacy.filter_invalid_timestamps(legacy_df))
        # There is no row order to preserve, so use non-consecutive ids to avoid a shuffle.
        new_id = monotonically_increasing_id() + (self.last_id() + 1)
        return self.append(
            messages.with_write_time(
                legacy.to_current_schema(legacy_df).withColumn("id", new_id)
            )
        )

    def _insert(self, df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
        return self.append(
            messages.with_write_time(
                with_global_row_number(df, order_cols, "id", after=self.last_id())
            )
        )


def write_daily_partitions(points: DataFrame, path: str) -> None:
    """Append rows not already in the table, partitioned by the UTC date of the fix, even for late-arriving data."""
    check_schema(points, TRIP_POINTS)
    df = points.withColumn("dt", utc_date("ts"))
    if HadoopFolder(points.sparkSession, path).find("dt=*"):
        df = df.join(
            read_daily_partitions(points.sparkSession, path), ["id", "dt"], "left_anti"
        )
    # Rebalance to avoid small files while still splitting skewed days across tasks.
    df.hint("rebalance", "dt").write.partitionBy("dt").mode("append").parquet(path)


def read_daily_partitions(spark: SparkSession, path: str) -> DataFrame:
    """Read the table written by ``write_daily_partitions``. Filtering on ``dt`` enables partition pruning."""
    return spark.read.schema(StructType([*TRIP_POINTS]).add("dt", "date")).parquet(path)


def _decode_trip_rows(messages_df: DataFrame) -> DataFrame:
    return messages.to_trip_rows(messages.decode_points(messages_df))
