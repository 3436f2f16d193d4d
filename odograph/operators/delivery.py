"""Audits that points recorded by devices reached the topic and the table, without duplicates or delays.

Delivery is at-least-once: after a partial failure a device resends its entire spool.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    lit,
    min_by,
    timestamp_seconds,
    unix_seconds,
    when,
)

from odograph.functions.positions import in_range, non_zero
from odograph.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    seconds_between,
    utc_date,
)
from odograph.operators import messages
from odograph.operators.messages import POINT_COLUMNS, STORED_COLUMNS
from odograph.operators.ordering import (
    group_and_sort,
    aggregate_over_group,
    running_max,
)
from odograph.operators.quantiles import (
    OCCURRENCES,
    histogram,
    sum_occurrences_where,
    percentiles,
)
from odograph.operators.tracks import DEVICE_TRIP_KEYS
from odograph.schemas import TRIP_POINTS
from odograph.workspace import stored

# Maximum seconds a message may lag behind the latest arrival before it counts as too late.
ALLOWED_LATENESS_S = 10


def with_exists_flag(
    df: DataFrame, target: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add ``found``: whether ``target`` has a matching row on ``columns``.

    ``target`` is deduplicated before the shuffle.
    """
    target_keys = target.select(*columns).distinct().withColumn("found", lit(True))
    return df.join(target_keys, list(columns), "left").withColumn(
        "found", isnotnull("found")
    )


def with_stored_flag(
    candidates: DataFrame, points: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Apply ``with_exists_flag`` against the point table, shuffling only the trips in ``candidates``."""
    candidates = stored(candidates)
    trip_points = points.join(
        stored(candidates.select("trip_id").distinct()), "trip_id", "left_semi"
    )
    return with_exists_flag(candidates, trip_points, columns)


def undelivered_points(entries: DataFrame, points: DataFrame) -> DataFrame:
    """Return the valid spool entries missing from the point table. Only these need to be resent."""
    spooled = (
        messages.decode_spool(entries)
        .where("status = 'ok'")
        .withColumn("sent_epoch_s", col("epoch_s"))
    )
    truncated = points.withColumn("ts", timestamp_seconds(unix_seconds("ts")))
    flagged = with_stored_flag(
        messages.cast_to_storage_types(spooled).drop("payload"),
        truncated,
        STORED_COLUMNS,
    )
    return flagged.where("NOT found").selectExpr(
        "owner_id AS user_id", "seq", "trip_id", "sent_epoch_s AS epoch_s"
    )


def delivery_status(entries_col: str, delivered_col: str) -> Column:
    status = when(col(entries_col) == 0, "empty").when(
        col(entries_col) == col(delivered_col), "complete"
    )
    return status.otherwise("mismatch")


def delivery_audit(
    entries: DataFrame, topic: DataFrame, configs: DataFrame
) -> DataFrame:
    """Count each device's spool entries that reached the topic and report its delivery status."""
    spool_counts = (
        with_exists_flag(
            messages.decode_spool(entries), messages.decode_points(topic), POINT_COLUMNS
        )
        .groupBy(col("owner_id").alias("user_id"))
        .agg(count("*").alias("entries"), count_if("found").alias("delivered"))
    )
    devices = spool_counts.join(configs.select("user_id"), "user_id", "full").fillna(
        0, ["entries", "delivered"]
    )
    return devices.withColumn("status", delivery_status("entries", "delivered"))


def lost_points(cleaned: DataFrame, points: DataFrame) -> DataFrame:
    """Count the cleaned points that were never stored per client run, in total and at the end of the run.

    A missing tail suggests a buffer that was not flushed at shutdown.
    """
    join_keys = [*DEVICE_TRIP_KEYS, "ts", "lat", "lon"]
    flagged = with_stored_flag(
        messages.cast_to_storage_types(cleaned).select("seq", *join_keys),
        points,
        join_keys,
    )
    client_runs = group_and_sort(
        stored(flagged.select(*DEVICE_TRIP_KEYS, "seq", "found")),
        DEVICE_TRIP_KEYS,
        ["seq"],
    )
    return (
        client_runs.along(
            last_found=aggregate_over_group(F.max, when(col("found"), col("seq")))
        )
        .rows.groupBy(*DEVICE_TRIP_KEYS)
        .agg(
            count("*").alias("points"),
            count_if(~col("found")).alias("missing"),
            count_if(expr("last_found IS NULL OR seq > last_found")).alias(
                "missing_tail"
            ),
        )
    )


def deduplicate_points(points: DataFrame) -> DataFrame:
    """Keep the first stored copy of each point, adding its copy count and latest write time."""
    deduplicated = points.groupBy(*STORED_COLUMNS).agg(
        F.min("id").alias("id"),
        min_by("updated_at", "id").alias("updated_at"),
        count("*").alias("copies"),
        F.max("updated_at").alias("last_written_at"),
    )
    return deduplicated.select(*TRIP_POINTS.names, "copies", "last_written_at")


def topic_lateness(
    topic: DataFrame, allowed_lateness_s: float = ALLOWED_LATENESS_S
) -> DataFrame:
    """Summarise how far messages lag behind the running maximum arrival time, per partition and UTC day."""
    delay = seconds_between("arrived_at", "newest")
    return (
        group_and_sort(topic, ["msg_partition"], ["msg_offset"])
        .along(newest=running_max("arrived_at"))
        .rows.groupBy("msg_partition", utc_date("arrived_at").alias("dt"))
        .agg(
            count("*").alias("messages"),
            count_if(delay > 0).alias("out_of_order"),
            count_if(delay > allowed_lateness_s).alias("too_late"),
            F.max(delay).alias("max_delay_s"),
        )
    )


def daily_upload_lag(points: DataFrame) -> DataFrame:
    """Summarise the lag between each point's event time and its first write, per UTC day."""
    first_writes = points.groupBy(*STORED_COLUMNS).agg(
        F.min("updated_at").alias("stored_at")
    )
    lags = first_writes.select(
        utc_date("ts").alias("dt"), seconds_between("ts", "stored_at").alias("lag_s")
    )
    return percentiles(
        histogram(lags, ["dt"], "lag_s"),
        ["dt"],
        "lag_s",
        {"p50_lag_s": 50, "p95_lag_s": 95},
        F.sum(OCCURRENCES).alias("points"),
        F.max("lag_s").alias("max_lag_s"),
        sum_occurrences_where(col("lag_s") > SECONDS_PER_HOUR).alias("over_hour"),
        sum_occurrences_where(col("lag_s") > SECONDS_PER_DAY).alias("over_day"),
    ).select(
        "dt", "points", "p50_lag_s", "p95_lag_s", "max_lag_s", "over_hour", "over_day"
    )


def daily_data_quality(points: DataFrame) -> DataFrame:
    """Count the point table rows that fail each data quality check, per UTC day."""
    has_coordinates = expr("lat IS NOT NULL AND lon IS NOT NULL")
    violations = {
        "null_position": ~has_coordinates,
        "zero_position": has_coordinates & ~non_zero(),
        "out_of_range": non_zero() & ~in_range(),
        "bad_speed": expr("speed IS NULL OR speed < 0"),
        "late_points": utc_date("updated_at") > utc_date("ts"),
    }
    daily_trip_counts = points.groupBy(
        utc_date("ts").alias("dt"), *DEVICE_TRIP_KEYS
    ).agg(
        count("*").alias("points"),
        *(count_if(condition).alias(name) for name, condition in violations.items()),
    )
    return daily_trip_counts.groupBy("dt").agg(
        F.sum("points").alias("points"),
        count_distinct("trip_id").alias("trips"),
        count_distinct("user_id").alias("devices"),
        *(F.sum(name).alias(name) for name in violations),
    )
