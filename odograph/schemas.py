"""Schemas for the fleet's tables and the records that devices send."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

COORDINATE_TYPE = DecimalType(11, 8)


def _required(name: str, data_type: DataType) -> StructField:
    return StructField(name, data_type, nullable=False)


def _optional(name: str, data_type: DataType) -> StructField:
    return StructField(name, data_type, nullable=True)


# The JSON payload of a point in a message or spool entry.
POINT_RECORD = StructType(
    [
        _required("tripId", LongType()),
        _required("userId", LongType()),
        _required("lat", DoubleType()),
        _required("lon", DoubleType()),
        _required("altitude", DoubleType()),
        _required("speed", DoubleType()),
        _required("timestamp", LongType()),
    ]
)

# One line of a receiver's JSON log.
LOG_RECORD = StructType(
    [
        _required("userId", LongType()),
        _required("tripId", LongType()),
        _required("seq", LongType()),
        _required("received_at", StringType()),
        _optional("online", BooleanType()),
        _optional("class", StringType()),
        _optional("mode", IntegerType()),
        _optional("time", StringType()),
        _optional("lat", DoubleType()),
        _optional("lon", DoubleType()),
        _optional("alt", DoubleType()),
        _optional("speed", DoubleType()),
    ]
)

TRIP_POINTS = StructType(
    [
        _required("id", LongType()),
        _required("trip_id", LongType()),
        _required("user_id", LongType()),
        _optional("lat", COORDINATE_TYPE),
        _optional("lon", COORDINATE_TYPE),
        _optional("altitude", DoubleType()),
        _optional("speed", DoubleType()),
        _required("ts", TimestampType()),
        _required("updated_at", TimestampType()),
    ]
)

GPS_REPORTS = StructType(
    [
        _required("user_id", LongType()),
        _required("seq", LongType()),
        _required("trip_id", LongType()),
        _required("received_at", TimestampType()),
        _optional("is_online", BooleanType()),
        _optional("report_class", StringType()),
        _optional("fix_mode", IntegerType()),
        _optional("fix_time", StringType()),
        _optional("lat", DoubleType()),
        _optional("lon", DoubleType()),
        _optional("alt", DoubleType()),
        _optional("speed", DoubleType()),
    ]
)

REJECTED_REPORTS = StructType([*GPS_REPORTS]).add("reason", "string")

REPORT_LOG_LINES = StructType(
    [_required("log_name", StringType()), _required("log_line", StringType())]
)

POINT_MESSAGES = StructType(
    [
        _required("msg_offset", LongType()),
        _required("msg_partition", IntegerType()),
        _optional("msg_key", BinaryType()),
        _optional("msg_value", BinaryType()),
        _required("arrived_at", TimestampType()),
    ]
)

SPOOL_ENTRIES = StructType(
    [
        _required("user_id", LongType()),
        _required("seq", LongType()),
        _required("payload", StringType()),
    ]
)

DEVICE_CONFIGS = StructType(
    [
        _required("user_id", LongType()),
        _required("expected_wifi_network", StringType()),
        _optional("shutdown_timer_s", IntegerType()),
        _optional("poll_frequency_s", DoubleType()),
        _optional("cache_buffer", IntegerType()),
        _optional("max_drift_s", DoubleType()),
        _optional("filter_empty_records", BooleanType()),
        _required("topic", StringType()),
        _optional("current_network", StringType()),
    ]
)

LEGACY_POINTS = StructType(
    [
        _optional("lat", DoubleType()),
        _optional("lng", DoubleType()),
        _optional("speed", DoubleType()),
        _optional("ts", StringType()),
    ]
)

TRACK_FILES = StructType(
    [
        _required("file_id", LongType()),
        _required("user_id", LongType()),
        _required("file_name", StringType()),
        _required("file_text", StringType()),
    ]
)

DRAWN_AREAS = StructType(
    [
        _required("area_id", LongType()),
        _optional("user_id", LongType()),
        _optional("area_name", StringType()),
        _optional(
            "corners",
            ArrayType(
                StructType(
                    [_optional("lon", DoubleType()), _optional("lat", DoubleType())]
                )
            ),
        ),
    ]
)

ERASURE_REQUESTS = StructType(
    [
        _required("request_id", LongType()),
        _optional("user_id", LongType()),
        _required("requested_at", TimestampType()),
    ]
)

TABLES = {
    "trip_points": TRIP_POINTS,
    "gps_reports": GPS_REPORTS,
    "report_log_lines": REPORT_LOG_LINES,
    "point_messages": POINT_MESSAGES,
    "spool_entries": SPOOL_ENTRIES,
    "device_configs": DEVICE_CONFIGS,
    "legacy_points": LEGACY_POINTS,
    "nmea_files": TRACK_FILES,
    "gpx_files": TRACK_FILES,
    "csv_files": TRACK_FILES,
    "drawn_areas": DRAWN_AREAS,
    "erasure_requests": ERASURE_REQUESTS,
}
