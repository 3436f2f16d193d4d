"""DuckDB reference SQL for the results of the queries in ``streams`` after all input is processed."""

from odograph.plans import common_sql as sql
from odograph.plans.reports_sql import CLEAN_REPORTS, CONFIGURED_POINTS

_VALUE_BYTES = "coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes"

MESSAGE_INGEST_STREAM = f"""
    SELECT msg_partition, msg_offset, trip_id, user_id, lat, lon, altitude, speed, ts FROM {sql.STORABLE_MESSAGES}"""

MESSAGE_INGEST_RESTART = f"""
    SELECT msg_partition, count(ts) AS stored, count(*) - count(ts) AS rejected, min(msg_offset) AS first_offset,
           max(msg_offset) AS last_offset, max(ts) AS newest_ts
    FROM point_messages LEFT JOIN {sql.STORABLE_MESSAGES} AS points USING (msg_partition, msg_offset)
    GROUP BY msg_partition"""

MESSAGE_INGEST_DATABASE = f"""
    SELECT user_id, trip_id, count(*) AS points, min(ts) AS start_ts, max(ts) AS end_ts, max(lat) AS max_lat,
           max(lon) AS max_lon, max(speed) AS top_speed
    FROM {sql.STORABLE_MESSAGES} GROUP BY user_id, trip_id"""

STREAM_FAN_OUT = f"""
    SELECT unnest(['log', 'table']) AS sink, *
    FROM (SELECT user_id, count(*) AS points, count(DISTINCT trip_id) AS trips, min(epoch_s) AS first_epoch_s,
                 max(epoch_s) AS last_epoch_s
          FROM {sql.VALID_MESSAGES} GROUP BY user_id)"""

# Assumes that every duplicate arrives within a week of the original message.
STREAM_DROP_REDELIVERIES = f"""
    SELECT DISTINCT trip_id, user_id, lat, lon, altitude, speed, epoch_s FROM {sql.VALID_MESSAGES}"""

STREAM_ARRIVAL_COUNTS = f"""
    SELECT to_timestamp(floor(epoch_us(arrived_at) / 6e7) * 60) AS window_start, msg_partition,
           count(*) AS messages, count(*) - count(msg_key) AS no_key, {_VALUE_BYTES}
    FROM point_messages
    WHERE {sql.seconds("window_start", "(SELECT max(arrived_at) FROM point_messages)")} >= 70
    GROUP BY ALL"""

STREAM_SILENT_DEVICES = f"""
    SELECT decode(msg_key) AS device_key, arrived_at AS last_heard_at, messages_before
    FROM (SELECT *, count(*) OVER device AS messages_before,
                 coalesce(lead(arrived_at) OVER device, max(arrived_at) OVER ()) AS silent_until
          FROM point_messages WINDOW device AS (PARTITION BY msg_key ORDER BY arrived_at))
    WHERE msg_key IS NOT NULL AND {sql.seconds("arrived_at", "silent_until")} > 86400"""

STREAM_UPLOAD_SESSIONS = f"""
    SELECT if(try(decode(msg_key)) NOT LIKE '0x%', try(decode(msg_key)), '0x' || lower(hex(msg_key))) AS device_key,
           min(arrived_at) AS first_at, max(arrived_at) AS last_at,
           count(*) AS messages, {_VALUE_BYTES}
    FROM (SELECT *, count(*) FILTER (pause_s > 60) OVER (PARTITION BY msg_key ORDER BY arrived_at) AS burst
          FROM (SELECT *, lag(arrived_at) OVER (PARTITION BY msg_key ORDER BY arrived_at) AS before,
                       {sql.seconds("before", "arrived_at")} AS pause_s
                FROM point_messages WHERE msg_key IS NOT NULL))
    GROUP BY msg_key, burst"""

STREAM_LATEST_POSITIONS = f"""
    SELECT user_id, trip_id, lat, lon, speed, to_timestamp(epoch_s) AS ts
    FROM {sql.VALID_MESSAGES}
    WHERE epoch_s BETWEEN 1 AND 2147483647 AND lat <> 0 AND lon <> 0 AND abs(lat) <= 90 AND abs(lon) <= 180
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY epoch_s DESC, msg_partition DESC, msg_offset DESC) = 1"""

STREAM_DAILY_TOP_SPEED = f"""
    SELECT {sql.day("ts")} AS dt, max(speed * 2.237) AS speed_mph, count(*) AS messages
    FROM {sql.STORABLE_MESSAGES} GROUP BY dt"""

STREAM_TRIP_PROGRESS = f"""
    SELECT trip_id, count(*) AS points, min(ts) AS start_ts, max(ts) AS end_ts, coalesce(sum(step_m), 0) AS distance_m
    FROM {sql.with_step_distances(sql.deduplicated_track())} GROUP BY trip_id"""

STREAM_DROP_REPEATS = CLEAN_REPORTS

STREAM_SEGMENT_TRIPS = f"""
    SELECT user_id, trip_no, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS points
    FROM {sql.segmented_points("300")} GROUP BY user_id, trip_no HAVING bool_or(ends_trip)"""

DEVICE_CLIENT_STREAM = f"""
    WITH points AS MATERIALIZED {sql.report_points()}
    SELECT p.user_id, p.seq, p.trip_id, p.lat, p.lon, p.altitude, p.speed, p.epoch_s,
           home.seq AS sent_seq, home.received_at AS sent_at
    FROM points AS p ASOF JOIN (SELECT * FROM points WHERE online) AS home
      ON p.user_id = home.user_id AND p.seq <= home.seq"""

# Expected streaming client output, excluding the new trip id, whose value is arbitrary.
LIVE_CLIENT_POINTS = f"""
    SELECT user_id, seq, trip_no, coalesce(topic, 'MyTopic') AS topic, lat, lon, altitude AS alt, speed, epoch_s,
           min(seq) FILTER (online) OVER (PARTITION BY user_id ORDER BY seq DESC) AS sent_seq
    FROM {sql.segmented_points("greatest(coalesce(shutdown_timer_s, 10), 2)", CONFIGURED_POINTS)} AS points
    LEFT JOIN device_configs USING (user_id)"""


def _picodegrees(degrees: str) -> str:
    return f"({degrees}::VARCHAR::DECIMAL(16, 12) * 1000000000000)::HUGEINT"


def _longitude_offset(lon: str) -> str:
    offset = f"({_picodegrees(lon)} - {_picodegrees('origin')})"
    max_offset = 180 * 10**12
    return f"{offset} - if(abs({offset}) > {max_offset}, sign({offset})::HUGEINT * {2 * max_offset}, 0)"


STREAM_AREA_ALERTS = f"""
    WITH track AS MATERIALIZED (
        SELECT user_id, trip_id, to_timestamp(epoch_s) AS ts, lat, lon
        FROM {sql.VALID_MESSAGES}
        WHERE epoch_s BETWEEN 1 AND 2147483647 AND lat <> 0 AND lon <> 0 AND abs(lat) <= 90 AND abs(lon) <= 180
        QUALIFY row_number() OVER (PARTITION BY user_id, trip_id, epoch_s ORDER BY msg_partition, msg_offset) = 1),
    areas AS MATERIALIZED (
        SELECT area_id, user_id AS watched, corners, corners[1].lon AS origin FROM drawn_areas
        WHERE len(corners) >= 3
          AND len(corners) = len([1 FOR corner IN corners IF abs(corner.lat) <= 90 AND abs(corner.lon) <= 180])),
    edges AS MATERIALIZED (
        SELECT area_id, {_longitude_offset("a.lon")} AS x1, {_picodegrees("a.lat")} AS y1,
               {_longitude_offset("b.lon")} AS x2, {_picodegrees("b.lat")} AS y2
        FROM (SELECT area_id, origin, unnest(corners) AS a, unnest(corners[2:] || corners[:1]) AS b FROM areas)),
    watched AS MATERIALIZED (
        SELECT area_id, track.*, {_longitude_offset("lon")} AS x, {_picodegrees("lat")} AS y
        FROM track JOIN areas ON watched IS NULL OR watched = user_id),
    located AS (
        SELECT area_id, user_id, trip_id, ts, lat, lon,
               bool_or(side = 0 AND (x - x1) * (x - x2) <= 0 AND (y - y1) * (y - y2) <= 0)
               OR count(*) FILTER ((y1 > y) <> (y2 > y) AND (side > 0) = (y2 > y1)) % 2 = 1 AS inside
        FROM (SELECT *, (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1) AS side FROM watched JOIN edges USING (area_id))
        GROUP BY ALL)
    SELECT area_id, user_id, trip_id, ts, if(inside, 'enter', 'leave') AS kind, lat, lon FROM located
    QUALIFY inside <> lag(inside) OVER (PARTITION BY area_id, user_id, trip_id ORDER BY ts)"""
