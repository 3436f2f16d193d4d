"""DuckDB reference SQL for the queries in ``storage``."""

from odograph.plans import common_sql as sql

_POINT_COLUMNS = "trip_id, user_id, lat, lon, altitude, speed, ts"

APPEND_WITH_ROW_IDS = f"""
    SELECT (SELECT coalesce(max(id), 0) FROM trip_points)
           + row_number() OVER (ORDER BY arrived_at, msg_partition, msg_offset) AS id, {_POINT_COLUMNS}
    FROM {sql.STORABLE_MESSAGES}"""

MERGE_MESSAGES = f"SELECT {_POINT_COLUMNS} FROM {sql.STORABLE_MESSAGES} EXCEPT SELECT {_POINT_COLUMNS} FROM trip_points"

MIGRATE_LEGACY_POINTS = f"""
    SELECT {sql.day("instant")} AS dt, count(*) FILTER (older) AS legacy_rows,
           count(*) FILTER (NOT older) AS current_rows, max(speed) * 2.237 AS speed_mph
    FROM (SELECT {sql.parse_iso_timestamp("trim(ts, ' ')")} AS instant, speed, true AS older FROM legacy_points
          UNION ALL SELECT ts, speed, false FROM trip_points)
    WHERE instant IS NOT NULL GROUP BY dt"""

DROP_REDELIVERIES = f"""
    SELECT *, count(*) OVER point AS copies, max(updated_at) OVER point AS last_written_at
    FROM trip_points WINDOW point AS (PARTITION BY {_POINT_COLUMNS}) QUALIFY id = min(id) OVER point"""

POINT_TABLE_BY_DAY = f"""
    SELECT dt, count(*) AS points, count(DISTINCT trip_id) AS trips, count(DISTINCT user_id) AS devices,
           count(*) FILTER (fault = 'null') AS null_position, count(*) FILTER (fault = 'zero') AS zero_position,
           count(*) FILTER (fault = 'range') AS out_of_range,
           count(*) FILTER (coalesce(speed, -1) < 0) AS bad_speed,
           count(*) FILTER ({sql.day("updated_at")} > dt) AS late_points
    FROM (SELECT *, {sql.day("ts")} AS dt,
                 CASE WHEN lat IS NULL OR lon IS NULL THEN 'null' WHEN lat = 0 OR lon = 0 THEN 'zero'
                      WHEN abs(lat) > 90 OR abs(lon) > 180 THEN 'range' END AS fault
          FROM trip_points)
    GROUP BY dt"""

REFRESH_TRIP_LINES = f"""
    SELECT trip_id, {sql.trip_line_aggregates()},
           CASE WHEN bool_and(earlier) THEN 'unchanged' WHEN bool_or(earlier) THEN 'updated'
                ELSE 'inserted' END AS outcome
    FROM (SELECT *, updated_at < TIMESTAMPTZ '2024-03-11 00:00:00+00' AS earlier FROM trip_points)
    GROUP BY trip_id"""

ORDERED_POINT_EXPORT = f"SELECT row_number() OVER (ORDER BY ts, id) AS row_no, id, {_POINT_COLUMNS} FROM trip_points"

EXPORT_DAILY_GEOJSON = f"""
    SELECT user_id, {sql.day("start_ts")} AS dt, list(trip_id ORDER BY start_ts, trip_id) AS trip_ids,
           sum(points)::BIGINT AS vertices,
           '{{"type":"FeatureCollection","features":['
           || string_agg('{{"type":"Feature","properties":{{"tripId":"' || trip_id || '"}},"geometry":'
                         || trip_line || '}}', ',' ORDER BY start_ts, trip_id) || ']}}' AS geojson
    FROM (SELECT user_id, trip_id, {sql.trip_line_aggregates()}
          FROM {sql.deduplicated_track("user_id, trip_id")} GROUP BY user_id, trip_id)
    WHERE points > 1 GROUP BY user_id, dt"""

ERASE_DEVICE = f"""
    WITH kept AS (FROM trip_points ANTI JOIN erasure_requests USING (user_id))
    SELECT 'points' AS store, user_id::VARCHAR AS item, count(*) AS row_count, NULL::DOUBLE AS average_speed,
           NULL::DOUBLE AS speed_mph
    FROM kept GROUP BY user_id
    UNION ALL
    SELECT 'spool', user_id::VARCHAR, count(*), NULL, NULL
    FROM spool_entries ANTI JOIN erasure_requests USING (user_id) GROUP BY user_id
    UNION ALL
    SELECT 'trips', trip_id::VARCHAR, count(*), avg(speed), NULL FROM kept GROUP BY trip_id
    UNION ALL
    SELECT 'days', {sql.day("ts")}::VARCHAR AS dt, count(*), NULL, max(speed) * 2.237 FROM kept GROUP BY dt"""

# The latitude prefilter is safe because 0.002 degrees of latitude always exceeds 200 m.
_POINT_PLACE_CANDIDATES = (
    "(FROM track JOIN places USING (user_id) WHERE abs(lat - place_lat) <= 0.002)"
)
EXPORT_MASKED_ROUTES = f"""
    WITH track AS MATERIALIZED {sql.deduplicated_track("user_id, trip_id")},
    places AS (SELECT user_id, unnest([start_lat, end_lat]) AS place_lat, unnest([start_lon, end_lon]) AS place_lon
               FROM {sql.TRACK_ENDPOINTS}),
    hidden AS (SELECT DISTINCT id, true AS is_hidden
               FROM {sql.with_geodesic(_POINT_PLACE_CANDIDATES, "lat", "lon", "place_lat", "place_lon", "away_m")}
               WHERE away_m <= 200),
    pieces AS (SELECT user_id, trip_id, {sql.trip_line_aggregates()}
               FROM (SELECT *, count(is_hidden) OVER (PARTITION BY user_id, trip_id ORDER BY ts) AS piece
                     FROM track LEFT JOIN hidden USING (id))
               WHERE is_hidden IS NULL GROUP BY user_id, trip_id, piece)
    SELECT user_id, trip_id, row_number() OVER (PARTITION BY user_id, trip_id ORDER BY start_ts) AS piece_no,
           points, trip_line AS line
    FROM pieces WHERE points >= 2"""
