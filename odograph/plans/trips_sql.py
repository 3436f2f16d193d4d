"""DuckDB reference SQL for the queries in ``trips``."""

from odograph.plans import common_sql as sql

_LEGACY_TIME = sql.parse_iso_timestamp("trim(ts, ' ')")

TRIP_LINES_VIEW = (
    f"SELECT trip_id, {sql.trip_line_aggregates()} FROM trip_points GROUP BY trip_id"
)

TRIP_STATS = f"SELECT * EXCLUDE (trip_line) FROM ({TRIP_LINES_VIEW})"

TRIP_WKT = """
    SELECT trip_id,
           if(count(id) >= 2, 'LINESTRING(' || string_agg(lon || ' ' || lat, ',' ORDER BY ts, id) || ')', NULL) AS wkt,
           count(id) AS vertices, min(lat) AS min_lat, max(lat) AS max_lat, min(lon) AS min_lon, max(lon) AS max_lon
    FROM (SELECT DISTINCT trip_id FROM trip_points) AS trips
    LEFT JOIN (SELECT * FROM trip_points WHERE lat IS NOT NULL AND lon IS NOT NULL) AS drawn USING (trip_id)
    GROUP BY trip_id"""

VALID_POINTS = f"SELECT lat, lng, speed, {_LEGACY_TIME} AS ts FROM legacy_points WHERE lat <> 0 AND lng <> 0"

DAILY_TOP_SPEED = f"""
    SELECT {sql.day(_LEGACY_TIME)} AS dt, max(speed * 2.237) AS speed_mph
    FROM legacy_points WHERE dt IS NOT NULL GROUP BY dt"""

FASTEST_TRIPS_PER_DAY = f"""
    SELECT dt, (row_number() OVER (PARTITION BY dt ORDER BY speed DESC, ts, id))::INTEGER AS place,
           trip_id, user_id, ts, lat, lon, speed * 2.237 AS speed_mph
    FROM (SELECT *, {sql.day("ts")} AS dt FROM trip_points WHERE speed BETWEEN 0 AND 70
          QUALIFY row_number() OVER (PARTITION BY dt, trip_id ORDER BY speed DESC, ts, id) = 1)
    QUALIFY place <= 10"""

_TRIP_TOTALS = f"""(
    SELECT trip_id, count(*) AS points, min(ts) AS start_ts, coalesce(sum(step_s), 0) AS duration_s,
           coalesce(sum(step_m), 0) AS distance_m, max(speed) * 2.237 AS top_speed_mph,
           arg_min(lat, ts) AS start_lat, arg_min(lon, ts) AS start_lon,
           arg_max(lat, ts) AS end_lat, arg_max(lon, ts) AS end_lon
    FROM {sql.with_step_distances(sql.deduplicated_track())} GROUP BY trip_id)"""

TRIP_SUMMARY = f"""
    SELECT trip_id, points, start_ts, duration_s, distance_m, direct_m,
           distance_m / nullif(duration_s, 0) AS mean_speed, top_speed_mph, coalesce(climb_m, 0) AS climb_m
    FROM {sql.with_geodesic(_TRIP_TOTALS, "start_lat", "start_lon", "end_lat", "end_lon", "direct_m")} AS totals
    LEFT JOIN (SELECT trip_id, sum(rise) FILTER (rise > 0) AS climb_m
               FROM (SELECT trip_id, altitude - lag(altitude) OVER (PARTITION BY trip_id ORDER BY ts) AS rise
                     FROM {sql.deduplicated_track()} WHERE altitude <> 0)
               GROUP BY trip_id) AS climbs USING (trip_id)"""

DAILY_MILEAGE = f"""
    SELECT *, sum(distance_m) OVER (PARTITION BY user_id ORDER BY dt) AS odometer_m
    FROM (SELECT user_id, {sql.day("ts")} AS dt, count(DISTINCT trip_id) AS trips,
                 coalesce(sum(step_m), 0) AS distance_m
          FROM {sql.with_step_distances(sql.deduplicated_track("user_id, trip_id"), "user_id, trip_id")} GROUP BY user_id, dt)"""

_CONSECUTIVE_TRIPS = f"""(
    SELECT *, lead(trip_id) OVER device AS next_trip_id, lead(start_ts) OVER device AS next_ts,
           lead(start_lat) OVER device AS next_lat, lead(start_lon) OVER device AS next_lon
    FROM {sql.TRACK_ENDPOINTS} WINDOW device AS (PARTITION BY user_id ORDER BY start_ts, trip_id))"""

PARKING_PERIODS = f"""
    SELECT user_id, trip_id, next_trip_id, end_ts AS parked_at, end_lat AS lat, end_lon AS lon,
           {sql.seconds("end_ts", "next_ts")} AS parked_s, moved_m
    FROM {sql.with_geodesic(_CONSECUTIVE_TRIPS, "end_lat", "end_lon", "next_lat", "next_lon", "moved_m")}
    WHERE next_trip_id IS NOT NULL"""

OVERLAPPING_TRIPS = """
    WITH spans AS (SELECT user_id, trip_id, min(ts) AS start_ts, max(ts) AS end_ts FROM trip_points GROUP BY ALL)
    SELECT a.user_id, a.trip_id, a.start_ts, a.end_ts, count(*) - 1 AS overlap_count,
           count(*) FILTER (b.start_ts <= a.start_ts) AS running_at_start
    FROM spans a JOIN spans b ON a.user_id = b.user_id AND a.start_ts <= b.end_ts AND b.start_ts <= a.end_ts
    GROUP BY ALL HAVING count(*) > 1"""

DAILY_LAST_POSITIONS = f"""
    WITH points AS (SELECT *, {sql.day("ts")} AS seen FROM {sql.POSITIONED_POINTS})
    SELECT user_id, dt, trip_id, ts, lat, lon, (dt - seen)::INTEGER AS days_silent
    FROM (SELECT DISTINCT seen AS dt FROM points) AS days JOIN points ON seen <= dt
    QUALIFY row_number() OVER (PARTITION BY user_id, dt ORDER BY ts DESC, id DESC) = 1"""

FLEET_USAGE_BY_HOUR = f"""
    SELECT coalesce(weekday, -1)::INTEGER AS weekday_no, coalesce(hour_of_day, -1)::INTEGER AS hour_no,
           count(*) AS points, count(DISTINCT trip_id) AS trips, count(DISTINCT user_id) AS devices,
           count(*) FILTER (speed >= 0.5) AS moving_points, avg(speed) AS average_speed
    FROM (SELECT *, isodow({sql.to_utc("ts")}) AS weekday, hour({sql.to_utc("ts")}) AS hour_of_day
          FROM trip_points QUALIFY id = min(id) OVER (PARTITION BY user_id, trip_id, ts))
    GROUP BY CUBE (weekday, hour_of_day) HAVING count(*) > 0"""
