"""DuckDB reference queries for ``movement``."""

from odograph.plans import common_sql as sql

_STEPS = sql.with_step_distances(sql.POSITIONED_POINTS, "user_id, trip_id")

STEP_DISTANCES = f"SELECT id, user_id, trip_id, prev_id, step_s, step_m FROM {_STEPS}"

MOVEMENT_CHECK = f"""
    SELECT user_id, trip_id, count(*) AS points, avg(step_m) AS mean_step_m, mean_step_m >= 0.1 AS moved
    FROM {_STEPS} GROUP BY user_id, trip_id"""

ROLLING_MOVEMENT = f"""
    SELECT id, user_id, trip_id, lag(ts, 299) OVER trip AS window_start,
           avg(step_m) OVER (trip ROWS 298 PRECEDING) AS mean_step_m, mean_step_m < 0.1 AS still
    FROM {_STEPS} WINDOW trip AS (PARTITION BY user_id, trip_id ORDER BY point_no) QUALIFY point_no >= 300"""

STANDSTILL_BLOCKS = f"""
    SELECT user_id, trip_id, (point_no + 299) // 300 AS block_no, min(ts) AS start_ts, max(ts) AS end_ts,
           avg(step_m) FILTER (point_no % 300 <> 1) AS mean_step_m, mean_step_m < 0.1 AS still
    FROM {_STEPS} GROUP BY user_id, trip_id, block_no HAVING count(*) = 300"""

_DEDUPLICATED_POINTS = f"""(
    SELECT * FROM {sql.POSITIONED_POINTS}
    QUALIFY (lat, lon) IS DISTINCT FROM lag((lat, lon)) OVER (PARTITION BY user_id ORDER BY ts, id))"""

SEGMENT_STORED_POINTS = f"""
    SELECT user_id, trip_no, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS points,
           count(DISTINCT trip_id) AS source_trips, bool_or(ends_trip) AS closed
    FROM (SELECT *, 1 + count(*) FILTER (ends_trip) OVER (
                        PARTITION BY user_id ORDER BY point_no
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS trip_no
          FROM (SELECT *, point_no % 300 = 0 AND avg(step_m) OVER (
                              PARTITION BY user_id ORDER BY point_no ROWS 298 PRECEDING) < 0.1 AS ends_trip
                FROM {sql.with_step_distances(_DEDUPLICATED_POINTS, "user_id")}))
    GROUP BY user_id, trip_no"""

SIGNAL_GAPS = f"""
    SELECT trip_id, prev_ts AS gap_start, ts AS gap_end, step_s AS gap_s, prev_lat AS lat, prev_lon AS lon,
           step_m AS gap_m
    FROM {sql.with_step_distances(sql.deduplicated_track())} WHERE step_s > 30"""

POSITION_SPIKES = f"""
    SELECT id, trip_id, ts, lat, lon, step_m / step_s AS speed_in,
           lead(speed_in) OVER (PARTITION BY trip_id ORDER BY ts) AS speed_out
    FROM {sql.with_step_distances(sql.deduplicated_track())} QUALIFY speed_in > 70 AND speed_out > 70"""

RESAMPLE_TRIPS = f"""
    SELECT trip_id, ts, lat::DOUBLE AS lat, lon::DOUBLE AS lon, speed, false AS interpolated
    FROM {sql.deduplicated_track()} WHERE epoch_us(ts) % 10000000 = 0
    UNION ALL
    SELECT trip_id, to_timestamp(tick), prev_lat + (lat - prev_lat) * share,
           east - 360 * trunc(east / 180) * (abs(east) > 180)::INTEGER, prev_speed + (speed - prev_speed) * share, true
    FROM (SELECT *, {sql.seconds("prev_ts", "to_timestamp(tick)")} / step_s AS share,
                 prev_lon + ((lon - prev_lon + 540) % 360 - 180) * share AS east
          FROM (SELECT *, unnest(generate_series({sql.epoch_seconds("prev_ts")}, {sql.epoch_seconds("ts")})) AS tick
                FROM {sql.with_previous(sql.deduplicated_track())} WHERE step_s <= 60))
    WHERE tick % 10 = 0 AND share > 0 AND share < 1"""
