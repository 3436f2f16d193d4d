"""DuckDB reference SQL for the queries in ``reports``."""

from odograph.plans import common_sql as sql

_POINT_COLUMNS = "user_id, seq, trip_id, lat, lon, altitude, speed, epoch_s"

CLEAN_REPORTS = f"SELECT {_POINT_COLUMNS} FROM {sql.report_points()}"

CONFIGURED_POINTS = sql.report_points(
    f"{sql.TIMED_REPORTS} AS reports LEFT JOIN device_configs USING (user_id)",
    max_drift_s="coalesce(max_drift_s, 5)",
    filter_empty="coalesce(filter_empty_records, false)",
)
CLEAN_REPORTS_BY_CONFIG = f"SELECT {_POINT_COLUMNS} FROM {CONFIGURED_POINTS}"

REJECTED_REPORTS = f"""
    SELECT user_id, seq, trip_id,
           CASE WHEN report_class IS DISTINCT FROM 'TPV' THEN 'class'
                WHEN fix_time IS NOT NULL AND fixed_at IS NULL THEN 'bad_time'
                WHEN coalesce(fix_mode, 0) <= 1 THEN 'no_fix'
                WHEN coalesce(drift_s, 5) >= 5 THEN 'stale'
                WHEN coalesce(lat, 0) = 0 OR coalesce(lon, 0) = 0 THEN 'empty'
                ELSE 'duplicate' END AS reason
    FROM {sql.TIMED_REPORTS} AS reports ANTI JOIN {sql.report_points()} AS points USING (user_id, seq)"""

CLEANING_FUNNEL = f"""
    SELECT user_id, count(*) AS reports, reports - count(*) FILTER (reason = 'class') AS position_reports,
           position_reports - count(*) FILTER (reason = 'bad_time') AS well_formed,
           well_formed - count(*) FILTER (reason = 'no_fix') AS with_fix,
           with_fix - count(*) FILTER (reason = 'stale') AS fresh,
           fresh - count(*) FILTER (reason = 'empty') AS located, reports - count(reason) AS points
    FROM gps_reports LEFT JOIN ({REJECTED_REPORTS}) AS rejected USING (user_id, seq)
    GROUP BY user_id"""

SEGMENT_TRIPS = (
    f"SELECT user_id, seq, trip_no, ends_trip FROM {sql.segmented_points('300')}"
)

SEGMENT_TRIPS_BY_CONFIG = f"""
    SELECT user_id, trip_no, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS points,
           bool_or(ends_trip) AS closed
    FROM {sql.segmented_points("greatest(coalesce(shutdown_timer_s, 10), 2)")}
    GROUP BY user_id, trip_no"""

# Expected client job output, excluding the new trip id, whose value is arbitrary.
CLIENT_POINTS = f"""
    SELECT user_id, seq, trip_no, lat, lon, altitude, speed, epoch_s FROM {sql.segmented_points("300")}"""

REPORTS_TO_TRIP_LINES = f"""
    SELECT trip_id, {sql.trip_line_aggregates("ts, user_id, seq")}
    FROM (SELECT * REPLACE ({sql.round_coordinate("lat")} AS lat, {sql.round_coordinate("lon")} AS lon),
                 to_timestamp(epoch_s) AS ts
          FROM {sql.report_points()} WHERE epoch_s BETWEEN 1 AND 2147483647)
    WHERE lat IS NOT NULL AND lon IS NOT NULL
    GROUP BY trip_id"""

RECEIVER_QUALITY_DAILY = f"""
    SELECT user_id, {sql.day("received_at")} AS dt, count(*) AS reports,
           count(*) FILTER (report_class = 'TPV' AND coalesce(fix_mode, 0) <= 1) AS no_fix,
           count(*) FILTER (report_class = 'TPV' AND fix_mode = 2) AS fix_2d,
           count(*) FILTER (report_class = 'TPV' AND fix_mode >= 3) AS fix_3d,
           count(*) FILTER (report_class = 'TPV' AND drift_s >= 5) AS stale,
           {sql.lower_percentile("if(report_class = 'TPV', drift_s, NULL)", 50)} AS median_drift_s
    FROM {sql.TIMED_REPORTS} GROUP BY user_id, dt"""

TIME_TO_FIRST_FIX = f"""
    SELECT user_id, trip_id, arg_min(received_at, seq) AS started_at, first_fix_seq,
           {sql.seconds("started_at", "min(received_at) FILTER (seq = first_fix_seq)")} AS wait_s,
           count(*) FILTER (first_fix_seq IS NULL OR seq < first_fix_seq) AS reports_before
    FROM (SELECT *, min(seq) FILTER (report_class = 'TPV' AND fix_mode > 1)
                        OVER (PARTITION BY user_id, trip_id) AS first_fix_seq
          FROM gps_reports)
    GROUP BY user_id, trip_id, first_fix_seq"""

OFFLINE_STRETCHES = """
    SELECT user_id, min(seq) AS first_seq, max(seq) AS last_seq, arg_min(received_at, seq) AS left_at,
           arg_max_null(next_at, seq) AS back_at, count(DISTINCT trip_id) AS trips,
           count(*) FILTER (report_class = 'TPV' AND fix_mode > 1) AS fixes
    FROM (SELECT *, lead(received_at) OVER device AS next_at,
                 count(*) FILTER (is_online IS NOT false) OVER device AS stretch
          FROM gps_reports WINDOW device AS (PARTITION BY user_id ORDER BY seq))
    WHERE NOT is_online
    GROUP BY user_id, stretch"""
