"""DuckDB reference queries for ``driving``."""

from odograph.plans import common_sql as sql


def _consecutive_runs(predicate: str, breaks: str = "false") -> str:
    return f"""(
        SELECT * FROM (
            SELECT *, count(*) FILTER (NOT member OR {breaks}) OVER trip AS run, lead(ts) OVER trip AS next_ts
            FROM (SELECT *, coalesce({predicate}, false) AS member FROM {sql.with_previous(sql.deduplicated_track())})
            WINDOW trip AS (PARTITION BY trip_id ORDER BY ts))
        WHERE member)"""


TRIP_STOPS = f"""
    SELECT trip_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS points,
           arg_min(lat, ts) AS lat, arg_min(lon, ts) AS lon
    FROM {_consecutive_runs("speed >= 0 AND speed < 0.5")}
    GROUP BY trip_id, run HAVING {sql.seconds("start_ts", "end_ts")} >= 30"""

SPEEDING_EPISODES = f"""
    SELECT trip_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS points, max(speed) * 2.237 AS top_speed_mph,
           first(lat ORDER BY speed DESC, ts) AS lat, first(lon ORDER BY speed DESC, ts) AS lon
    FROM {_consecutive_runs("speed * 2.237 > 70", breaks="step_s > 10")}
    GROUP BY trip_id, run HAVING {sql.seconds("start_ts", "end_ts")} >= 10"""

HARSH_SPEED_CHANGES = f"""
    SELECT id, trip_id, ts, lat, lon, if(speed > prev_speed, 'acceleration', 'braking') AS kind,
           round((speed - prev_speed) / step_s, 6) AS acceleration
    FROM {sql.with_previous(sql.deduplicated_track())}
    WHERE step_s <= 5 AND speed BETWEEN 0 AND 70 AND prev_speed BETWEEN 0 AND 70 AND abs(acceleration) >= 3"""

SAFETY_SCORECARD = f"""
    SELECT user_id, count(DISTINCT trip_id) AS trips, sum(driven) AS distance_m,
           coalesce(sum(driven) FILTER (speed * 2.237 > 70), 0) AS speeding_m,
           count(*) FILTER (rate <= -3) AS harsh_brakings, count(*) FILTER (rate >= 3) AS harsh_accelerations,
           count(*) FILTER (abs(rate) >= 3) / greatest(distance_m / 1000, 1) * 100 AS harsh_per_100_km
    FROM (SELECT *, if(step_m / step_s <= 70, step_m, 0) AS driven,
                 CASE WHEN step_s <= 5 AND speed BETWEEN 0 AND 70 AND prev_speed BETWEEN 0 AND 70
                      THEN round((speed - prev_speed) / step_s, 6) END AS rate
          FROM {sql.with_step_distances(sql.deduplicated_track("user_id, trip_id"), "user_id, trip_id")})
    GROUP BY user_id"""

# The default geofence split into three triangles, each with vertices in counter-clockwise order.
_TRIANGLES = (
    ((-98.3713, 39.6141), (-98.3407, 39.6113), (-98.3541, 39.6283)),
    ((-98.3407, 39.6113), (-98.3389, 39.6367), (-98.3541, 39.6283)),
    ((-98.3541, 39.6283), (-98.3691, 39.6379), (-98.3713, 39.6141)),
)
_INSIDE_AREA_PREDICATE = " OR ".join(
    " AND ".join(
        f"(({x2}) - ({x1}))::DECIMAL(20, 4) * (lat - {y1}) >= ({y2} - {y1})::DECIMAL(20, 4) * (lon - ({x1}))"
        for (x1, y1), (x2, y2) in ((a, b), (b, c), (c, a))
    )
    for a, b, c in _TRIANGLES
)

AREA_VISITS = f"""
    SELECT trip_id, min(ts) AS entered_at, max(ts) AS last_inside_at, arg_max_null(next_ts, ts) AS left_at,
           count(*) AS points
    FROM {_consecutive_runs(_INSIDE_AREA_PREDICATE)} GROUP BY trip_id, run"""
