"""DuckDB reference queries for the observed values in ``learning`` results. Predictions are tested for accuracy."""

from odograph.plans import common_sql as sql

UNSEEN_JOURNEYS = f"""
    SELECT user_id, trip_id, duration_s,
           floor(end_lat * 100)::INTEGER AS to_lat, floor(end_lon * 100)::INTEGER AS to_lon
    FROM {sql.with_geodesic(sql.TRACK_ENDPOINTS, "start_lat", "start_lon", "end_lat", "end_lon", "direct_m")}
    WHERE direct_m >= 200 AND start_ts >= TIMESTAMPTZ '2024-03-11 00:00:00+00'"""

DRIVING_MEASURES = f"""
    SELECT user_id, avg(speed) AS mean_speed, avg(greatest(speed - prev_speed, 0) / step_s) AS mean_gain,
           avg(greatest(prev_speed - speed, 0) / step_s) AS mean_loss
    FROM {sql.with_previous(sql.deduplicated_track("user_id, trip_id"), "user_id, trip_id")}
    WHERE step_s <= 5 AND speed BETWEEN 0.5 AND 70 AND prev_speed BETWEEN 0.5 AND 70
    GROUP BY user_id"""
