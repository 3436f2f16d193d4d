"""DuckDB reference queries for ``delivery``."""

from odograph.plans import common_sql as sql

_POINT_FIELDS = ("trip_id", "user_id", "lat", "lon", "altitude", "speed", "epoch_s")
_DECODED_SPOOL = sql.decoded(
    "(SELECT user_id AS owner_id, seq, payload FROM spool_entries)", "payload"
)

DECODE_MESSAGES = f"""
    SELECT msg_partition, msg_offset,
           CASE WHEN valid THEN 'ok' WHEN msg_value IS NULL THEN 'no_value' ELSE 'invalid' END AS status,
           {", ".join(f"if(valid, {name}, NULL) AS {name}" for name in _POINT_FIELDS)}
    FROM {sql.DECODED_MESSAGES}"""

STAGE_POINTS = f"""
    SELECT owner_id AS user_id, seq, row_number() OVER (PARTITION BY owner_id ORDER BY seq) AS queue_pos,
           trip_id, lat, lon, altitude, speed, epoch_s
    FROM {_DECODED_SPOOL} WHERE valid"""

SPOOL_DRAIN = f"""
    SELECT user_id,
           CASE WHEN NOT home THEN 'away' WHEN entries = 0 THEN 'empty'
                WHEN sound = entries THEN 'complete' ELSE 'mismatch' END AS status,
           entries, if(home, sound, 0) AS sent, if(status = 'complete', 0, entries) AS remaining
    FROM (SELECT coalesce(owner_id, configs.user_id) AS user_id, count(seq) AS entries,
                 count(*) FILTER (valid) AS sound,
                 coalesce(bool_or(replace(current_network, chr(10), '') = expected_wifi_network), false) AS home
          FROM {_DECODED_SPOOL} AS spool FULL JOIN device_configs AS configs ON owner_id = configs.user_id
          GROUP BY 1)"""

UNDELIVERED_POINTS = f"""
    SELECT owner_id AS user_id, seq, trip_id, epoch_s
    FROM {_DECODED_SPOOL} AS s ANTI JOIN trip_points AS p
      ON p.trip_id = s.trip_id AND p.user_id = s.user_id AND p.altitude = s.altitude AND p.speed = s.speed
     AND p.lat = {sql.round_coordinate("s.lat")} AND p.lon = {sql.round_coordinate("s.lon")}
     AND {sql.epoch_seconds("p.ts")} = s.epoch_s
    WHERE valid"""

DELIVERY_AUDIT = f"""
    SELECT coalesce(owner_id, configs.user_id) AS user_id, count(seq) AS entries, count(on_topic) AS delivered,
           CASE WHEN entries = 0 THEN 'empty' WHEN delivered = entries THEN 'complete'
                ELSE 'mismatch' END AS status
    FROM {_DECODED_SPOOL} AS spool
    LEFT JOIN (SELECT DISTINCT {", ".join(_POINT_FIELDS)}, true AS on_topic FROM {sql.VALID_MESSAGES}) AS topic
        USING ({", ".join(_POINT_FIELDS)})
    FULL JOIN device_configs AS configs ON owner_id = configs.user_id
    GROUP BY 1"""

LOST_POINTS = f"""
    SELECT user_id, trip_id, count(*) AS points, count(*) FILTER (NOT kept) AS missing,
           count(*) FILTER (NOT kept_from_here) AS missing_tail
    FROM (SELECT *, bool_or(kept) OVER (PARTITION BY user_id, trip_id ORDER BY seq DESC) AS kept_from_here
          FROM (SELECT *, EXISTS (SELECT 1 FROM trip_points AS p
                                  WHERE p.user_id = r.user_id AND p.trip_id = r.trip_id
                                    AND p.ts = to_timestamp(r.epoch_s) AND p.lat = {sql.round_coordinate("r.lat")}
                                    AND p.lon = {sql.round_coordinate("r.lon")}) AS kept
                FROM {sql.report_points()} AS r))
    GROUP BY user_id, trip_id"""

OUT_OF_ORDER_MESSAGES = f"""
    SELECT msg_partition, {sql.day("arrived_at")} AS dt, count(*) AS messages,
           count(*) FILTER (delay > 0) AS out_of_order, count(*) FILTER (delay > 10) AS too_late,
           max(delay) AS max_delay_s
    FROM (SELECT *, max(arrived_at) OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS newest,
                 {sql.seconds("arrived_at", "newest")} AS delay
          FROM point_messages)
    GROUP BY msg_partition, dt"""

UPLOAD_LAG_DAILY = f"""
    SELECT {sql.day("ts")} AS dt, count(*) AS points, {sql.lower_percentile("lag_s", 50)} AS p50_lag_s,
           {sql.lower_percentile("lag_s", 95)} AS p95_lag_s, max(lag_s) AS max_lag_s,
           count(*) FILTER (lag_s > 3600) AS over_hour, count(*) FILTER (lag_s > 86400) AS over_day
    FROM (SELECT ts, {sql.seconds("ts", "min(updated_at)")} AS lag_s
          FROM trip_points GROUP BY trip_id, user_id, lat, lon, altitude, speed, ts)
    GROUP BY dt"""
