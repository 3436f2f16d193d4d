"""DuckDB reference SQL for the queries in ``traffic``, including exact baselines for the estimates."""

from odograph.plans import common_sql as sql

MAP_TILE_HEATMAP = f"""
    SELECT zoom, least(floor(tiles * (lon::DOUBLE + 180) / 360), tiles - 1)::INTEGER AS tile_x,
           greatest(least(floor(tiles * (1 - asinh(tan(radians(lat::DOUBLE))) / pi()) / 2), tiles - 1), 0)::INTEGER
               AS tile_y,
           count(*) AS points, count(DISTINCT trip_id) AS trips, count(DISTINCT user_id) AS devices,
           avg(speed) AS average_speed
    FROM (SELECT *, pow(2, zoom) AS tiles FROM (SELECT *, unnest([5, 9, 13, 17]) AS zoom FROM {sql.deduplicated_track()}))
    GROUP BY ALL"""

BUSIEST_CELLS = f"""
    SELECT floor(lat * 1000)::INTEGER AS cell_lat, floor(lon * 1000)::INTEGER AS cell_lon, count(*) AS points,
           (sum(count(*)) OVER ())::BIGINT AS total_points
    FROM {sql.POSITIONED_POINTS} GROUP BY cell_lat, cell_lon QUALIFY points * 1000 >= total_points"""

ZONE_SPEED_PROFILE = f"""
    WITH moving AS (
        SELECT floor(lat * 100)::INTEGER AS zone_lat, floor(lon * 100)::INTEGER AS zone_lon,
               hour({sql.to_utc("ts")})::INTEGER AS hour_no, speed
        FROM {sql.deduplicated_track()} WHERE speed BETWEEN 0.5 AND 70)
    SELECT *, median_speed / free_speed AS speed_ratio
    FROM (SELECT zone_lat, zone_lon, hour_no, count(*) AS points, {sql.lower_percentile("speed", 50)} AS median_speed
          FROM moving GROUP BY ALL) AS hours
    JOIN (SELECT zone_lat, zone_lon, {sql.lower_percentile("speed", 85)} AS free_speed
          FROM moving GROUP BY ALL) AS zones USING (zone_lat, zone_lon)"""

DEAD_ZONES = f"""
    SELECT floor(lat * 100)::INTEGER AS zone_lat, floor(lon * 100)::INTEGER AS zone_lon,
           count(DISTINCT (user_id, trip_id)) AS trips,
           count(DISTINCT (user_id, trip_id)) FILTER (gap_s > 30) AS interrupted_trips,
           count(DISTINCT user_id) FILTER (gap_s > 30) AS interrupted_devices,
           sum(gap_s) FILTER (gap_s > 30) AS lost_s, interrupted_trips / trips AS interrupted_share
    FROM (SELECT *, {sql.seconds("ts", "lead(ts) OVER (PARTITION BY user_id, trip_id ORDER BY ts)")} AS gap_s
          FROM {sql.deduplicated_track("user_id, trip_id")})
    GROUP BY zone_lat, zone_lon HAVING max(gap_s) > 30"""

ORIGIN_DESTINATION_FLOWS = f"""
    SELECT floor(start_lat * 100)::INTEGER AS from_lat, floor(start_lon * 100)::INTEGER AS from_lon,
           floor(end_lat * 100)::INTEGER AS to_lat, floor(end_lon * 100)::INTEGER AS to_lon,
           count(*) AS trips, count(DISTINCT user_id) AS devices,
           {sql.lower_percentile("duration_s", 50)} AS median_duration_s
    FROM {sql.TRACK_ENDPOINTS} WHERE points > 1 GROUP BY ALL"""

TRAVEL_TIMES_FROM_HUB = f"""
    WITH RECURSIVE entries AS MATERIALIZED (
        SELECT trip_id, ts, [floor(lat * 200)::INTEGER, floor(lon * 200)::INTEGER] AS cell FROM {sql.deduplicated_track()}
        QUALIFY cell IS DISTINCT FROM lag(cell) OVER (PARTITION BY trip_id ORDER BY ts)),
    moves AS MATERIALIZED (
        SELECT cell, next_cell, {sql.lower_percentile("move_s", 50)} AS cost
        FROM (SELECT cell, lead(cell) OVER trip AS next_cell, {sql.seconds("ts", "lead(ts) OVER trip")} AS move_s
              FROM entries WINDOW trip AS (PARTITION BY trip_id ORDER BY ts))
        WHERE next_cell IS NOT NULL GROUP BY ALL),
    ways AS (
        (SELECT cell, 0::DOUBLE AS total FROM entries
         GROUP BY cell ORDER BY count(DISTINCT trip_id) DESC, cell LIMIT 1)
        UNION
        SELECT next_cell, total + cost FROM ways JOIN moves USING (cell) WHERE total + cost <= 600)
    SELECT cell[1] AS cell_lat, cell[2] AS cell_lon, min(total) AS travel_s FROM ways GROUP BY cell"""

EXACT_WEEKLY_COVERAGE = f"""
    WITH points AS (SELECT *, {sql.day("ts")} AS seen FROM {sql.POSITIONED_POINTS})
    SELECT dt, count(*) AS points, count(DISTINCT (floor(lat * 1000), floor(lon * 1000))) AS cells,
           count(DISTINCT trip_id) AS trips, count(DISTINCT user_id) AS devices
    FROM (SELECT DISTINCT seen AS dt FROM points) AS days JOIN points ON seen BETWEEN dt - 6 AND dt
    GROUP BY dt"""
