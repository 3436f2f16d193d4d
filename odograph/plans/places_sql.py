"""DuckDB reference SQL for the queries in ``places``, using brute-force pairwise comparison."""

from odograph.plans import common_sql as sql

# The latitude prefilter is safe because 0.001 degrees of latitude always exceeds 100 m.
_SIMULTANEOUS_FIX_PAIRS = f"""(
    SELECT a.user_id AS user_a, b.user_id AS user_b, a.ts, a.lat, a.lon, b.lat AS other_lat, b.lon AS other_lon
    FROM {sql.POSITIONED_POINTS} AS a JOIN {sql.POSITIONED_POINTS} AS b
      ON a.ts = b.ts AND a.user_id < b.user_id AND abs(a.lat - b.lat) <= 0.001)"""

VEHICLE_ENCOUNTERS = f"""
    SELECT user_a, user_b, {sql.day("ts")} AS dt, count(DISTINCT ts) AS meetings, min(ts) AS first_ts,
           max(ts) AS last_ts, min(distance_m) AS closest_m
    FROM {sql.with_geodesic(_SIMULTANEOUS_FIX_PAIRS, "lat", "lon", "other_lat", "other_lon", "distance_m")}
    WHERE distance_m <= 100 GROUP BY ALL"""

_DESTINATION_PAIRS = f"""(
    SELECT a.user_id, a.trip_id AS first_trip, b.trip_id AS second_trip, a.end_lat, a.end_lon,
           b.end_lat AS other_lat, b.end_lon AS other_lon
    FROM {sql.TRACK_ENDPOINTS} AS a JOIN {sql.TRACK_ENDPOINTS} AS b USING (user_id))"""
_NEARBY_DESTINATION_PAIRS = f"""(
    SELECT user_id, first_trip AS a, second_trip AS b
    FROM {sql.with_geodesic(_DESTINATION_PAIRS, "end_lat", "end_lon", "other_lat", "other_lon", "distance_m")}
    WHERE distance_m <= 50)"""

FREQUENT_PLACES = f"""
    SELECT *, dense_rank() OVER (PARTITION BY user_id ORDER BY visits DESC, place_id) AS place_rank
    FROM (SELECT user_id, trip_id, label AS place_id, count(*) OVER (PARTITION BY user_id, label) AS visits
          FROM {sql.connected_components(sql.TRACK_ENDPOINTS, _NEARBY_DESTINATION_PAIRS)})"""

_ROUTE_CELLS = f"""(
    SELECT *, count(*) OVER (PARTITION BY user_id, trip_id) AS cells
    FROM (SELECT DISTINCT user_id, trip_id, floor(lat * 1000) AS cell_lat, floor(lon * 1000) AS cell_lon
          FROM {sql.POSITIONED_POINTS}))"""
_ROUTES = f"(SELECT DISTINCT user_id, trip_id, cells FROM {_ROUTE_CELLS})"
_SIMILAR_ROUTES = f"""(
    SELECT user_id, a.trip_id AS a, b.trip_id AS b
    FROM {_ROUTE_CELLS} AS a JOIN {_ROUTE_CELLS} AS b USING (user_id, cell_lat, cell_lon)
    GROUP BY user_id, a.trip_id, b.trip_id, a.cells, b.cells
    HAVING 5 * count(*) >= 3 * (a.cells + b.cells - count(*)))"""

ROUTE_FAMILIES = f"""
    SELECT user_id, trip_id, cells, label AS family_id, count(*) OVER (PARTITION BY user_id, label) AS family_size
    FROM {_ROUTES} AS routes JOIN {sql.connected_components(_ROUTES, _SIMILAR_ROUTES)} AS labels USING (user_id, trip_id)"""

# Exact Jaccard similarity for all trip pairs that share a cell. The approximate search must return a subset.
TRIP_SIMILARITIES = f"""
    WITH cells AS MATERIALIZED (
        SELECT *, count(*) OVER (PARTITION BY trip_id) AS size
        FROM (SELECT DISTINCT trip_id, floor(lat * 1000) AS cell_lat, floor(lon * 1000) AS cell_lon
              FROM {sql.POSITIONED_POINTS}))
    SELECT a.trip_id, b.trip_id AS match_trip_id, count(*) / (a.size + b.size - count(*)) AS similarity
    FROM cells AS a JOIN cells AS b USING (cell_lat, cell_lon)
    WHERE a.trip_id <> b.trip_id GROUP BY a.trip_id, b.trip_id, a.size, b.size"""
