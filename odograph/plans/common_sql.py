"""Shared SQL fragments for the DuckDB reference queries used in tests.

These are deliberately naive, using windows over entire groups and all-pairs joins, and share no code
with the Spark operators. Each input table must be registered as a view of the same name.
"""

_DATE_TIME_PATTERN = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?"


def parse_iso_timestamp(text: str) -> str:
    return rf"""CASE WHEN regexp_full_match({text}, '{_DATE_TIME_PATTERN}(Z|[+-]\d\d:\d\d)')
                     THEN try_cast({text} AS TIMESTAMPTZ)
                     WHEN regexp_full_match({text}, '{_DATE_TIME_PATTERN}')
                     THEN try_cast({text} || 'Z' AS TIMESTAMPTZ) END"""


def number(text: str) -> str:
    return rf"""CASE WHEN regexp_full_match({text}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                     THEN try_cast({text} AS DOUBLE) END"""


def to_utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def day(timestamp: str) -> str:
    return f"{to_utc(timestamp)}::DATE"


def epoch_seconds(timestamp: str) -> str:
    return f"floor(epoch_us({timestamp}) / 1e6)::BIGINT"


def seconds(start_ts: str, end_ts: str) -> str:
    return f"((epoch_us({end_ts}) - epoch_us({start_ts})) / 1e6)"


def round_coordinate(value: str) -> str:
    """Round to eight decimal places via a string cast, so floating-point error does not affect ties."""
    return f"try_cast({value}::VARCHAR AS DECIMAL(11, 8))"


def lower_percentile(value: str, percent: int) -> str:
    sorted_values = f"list({value} ORDER BY {value}) FILTER ({value} IS NOT NULL)"
    return f"{sorted_values}[(count({value}) * {percent} + 99) // 100]"


def with_geodesic(
    source: str, lat1: str, lon1: str, lat2: str, lon2: str, output_col: str
) -> str:
    """Return a subquery that adds a geodesic distance to ``source`` using eight iterations of Vincenty's formula."""
    subquery = f"""(SELECT source, 1 / 298.257223563::DOUBLE AS f,
                       atan((1 - f) * tan(radians({lat1}::DOUBLE))) AS u1,
                       atan((1 - f) * tan(radians({lat2}::DOUBLE))) AS u2,
                       radians({lon2}::DOUBLE - {lon1}::DOUBLE) AS span, span AS turn
                FROM {source} AS source)"""
    for _ in range(8):
        subquery = f"""(
            SELECT source, f, u1, u2, span,
                   sqrt(pow(cos(u2) * sin(before.turn), 2)
                        + pow(cos(u1) * sin(u2) - sin(u1) * cos(u2) * cos(before.turn), 2)) AS sin_arc,
                   sin(u1) * sin(u2) + cos(u1) * cos(u2) * cos(before.turn) AS cos_arc,
                   atan2(sin_arc, cos_arc) AS arc,
                   if(sin_arc = 0, 0, cos(u1) * cos(u2) * sin(before.turn) / sin_arc) AS sin_azimuth,
                   1 - pow(sin_azimuth, 2) AS tilt,
                   if(tilt = 0, 0, cos_arc - 2 * sin(u1) * sin(u2) / tilt) AS mid,
                   f / 16 * tilt * (4 + f * (4 - 3 * tilt)) AS c,
                   span + (1 - c) * f * sin_azimuth
                        * (arc + c * sin_arc * (mid + c * cos_arc * (2 * mid * mid - 1))) AS turn
            FROM (SELECT source, f, u1, u2, span, turn FROM {subquery}) AS before)"""
    return f"""(
        SELECT unnest(source),
               6378137 * (1 - f) * a * (arc - b * sin_arc * (mid + b / 4 * (cos_arc * (2 * mid * mid - 1)
                   - b / 6 * mid * (4 * sin_arc * sin_arc - 3) * (4 * mid * mid - 3)))) AS {output_col}
        FROM (SELECT *, tilt * (1 / pow(1 - f, 2) - 1) AS k,
                     1 + k / 16384 * (4096 + k * (-768 + k * (320 - 175 * k))) AS a,
                     k / 1024 * (256 + k * (-128 + k * (74 - 47 * k))) AS b
              FROM {subquery}))"""


POSITIONED_POINTS = """(SELECT * FROM trip_points
                 WHERE lat <> 0 AND lon <> 0 AND abs(lat) <= 90 AND abs(lon) <= 180)"""


def deduplicated_track(keys: str = "trip_id") -> str:
    return f"(SELECT * FROM {POSITIONED_POINTS} QUALIFY id = min(id) OVER (PARTITION BY {keys}, ts))"


def with_previous(source: str, keys: str = "trip_id") -> str:
    lag_exprs = ", ".join(
        f"lag({name}) OVER trip AS prev_{name}"
        for name in ("id", "ts", "lat", "lon", "speed")
    )
    return f"""(SELECT *, {lag_exprs}, {seconds("prev_ts", "ts")} AS step_s, row_number() OVER trip AS point_no
                FROM {source} WINDOW trip AS (PARTITION BY {keys} ORDER BY ts, id))"""


def with_step_distances(source: str, keys: str = "trip_id") -> str:
    return with_geodesic(
        with_previous(source, keys), "prev_lat", "prev_lon", "lat", "lon", "step_m"
    )


TRACK_ENDPOINTS = f"""(
    SELECT user_id, trip_id, count(*) AS points, min(ts) AS start_ts, max(ts) AS end_ts,
           {seconds("start_ts", "end_ts")} AS duration_s,
           arg_min(lat, ts) AS start_lat, arg_min(lon, ts) AS start_lon,
           arg_max(lat, ts) AS end_lat, arg_max(lon, ts) AS end_lon
    FROM {deduplicated_track("user_id, trip_id")} GROUP BY user_id, trip_id)"""


def trip_line_aggregates(order_by: str = "ts, id") -> str:
    """Return the aggregate expressions for the ``trip_lines`` view."""
    return f"""
        CASE WHEN count(lat + lon) >= 2
             THEN '{{"type":"LineString","coordinates":['
                  || string_agg('[' || lon || ',' || lat || ']', ',' ORDER BY {order_by}) || ']}}' END AS trip_line,
        avg(speed) AS average_speed, count(*) AS points, min(ts) AS start_ts, max(ts) AS end_ts"""


def decoded(source: str, json_expr: str) -> str:
    """Return a subquery that parses the seven point fields from JSON and adds a ``valid`` flag."""

    def extract_field(key: str, sql_type: str) -> str:
        allowed_types = "'BIGINT', 'UBIGINT'" + (
            ", 'DOUBLE'" if sql_type == "DOUBLE" else ""
        )
        return f"if(json_type(body, '$.{key}') IN ({allowed_types}), try_cast(body->>'$.{key}' AS {sql_type}), NULL)"

    return f"""(
        SELECT * EXCLUDE (body),
               coalesce(trip_id IS NOT NULL AND user_id IS NOT NULL AND epoch_s IS NOT NULL AND isfinite(lat)
                        AND isfinite(lon) AND isfinite(altitude) AND isfinite(speed), false) AS valid
        FROM (SELECT *, {extract_field("tripId", "BIGINT")} AS trip_id, {extract_field("userId", "BIGINT")} AS user_id,
                     {extract_field("lat", "DOUBLE")} AS lat, {extract_field("lon", "DOUBLE")} AS lon,
                     {extract_field("altitude", "DOUBLE")} AS altitude, {extract_field("speed", "DOUBLE")} AS speed,
                     {extract_field("timestamp", "BIGINT")} AS epoch_s
              FROM (SELECT *, if(json_valid({json_expr}), {json_expr}, NULL) AS body FROM {source})))"""


DECODED_MESSAGES = decoded("point_messages", "try(decode(msg_value))")
VALID_MESSAGES = f"(SELECT * FROM {DECODED_MESSAGES} WHERE valid)"
STORABLE_MESSAGES = f"""(
    SELECT * FROM (SELECT * REPLACE ({round_coordinate("lat")} AS lat, {round_coordinate("lon")} AS lon),
                          to_timestamp(epoch_s) AS ts
                   FROM {VALID_MESSAGES} WHERE epoch_s BETWEEN 1 AND 2147483647)
    WHERE lat IS NOT NULL AND lon IS NOT NULL)"""

TIMED_REPORTS = f"""(SELECT *, {parse_iso_timestamp("fix_time")} AS fixed_at, {seconds("fixed_at", "received_at")} AS drift_s
                     FROM gps_reports)"""


def report_points(
    source: str = TIMED_REPORTS, max_drift_s: str = "5", filter_empty: str = "true"
) -> str:
    return f"""(
        SELECT * FROM (
            SELECT user_id, seq, trip_id, coalesce(lat, 0) AS lat, coalesce(lon, 0) AS lon,
                   coalesce(alt, 0) AS altitude, coalesce(speed, 0) AS speed,
                   {epoch_seconds("fixed_at")} AS epoch_s, coalesce(is_online, true) AS online, received_at
            FROM {source}
            WHERE report_class = 'TPV' AND fix_mode > 1 AND drift_s < {max_drift_s}
              AND (NOT {filter_empty} OR (lat <> 0 AND lon <> 0)))
        QUALIFY (lat, lon) IS DISTINCT FROM lag((lat, lon)) OVER (PARTITION BY user_id, trip_id ORDER BY seq))"""


def segmented_points(window_size: str, points: str = report_points()) -> str:
    """Return a subquery that adds ``trip_no`` and ``ends_trip`` to the report points.

    A recursive CTE advances from one standstill check to the next.
    """
    numbered_points = f"""(
        SELECT points.*, {window_size} AS size, row_number() OVER device AS n,
               lag(lat) OVER device AS prev_lat, lag(lon) OVER device AS prev_lon
        FROM {points} AS points LEFT JOIN device_configs USING (user_id)
        WINDOW device AS (PARTITION BY user_id ORDER BY seq))"""
    return f"""(
        WITH RECURSIVE history AS MATERIALIZED (
            SELECT *, min(n) FILTER (online) OVER (PARTITION BY user_id ORDER BY n DESC) AS next_online
            FROM {with_geodesic(numbered_points, "prev_lat", "prev_lon", "lat", "lon", "step_m")}),
        tests AS (
            SELECT user_id, size, next_online AS test FROM history WHERE n = size
            UNION ALL
            SELECT h.user_id, h.size, h.next_online
            FROM tests t JOIN history h ON h.user_id = t.user_id AND h.n = t.test + t.size),
        standstills AS (
            SELECT t.user_id, t.test AS n, true AS still
            FROM tests t JOIN history h ON h.user_id = t.user_id AND h.n > t.test - t.size AND h.n <= t.test
            GROUP BY t.user_id, t.test
            HAVING avg(step_m) FILTER (h.n > t.test - t.size + 1) < 0.1
               AND bool_and(abs(lat) <= 90 AND abs(lon) <= 180))
        SELECT history.*, still IS NOT NULL AS ends_trip,
               1 + count(still) OVER (PARTITION BY user_id ORDER BY n
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS trip_no
        FROM history LEFT JOIN standstills USING (user_id, n))"""


def connected_components(nodes: str, edges: str) -> str:
    """Return a subquery that labels each trip in ``nodes`` with the smallest trip ID reachable via ``edges``."""
    return f"""(
        WITH RECURSIVE links AS MATERIALIZED {edges},
        reach AS (
            SELECT user_id, trip_id, trip_id AS label FROM {nodes}
            UNION
            SELECT links.user_id, links.b, reach.label
            FROM reach JOIN links ON links.user_id = reach.user_id AND links.a = reach.trip_id)
        SELECT user_id, trip_id, min(label) AS label FROM reach GROUP BY user_id, trip_id)"""
