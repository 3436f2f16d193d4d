"""DuckDB reference SQL for the queries in ``track_files``. GPX is omitted because DuckDB cannot read it."""

from odograph.plans import common_sql as sql


def _split_lines(table: str, text_expr: str = "file_text") -> str:
    return rf"""(SELECT file_id, user_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
                 FROM (SELECT *, regexp_split_to_array({text_expr}, '\r?\n') AS parts FROM {table}))"""


def _has_json_type(key: str, allowed_types: str) -> str:
    return f"coalesce(json_type(body, '$.{key}'), 'NULL') IN ({allowed_types})"


def _nmea_to_degrees(coord: str, hemisphere: str, hemisphere_codes: str) -> str:
    minutes_start = f"strpos({coord} || '.', '.') - 2"
    return f"""(try_cast({coord}[:{minutes_start} - 1] AS DOUBLE) + try_cast({coord}[{minutes_start}:] AS DOUBLE) / 60)
               * CASE {hemisphere} WHEN '{hemisphere_codes[0]}' THEN 1 WHEN '{hemisphere_codes[1]}' THEN -1 END"""


_JSON_INTEGER_TYPES = "'BIGINT', 'UBIGINT'"
_LOG_TYPES = {
    **dict.fromkeys(["userId", "tripId", "seq"], _JSON_INTEGER_TYPES),
    **dict.fromkeys(["class", "time"], "'NULL', 'VARCHAR'"),
    **dict.fromkeys(
        ["lat", "lon", "alt", "speed"], f"'NULL', 'DOUBLE', {_JSON_INTEGER_TYPES}"
    ),
    "online": "'NULL', 'BOOLEAN'",
    "mode": f"'NULL', {_JSON_INTEGER_TYPES}",
}

REPORT_LOG_SCAN = f"""
    SELECT log_name, (body->>'userId')::BIGINT AS user_id, (body->>'tripId')::BIGINT AS trip_id,
           (body->>'seq')::BIGINT AS seq, {sql.parse_iso_timestamp("(body->>'received_at')")} AS received_at,
           coalesce((body->>'online')::BOOLEAN, true) AS is_online, body->>'class' AS report_class,
           (body->>'mode')::INTEGER AS fix_mode, body->>'time' AS fix_time, (body->>'lat')::DOUBLE AS lat,
           (body->>'lon')::DOUBLE AS lon, (body->>'alt')::DOUBLE AS alt, (body->>'speed')::DOUBLE AS speed
    FROM (SELECT log_name, if(json_valid(log_line), log_line, NULL) AS body FROM report_log_lines)
    WHERE received_at IS NOT NULL AND {" AND ".join(_has_json_type(*rule) for rule in _LOG_TYPES.items())}"""

_SENTENCES = rf"""(
    SELECT *, line[2:-4] AS body, string_split(body, ',') AS field, body[3:5] AS kind,
           regexp_full_match(line, '(?s)\$.*\*[0-9A-Fa-f]{{2}}') AS framed,
           framed AND try_cast('0x' || line[-2:] AS INTEGER) = coalesce(list_aggregate(
               [('0x' || digits)::INTEGER FOR digits IN regexp_extract_all(hex(line[2:-4]), '..')],
               'bit_xor'), 0) AS sound
    FROM {_split_lines("nmea_files")})"""

NMEA_SENTENCE_AUDIT = f"""
    SELECT file_id, count(*) FILTER (line <> '') AS line_count,
           count(*) FILTER (line <> '' AND NOT framed) AS malformed,
           count(*) FILTER (framed AND NOT sound) AS bad_checksum,
           count(*) FILTER (sound AND kind = 'RMC') AS rmc, count(*) FILTER (sound AND kind = 'GGA') AS gga,
           count(*) FILTER (sound AND kind NOT IN ('RMC', 'GGA')) AS other_sound,
           count(*) FILTER (sound AND kind = 'RMC' AND field[3] IS DISTINCT FROM 'A') AS void_rmc
    FROM {_SENTENCES} GROUP BY file_id"""

NMEA_REPLAY_JOB = f"""
    WITH sentences AS MATERIALIZED (SELECT * FROM {_SENTENCES} WHERE sound),
    fixes AS (
        SELECT file_id, line_no, user_id, [field[2]] || field[4:7] AS fix,
               {_nmea_to_degrees("field[4]", "field[5]", "NS")} AS lat, {_nmea_to_degrees("field[6]", "field[7]", "EW")} AS lon,
               coalesce({sql.number("field[8]")}, 0) * 1852 / 3600 AS speed,
               try_strptime(field[10][:4] || '20' || field[10][5:] || split_part(field[2], '.', 1) || '+00',
                            '%d%m%Y%H%M%S%z') AS ts
        FROM sentences WHERE kind = 'RMC' AND field[3] = 'A'),
    altitudes AS (
        SELECT file_id, field[2:6] AS fix, arg_min_null({sql.number("field[10]")}, line_no) AS altitude
        FROM sentences WHERE kind = 'GGA' GROUP BY file_id, fix)
    SELECT file_id, line_no, user_id, lat, lon, coalesce(altitude, 0) AS altitude, speed, ts
    FROM fixes LEFT JOIN altitudes USING (file_id, fix)
    WHERE ts IS NOT NULL AND lat <> 0 AND lon <> 0
    QUALIFY (lat, lon) IS DISTINCT FROM lag((lat, lon)) OVER (PARTITION BY file_id ORDER BY line_no)"""

CSV_POINTS = f"""
    SELECT file_id, line_no, user_id, {sql.number("trim(split_part(line, ',', 1), ' ')")} AS lat,
           {sql.number("trim(split_part(line, ',', 2), ' ')")} AS lon
    FROM {_split_lines("csv_files", "if(starts_with(file_text, chr(65279)), file_text[2:], file_text)")}
    WHERE abs(lat) <= 90 AND abs(lon) <= 180"""
