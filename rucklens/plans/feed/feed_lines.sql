WITH numbered AS (
    SELECT message_offset, received_at,
           generate_subscripts(string_split(value, chr(10)), 1)::INTEGER AS line_no,
           unnest(string_split(value, chr(10))) AS raw_line
    FROM event_messages
), objects AS (
    SELECT *,
           if(json_valid(raw_line) AND regexp_matches(raw_line, '^\s*\{'), raw_line, NULL) AS doc
    FROM numbered
    WHERE regexp_matches(raw_line, '[^ \t\r]')
), texts AS (
    SELECT *,
           coalesce(doc ->> 'match_id', '0') AS match_id,
           coalesce(doc ->> 'event_id', '0') AS event_id,
           coalesce(doc ->> 'phase_number', '0') AS phase_number,
           coalesce(doc ->> 'team_id', '0') AS team_id,
           coalesce(doc ->> 'player_id', '0') AS player_id,
           coalesce(doc ->> 'event_type', '') AS event_type,
           coalesce(doc ->> 'x_coord', '0') AS x_coord,
           coalesce(doc ->> 'y_coord', '0') AS y_coord,
           coalesce(doc ->> 'gain_line', '0') AS gain_line,
           coalesce(doc ->> 'outcome', '') AS outcome,
           coalesce(doc ->> 'minute', '0') AS minute,
           coalesce(doc ->> 'half', '0') AS half,
           coalesce(doc ->> 'is_set_piece', '0') AS is_set_piece,
           coalesce(doc ->> 'event_time', '1970-01-01 00:00:00') AS event_time,
           '-?\d+' AS whole,
           '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?' AS number
    FROM objects
)
SELECT * EXCLUDE (doc, whole, number),
       CASE
           WHEN doc IS NULL THEN 'not exactly one JSON object'
           WHEN NOT regexp_full_match(match_id, whole)
               OR try_cast(match_id AS UINTEGER) IS NULL THEN 'invalid match_id'
           WHEN NOT regexp_full_match(event_id, whole)
               OR try_cast(event_id AS UINTEGER) IS NULL THEN 'invalid event_id'
           WHEN NOT regexp_full_match(phase_number, whole)
               OR try_cast(phase_number AS USMALLINT) IS NULL THEN 'invalid phase_number'
           WHEN NOT regexp_full_match(team_id, whole)
               OR try_cast(team_id AS USMALLINT) IS NULL THEN 'invalid team_id'
           WHEN NOT regexp_full_match(player_id, whole)
               OR try_cast(player_id AS UINTEGER) IS NULL THEN 'invalid player_id'
           WHEN NOT regexp_full_match(x_coord, number)
               OR isfinite(try_cast(x_coord AS FLOAT)) IS NOT TRUE THEN 'invalid x_coord'
           WHEN NOT regexp_full_match(y_coord, number)
               OR isfinite(try_cast(y_coord AS FLOAT)) IS NOT TRUE THEN 'invalid y_coord'
           WHEN NOT regexp_full_match(gain_line, whole)
               OR try_cast(gain_line AS TINYINT) IS NULL THEN 'invalid gain_line'
           WHEN NOT regexp_full_match(minute, whole)
               OR try_cast(minute AS UTINYINT) IS NULL THEN 'invalid minute'
           WHEN NOT regexp_full_match(half, whole)
               OR try_cast(half AS UTINYINT) IS NULL THEN 'invalid half'
           WHEN NOT regexp_full_match(is_set_piece, whole)
               OR try_cast(is_set_piece AS UTINYINT) IS NULL THEN 'invalid is_set_piece'
           WHEN strftime(try_cast(event_time AS TIMESTAMP), '%Y-%m-%d %H:%M:%S')
                IS DISTINCT FROM event_time
               THEN 'invalid event_time'
       END AS reason
FROM texts
