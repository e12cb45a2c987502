-- uses: feed_lines
SELECT message_offset, line_no,
       try_cast(match_id AS BIGINT) AS match_id,
       try_cast(event_id AS BIGINT) AS event_id,
       try_cast(phase_number AS INTEGER) AS phase_number,
       try_cast(team_id AS INTEGER) AS team_id,
       try_cast(player_id AS BIGINT) AS player_id,
       event_type,
       try_cast(x_coord AS FLOAT) AS x_coord,
       try_cast(y_coord AS FLOAT) AS y_coord,
       try_cast(gain_line AS TINYINT) AS gain_line,
       outcome,
       try_cast(minute AS SMALLINT) AS minute,
       try_cast(half AS SMALLINT) AS half,
       try_cast(is_set_piece AS SMALLINT) AS is_set_piece,
       try_cast(event_time || '+00' AS TIMESTAMPTZ) AS event_time
FROM feed_lines
WHERE reason IS NULL
