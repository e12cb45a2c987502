-- uses: decode_event_messages
SELECT message_offset, line_no,
       match_id, event_id, phase_number, team_id, player_id, event_type, x_coord, y_coord,
       CASE
           WHEN (team_id = 1 AND x_coord < 33) OR (team_id = 2 AND x_coord > 67) THEN 'own_22'
           WHEN (team_id = 1 AND x_coord >= 67) OR (team_id = 2 AND x_coord < 33) THEN 'opp_22'
           ELSE 'midfield'
       END AS field_zone,
       gain_line, outcome, minute, half, is_set_piece, event_time
FROM decode_event_messages
