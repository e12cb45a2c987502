SELECT match_id, event_id, phase_number, team_id, player_id, event_type, x_coord, y_coord,
       CASE
           WHEN team_id = 1 THEN absolute_zone
           WHEN team_id = 2 AND x_coord < 33 THEN 'opp_22'
           WHEN team_id = 2 AND x_coord > 67 AND NOT isnan(x_coord) THEN 'own_22'
           ELSE 'midfield'
       END AS field_zone,
       gain_line, outcome, minute, half, is_set_piece, event_time, absolute_zone
FROM (
    SELECT *,
           CASE WHEN x_coord < 33 THEN 'own_22' WHEN x_coord < 67 THEN 'midfield' ELSE 'opp_22' END
               AS absolute_zone
    FROM match_events
)
