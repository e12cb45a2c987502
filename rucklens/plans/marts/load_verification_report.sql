-- uses: event_row_count, top_gain_line_players, zone_totals
SELECT 'row_count' AS section, 1 AS row_no, check_name AS label, value
FROM event_row_count
UNION ALL BY NAME
SELECT 'top_players' AS section, player_name AS label, * EXCLUDE (player_name)
FROM top_gain_line_players
UNION ALL BY NAME
SELECT 'zone_totals' AS section, row_number() OVER (ORDER BY field_zone)::INTEGER AS row_no,
       field_zone AS label, total_events AS value
FROM zone_totals
