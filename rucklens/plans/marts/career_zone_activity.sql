-- uses: rostered_events
SELECT player_id, player_name, team_id, team_name, field_zone, count(*) AS events_count
FROM rostered_events
GROUP BY ALL
