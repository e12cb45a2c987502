-- uses: rostered_events
SELECT match_id, player_id, player_name, team_id, team_name, field_zone, event_type,
       count(*) AS events_count
FROM rostered_events
GROUP BY ALL
