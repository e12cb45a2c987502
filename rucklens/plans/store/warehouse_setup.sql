-- uses: player_match_metrics, player_zone_activity
SELECT 'players' AS object_name, 'table' AS kind, count(*) AS row_count FROM players
UNION ALL SELECT 'matches', 'table', count(*) FROM matches
UNION ALL SELECT 'match_events', 'table', count(*) FROM match_events
UNION ALL SELECT 'v_player_match_metrics', 'view', count(*) FROM player_match_metrics
UNION ALL SELECT 'v_player_zone_activity', 'view', count(*) FROM player_zone_activity
