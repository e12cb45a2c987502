SELECT 'match_events rows' AS check_name, count(*) AS value FROM match_events
