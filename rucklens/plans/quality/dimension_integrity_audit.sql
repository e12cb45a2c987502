SELECT 'unknown_player' AS issue, player_id AS id, count(*) AS row_count
FROM match_events ANTI JOIN players USING (player_id) GROUP BY ALL
UNION ALL
SELECT 'unknown_match', match_id, count(*)
FROM match_events ANTI JOIN matches USING (match_id) GROUP BY ALL
UNION ALL
SELECT 'repeated_player', player_id, count(*) FROM players GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'repeated_match', match_id, count(*) FROM matches GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'unused_player', player_id, count(*)
FROM players ANTI JOIN match_events USING (player_id) GROUP BY ALL
UNION ALL
SELECT 'unused_match', match_id, count(*)
FROM matches ANTI JOIN match_events USING (match_id) GROUP BY ALL
